"""Region and station dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def load_regions(grid_regions: DataFrame) -> DataFrame:
    """The region dimension: one row per region list row, code and name unchanged."""
    return grid_regions.select("code", "name")


def region_codes(grid_regions: DataFrame) -> DataFrame:
    """Distinct region codes, ready for a semi or left join."""
    return grid_regions.select("code").distinct()


def load_weather_stations(weather_stations: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """The station dimension: stations whose region_code is a known region code.

    Matching is exact and case-sensitive.  A region may have many stations or none.
    """
    known = region_codes(grid_regions).withColumnRenamed("code", "region_code")
    return weather_stations.join(known, "region_code", "left_semi").select(
        "station_code", F.col("region_code").alias("region"), "name", "latitude", "longitude"
    )


def nearest_weather_station(grid_regions: DataFrame, weather_stations: DataFrame) -> DataFrame:
    """The station nearest to each region's sun-time site, whichever region it reports for.

    Distances are great-circle ones.  Of equally near stations the least code wins;
    without any station, or for a site without a position, the station is NULL.  Every
    station is measured against every site, and only the nearest so far is kept.
    """
    sites = grid_regions.select(F.col("sun_latitude").alias("site_lat"), F.col("sun_longitude").alias("site_lon")).distinct()
    stations = weather_stations.select("station_code", "region_code", "latitude", "longitude")
    lat, site_lat = F.radians("latitude"), F.radians("site_lat")
    across = F.radians(F.col("longitude") - F.col("site_lon"))
    chord = F.pow(F.sin((lat - site_lat) / 2), 2) + F.cos(lat) * F.cos(site_lat) * F.pow(F.sin(across / 2), 2)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    found = (
        sites.join(stations, F.lit(True), "inner")
        .withColumn("distance_km", distance)
        .filter(F.col("distance_km").isNotNull())
        .groupBy("site_lat", "site_lon")
        .agg(F.min(F.struct("distance_km", "station_code", "region_code")).alias("nearest"))
    )
    same = (F.col("sun_latitude") == F.col("site_lat")) & (F.col("sun_longitude") == F.col("site_lon"))
    return grid_regions.join(found, same, "left").select(
        F.col("code").alias("region"), "nearest.station_code", F.col("nearest.region_code").alias("station_region"), "nearest.distance_km"
    )
