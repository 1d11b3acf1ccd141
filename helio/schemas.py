"""Names and shapes shared across the warehouse: raw feed fields, table schemas, metrics."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw input tables, one Parquet file or folder each under a raw-data directory.
RAW_TABLES = ("grid_regions", "weather_stations", "generation_pages", "weather_reports", "sun_replies")

# The twelve hourly fields of a station report.  A report carries hourly data
# when at least one of them is non-null and not empty.
HOURLY_FIELDS = (
    "HourlyDryBulbTemperature",
    "HourlyDewPointTemperature",
    "HourlyRelativeHumidity",
    "HourlyWindSpeed",
    "HourlyWindDirection",
    "HourlyWindGustSpeed",
    "HourlyPrecipitation",
    "HourlySkyConditions",
    "HourlyVisibility",
    "HourlyStationPressure",
    "HourlyAltimeterSetting",
    "HourlyWetBulbTemperature",
)

# Report identity fields kept next to the hourly ones.
REPORT_IDENTITY = ("region", "STATION", "NAME", "LATITUDE", "LONGITUDE", "DATE")

# Numeric report fields and the weather column each becomes.
WEATHER_NUMERIC_FIELDS = (
    ("HourlyDryBulbTemperature", "temperature"),
    ("HourlyDewPointTemperature", "dew_point"),
    ("HourlyRelativeHumidity", "humidity"),
    ("HourlyWindSpeed", "wind_speed"),
    ("HourlyWindGustSpeed", "wind_gust"),
    ("HourlyPrecipitation", "precipitation"),
    ("HourlyVisibility", "visibility"),
    ("HourlyStationPressure", "pressure"),
)

# Hourly weather measures averaged per station-hour (precipitation is summed).
WEATHER_MEAN_MEASURES = ("temperature", "dew_point", "humidity", "wind_speed", "wind_gust", "visibility", "pressure")

# Weather measures carried into the solar alignment and the daily summary.
ALIGNED_MEASURES = ("temperature", "humidity", "wind_speed", "visibility", "pressure")

# Metrics a weather regression may use, each naming a daily_summary average.
WEATHER_METRICS = ("temperature", "humidity", "wind_speed", "visibility", "pressure")

# Shifts in hours, first and last, among which a feed's clock offset is looked for.
HOUR_OFFSETS = (-11, 12)

# Result fields of a sun-time reply, in reply order.
SUN_RESULT_FIELDS = (
    "sunrise",
    "sunset",
    "solar_noon",
    "day_length",
    "civil_twilight_begin",
    "civil_twilight_end",
    "nautical_twilight_begin",
    "nautical_twilight_end",
    "astronomical_twilight_begin",
    "astronomical_twilight_end",
)

SOLAR_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("period", T.TimestampNTZType()),
        T.StructField("value_mwh", T.DoubleType()),
    ]
)

SUN_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("sunrise", T.TimestampNTZType()),
        T.StructField("sunset", T.TimestampNTZType()),
        T.StructField("day_length_seconds", T.IntegerType()),
    ]
)

WEATHER_HOURLY_SCHEMA = T.StructType(
    [T.StructField("station_code", T.StringType()), T.StructField("hour", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in (*WEATHER_MEAN_MEASURES[:5], "precipitation", *WEATHER_MEAN_MEASURES[5:])]
    + [T.StructField("wind_direction", T.StringType())]
)

DAILY_COLUMNS = (
    "region",
    "date",
    "total_mwh",
    "peak_mwh",
    "solar_hours",
    "avg_temperature",
    "avg_humidity",
    "avg_wind_speed",
    "avg_visibility",
    "avg_pressure",
    "day_length_seconds",
    "sunrise",
    "sunset",
)

MONTHLY_COLUMNS = (
    "region",
    "month",
    "total_mwh",
    "avg_daily_mwh",
    "peak_mwh",
    "avg_temperature",
    "avg_humidity",
    "avg_wind_speed",
    "avg_day_length_seconds",
    "days_in_month",
)

# Warehouse table names, in load order.
WAREHOUSE_TABLES = (
    "regions",
    "weather_stations",
    "solar_generation",
    "weather_hourly",
    "sunrise_sunset",
    "daily_summary",
    "monthly_summary",
)
