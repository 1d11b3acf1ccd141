"""Values the feeds don't give: sun times of missing days and tomorrow's generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helio.functions import date_of
from helio.operators.rollups import daily_sun

# Solar elevation at which the sun rises and sets: its radius and the air's refraction.
HORIZON = -0.833
# Dates that a forecast learns from, and days that a newer one takes to count half as much.
LEARNED_DAYS = 28
HALF_LIFE = 7.0


def sun_times_at(date: Column, latitude: Column, longitude: Column) -> tuple[Column, Column]:
    """Sunrise and sunset in UTC at a place, from the sun's mean orbit; NULL where it doesn't rise or set.

    Within a few minutes of almanac values up to polar latitudes.
    """
    # Days since noon of 1 January 2000 at the place's own noon.
    noon = F.unix_date(date) - 10957 - longitude / 360
    anomaly = F.radians(F.pmod(357.5291 + 0.98560028 * noon, F.lit(360.0)))
    centre = 1.9148 * F.sin(anomaly) + 0.02 * F.sin(2 * anomaly) + 0.0003 * F.sin(3 * anomaly)
    ecliptic = F.radians(F.pmod(F.degrees(anomaly) + centre + 282.9372, F.lit(360.0)))
    transit = noon + 0.0053 * F.sin(anomaly) - 0.0069 * F.sin(2 * ecliptic)
    declination = F.asin(F.sin(ecliptic) * F.sin(F.radians(F.lit(23.4397))))
    place = F.radians(latitude)
    cosine = (F.sin(F.radians(F.lit(HORIZON))) - F.sin(place) * F.sin(declination)) / (F.cos(place) * F.cos(declination))
    half_day = F.when(F.abs(cosine) <= 1, F.degrees(F.acos(cosine)) / 360)

    def clock(days: Column) -> Column:
        # ``days`` count from a noon.
        seconds = F.round(days * 86400 + 43200).cast("long")
        return F.timestamp_add("SECOND", seconds, F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz"))

    return clock(transit - half_day), clock(transit + half_day)


def complete_sun_times(sun: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """Sun times of every region code and date between the first and last date of the feed.

    Days that the feed lacks are computed from the region's site and marked ``estimated``.
    Regions listed several times take the site with the least latitude and longitude.
    """
    known = daily_sun(sun)
    sites = grid_regions.groupBy(F.col("code").alias("region")).agg(F.min(F.struct("sun_latitude", "sun_longitude")).alias("site"))
    span = known.agg(F.min("date").alias("first"), F.max("date").alias("last")).filter("first is not null")
    # One row; a feed without dates has none and so no days.
    days = sites.join(F.broadcast(span)).select("region", "site.*", F.explode(F.sequence("first", "last")).alias("date"))
    rise, fall = sun_times_at(F.col("date"), F.col("sun_latitude"), F.col("sun_longitude"))
    rows = days.withColumns({"rise": rise, "fall": fall}).join(known, ["region", "date"], "left")
    missing = F.col("sunrise").isNull()
    length = F.timestamp_diff("SECOND", F.col("rise"), F.col("fall")).cast("int")
    return rows.select(
        "region", "date", F.coalesce("sunrise", "rise").alias("sunrise"), F.coalesce("sunset", "fall").alias("sunset"),
        F.when(missing, length).otherwise(F.col("day_length_seconds")).alias("day_length_seconds"), missing.alias("estimated"),
    )


def day_ahead_forecast(current: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each region's generation by hour, forecast a day ahead, from ``cutoff`` to the day after the data ends.

    ``current`` are hourly values (region, period, value_mwh).  An hour's forecast is the
    mean of the same hour on the 28 dates before, newer ones weighing more.  So no forecast
    knows its own date or a later one.  A region without a value on those dates has none.
    """
    values = current.select("region", date_of("period").alias("date"), F.hour("period").alias("hour"), F.col("value_mwh").alias("value"))
    last = values.agg(F.date_add(F.max("date"), 1).alias("last"))
    recent = values.filter(F.col("date") >= F.lit(cutoff) - F.expr(f"interval {LEARNED_DAYS} days"))
    # Every value serves the dates after it; sums by date and hour are formed before the shuffle.
    after = F.explode(F.sequence(F.lit(1), F.lit(LEARNED_DAYS)))
    served = recent.select("*", after.alias("ahead")).withColumn("target", F.date_add("date", F.col("ahead"))).join(F.broadcast(last)).filter(
        (F.col("target") >= F.lit(cutoff)) & (F.col("target") <= F.col("last"))
    )
    weight = F.pow(F.lit(0.5), (F.col("ahead") - 1) / HALF_LIFE)
    hours = served.groupBy("region", F.col("target").alias("date"), "hour").agg((F.sum(weight * F.col("value")) / F.sum(weight)).alias("learned"))
    # Hours that had no value on any of the dates take the mean of the day's others.
    whole_day = hours.select("region", "date").distinct().select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    filled = whole_day.join(hours, ["region", "date", "hour"], "left").withColumn("mean", F.avg("learned").over(Window.partitionBy("region", "date")))
    period = F.make_timestamp_ntz(F.year("date"), F.month("date"), F.dayofmonth("date"), F.col("hour"), F.lit(0), F.lit(0))
    forecast = filled.select("region", period.alias("period"), F.coalesce("learned", "mean").alias("forecast_mwh"))
    return forecast.join(current.select("region", "period", F.col("value_mwh").alias("actual_mwh")), ["region", "period"], "left").select("region", "period", "actual_mwh", "forecast_mwh")
