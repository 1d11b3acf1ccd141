"""Rollups: station-hour weather, region-hour weather, solar alignment, daily and monthly summaries.

Shuffle plan of the daily summary (each arrow is one exchange):

    reports --partial agg--> (station, hour) --broadcast stations, partial agg--> (region, period)
    pages --inline, clean--> ----------------------------------------------------> (region, period)
        left join (region, period) --partial agg--> (region, date)
    replies --clean, partial agg--> (region, date) --co-partitioned left join-->

Weather is reduced to one row per region-hour before it meets the solar rows,
so a region with many busy stations costs map-side partial aggregation, not
a skewed join.  Sun times are reduced to one row per region-day before the
join, so repeated replies cannot multiply generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helio.functions import (
    date_of,
    exact_avg,
    exact_state,
    exact_sum,
    merge_exact_state,
    month_of,
    state_mean,
    state_sum,
)
from helio.schemas import ALIGNED_MEASURES, DAILY_COLUMNS, MONTHLY_COLUMNS, WEATHER_MEAN_MEASURES


def weather_hourly(clean_reports: DataFrame) -> DataFrame:
    """One row per station and hour from cleaned reports.

    Measures are means of the hour's non-NULL values (NULL when none);
    precipitation is their sum, 0.0 when none.  Wind direction is the text of
    the hour's earliest report, NULL when that report has none; among reports
    sharing the earliest time the least non-NULL text wins.  Repeats count
    each time.  All of it is one partial-then-final aggregate.
    """
    first_direction = F.min(
        F.struct(
            F.col("observed_at").alias("t"),
            F.col("wind_direction").isNull().alias("missing"),
            F.col("wind_direction").alias("text"),
        )
    )
    measures = [exact_avg(m).alias(m) for m in WEATHER_MEAN_MEASURES]
    # Reports whose time did not parse form a NULL hour; that group is dropped
    # by a test on an aggregate, which stays after the aggregate.  A filter on
    # the key itself would be pushed into the scan stage and make it parse
    # every report time twice.
    agg = (
        clean_reports.groupBy("station_code", "hour")
        .agg(
            *measures,
            F.coalesce(exact_sum("precipitation"), F.lit(0.0)).alias("precipitation"),
            first_direction.alias("_first"),
            F.count("hour").alias("_timed"),
        )
        .filter(F.col("_timed") > 0)
    )
    return agg.select(
        "station_code",
        "hour",
        "temperature",
        "dew_point",
        "humidity",
        "wind_speed",
        "wind_gust",
        "precipitation",
        "visibility",
        "pressure",
        F.col("_first.text").alias("wind_direction"),
    )


def region_weather(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Weather of each region and hour: the mean over its stations' hourly rows, NULLs ignored.

    ``stations`` is the station dimension (station_code, region).  The result
    names the hour ``period`` so it joins the solar fact on (region, period)
    without another exchange.
    """
    dim = stations.select("station_code", "region")
    return (
        hourly.join(dim, "station_code")
        .groupBy("region", F.col("hour").alias("period"))
        .agg(*[exact_avg(m).alias(m) for m in ALIGNED_MEASURES])
    )


def region_weather_hourly(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Every measure of each region and hour, averaged over its stations; also for hours without generation."""
    return (
        hourly.join(stations.select("station_code", "region"), "station_code")
        .groupBy("region", "hour")
        .agg(*[exact_avg(m).alias(m) for m in (*WEATHER_MEAN_MEASURES[:5], "precipitation", *WEATHER_MEAN_MEASURES[5:])])
    )


def align_solar_weather(solar: DataFrame, regional: DataFrame) -> DataFrame:
    """Each solar row with its region's weather in the same hour, or NULLs.

    One row per solar row, repeats included; weather without a solar row
    gives nothing.  ``regional`` is :func:`region_weather`'s output.
    """
    return solar.join(regional, ["region", "period"], "left").select(
        "region", "period", "value_mwh", *ALIGNED_MEASURES
    )


def daily_sun(sun: DataFrame) -> DataFrame:
    """Earliest sunrise, earliest sunset and least day length per region and date."""
    return sun.groupBy("region", "date").agg(
        F.min("day_length_seconds").alias("day_length_seconds"),
        F.min("sunrise").alias("sunrise"),
        F.min("sunset").alias("sunset"),
    )


def daily_summary(aligned: DataFrame, sun: DataFrame) -> DataFrame:
    """Per region and day with solar rows: generation total, peak, hours, weather means and sun times.

    Weather means are over the day's solar rows (a repeated solar row weighs
    its hour twice), ignoring NULLs.  Sun times are the minima over the
    day's sun rows, NULL when there are none.  Days without solar rows are
    absent.
    """
    solar_days = (
        aligned.groupBy("region", date_of("period").alias("date"))
        .agg(
            exact_sum("value_mwh").alias("total_mwh"),
            F.max("value_mwh").alias("peak_mwh"),
            F.count(F.lit(1)).alias("solar_hours"),
            *[exact_avg(m).alias(f"avg_{m}") for m in ALIGNED_MEASURES],
            F.count("period").alias("_timed"),
        )
        .filter(F.col("_timed") > 0)
    )
    return solar_days.join(daily_sun(sun), ["region", "date"], "left").select(*DAILY_COLUMNS)


def monthly_summary(daily: DataFrame) -> DataFrame:
    """Per region and calendar month, from the daily summary.

    Sum and mean of daily totals, largest daily peak, unweighted means of the
    daily weather averages and day lengths (NULLs ignored), and the number of
    daily rows.
    """
    return (
        daily.groupBy("region", month_of("date").alias("month"))
        .agg(
            exact_sum("total_mwh").alias("total_mwh"),
            exact_avg("total_mwh").alias("avg_daily_mwh"),
            F.max("peak_mwh").alias("peak_mwh"),
            exact_avg("avg_temperature").alias("avg_temperature"),
            exact_avg("avg_humidity").alias("avg_humidity"),
            exact_avg("avg_wind_speed").alias("avg_wind_speed"),
            exact_avg("day_length_seconds").alias("avg_day_length_seconds"),
            F.count(F.lit(1)).alias("days_in_month"),
        )
        .select(*MONTHLY_COLUMNS)
    )


def monthly_generation(solar: DataFrame) -> DataFrame:
    """Monthly generation straight from the solar fact, without weather or sun times.

    Daily totals per region and date, then per month: sum and mean of daily
    totals, the largest single hourly value and the number of days with rows.
    The hourly peak is carried through the daily step as the daily maximum.
    """
    days = (
        solar.groupBy("region", date_of("period").alias("date"))
        .agg(
            exact_sum("value_mwh").alias("total_mwh"),
            F.max("value_mwh").alias("peak_mwh"),
            F.count("period").alias("_timed"),
        )
        .filter(F.col("_timed") > 0)
    )
    return days.groupBy("region", month_of("date").alias("month")).agg(
        exact_sum("total_mwh").alias("total_mwh"),
        exact_avg("total_mwh").alias("avg_daily_mwh"),
        F.max("peak_mwh").alias("peak_mwh"),
        F.count(F.lit(1)).alias("days_in_month"),
    )


# --- mergeable station-hour state -------------------------------------------------------
#
# The station-hour rollup can also be kept as a state that new reports fold
# into without rereading old ones: exact-sum states of each measure plus the
# earliest report's direction.  ``finish_weather_state`` turns a state into
# the same row ``weather_hourly`` gives.

_STATE_MEASURES = (*WEATHER_MEAN_MEASURES, "precipitation")


def weather_state(clean_reports: DataFrame, keys=("station_code", "hour")) -> DataFrame:
    """Per station and hour, the mergeable state of cleaned reports."""
    aggs = [c for m in _STATE_MEASURES for c in exact_state(m, m)]
    first = F.min(
        F.struct(
            F.col("observed_at").alias("t"),
            F.col("wind_direction").isNull().alias("missing"),
            F.col("wind_direction").alias("text"),
        )
    )
    return (
        clean_reports.groupBy(*keys)
        .agg(*aggs, first.alias("first_report"), F.count("hour").alias("_timed"))
        .filter(F.col("_timed") > 0)
        .drop("_timed")
    )


def merge_weather_state(states: DataFrame, keys=("station_code", "hour")) -> DataFrame:
    """Fold several states of the same station-hour into one."""
    aggs = [c for m in _STATE_MEASURES for c in merge_exact_state(m)]
    return states.groupBy(*keys).agg(*aggs, F.min("first_report").alias("first_report"))


def finish_weather_state(state: DataFrame) -> DataFrame:
    """Station-hour weather rows from their states (the columns of ``weather_hourly``)."""
    return state.select(
        "station_code",
        "hour",
        *[state_mean(m).alias(m) for m in WEATHER_MEAN_MEASURES[:5]],
        F.coalesce(state_sum("precipitation"), F.lit(0.0)).alias("precipitation"),
        *[state_mean(m).alias(m) for m in WEATHER_MEAN_MEASURES[5:]],
        F.col("first_report.text").alias("wind_direction"),
    )
