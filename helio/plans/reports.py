"""Reports over the daily and monthly summaries: the query surface of the warehouse.

Each function takes summary DataFrames and parameters and returns a lazy
DataFrame.  Values are rounded like Python's ``round``; columns documented as
optional readings turn an unrounded 0 into NULL (``round_or_null``).
Region matching is exact and case-sensitive; ``start`` and ``end`` are
optional inclusive dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helio.functions import exact_avg, exact_sum, hhmm, hhmm_hours, py_round, round_half_up, round_or_null, year_month


def _date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def filter_days(df: DataFrame, region: str | None = None, start=None, end=None, column: str = "date") -> DataFrame:
    """Rows of one region (if given) whose ``column`` lies within [start, end]."""
    if region is not None:
        df = df.filter(F.col("region") == F.lit(region))
    lo, hi = _date(start), _date(end)
    if lo is not None:
        df = df.filter(F.col(column) >= F.lit(lo))
    if hi is not None:
        df = df.filter(F.col(column) <= F.lit(hi))
    return df


# --- overview -----------------------------------------------------------------


def _overview_aggs() -> list[Column]:
    zero = F.lit(0.0)
    return [
        py_round(F.coalesce(exact_sum("total_mwh"), zero), 1).alias("total_mwh"),
        py_round(F.coalesce(exact_avg("total_mwh"), zero), 1).alias("avg_daily_mwh"),
        py_round(F.coalesce(F.max("peak_mwh"), zero), 1).alias("peak_mwh"),
        F.min("date").alias("date_from"),
        F.max("date").alias("date_to"),
        F.count(F.lit(1)).alias("total_days"),
        py_round(F.coalesce(exact_avg("avg_temperature"), zero), 1).alias("avg_temperature"),
        py_round(F.coalesce(exact_avg("day_length_seconds") / F.lit(3600.0), zero), 1).alias("avg_day_length_hours"),
    ]


def overview(daily: DataFrame, region: str | None = None, start=None, end=None) -> DataFrame:
    """Headline figures over the daily rows in range: exactly one row, even when none match.

    Without a region, all regions count together, so means are per
    region-day and the peak is one region's hour.  An empty sum, mean or
    maximum is 0.0 and the dates are NULL.
    """
    return filter_days(daily, region, start, end).agg(*_overview_aggs())


def overview_by_region(daily: DataFrame, start=None, end=None) -> DataFrame:
    """Headline figures for every region with daily rows in range, one row each."""
    return filter_days(daily, None, start, end).groupBy("region").agg(*_overview_aggs())


# --- daily, hourly, monthly ---------------------------------------------------------


def solar_daily(daily: DataFrame, region: str | None = None, start=None, end=None) -> DataFrame:
    """Daily generation report: total, peak, temperature, humidity and day length by date."""
    return (
        filter_days(daily, region, start, end)
        .select(
            "region",
            "date",
            py_round("total_mwh", 1).alias("total_mwh"),
            py_round("peak_mwh", 1).alias("peak_mwh"),
            round_or_null("avg_temperature", 1).alias("avg_temperature"),
            round_or_null("avg_humidity", 1).alias("avg_humidity"),
            round_or_null(F.col("day_length_seconds") / F.lit(3600.0), 2).alias("day_length_hours"),
        )
        .orderBy("region", "date")
    )


def weather_daily(daily: DataFrame, region: str | None = None, start=None, end=None) -> DataFrame:
    """Daily weather on generating days: temperature, humidity, wind, visibility, pressure."""
    return (
        filter_days(daily, region, start, end)
        .select(
            "region",
            "date",
            round_or_null("avg_temperature", 1).alias("temperature"),
            round_or_null("avg_humidity", 1).alias("humidity"),
            round_or_null("avg_wind_speed", 1).alias("wind_speed"),
            round_or_null("avg_visibility", 1).alias("visibility"),
            round_or_null("avg_pressure", 1).alias("pressure"),
        )
        .orderBy("region", "date")
    )


def hourly_rows(aligned: DataFrame) -> DataFrame:
    """Aligned solar rows as report rows: hour of day, value, temperature, humidity, wind."""
    return aligned.select(
        F.hour("period").alias("hour"),
        py_round("value_mwh", 1).alias("value_mwh"),
        round_or_null("temperature", 1).alias("temperature"),
        round_or_null("humidity", 1).alias("humidity"),
        round_or_null("wind_speed", 1).alias("wind_speed"),
    )


def solar_hourly(aligned: DataFrame, region: str, date) -> DataFrame:
    """Hour-by-hour generation of one region on one day with that hour's weather; repeats kept."""
    if date is None:
        raise ValueError("a date is required")
    day = _date(date)
    rows = aligned.filter(
        (F.col("region") == F.lit(region))
        & (F.col("period") >= F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz"))
        & (F.col("period") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz"))
    )
    return hourly_rows(rows).orderBy("hour", "value_mwh")


def sun_markers(sun: DataFrame, region: str, date) -> DataFrame:
    """Zero or one row: HH:MM of the earliest sunrise and sunset of a region-day, and their hours."""
    day = _date(date)
    rows = sun.filter((F.col("region") == F.lit(region)) & (F.col("date") == F.lit(day)))
    agg = rows.agg(F.min("sunrise").alias("sr"), F.min("sunset").alias("ss"), F.count(F.lit(1)).alias("n"))
    return agg.filter(F.col("n") > 0).select(
        hhmm("sr").alias("sunrise"),
        hhmm("ss").alias("sunset"),
        F.hour("sr").alias("sunrise_hour"),
        F.hour("ss").alias("sunset_hour"),
    )


def filter_months(monthly: DataFrame, region: str | None = None, start=None, end=None) -> DataFrame:
    """Monthly rows whose first day lies within [start, end]: start 2024-01-15 drops January."""
    return filter_days(monthly, region, start, end, column="month")


def solar_monthly(monthly: DataFrame, region: str | None = None, start=None, end=None, zero_as_null: bool = True) -> DataFrame:
    """Monthly generation report: totals, daily mean, peak, temperature, day length and day count.

    A temperature or day length of exactly 0 counts as not known, unless ``zero_as_null`` is false.
    """
    reading = round_or_null if zero_as_null else py_round
    return (
        filter_months(monthly, region, start, end)
        .select(
            "region",
            "month",
            year_month("month").alias("label"),
            py_round("total_mwh", 1).alias("total_mwh"),
            py_round("avg_daily_mwh", 1).alias("avg_daily_mwh"),
            py_round("peak_mwh", 1).alias("peak_mwh"),
            reading("avg_temperature", 1).alias("avg_temperature"),
            reading(F.col("avg_day_length_seconds") / F.lit(3600.0), 2).alias("avg_day_length_hours"),
            "days_in_month",
        )
        .orderBy("region", "month")
    )


def monthly_generation_report(monthly_generation: DataFrame) -> DataFrame:
    """Monthly generation without weather: rounded totals, daily mean, peak and day count."""
    return monthly_generation.select(
        "region",
        "month",
        py_round("total_mwh", 1).alias("total_mwh"),
        py_round("avg_daily_mwh", 1).alias("avg_daily_mwh"),
        py_round("peak_mwh", 1).alias("peak_mwh"),
        "days_in_month",
    ).orderBy("region", "month")


# --- comparison ---------------------------------------------------------------------


def solar_comparison_long(monthly: DataFrame, start=None, end=None) -> DataFrame:
    """All regions' rounded monthly totals and daily means in long form, by month then region."""
    return (
        filter_months(monthly, None, start, end)
        .select(
            "month",
            "region",
            F.lower("region").alias("prefix"),
            py_round("total_mwh", 1).alias("total_mwh"),
            py_round("avg_daily_mwh", 1).alias("avg_daily_mwh"),
        )
        .orderBy("month", "region")
    )


def solar_comparison(monthly: DataFrame, regions: DataFrame, start=None, end=None, shown=None) -> DataFrame:
    """Months side by side: ``<region>_total_mwh`` and ``<region>_avg_daily_mwh`` per lower-cased region.

    ``shown`` lists the region codes to compare; by default all of the region
    dimension get columns, so the pivot needs no extra pass over the data.  A region without a month's row
    reads NULL there.
    """
    codes = sorted({c.lower() for c in shown}) if shown is not None else [r[0] for r in regions.select(F.lower("code")).distinct().orderBy(1).collect()]
    long = solar_comparison_long(monthly, start, end)
    return (
        long.groupBy("month")
        .pivot("prefix", codes)
        .agg(F.first("total_mwh").alias("total_mwh"), F.first("avg_daily_mwh").alias("avg_daily_mwh"))
        .orderBy("month")
    )


def comparison_summary(monthly: DataFrame, start=None, end=None) -> DataFrame:
    """Per region over the months in range: total of rounded monthly totals, mean per month, peak month.

    The month set M is every month in range in which any region has a row.
    A region's missing month counts 0: it adds nothing to the total, it
    counts in the divisor ``|M|``, and it can be the peak when every present
    month is negative (or tie at 0).  The earliest month wins a tie.  No
    region-by-month grid is built: the earliest missing month of a region
    is found by an anti join of candidate month ranks.
    """
    rows = filter_months(monthly, None, start, end).select(
        "region", "month", py_round("total_mwh", 1).alias("r")
    )
    months = rows.select("month").distinct()
    ranked = months.select("month", F.dense_rank().over(_month_order()).alias("k"))
    n_months = months.select(F.count(F.lit(1))).scalar()
    present = rows.join(ranked, "month")

    per_region = present.groupBy("region").agg(
        exact_sum("r").alias("total_mwh"),
        F.count(F.lit(1)).alias("n_present"),
        F.max("r").alias("best"),
        F.min_by("month", F.struct(-F.col("r"), F.col("month"))).alias("best_month"),
        F.min(F.when(F.col("r") == 0, F.col("month"))).alias("first_zero_month"),
    )
    # Earliest missing month: the least candidate rank (1, or a present rank + 1)
    # that is not itself present; ranks past the last month match no month.
    candidates = present.select("region", (F.col("k") + 1).alias("k")).unionByName(
        present.select("region", F.lit(1).alias("k")).distinct()
    )
    missing = candidates.join(present.select("region", "k"), ["region", "k"], "left_anti")
    first_missing = (
        missing.join(ranked, "k").groupBy("region").agg(F.min("month").alias("first_missing_month"))
    )
    summary = per_region.join(first_missing, "region", "left")
    has_gap = F.col("first_missing_month").isNotNull()
    peak = (
        F.when(~has_gap | (F.col("best") > 0), F.col("best_month"))
        .when(F.col("best") < 0, F.col("first_missing_month"))
        .otherwise(F.least(F.col("first_missing_month"), F.col("first_zero_month")))
    )
    return summary.select(
        "region",
        F.col("total_mwh"),
        round_half_up(F.col("total_mwh") / n_months).alias("avg_monthly_mwh"),
        year_month(peak).alias("peak_month"),
    )


def _month_order():
    # The month set is bounded by the calendar span (twelve a year), so ranking
    # it in one window partition is cheap whatever the data volume.
    return Window.orderBy("month")


# --- daylight -------------------------------------------------------------------------


def daylight(sun: DataFrame, daily: DataFrame, region: str | None = None, start=None, end=None) -> DataFrame:
    """Sun times, day length and generation per region-day that has sun times, with or without generation."""
    days = (
        filter_days(sun, region, start, end)
        .groupBy("region", "date")
        .agg(
            F.min("sunrise").alias("sr"),
            F.min("sunset").alias("ss"),
            F.min("day_length_seconds").alias("dls"),
        )
    )
    gen = filter_days(daily, region, start, end).select("region", "date", "total_mwh")
    joined = days.join(gen, ["region", "date"], "left")
    sunrise, sunset = hhmm("sr"), hhmm("ss")
    return joined.select(
        "region",
        "date",
        sunrise.alias("sunrise"),
        sunset.alias("sunset"),
        hhmm_hours("sr").alias("sunrise_hr"),
        hhmm_hours("ss").alias("sunset_hr"),
        round_or_null(F.col("dls") / F.lit(3600.0), 2).alias("day_length_hours"),
        round_or_null("total_mwh", 1).alias("total_mwh"),
    ).orderBy("region", "date")


def hourly_generation_profile(solar: DataFrame) -> DataFrame:
    """The typical day: per region, month and hour of day, the record count, mean and peak generation.

    Means are exact and rounded to 1 place; every solar row counts, repeats
    included.  One partial-then-final aggregate over the solar fact.
    """
    return (
        solar.groupBy(
            "region",
            F.trunc(F.col("period").cast("date"), "month").alias("month"),
            F.hour("period").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("records"),
            py_round(exact_avg("value_mwh"), 1).alias("mean_mwh"),
            F.max("value_mwh").alias("peak_mwh"),
            F.count("period").alias("_timed"),
        )
        .filter(F.col("_timed") > 0)
        .drop("_timed")
        .orderBy("region", "month", "hour")
    )
