"""Hourly generation at its current values: clock offsets, output levels, the effect of clouds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helio.functions import clock_seconds, date_of, exact_avg, exact_sum, hour_of, month_of, parse_hour, parse_number, parse_seconds, round_half_up
from helio.operators.cleaning import SOLAR_FUEL
from helio.operators.dimensions import region_codes
from helio.operators.rollups import daily_sun
from helio.schemas import HOUR_OFFSETS

# Values an output sketch keeps; quantiles are off by about 0.3 % in rank, and exact up to this many hours.
SKETCH_SIZE = 1000
LEVELS = (0.05, 0.25, 0.5, 0.75, 0.95)


def current_generation(flat: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """The current value of every known region's hour (region, period, value_mwh), from flattened generation records.

    The page received last decides, as in ``latest_generation_values``; hours without a
    number there, and records without a time, are left out.
    """
    known = region_codes(grid_regions).withColumnRenamed("code", "respondent")
    records = flat.filter(F.col("fueltype") == SOLAR_FUEL).join(known, "respondent", "left_semi")
    latest = F.max(F.struct("received_at", "page_id", parse_number("value_text").alias("value")))
    hours = records.groupBy(F.col("respondent").alias("region"), parse_hour("period_text").alias("period")).agg(latest.alias("latest"))
    rows = hours.select("region", "period", F.col("latest.value").alias("value_mwh"))
    return rows.filter(F.col("value_mwh").isNotNull() & F.col("period").isNotNull())


def _hour_number(seconds: Column) -> Column:
    return F.floor(seconds / 3600)


def sun_heights(sun: DataFrame) -> DataFrame:
    """How high the sun stands in the middle of every lit hour (region, n, height), from 0 to 1.

    ``n`` numbers the hours since 1970.  The height follows a sine from sunrise to sunset.
    """
    days = daily_sun(sun).select("region", clock_seconds("sunrise").alias("rise"), clock_seconds("sunset").alias("set")).filter("rise < set")
    hours = days.select("region", "rise", "set", F.explode(F.sequence(_hour_number(F.col("rise")), _hour_number(F.col("set")))).alias("n"))
    middle = F.col("n") * 3600 + 1800
    height = F.sin(F.pi() * (middle - F.col("rise")) / (F.col("set") - F.col("rise")))
    lit = hours.filter((middle > F.col("rise")) & (middle < F.col("set")))
    return lit.groupBy("region", "n").agg(F.max(height).alias("height"))


def _day_number(n: Column) -> Column:
    return F.floor(n / 24)


def _heights_by_day(sun: DataFrame) -> DataFrame:
    """Per region and day, the lit hours that a shift can bring into it (region, day, lit_hours).

    A lit hour shifted by up to a day falls into two days at most, so a region-day is one
    row with a short list, rather than a row for every hour and shift.
    """
    first, last = HOUR_OFFSETS
    reached = F.explode(F.sequence(_day_number(F.col("n") + first), _day_number(F.col("n") + last)))
    near = sun_heights(sun).select("region", reached.alias("day"), F.struct(F.col("n").alias("lit_n"), "height").alias("lit"))
    return near.groupBy("region", "day").agg(F.collect_list("lit").alias("lit_hours"))


def generation_clock_offset(current: DataFrame, sun: DataFrame) -> DataFrame:
    """By how many hours each region's generation runs behind its sun, month by month.

    ``offset_hours`` is the shift between -11 and 12 hours at which the month's values
    correlate best with the sun's height, ``correlation`` that coefficient.  A feed that
    names each hour three hours late reads 3, one in UTC about 0.  Of equal coefficients
    the shift nearest 0 counts, then the negative one.  Both are NULL where values or
    heights don't vary.

    Only lit hours are compared; the dark ones enter the sums as zeros.
    """
    n = _hour_number(clock_seconds("period"))
    values = current.select("region", n.alias("n"), _day_number(n).alias("day"), month_of(date_of("period")).alias("month"), F.col("value_mwh").alias("v"))
    v, h = F.col("v"), F.col("height")
    months = values.groupBy("region", "month").agg(
        F.count("*").alias("hours"), F.sum(v).alias("sv"), F.sum(v * v).alias("svv"), (F.min(v) < F.max(v)).alias("varies")
    )
    first, last = HOUR_OFFSETS
    days = values.groupBy("region", "month", "day").agg(F.collect_list(F.struct("n", "v")).alias("generated"))
    # Whole months come together while their days are still single rows, so the pairs of hours are summed where they are made.
    months_together = days.join(_heights_by_day(sun), ["region", "day"]).repartition("region", "month")
    pairs = months_together.select("region", "month", "lit_hours", F.inline("generated")).select("region", "month", "n", "v", F.inline("lit_hours"))
    shifts = pairs.withColumn("k", F.col("n") - F.col("lit_n")).filter(F.col("k").between(first, last))
    meetings = shifts.groupBy("region", "month", "k").agg(
        F.count("*").alias("lit"), F.sum(h).alias("sh"), F.sum(h * h).alias("shh"), F.sum(v * h).alias("svh"), (F.min(h) < F.max(h)).alias("heights_vary")
    )
    covariance = F.col("hours") * F.col("svh") - F.col("sv") * F.col("sh")
    spread = (F.col("hours") * F.col("svv") - F.col("sv") * F.col("sv")) * (F.col("hours") * F.col("shh") - F.col("sh") * F.col("sh"))
    usable = F.col("varies") & (F.col("heights_vary") | (F.col("lit") < F.col("hours"))) & (spread > 0)
    correlation = covariance / F.sqrt(spread)
    # Rounded, so that equal coefficients are ties whatever order they were summed in.
    rank = F.struct(F.round(correlation, 12).alias("best"), (-F.abs("k")).alias("near"), (-F.col("k")).alias("negative"), correlation.alias("correlation"))
    best = months.join(meetings, ["region", "month"]).filter(usable).groupBy("region", "month").agg(F.max(rank).alias("b"))
    return months.select("region", "month", "hours").join(best, ["region", "month"], "left").select(
        "region", "month", "hours", (-F.col("b.negative")).cast("int").alias("offset_hours"), "b.correlation"
    )


def output_sketches(current: DataFrame) -> DataFrame:
    """Per region and month, the number of generating hours and a small mergeable summary of their output."""
    generating = current.filter(F.col("value_mwh") > 0)
    return generating.groupBy("region", month_of(date_of("period")).alias("month")).agg(
        F.count("*").alias("hours"), F.kll_sketch_agg_double("value_mwh", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def output_quantiles(sketches: DataFrame, start=None, end=None) -> DataFrame:
    """Each region's output in weak, usual and strong generating hours, from monthly sketches alone.

    The months are those whose first day lies in [start, end]; unset means no bound.
    """
    if start is not None:
        sketches = sketches.filter(F.col("month") >= F.lit(start).cast("date"))
    if end is not None:
        sketches = sketches.filter(F.col("month") <= F.lit(end).cast("date"))
    merged = sketches.groupBy("region").agg(F.sum("hours").alias("hours"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("region", "hours", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q):02d}") for q in LEVELS])


def cloud_cover_effect(current: DataFrame, reports: DataFrame, stations: DataFrame) -> DataFrame:
    """How much of its usual output each region delivers under each degree of cloud cover.

    A report's cover is the largest layer in its sky conditions; a region's in an hour is
    the mean over the reports of its stations, rounded.  Usual is the mean of the same
    calendar month and hour of day, over the hours whose cover is known.
    """
    layers = F.regexp_extract_all("HourlySkyConditions", F.lit(":([0-9]{2})"), 1)
    cover = F.array_max(F.transform(layers, lambda x: x.cast("int")))
    covers = (
        reports.select(F.col("STATION").alias("station_code"), hour_of(parse_seconds("DATE")).alias("period"), cover.alias("cover"))
        .filter(F.col("cover").isNotNull())
        .join(stations.select("station_code", "region"), "station_code")
        .groupBy("region", "period").agg(round_half_up(F.sum("cover") / F.count("*")).cast("int").alias("cover"))
    )
    counted = current.join(covers, ["region", "period"]).withColumn("time", F.month("period") * 24 + F.hour("period"))
    # Hours of one cover at one time share their usual output, so both sums start from small groups.
    groups = counted.groupBy("region", "time", "cover").agg(F.count("*").alias("hours"), exact_sum("value_mwh").alias("total_mwh"))
    usual = counted.groupBy("region", "time").agg(exact_avg("value_mwh").alias("usual"))
    totals = groups.join(usual, ["region", "time"]).groupBy("region", "cover").agg(
        F.sum("hours").alias("hours"), exact_sum("total_mwh").alias("total_mwh"), F.sum(F.col("hours") * F.col("usual")).alias("expected")
    )
    return totals.select("region", "cover", "hours", "total_mwh", F.when(F.col("expected") > 0, F.col("total_mwh") / F.col("expected")).alias("relative_output"))
