"""Daily generation beyond the summaries: current values only, year over year, outliers, daylight hours, expected values."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helio.functions import date_of, exact_sum, hour_of, month_of, parse_hour, parse_number
from helio.operators.cleaning import SOLAR_FUEL
from helio.operators.dimensions import region_codes
from helio.operators.rollups import daily_sun
from helio.schemas import WEATHER_METRICS
from helio.session import cut_lineage

BASELINE_DAYS = 28


def restated_daily_generation(flat: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """Per region and day, generation as summed and as it stands when each hour counts once.

    ``flat`` are flattened generation records.  ``reported_mwh`` and ``reported_rows``
    take every numeric record, repeats and revisions included; ``restated_mwh`` and
    ``hours`` take each hour's value on the page received last.  One pass over the
    records: they are reduced to hours, the hours to days.
    """
    known = region_codes(grid_regions).withColumnRenamed("code", "respondent")
    records = (
        flat.filter(F.col("fueltype") == SOLAR_FUEL)
        .join(known, "respondent", "left_semi")
        .select(F.col("respondent").alias("region"), parse_hour("period_text").alias("period"), "received_at", "page_id",
                parse_number("value_text").alias("value"))
    )
    hours = records.groupBy("region", "period").agg(
        F.max(F.struct("received_at", "page_id", "value")).alias("latest"),
        exact_sum("value").alias("reported"),
        F.count("value").alias("rows"),
    )
    days = hours.groupBy("region", date_of("period").alias("date")).agg(
        exact_sum("reported").alias("reported_mwh"),
        F.sum("rows").alias("reported_rows"),
        exact_sum("latest.value").alias("restated_mwh"),
        F.count("latest.value").alias("hours"),
    )
    return days.filter((F.col("reported_rows") > 0) & F.col("date").isNotNull())


def year_over_year_generation(restated: DataFrame) -> DataFrame:
    """Each region's month against the same month a year earlier, over the days both years have.

    ``restated`` is :func:`restated_daily_generation`'s output.  29 February has no
    counterpart.  Months without common days keep their row, with NULL totals.
    """
    days = restated.filter(F.col("restated_mwh").isNotNull()).select("region", "date", "restated_mwh")
    leap_day = (F.month("date") == 2) & (F.dayofmonth("date") == 29)
    before = days.filter(~leap_day).select("region", F.add_months("date", 12).alias("date"), F.col("restated_mwh").alias("before_mwh"))
    months = (
        days.join(before, ["region", "date"], "left")
        .groupBy("region", month_of("date").alias("month"))
        .agg(
            F.count("before_mwh").alias("days"),
            exact_sum(F.when(F.col("before_mwh").isNotNull(), F.col("restated_mwh"))).alias("total_mwh"),
            exact_sum("before_mwh").alias("previous_mwh"),
        )
    )
    change = 100 * (F.col("total_mwh") - F.col("previous_mwh")) / F.col("previous_mwh")
    return months.withColumn("change_pct", F.when(F.col("previous_mwh") > 0, change))


def daily_generation_outliers(solar: DataFrame, factor: float = 3.0) -> DataFrame:
    """Region-days whose total departs from the median of the 28 dates before by more than ``factor``.

    Finds broken or partial deliveries.  Dates without rows don't count towards the
    median; days with none before them, or a median of 0 or less, are not judged.
    """
    factor = float(factor)
    if not factor > 1:
        raise ValueError("factor must exceed 1")
    days = (
        solar.groupBy("region", date_of("period").alias("date"))
        .agg(exact_sum("value_mwh").alias("total_mwh"))
        .filter(F.col("date").isNotNull())
    )
    before = Window.partitionBy("region").orderBy(F.unix_date("date")).rangeBetween(-BASELINE_DAYS, -1)
    median, total = F.col("median_mwh"), F.col("total_mwh")
    return (
        days.withColumn("median_mwh", F.percentile("total_mwh", F.lit(0.5)).over(before))
        .withColumn("baseline_days", F.count("total_mwh").over(before))
        .filter((median > 0) & ((total > factor * median) | (total < median / factor)))
    )


def generation_sun_alignment(solar: DataFrame, sun: DataFrame) -> DataFrame:
    """Per region-day with sun times, the first and last generating hour next to sunrise and sunset.

    A solar day reaches 12 hours to either side of the middle of its daylight, so hours
    after midnight UTC stay with it.  ``clocks_disagree`` marks generation in the dark,
    a sign that the feeds' clocks differ; it is NULL without generating hours.
    """
    half = F.expr("interval 12 hours")
    middle = F.col("sunrise") + (F.col("sunset") - F.col("sunrise")) / 2
    days = (
        daily_sun(sun)
        .select("region", "date", "sunrise", "sunset", (middle - half).alias("opens"), (middle + half).alias("closes"))
        # The 24 hours touch two calendar dates; joining on these keeps it an equality join.
        .withColumn("day", F.explode(F.array_distinct(F.array(date_of("opens"), date_of("closes")))))
    )
    generating = solar.filter(F.col("value_mwh") > 0).select("region", date_of("period").alias("day"), "period")
    inside = F.when((F.col("period") >= F.col("opens")) & (F.col("period") < F.col("closes")), F.col("period"))
    hours = (
        days.join(generating, ["region", "day"], "left")
        .groupBy("region", "date", "sunrise", "sunset")
        .agg(F.min(inside).alias("first_hour"), F.max(inside).alias("last_hour"))
    )
    rows = hours.select("region", "date", hour_of("sunrise").alias("sunrise_hour"), hour_of("sunset").alias("sunset_hour"), "first_hour", "last_hour")
    return rows.withColumn("clocks_disagree", (F.col("first_hour") < F.col("sunrise_hour")) | (F.col("last_hour") > F.col("sunset_hour")))


def expected_generation(daily: DataFrame, restated: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each region-day's generation from ``cutoff`` on, next to what its weather and day length let expect.

    Tells poor weather from poor output.  ``daily`` are daily summary rows, ``restated``
    is :func:`restated_daily_generation`'s output; days lacking a weather average, the day
    length or a current generation value are left out.  One linear model for all regions
    learns from the 28 dates before the cutoff how far a day departs from its region's
    mean, as a share of that mean, when weather and day length depart from theirs.
    Regions without a day in those dates have no mean and give no rows.
    """
    causes = [*(f"avg_{m}" for m in WEATHER_METRICS), "day_length_seconds"]
    first, learned = cutoff - dt.timedelta(days=BASELINE_DAYS), F.col("date") < F.lit(cutoff)

    def mean(column: str) -> Column:
        # A region has one row a day, so its window stays small.
        return F.avg(F.when(learned, F.col(column))).over(Window.partitionBy("region"))

    points = (
        daily.join(restated.select("region", "date", F.col("restated_mwh").alias("actual_mwh")), ["region", "date"])
        .select("region", "date", "actual_mwh", *causes)
        .dropna()
        .filter(F.col("date") >= F.lit(first))
    )
    departures = points.select(
        "region", "date", "actual_mwh", mean("actual_mwh").alias("mean_mwh"), *[(F.col(c) - mean(c)).alias(c) for c in causes]
    ).filter(F.col("mean_mwh").isNotNull())
    # Learning and predicting both read these rows; they are computed once.
    shaped = VectorAssembler(inputCols=causes, outputCol="causes").transform(cut_lineage(departures))
    examples = shaped.filter(learned & (F.col("mean_mwh") > 0)).withColumn("share", F.col("actual_mwh") / F.col("mean_mwh") - 1)
    judged = shaped.filter(~learned)
    if examples.isEmpty():
        expected = judged.withColumn("expected_share", F.lit(0.0))
    else:
        # A little regularisation keeps the model calm when there are fewer days than causes.
        line = LinearRegression(featuresCol="causes", labelCol="share", predictionCol="expected_share", solver="normal", regParam=0.001)
        expected = line.fit(examples).transform(judged)
    mwh = F.greatest(F.col("mean_mwh") * (1 + F.col("expected_share")), F.lit(0.0))
    return expected.select("region", "date", "actual_mwh", F.round(mwh, 3).alias("expected_mwh"))
