"""Least-squares fits of daily generation on weather or day length, their points and trendlines.

A fit is one partial-then-final aggregate (``regr_*``) per group; no point
ever leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helio.functions import py_round
from helio.schemas import WEATHER_METRICS

DAY_LENGTH = "day_length"


def check_metric(metric: str) -> str:
    """Validate a weather metric name; any other name is an error."""
    if metric not in WEATHER_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {', '.join(WEATHER_METRICS)}")
    return metric


def metric_x(metric: str) -> Column:
    """The x value of a fit over daily_summary rows: a daily weather average, or day length in hours."""
    if metric == DAY_LENGTH:
        return F.col("day_length_seconds") / F.lit(3600.0)
    return F.col(f"avg_{check_metric(metric)}")


def fit_points(daily: DataFrame, metric: str, start=None, end=None) -> DataFrame:
    """Daily rows usable as points: x non-NULL, date within [start, end]; columns region, date, x, y."""
    out = daily
    if start is not None:
        out = out.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col("date") <= F.lit(end).cast("date"))
    return out.select("region", "date", metric_x(metric).alias("x"), F.col("total_mwh").alias("y")).filter(
        F.col("x").isNotNull()
    )


def linear_fit(points: DataFrame, by: Sequence[str] = ("region",)) -> DataFrame:
    """Guarded least-squares fit of y on x per group.

    ``count`` is the number of points.  With more than two points and
    variation in both x and y: ``r_squared`` (squared Pearson r) to 4
    places, ``slope`` to 4 and ``intercept`` to 2, rounded like Python.
    Otherwise ``r_squared`` is NULL and slope and intercept are 0.0.
    Variation is tested exactly (min differs from max).  Also returns the
    smallest and largest x, for trendlines.
    """
    stats = points.groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"),
        F.regr_r2("y", "x").alias("_r2"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        F.min("y").alias("_y_min"),
        F.max("y").alias("_y_max"),
    )
    return guarded_fit(stats, by)


def guarded_fit(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Round a fit's figures, and leave them out where the points can't carry a line."""
    ok = (F.col("count") > 2) & (F.col("x_min") < F.col("x_max")) & (F.col("_y_min") < F.col("_y_max"))
    return stats.select(
        *by,
        F.col("count"),
        F.when(ok, py_round("_r2", 4)).alias("r_squared"),
        F.when(ok, py_round("_slope", 4)).otherwise(F.lit(0.0)).alias("slope"),
        F.when(ok, py_round("_intercept", 2)).otherwise(F.lit(0.0)).alias("intercept"),
        "x_min",
        "x_max",
    )


def fits_for_regions(fits: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per region code: a region without points gets count 0, NULL r_squared, 0.0 slope and intercept."""
    codes = regions.select(F.col("code").alias("region")).distinct()
    return codes.join(fits, "region", "left").select(
        "region",
        F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"),
        "r_squared",
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.col("intercept"), F.lit(0.0)).alias("intercept"),
        "x_min",
        "x_max",
    )


def weather_correlation(daily: DataFrame, regions: DataFrame, metric: str = "temperature", start=None, end=None):
    """Fit of daily total generation on one daily weather average, one row per region code."""
    check_metric(metric)
    fits = fits_for_regions(linear_fit(fit_points(daily, metric, start, end)), regions)
    return fits.select("region", F.lit(metric).alias("metric"), "count", "r_squared", "slope", "intercept")


def daylight_correlation(daily: DataFrame, regions: DataFrame, start=None, end=None) -> DataFrame:
    """Fit of daily total generation on day length in hours, one row per region code."""
    fits = fits_for_regions(linear_fit(fit_points(daily, DAY_LENGTH, start, end)), regions)
    return fits.select("region", "count", "r_squared", "slope", "intercept")


def weather_points(daily: DataFrame, metric: str = "temperature", start=None, end=None) -> DataFrame:
    """The points behind a weather fit, unordered: date, solar_mwh (1 place) and metric_value (2 places)."""
    check_metric(metric)
    return fit_points(daily, metric, start, end).select(
        "region", "date", py_round("y", 1).alias("solar_mwh"), py_round("x", 2).alias("metric_value")
    )


def weather_scatter(daily: DataFrame, metric: str = "temperature", start=None, end=None) -> DataFrame:
    """The points behind a weather fit, ordered by region and date."""
    return weather_points(daily, metric, start, end).orderBy("region", "date")


def daylight_scatter(daily: DataFrame, start=None, end=None) -> DataFrame:
    """The points behind the day-length fit: date, solar_mwh (1 place), day_length_hours (2 places)."""
    return (
        fit_points(daily, DAY_LENGTH, start, end)
        .select("region", "date", py_round("y", 1).alias("solar_mwh"), py_round("x", 2).alias("day_length_hours"))
        .orderBy("region", "date")
    )


def trendline(daily: DataFrame, metric: str, start=None, end=None) -> DataFrame:
    """Two points per region with points: the fitted line at the smallest and largest rounded x.

    Uses the rounded slope and intercept and x rounded to 2 places; the
    result is not rounded further.  Regions without points give no rows.
    """
    fits = linear_fit(fit_points(daily, metric, start, end))
    ends = fits.select(
        "region",
        "slope",
        "intercept",
        F.inline(
            F.array(
                F.struct(F.lit("min").alias("point"), py_round("x_min", 2).alias("x")),
                F.struct(F.lit("max").alias("point"), py_round("x_max", 2).alias("x")),
            )
        ),
    )
    return ends.select(
        "region", "point", "x", (F.col("slope") * F.col("x") + F.col("intercept")).alias("solar_mwh")
    )


def metric_points(daily: DataFrame, regions: DataFrame, start=None, end=None) -> tuple[DataFrame, DataFrame]:
    """The points of every region and metric (region, metric, x, y), and the grid of region codes and metrics."""
    metrics = (*WEATHER_METRICS, DAY_LENGTH)
    base = daily
    if start is not None:
        base = base.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        base = base.filter(F.col("date") <= F.lit(end).cast("date"))
    pairs = base.select(
        "region",
        F.col("total_mwh").alias("y"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), metric_x(m).alias("x")) for m in metrics])),
    ).filter(F.col("x").isNotNull())
    codes = regions.select(F.col("code").alias("region")).distinct()
    return pairs, codes.select("region", F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))


def correlation_matrix(daily: DataFrame, regions: DataFrame, start=None, end=None) -> DataFrame:
    """Every region's fit against each weather average and day length, in one aggregate.

    The daily rows are unpivoted to (metric, x) pairs once and fitted per
    (region, metric) in a single partial-then-final aggregation.
    """
    pairs, grid = metric_points(daily, regions, start, end)
    fits = linear_fit(pairs, by=("region", "metric"))
    return grid.join(fits, ["region", "metric"], "left").select(
        "region",
        "metric",
        F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"),
        "r_squared",
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.col("intercept"), F.lit(0.0)).alias("intercept"),
    )
