"""Fits over any range of months, from one small stored row per region, month and metric.

A row holds the number of points, their means and their squared deviations.  Rows of
several months combine without the points, so a report over a year reads twelve rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helio.functions import month_of
from helio.operators.regression import DAY_LENGTH, guarded_fit, metric_x
from helio.schemas import WEATHER_METRICS

_STATE = ("n", "x_mean", "y_mean", "sxx", "syy", "sxy", "x_min", "x_max", "y_min", "y_max")


def monthly_moments(daily: DataFrame) -> DataFrame:
    """Per region, month and metric, what a fit of daily generation needs to know of the month's points.

    Every month of the daily summary has a row for each metric, also without points (``n`` 0).
    """
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), metric_x(m).alias("x")) for m in (*WEATHER_METRICS, DAY_LENGTH)])
    points = daily.select("region", month_of("date").alias("month"), F.col("total_mwh").alias("y"), F.inline(metrics))
    y = F.when(F.col("x").isNotNull(), F.col("y"))
    return points.groupBy("region", "month", "metric").agg(
        F.count("x").alias("n"),
        F.regr_avgx("y", "x").alias("x_mean"),
        F.regr_avgy("y", "x").alias("y_mean"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        F.min(y).alias("y_min"),
        F.max(y).alias("y_max"),
    )


def _combined(a: Column, b: Column) -> Column:
    """The state of two sets of points together, as deviations from their common means."""
    n = a["n"] + b["n"]
    share, weight = b["n"] / n, a["n"] * b["n"] / n
    dx, dy = b["x_mean"] - a["x_mean"], b["y_mean"] - a["y_mean"]
    merged = {
        "n": n, "x_mean": a["x_mean"] + dx * share, "y_mean": a["y_mean"] + dy * share,
        "sxx": a["sxx"] + b["sxx"] + dx * dx * weight, "syy": a["syy"] + b["syy"] + dy * dy * weight, "sxy": a["sxy"] + b["sxy"] + dx * dy * weight,
        "x_min": F.least(a["x_min"], b["x_min"]), "x_max": F.greatest(a["x_max"], b["x_max"]),
        "y_min": F.least(a["y_min"], b["y_min"]), "y_max": F.greatest(a["y_max"], b["y_max"]),
    }
    return F.struct(*[value.alias(name) for name, value in merged.items()])


def fits_from_moments(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """One fit per group of months, with the rounding and guards of a fit over their days."""
    state = F.struct(*[F.col(c) for c in _STATE])
    # One row a month: a group stays small however many days or stations stand behind it.
    months = F.array_sort(F.collect_list(F.when(F.col("n") > 0, F.struct("month", state.alias("state")))))
    states = F.transform(months, lambda m: m["state"])
    merged = F.when(F.size(states) > 0, F.aggregate(F.slice(states, 2, F.greatest(F.size(states) - 1, F.lit(0))), states[0], _combined))
    stats = moments.groupBy(*by).agg(merged.alias("s")).select(*by, "s.*")
    r2 = stats["sxy"] * stats["sxy"] / (stats["sxx"] * stats["syy"])
    slope = stats["sxy"] / stats["sxx"]
    return guarded_fit(
        stats.select(
            *by, F.coalesce("n", F.lit(0)).cast("long").alias("count"), "x_min", "x_max", F.col("y_min").alias("_y_min"), F.col("y_max").alias("_y_max"),
            F.when((stats["sxx"] > 0) & (stats["syy"] > 0), r2).alias("_r2"), F.when(stats["sxx"] > 0, slope).alias("_slope"),
            F.when(stats["sxx"] > 0, stats["y_mean"] - slope * stats["x_mean"]).alias("_intercept"),
        ),
        by,
    ).select(*by, "count", "r_squared", "slope", "intercept")


def fits_between(moments: DataFrame, start=None, end=None) -> DataFrame:
    """Fits per region and metric over the months whose first day lies in [start, end]."""
    bounds = [F.col("month") >= F.lit(start).cast("date")] * (start is not None) + [F.col("month") <= F.lit(end).cast("date")] * (end is not None)
    return fits_from_moments(reduce(DataFrame.filter, bounds, moments), ["region", "metric"])


def trailing_fits(moments: DataFrame, months: int = 12) -> DataFrame:
    """For every region, month and metric, the fit over the ``months`` months up to this one."""
    keys = ["region", "metric", "last_month"]
    counted = moments.select("*", F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i))).alias("last_month"))
    known = moments.select("region", "metric", F.col("month").alias("last_month"))
    return fits_from_moments(counted.join(known, keys, "left_semi"), keys).select("region", F.col("last_month").alias("month"), "metric", "count", "r_squared", "slope", "intercept")
