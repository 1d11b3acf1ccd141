"""Lines that broken deliveries don't bend: median-of-slopes fits of generation on weather and day length."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helio.operators.regression import metric_points

# Pairs of points that a slope is taken from.  With so many drawn at random the median's rank is
# off by about 0.1 %; up to some 630 points every pair counts.
PAIRS = 200_000


def median_slope(x: np.ndarray, y: np.ndarray, pairs: int = PAIRS) -> float:
    """Median slope over pairs of points with different x; all of them if there are at most ``pairs``.

    The same points give the same slope, in whatever order they come.  There must be two different x.
    """
    order = np.lexsort((y, x))
    x, y = x[order], y[order]
    if len(x) * (len(x) - 1) // 2 <= pairs:
        a, b = np.triu_indices(len(x), 1)
        apart = x[a] != x[b]
        a, b = a[apart], b[apart]
    else:
        # Each point with as many partners as have another x, so that every such pair is as likely.
        first, last = np.searchsorted(x, x, side="left"), np.searchsorted(x, x, side="right")
        partners = len(x) - (last - first)
        rng = np.random.default_rng(0)
        a = np.searchsorted(np.cumsum(partners), rng.integers(0, partners.sum(), pairs), side="right")
        b = rng.integers(0, partners[a])
        b = np.where(b < first[a], b, b + last[a] - first[a])
    return float(np.median((y[b] - y[a]) / (x[b] - x[a])))


def outlier_resistant_fits(daily: DataFrame, regions: DataFrame, start=None, end=None) -> DataFrame:
    """Every region's fit against each weather average and day length, one row per region code and metric.

    ``slope`` is the median slope between two days, ``intercept`` the median of what the
    slope leaves; nothing is rounded and no day left out.  With fewer than three points, or
    if x or y doesn't vary, both are 0.0.  One task holds the days of one region and metric.
    """

    def fit(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        x, y = days["x"].to_numpy(), days["y"].to_numpy()
        slope = intercept = 0.0
        if len(days) > 2 and x.min() < x.max() and y.min() < y.max():
            slope = median_slope(x, y)
            intercept = float(np.median(y - slope * x))
        return pd.DataFrame([(*key, len(days), slope, intercept)])

    points, grid = metric_points(daily, regions, start, end)
    fits = points.groupBy("region", "metric").applyInPandas(fit, "region string, metric string, count long, slope double, intercept double")
    return grid.join(fits, ["region", "metric"], "left").select(
        "region", "metric", *[F.coalesce(c, F.lit(0).cast(kind)).alias(c) for c, kind in (("count", "long"), ("slope", "double"), ("intercept", "double"))]
    )
