"""Streaming jobs end equal to their batch counterparts, across a stop and a restart."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helio.plans.model import WarehouseModel
from helio.sources.raw import RawFeeds


def _bag(df):
    return Counter(tuple(round(v, 6) + 0.0 if isinstance(v, float) else v for v in r) for r in df.collect())


def _run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_weather_state_merges_to_the_one_shot_rollup(spark, sf001):
    from helio.operators import cleaning, rollups

    clean = cleaning.clean_weather(RawFeeds.load(spark, sf001).weather_reports)
    early, late = clean.filter(F.col("observed_at") < "2026-02-10"), clean.filter(F.col("observed_at") >= "2026-02-10")
    # Split each hour across the two halves too: odd minutes go with the early half.
    odd = F.minute("observed_at") % 2 == 1
    parts = [early.unionByName(late.filter(odd)), late.filter(~odd)]
    merged = rollups.merge_weather_state(rollups.weather_state(parts[0]).unionByName(rollups.weather_state(parts[1])))
    assert _bag(rollups.finish_weather_state(merged)) == _bag(rollups.weather_hourly(clean))
