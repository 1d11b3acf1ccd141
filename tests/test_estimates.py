"""Estimated sun times and forecasts against held-back data, and the differences between two loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helio import jobs
from helio.operators import estimates, quality
from helio.schemas import DAILY_COLUMNS


def test_estimated_sun_times_are_close_to_those_held_back(spark, sf001):
    regions, sun = jobs.feeds(spark, sf001).grid_regions, jobs.clean_sun_times(spark, sf001).cache()
    some = F.crc32(F.concat("region", "date").cast("binary")) % 3 == 0
    found = estimates.complete_sun_times(sun.filter(~some), regions).cache()
    first, last = sun.filter(~some).agg(F.min("date"), F.max("date")).first()
    assert found.count() == regions.select("code").distinct().count() * ((last - first).days + 1)
    held = found.filter("estimated").join(sun.filter(some).withColumnsRenamed({"sunrise": "rise", "sunset": "set"}), ["region", "date"])
    off = [F.max(F.abs(F.timestamp_diff("SECOND", F.col(a), F.col(b)))) for a, b in (("sunrise", "rise"), ("sunset", "set"))]
    assert all(0 <= x <= 900 for x in held.agg(*off).first())


def test_sun_that_does_not_rise_has_no_times(spark):
    place = spark.createDataFrame([(dt.date(2025, 12, 21), 80.0, 15.0), (dt.date(2025, 6, 21), 80.0, 15.0), (dt.date(2025, 3, 20), 0.0, 0.0)], "date date, latitude double, longitude double")
    rows = place.select(*estimates.sun_times_at(F.col("date"), F.col("latitude"), F.col("longitude"))).collect()
    assert rows[0] == rows[1] == (None, None)
    assert abs(rows[2][0] - dt.datetime(2025, 3, 20, 6, 4)) < dt.timedelta(minutes=3)


def test_forecasts_beat_the_day_before_and_know_no_later_value(spark, sf001):
    cutoff = dt.date(2026, 2, 5)
    forecast = {(r["region"], r["period"]): r for r in jobs.day_ahead_forecast(spark, sf001).collect()}
    actual = {key: r["actual_mwh"] for key, r in forecast.items() if r["actual_mwh"] is not None}
    assert all(r["forecast_mwh"] is not None for r in forecast.values())
    pairs = [(abs(actual[k] - forecast[k]["forecast_mwh"]), abs(actual[k] - actual[before])) for k in actual if (before := (k[0], k[1] - dt.timedelta(days=1))) in actual]
    assert sum(p[0] for p in pairs) < 0.95 * sum(p[1] for p in pairs)
    # Other numbers from the 10th on change no forecast up to that day.
    values = jobs._current_generation(jobs.WarehouseModel.from_raw(jobs.feeds(spark, sf001)))
    later = F.when(F.col("period") >= F.lit(dt.datetime(2026, 2, 10)).cast("timestamp_ntz"), F.lit(1e6)).otherwise(F.col("value_mwh"))
    for r in estimates.day_ahead_forecast(values.withColumn("value_mwh", later), cutoff).filter("period < '2026-02-11'").collect():
        assert abs(r["forecast_mwh"] - forecast[r["region"], r["period"]]["forecast_mwh"]) < 1e-6


def test_changes_between_two_loads(spark, sf001):
    days = jobs.daily_summary(spark, sf001).select(*DAILY_COLUMNS).orderBy("region", "date").limit(4).cache()
    keys = [(r["region"], r["date"]) for r in days.collect()]
    day = F.col("date")
    # A peak that differs by rounding alone is the same.
    later = days.filter(day != keys[0][1]).withColumn("peak_mwh", F.when(day == keys[1][1], -1.0).otherwise(F.col("peak_mwh") * (1 + 1e-12)))
    later = later.withColumn("sunset", F.when(day != keys[1][1], F.col("sunset")))
    found = {(r["region"], r["date"]): (r["change"], r["changed_columns"]) for r in quality.daily_changes(days.filter(day != keys[3][1]), later).collect()}
    assert found == {keys[0]: ("removed", []), keys[1]: ("changed", ["peak_mwh", "sunset"]), keys[3]: ("added", [])}
