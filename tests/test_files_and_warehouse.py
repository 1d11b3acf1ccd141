"""File round trips, the stored warehouse, the constraint gate and incremental merges."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helio.plans import  warehouse
from helio.plans.model import WarehouseModel
from helio.sources.pages import read_generation_pages
from helio.sources.raw import RawFeeds
from tests.fixtures import edge_feeds


def _bag(df):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6) + 0.0
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        if hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return v

    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_build_warehouse_then_refresh(spark, tmp_path):
    feeds = edge_feeds(spark)
    wh_dir = str(tmp_path / "wh")
    counts = {r["table"]: r["rows"] for r in warehouse.build_warehouse(spark, feeds, wh_dir).collect()}
    assert counts == {"regions": 2, "weather_stations": 2, "solar_generation": 8, "weather_hourly": 7,
                      "sunrise_sunset": 5, "daily_summary": 5, "monthly_summary": 3}
    model = WarehouseModel.from_raw(feeds)
    monthly = warehouse.refresh_summaries(spark, wh_dir)
    assert _bag(monthly) == _bag(model.monthly)
    again = {r["table"]: r["rows"] for r in warehouse.build_warehouse(spark, feeds, wh_dir).collect()}
    assert again == counts


def test_build_warehouse_refuses_broken_rules_and_writes_nothing(spark, tmp_path):
    feeds = edge_feeds(spark)
    doubled = feeds.grid_regions.unionByName(feeds.grid_regions.limit(1))
    wh_dir = str(tmp_path / "wh")
    with pytest.raises(warehouse.ConstraintViolation, match="code_unique"):
        warehouse.build_warehouse(spark, feeds.replace(grid_regions=doubled), wh_dir)
    assert not os.path.exists(wh_dir)


def test_merging_late_pages_equals_a_full_build(spark, sf001, tmp_path):
    feeds = RawFeeds.load(spark, sf001)
    pages = feeds.generation_pages
    cut = F.lit(dt.datetime(2026, 2, 26, 2, 0, 4)).cast("timestamp_ntz")
    wh_dir = str(tmp_path / "wh")
    warehouse.build_warehouse(spark, feeds.replace(generation_pages=pages.filter(F.col("received_at") < cut)), wh_dir)
    late = pages.filter(F.col("received_at") >= cut)
    merged = warehouse.merge_generation_pages(spark, wh_dir, late)
    full = WarehouseModel.from_raw(feeds)
    assert _bag(merged) == _bag(full.daily)
    # The same pages again change nothing: each page is applied once.
    again = warehouse.merge_generation_pages(spark, wh_dir, pages)
    assert _bag(again) == _bag(full.daily)
    assert _bag(warehouse.read_table(spark, wh_dir, "monthly_summary")) == _bag(full.monthly)
    assert _bag(warehouse.read_table(spark, wh_dir, "solar_generation")) == _bag(full.solar)


def test_latest_values_table_merges_to_the_full_answer(spark, sf001, tmp_path):
    from helio.operators.quality import latest_generation_values

    records = read_generation_pages(RawFeeds.load(spark, sf001).generation_pages)
    table = str(tmp_path / "latest")
    first = records.filter(F.col("page_id") % 2 == 0)
    second = records.filter(F.col("page_id") % 2 == 1)
    warehouse.merge_latest_values(spark, table, second)
    warehouse.merge_latest_values(spark, table, first)
    got = warehouse.merge_latest_values(spark, table, first)
    assert _bag(got) == _bag(latest_generation_values(records))


def _stop_at(monkeypatch, table):
    """Make the next write of ``table`` fail after its rows are on disk."""
    from helio.sources.versions import TableSet

    write = TableSet._write

    def failing(self, name, df, by):
        done = write(self, name, df, by)
        if name == table:
            raise OSError("stopped for the test")
        return done

    monkeypatch.setattr(TableSet, "_write", failing)


@pytest.mark.parametrize("table", ["applied_pages", "solar_generation", "daily_summary", "monthly_summary"])
def test_a_merge_stopped_at_any_table_can_run_again(spark, tmp_path, monkeypatch, table):
    feeds = edge_feeds(spark)
    first, late = (feeds.generation_pages.filter(F.col("page_id") == 1), feeds.generation_pages.filter(F.col("page_id") != 1))
    wh_dir = str(tmp_path / "wh")
    warehouse.build_warehouse(spark, feeds.replace(generation_pages=first), wh_dir)
    before = _bag(warehouse.read_table(spark, wh_dir, "daily_summary"))
    with monkeypatch.context() as patch:
        _stop_at(patch, table)
        with pytest.raises(OSError, match="stopped"):
            warehouse.merge_generation_pages(spark, wh_dir, late)
    assert _bag(warehouse.read_table(spark, wh_dir, "daily_summary")) == before
    full = WarehouseModel.from_raw(feeds)
    assert _bag(warehouse.merge_generation_pages(spark, wh_dir, late)) == _bag(full.daily)
    assert _bag(warehouse.read_table(spark, wh_dir, "monthly_summary")) == _bag(full.monthly)


def test_latest_values_without_a_period_survive_a_merge(spark, tmp_path):
    columns = "respondent string, fueltype string, period timestamp_ntz, value double, received_at timestamp_ntz, page_id bigint"
    at = dt.datetime(2026, 3, 1)
    table = str(tmp_path / "latest")
    warehouse.merge_latest_values(spark, table, spark.createDataFrame([("A", "SUN", None, 1.0, at, 1)], columns))
    got = warehouse.merge_latest_values(spark, table, spark.createDataFrame([("B", "SUN", None, 2.0, at, 2)], columns))
    assert sorted((r["respondent"], r["value"]) for r in got.collect()) == [("A", 1.0), ("B", 2.0)]


def test_reports_are_the_same_from_raw_feeds_and_from_the_stored_warehouse(spark, sf001, tmp_path):
    from helio import jobs

    wh_dir = str(tmp_path / "wh")
    jobs.build_warehouse(spark, sf001, wh_dir)
    window = {"start": "2026-02-03", "end": "2026-02-20"}
    for job, params in [
        (jobs.solar_daily, window), (jobs.weather_daily, window), (jobs.overview_all, {}), (jobs.solar_monthly, window),
        (jobs.solar_hourly, {}), (jobs.sun_markers, {}), (jobs.comparison_summary, {}), (jobs.daylight, window),
        (jobs.weather_correlation, window),
    ]:
        assert _bag(job(spark, wh_dir, **params)) == _bag(job(spark, sf001, **params)), job.__name__
