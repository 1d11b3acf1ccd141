"""Late feeds and withdrawn requests leave every stored table as a full build would."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from helio.plans import warehouse
from helio.plans.model import WarehouseModel
from helio.schemas import WAREHOUSE_TABLES
from helio.sources.files import publish_text
from tests.fixtures import edge_feeds
from tests.test_files_and_warehouse import _bag


def _tables(spark, wh_dir):
    return {name: _bag(warehouse.read_table(spark, wh_dir, name)) for name in WAREHOUSE_TABLES}


def _full(feeds):
    m = WarehouseModel.from_raw(feeds)
    frames = (m.regions, m.stations, m.solar, m.weather_hourly, m.sun, m.daily, m.monthly)
    return {name: _bag(frame) for name, frame in zip(WAREHOUSE_TABLES, frames, strict=True)}


def _split(df, condition):
    return df.filter(condition), df.filter(~condition)


@pytest.fixture(scope="module")
def full(spark):
    return _full(edge_feeds(spark))


@pytest.fixture()
def split(spark):
    """The edge feeds without their late part, and that part."""
    feeds = edge_feeds(spark)
    early, late = {}, {}
    for name, condition in (
        ("generation_pages", F.col("page_id") == 1),
        # Some hours get reports from both parts, the later part holding earlier ones.
        ("weather_reports", F.coalesce(F.minute(F.try_to_timestamp("DATE")) >= 30, F.lit(False))),
        ("sun_replies", F.col("reply_id") % 2 == 0),
    ):
        early[name], late[name] = _split(getattr(feeds, name), condition)
        assert not early[name].isEmpty() and not late[name].isEmpty()
    return feeds.replace(**early), late


def test_late_feeds_in_any_order_equal_a_full_build(spark, split, full, tmp_path):
    feeds, late = split
    together, apart = str(tmp_path / "together"), str(tmp_path / "apart")
    for wh_dir in (together, apart):
        warehouse.build_warehouse(spark, feeds, wh_dir)
    merged = warehouse.merge_late_feeds(spark, together, late["generation_pages"], late["weather_reports"], late["sun_replies"], load_id="first")
    assert _bag(merged) == full["daily_summary"]
    assert _tables(spark, together) == full
    warehouse.merge_late_feeds(spark, together, late["generation_pages"], late["weather_reports"], late["sun_replies"], load_id="first")
    assert _tables(spark, together) == full
    warehouse.merge_late_feeds(spark, apart, replies=late["sun_replies"])
    warehouse.merge_late_feeds(spark, apart, reports=late["weather_reports"])
    warehouse.merge_late_feeds(spark, apart, pages=late["generation_pages"])
    assert _tables(spark, apart) == full


def test_broken_rules_stop_a_merge_and_change_nothing(spark, split, tmp_path):
    feeds, late = split
    wh_dir = str(tmp_path / "wh")
    warehouse.build_warehouse(spark, feeds, wh_dir)
    before, folders = _tables(spark, wh_dir), {f for f in os.walk(wh_dir) for f in f[1]}
    # Deliberately malformed times, an unknown station and an unknown region.
    untimed = late["generation_pages"].withColumn("data", F.transform("data", lambda r: r.withField("period", F.lit("soon"))))
    stray = late["weather_reports"].withColumn("STATION", F.lit("nowhere"))
    abroad = late["sun_replies"].withColumn("region", F.lit("ZZZZ"))
    for parts, rule in (({"pages": untimed}, "period_not_null"), ({"reports": stray}, "station_exists"), ({"replies": abroad}, "region_exists")):
        with pytest.raises(warehouse.ConstraintViolation, match=rule):
            warehouse.merge_late_feeds(spark, wh_dir, **parts)
    assert _tables(spark, wh_dir) == before
    assert {f for f in os.walk(wh_dir) for f in f[1]} == folders


def test_withdrawing_a_request_equals_a_build_without_it(spark, full, tmp_path):
    feeds = edge_feeds(spark)
    pages = feeds.generation_pages.withColumn("request_id", F.col("page_id") + 100)
    feeds = feeds.replace(generation_pages=pages)
    wh_dir = str(tmp_path / "wh")
    warehouse.build_warehouse(spark, feeds, wh_dir)
    assert _bag(warehouse.withdraw_generation_request(spark, wh_dir, 7)) == full["daily_summary"]
    for _ in range(2):
        warehouse.withdraw_generation_request(spark, wh_dir, 101)
        assert _tables(spark, wh_dir) == _full(feeds.replace(generation_pages=pages.filter("page_id <> 1")))
    warehouse.merge_generation_pages(spark, wh_dir, pages)
    assert _tables(spark, wh_dir) == full


def test_of_two_writers_of_a_version_one_succeeds(spark, tmp_path):
    publish_text(spark, f"{tmp_path}/v/1.json", "first")
    with pytest.raises(FileExistsError):
        publish_text(spark, f"{tmp_path}/v/1.json", "second")
    assert (tmp_path / "v" / "1.json").read_text() == "first"
    assert [n for n in os.listdir(tmp_path / "v") if not n.startswith(".")] == ["1.json"]


def test_a_damaged_reply_file_loses_no_other(spark, tmp_path):
    folder = tmp_path / "replies"
    folder.mkdir()
    record = {"period": "2026-01-01T12", "respondent": "CISO", "respondent-name": "California", "fueltype": "SUN", "type-name": "Solar", "value": "5", "value-units": "megawatthours"}
    times = {"sunrise": "2026-01-01T14:51:30+00:00", "sunset": "2026-01-02T01:19:00+00:00", "day_length": 37650}
    page = json.dumps({"response": {"total": "2", "data": [record, {**record, "value": None}]}}, indent=1)
    sun = json.dumps([{"date": "2026-01-01", "status": "OK", "results": times}, {"date": "2026-01-02", "status": "UNKNOWN_ERROR", "results": None}], indent=1)
    # Deliberately damaged: cut off after one good entry, empty, or no JSON at all.
    files = {
        "generation_1.json": page, "generation_2.json": page[: page.rindex("{") + 20], "generation_3.json": "", "generation_4.json": "<html>busy</html>",
        "sun_CISO.json": sun, "sun_ERCO.json": sun[: sun.rindex("{") + 9],
    }
    for name, text in files.items():
        (folder / name).write_text(text)
    feeds, wh_dir = edge_feeds(spark), str(tmp_path / "wh")
    warehouse.load_from_saved_replies(spark, str(folder), feeds.grid_regions, feeds.weather_stations, feeds.weather_reports, wh_dir)
    damaged = {r["file"] for r in warehouse.read_table(spark, wh_dir, warehouse.DAMAGED_FILES).collect()}
    assert damaged == {"generation_2.json", "generation_3.json", "generation_4.json", "sun_ERCO.json"}
    days = warehouse.read_table(spark, wh_dir, "daily_summary").collect()
    assert [(r["region"], r["total_mwh"], r["day_length_seconds"]) for r in days] == [("CISO", 5.0, 37650)]
