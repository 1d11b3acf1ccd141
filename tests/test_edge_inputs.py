"""Inputs at the edge of what the jobs accept: odd text, reversed ranges, many regions, large sums."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helio import jobs
from helio.functions.numbers import exact_avg, exact_sum, parse_number, py_round
from helio.operators import cleaning, quality
from helio.plans import reports
from helio.plans.model import WarehouseModel
from helio.sources.files import write_csv
from tests.fixtures import edge_feeds


def test_number_with_line_end_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "t string").select(parse_number("t")).collect()
    assert [r[0] for r in rows] == [12.0, None]


def test_staged_csv_keeps_outer_blanks(spark, scratch):
    write_csv(spark.createDataFrame([(" x ",)], "t string"), f"{scratch}/feed", ["t"])
    assert spark.read.option("header", "true").csv(f"{scratch}/feed").first()["t"] == " x "


def test_single_code_as_text(spark):
    records = spark.createDataFrame([("QSV", "SUN"), ("Q", "SUN")], "respondent string, fueltype string")
    assert [r["respondent"] for r in cleaning.select_generation_feed(records, "QSV").collect()] == ["QSV"]


def test_no_missing_days_when_range_is_reversed(spark):
    sun = spark.createDataFrame([("A", dt.date(2026, 1, 2))], "region string, date date")
    regions = spark.createDataFrame([("A",)], "code string")
    assert quality.missing_sun_days(sun, regions, start="2026-01-05").count() == 0
    assert quality.missing_sun_days(sun, regions, start="2026-01-01").count() == 1


def test_silent_month_shows_in_station_coverage(spark):
    hourly = spark.createDataFrame([("s1", dt.datetime(2026, 1, 1)), ("s1", dt.datetime(2026, 2, 1)), ("s2", dt.datetime(2026, 1, 1))], "station_code string, hour timestamp_ntz")
    stations = spark.createDataFrame([("s1", "A"), ("s2", "A")], "station_code string, region string")
    found = {(r["station_code"], r["month"].month): r["hours_reported"] for r in quality.station_hour_coverage(hourly, stations).collect()}
    assert found == {("s1", 1): 1, ("s1", 2): 1, ("s2", 1): 1, ("s2", 2): 0}


def test_comparison_of_many_regions(spark):
    codes = [f"R{i}" for i in range(501)]
    regions = spark.createDataFrame([(c,) for c in codes], "code string")
    monthly = spark.createDataFrame([("R7", dt.date(2026, 1, 1), 2.0, 1.0)], "region string, month date, total_mwh double, avg_daily_mwh double")
    wide = reports.solar_comparison(monthly, regions)
    assert len(wide.columns) == 1 + 2 * 501
    assert wide.first()["r7_total_mwh"] == 2.0
    assert reports.solar_comparison(monthly, regions, shown=["R7"]).columns == ["month", "r7_total_mwh", "r7_avg_daily_mwh"]


def test_sums_beyond_the_range_of_scaled_integers(spark):
    rows = spark.range(4).select(F.lit(9_000_000_000.1).alias("x"))
    total, mean = rows.select(exact_sum("x"), exact_avg("x")).first()
    assert total == 36_000_000_000.4
    assert mean == 9_000_000_000.1


def test_sums_and_means_of_numbers_of_any_size(spark):
    texts = ["99999999999999999999", "9000000000000000000", "9000000000000000000", "1.5", "9" * 400]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t").alias("x"))
    total, mean = rows.limit(4).select(exact_sum("x"), exact_avg("x")).first()
    assert total == sum(map(float, texts[:4])) and mean == total / 4
    assert rows.select(exact_sum("x")).first()[0] == float("inf")
    assert rows.limit(1).select(py_round("x", 1), py_round("x", 4)).first() == (1e20, 1e20)


def test_summaries_hold_a_reading_of_twenty_digits(spark):
    feeds = edge_feeds(spark)
    large = F.transform("data", lambda r: r.withField("value", F.when(r["value"].rlike("^[0-9]+$"), "99999999999999999999").otherwise(r["value"])))
    model = WarehouseModel.from_raw(feeds.replace(generation_pages=feeds.generation_pages.withColumn("data", large)))
    days = model.daily.collect()
    assert len(days) == 5 and max(r["total_mwh"] for r in days) >= 1e20
    assert max(r["avg_daily_mwh"] for r in model.monthly.collect()) >= 1e20
    report = reports.solar_monthly(model.monthly).agg(F.max("total_mwh")).first()[0]
    assert report == max(r["total_mwh"] for r in model.monthly.collect())


def test_staging_stores_the_whole_profile(spark, sf001, scratch):
    jobs.stage_weather_feed(spark, sf001, out_dir=f"{scratch}/staged")
    stored = spark.read.parquet(f"{scratch}/staged/{jobs.SUMMARY_FOLDER}")
    assert stored.count() == jobs.weather_profile(spark, sf001).count() > 0


def test_rejected_rows_are_kept_in_quarantine(spark, sf001, scratch):
    returned = jobs.rejected_generation_rows(spark, sf001, out_dir=scratch)
    stored = spark.read.parquet(f"{scratch}/rejected_generation")
    assert stored.columns == returned.columns
    assert stored.count() == returned.count() > 0
