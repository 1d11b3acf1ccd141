"""Plan shape (no Python in the data path, pushed filters, broadcast dimensions) and invariances."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helio import jobs
from helio.operators import cleaning
from helio.plans.warehouse import states_by_month
from helio.sources.raw import RawFeeds
from tests.fixtures import edge_feeds


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def _bag(df, places=6):
    return Counter(
        tuple(round(v, places) + 0.0 if isinstance(v, float) else v for v in r) for r in df.collect()
    )


BATCH_JOBS = [
    "clean_solar", "clean_weather", "clean_sun_times", "weather_hourly", "align_solar_weather", "daily_summary",
    "monthly_summary", "overview_all", "solar_daily", "solar_monthly", "daylight", "weather_correlation",
    "correlation_matrix", "comparison_summary", "check_constraints", "missing_generation_hours",
    "latest_generation_values", "duplicate_generation_rows", "weather_flag_counts", "approx_feed_coverage",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_the_data_path(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_report_date_window_reaches_the_scans(spark, sf001):
    plan = _plan(jobs.solar_hourly(spark, sf001, "QSV", "2026-02-10"))
    assert "PushedFilters: [IsNotNull(DATE), GreaterThanOrEqual(DATE,2026-02-10)" in plan
    sun_plan = _plan(jobs.sun_markers(spark, sf001, "QSV", "2026-02-10"))
    assert "GreaterThanOrEqual(date,2026-02-10)" in sun_plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.weather_daily(spark, sf001))
    scan = [line for line in plan.splitlines() if "weather_reports" in line and "ReadSchema" in line][0]
    assert "REPORT_TYPE" not in scan and "LATITUDE" not in scan


@pytest.mark.parametrize(
    "name",
    ["comparison_summary", "missing_generation_hours", "generation_profile", "station_hour_coverage", "missing_sun_days", "refetch_plan"],
)
def test_reports_with_several_views_of_a_feed_read_it_once(spark, sf001, name):
    # The feed is read while its hours or months are stored; the report itself only reads those.
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not [feed for feed in ("generation_pages", "weather_reports", "sun_replies") if feed in plan]


def test_dimensions_are_broadcast(spark, sf001):
    plan = _plan(jobs.daily_summary(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, sf001):
    base = _bag(jobs.daily_summary(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        other = _bag(jobs.daily_summary(spark, sf001))
        report = _bag(jobs.daylight(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base
    assert report == _bag(jobs.daylight(spark, sf001))


def test_totals_agree_across_grains(spark, sf001):
    solar = jobs.clean_solar(spark, sf001).agg(F.sum("value_mwh")).first()[0]
    daily = jobs.daily_summary(spark, sf001).agg(F.sum("total_mwh")).first()[0]
    monthly = jobs.monthly_summary(spark, sf001).agg(F.sum("total_mwh")).first()[0]
    assert solar == pytest.approx(daily) == pytest.approx(monthly)
    hours = jobs.daily_summary(spark, sf001).agg(F.sum("solar_hours")).first()[0]
    assert hours == jobs.clean_solar(spark, sf001).count()


def test_clean_and_rejected_solar_rows_cover_every_solar_record(spark, sf001):
    feeds = RawFeeds.load(spark, sf001)
    sun_records = jobs.read_generation_pages(spark, sf001).filter(F.col("fueltype") == "SUN").count()
    rejected = cleaning.rejected_generation_rows(feeds.generation_pages, feeds.grid_regions).count()
    assert rejected + jobs.clean_solar(spark, sf001).count() == sun_records


def test_approximate_coverage_is_within_five_percent(spark, sf001):
    exact = {
        r["region"]: r["n"]
        for r in jobs.clean_solar(spark, sf001).groupBy("region").agg(F.count_distinct("period").alias("n")).collect()
    }
    for r in jobs.approx_feed_coverage(spark, sf001).collect():
        assert abs(r["hours"] - exact[r["region"]]) <= 0.05 * exact[r["region"]]


def test_date_windows_do_not_change_daily_values(spark, sf001):
    full = jobs.solar_daily(spark, sf001).filter(F.col("date").between("2026-02-01", "2026-02-07"))
    windowed = jobs.solar_daily(spark, sf001, start="2026-02-01", end="2026-02-07")
    assert _bag(windowed) == _bag(full)


def test_one_region_reports_keep_only_its_stations_before_aggregating(spark, sf001):
    from helio import jobs
    from helio.plans import reports

    plan = jobs.solar_hourly(spark, sf001)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    aggregate = next(i for i, line in enumerate(plan) if "Aggregate [station_code" in line)
    stations = next(i for i, line in enumerate(plan) if "Join LeftSemi, (STATION#" in line)
    # A plan prints inputs below what uses them.
    assert aggregate < stations
    every = reports.overview(jobs.model(spark, sf001).daily, jobs.DEFAULT_REGION)
    assert jobs.overview_region(spark, sf001).collect() == every.collect()


def test_station_reports_are_dealt_once_and_summed_after(spark):
    reports = cleaning.clean_weather(edge_feeds(spark).weather_reports)
    above, *below = _plan(states_by_month(reports)).split("Exchange hashpartitioning")
    assert "Aggregate" in above and len(below) == 1 and "Aggregate" not in below[0]
