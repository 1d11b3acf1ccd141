"""Golden results on the hand-built edge data set, one assertion per rule of the warehouse."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helio.operators import quality, regression, rollups
from helio.plans import reports
from helio.plans.model import WarehouseModel
from tests.fixtures import edge_feeds

D = dt.date


@pytest.fixture(scope="module")
def wh(spark) -> WarehouseModel:
    return WarehouseModel.from_raw(edge_feeds(spark))


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_clean_solar_keeps_repeats_zeros_negatives_and_drops_the_rest(wh):
    rows = sorted(_rows(wh.solar, "region", "value_mwh"))
    assert rows == sorted(
        [("CISO", 100.0), ("CISO", 200.0), ("CISO", -5.0), ("CISO", 405.0), ("CISO", 0.0), ("CISO", 700.0),
         ("ERCO", 50.0), ("ERCO", 50.0)]
    )


def test_weather_hourly_means_sums_and_first_direction(wh):
    hourly = {r["hour"]: r for r in wh.weather_hourly.filter(F.col("station_code") == "72381023114").collect()}
    h18, h19 = hourly[dt.datetime(2024, 1, 30, 18)], hourly[dt.datetime(2024, 1, 30, 19)]
    assert (h18["temperature"], h18["precipitation"], h18["wind_direction"]) == (11.0, 0.5, None)
    assert (h19["precipitation"], h19["wind_direction"]) == (0.0, "VRB")
    h0131 = hourly[dt.datetime(2024, 1, 31, 19)]
    assert h0131["temperature"] is None and h0131["visibility"] is None


def test_daily_summary_golden(wh):
    got = {
        (r["region"], r["date"]): (
            r["total_mwh"], r["peak_mwh"], r["solar_hours"], r["avg_temperature"], r["avg_humidity"],
            r["avg_wind_speed"], r["avg_visibility"], r["avg_pressure"], r["day_length_seconds"],
        )
        for r in wh.daily.collect()
    }
    assert got == {
        ("CISO", D(2024, 1, 30)): (300.0, 200.0, 2, 12.0, 50.0, 1.5, 16.0, 931.0, 37680),
        ("CISO", D(2024, 1, 31)): (400.0, 405.0, 2, 20.0, 30.0, 5.0, None, 929.0, 37800),
        ("CISO", D(2024, 2, 1)): (0.0, 0.0, 1, 0.0, 80.0, 1.0, 8.0, 935.0, 37920),
        ("CISO", D(2024, 2, 2)): (700.0, 700.0, 1, None, None, None, None, None, None),
        ("ERCO", D(2024, 1, 30)): (100.0, 50.0, 2, None, None, None, None, None, 38400),
    }


def test_monthly_summary_golden(wh):
    got = {
        (r["region"], r["month"]): tuple(r[c] for c in (
            "total_mwh", "avg_daily_mwh", "peak_mwh", "avg_temperature", "avg_humidity", "avg_wind_speed",
            "avg_day_length_seconds", "days_in_month"))
        for r in wh.monthly.collect()
    }
    assert got == {
        ("CISO", D(2024, 1, 1)): (700.0, 350.0, 405.0, 16.0, 40.0, 3.25, 37740.0, 2),
        ("CISO", D(2024, 2, 1)): (700.0, 350.0, 700.0, 0.0, 80.0, 1.0, 37920.0, 2),
        ("ERCO", D(2024, 1, 1)): (100.0, 100.0, 50.0, None, None, None, 38400.0, 1),
    }


def test_overview_one_region_all_regions_and_empty(wh):
    cols = ("total_mwh", "avg_daily_mwh", "peak_mwh", "date_from", "date_to", "total_days", "avg_temperature",
            "avg_day_length_hours")
    ciso = reports.overview(wh.daily, "CISO").first()
    assert tuple(ciso[c] for c in cols) == (1400.0, 350.0, 700.0, D(2024, 1, 30), D(2024, 2, 2), 4, 10.7, 10.5)
    every = reports.overview(wh.daily).first()
    assert tuple(every[c] for c in cols) == (1500.0, 300.0, 700.0, D(2024, 1, 30), D(2024, 2, 2), 5, 10.7, 10.5)
    empty = reports.overview(wh.daily, "ciso").collect()
    assert len(empty) == 1 and tuple(empty[0][c] for c in cols) == (0.0, 0.0, 0.0, None, None, 0, 0.0, 0.0)
    by_region = {r["region"]: r["total_mwh"] for r in reports.overview_by_region(wh.daily).collect()}
    assert by_region == {"CISO": 1400.0, "ERCO": 100.0}


def test_daily_report_zero_rules(wh):
    rows = {r["date"]: r for r in reports.solar_daily(wh.daily, "CISO").collect()}
    assert rows[D(2024, 2, 1)]["total_mwh"] == 0.0
    assert rows[D(2024, 2, 1)]["avg_temperature"] is None
    assert [r["date"] for r in reports.solar_daily(wh.daily, "CISO").collect()] == sorted(rows)
    assert reports.solar_daily(wh.daily, "ciso").count() == 0


def test_hourly_report_and_sun_markers(wh):
    got = _rows(reports.solar_hourly(wh.aligned, "CISO", "2024-01-30"), "hour", "value_mwh", "temperature",
                "humidity", "wind_speed")
    assert got == [(18, 100.0, 11.0, 50.0, 3.0), (19, 200.0, 13.0, 50.0, None)]
    with pytest.raises(ValueError):
        reports.solar_hourly(wh.aligned, "CISO", None)
    assert reports.sun_markers(wh.sun, "CISO", "2024-02-02").count() == 0
    marker = reports.sun_markers(wh.sun, "CISO", "2024-01-30").first()
    assert tuple(marker) == ("14:51", "01:19", 14, 1)


def test_monthly_report_bounds_test_first_of_month(wh):
    months = [r["month"] for r in reports.solar_monthly(wh.monthly, "CISO", start="2024-01-15").collect()]
    assert months == [D(2024, 2, 1)]
    months = [r["month"] for r in reports.solar_monthly(wh.monthly, "CISO", end="2024-01-01").collect()]
    assert months == [D(2024, 1, 1)]
    label = reports.solar_monthly(wh.monthly, "CISO").first()["label"]
    assert label == "2024-01"


def test_side_by_side_comparison_leaves_missing_months_null(wh):
    rows = {r["month"]: r for r in reports.solar_comparison(wh.monthly, wh.regions).collect()}
    assert rows[D(2024, 2, 1)]["erco_total_mwh"] is None
    assert rows[D(2024, 1, 1)]["ciso_total_mwh"] == 700.0


def test_daylight_keeps_days_without_generation(wh):
    got = _rows(reports.daylight(wh.sun, wh.daily, "CISO"), "date", "sunrise", "sunset", "day_length_hours",
                "total_mwh")
    assert got == [
        (D(2024, 1, 30), "14:51", "01:19", 10.47, 300.0),
        (D(2024, 1, 31), "14:50", "01:20", 10.5, 400.0),
        (D(2024, 2, 1), "14:49", "01:21", 10.53, None),
        (D(2024, 2, 3), "14:47", "01:23", 10.6, None),
    ]


def test_regressions_and_guards(wh):
    fit = regression.weather_correlation(wh.daily, wh.regions, "temperature").filter("region = 'CISO'").first()
    assert (fit["r_squared"], fit["slope"], fit["intercept"], fit["count"]) == (0.9727, 20.3947, 15.79, 3)
    hum = regression.weather_correlation(wh.daily, wh.regions, "humidity").filter("region = 'CISO'").first()
    assert (hum["r_squared"], hum["slope"], hum["intercept"]) == (0.9727, -8.1579, 668.42)
    vis = regression.weather_correlation(wh.daily, wh.regions, "visibility").filter("region = 'CISO'").first()
    assert (vis["r_squared"], vis["slope"], vis["intercept"], vis["count"]) == (None, 0.0, 0.0, 2)
    erco = regression.weather_correlation(wh.daily, wh.regions, "temperature").filter("region = 'ERCO'").first()
    assert (erco["count"], erco["r_squared"], erco["slope"]) == (0, None, 0.0)
    day = regression.daylight_correlation(wh.daily, wh.regions).filter("region = 'CISO'").first()
    assert (day["r_squared"], day["slope"], day["intercept"], day["count"]) == (0.5192, -4500.0, 47483.33, 3)
    with pytest.raises(ValueError):
        regression.weather_correlation(wh.daily, wh.regions, "cloudiness")


def test_trendline_uses_rounded_fit(wh):
    got = _rows(regression.trendline(wh.daily, "temperature").filter("region = 'CISO'").orderBy("x"), "point", "x",
                "solar_mwh")
    assert got[0] == ("min", 0.0, 15.79)
    assert got[1][0:2] == ("max", 20.0) and got[1][2] == pytest.approx(423.684)


def test_comparison_summary_ties_and_missing_months(wh):
    got = {r["region"]: tuple(r)[1:] for r in reports.comparison_summary(wh.monthly).collect()}
    assert got == {"CISO": (1400.0, 700, "2024-01"), "ERCO": (100.0, 50, "2024-01")}


def test_comparison_summary_peak_can_be_a_missing_month(spark):
    monthly = spark.createDataFrame(
        [("A", D(2024, 1, 1), -5.0), ("A", D(2024, 3, 1), -1.0), ("B", D(2024, 2, 1), 3.0), ("B", D(2024, 1, 1), 3.0),
         ("C", D(2024, 2, 1), 0.0)],
        "region string, month date, total_mwh double",
    )
    got = {r["region"]: tuple(r)[1:] for r in reports.comparison_summary(monthly).collect()}
    # A is missing February, which counts 0 and beats its negative months;
    # C's 0 in February ties with its missing January, and January is earlier.
    assert got == {"A": (-6.0, -2, "2024-02"), "B": (6.0, 2, "2024-01"), "C": (0.0, 0, "2024-01")}


def test_missing_sun_days_and_hours(wh):
    got = sorted(_rows(quality.missing_sun_days(wh.sun, wh.regions, "2024-01-30", "2024-02-03"), "region", "date"))
    assert got == [("CISO", D(2024, 2, 2))] + [("ERCO", D(2024, 1, d)) for d in (31,)] + [
        ("ERCO", D(2024, 2, d)) for d in (1, 2, 3)
    ]
    hours = quality.missing_generation_hours(wh.solar, wh.regions, "2024-01-30T18", "2024-01-30T19")
    assert sorted(_rows(hours, "region", "hour")) == [("ERCO", dt.datetime(2024, 1, 30, 19))]


def test_table_counts_and_constraints(wh):
    counts = {r["table"]: r["rows"] for r in quality.table_counts({
        "regions": wh.regions, "weather_stations": wh.stations, "solar_generation": wh.solar,
        "weather_hourly": wh.weather_hourly, "sunrise_sunset": wh.sun, "daily_summary": wh.daily,
        "monthly_summary": wh.monthly}).collect()}
    assert counts == {"regions": 2, "weather_stations": 2, "solar_generation": 8, "weather_hourly": 7,
                      "sunrise_sunset": 5, "daily_summary": 5, "monthly_summary": 3}
    checks = quality.check_constraints(wh.regions, wh.feeds.weather_stations, wh.solar, wh.weather_hourly, wh.sun)
    assert checks.count() == 20 and checks.filter("violations > 0").count() == 0


def test_every_constraint_finds_its_defect(spark):
    day, noon = D(2024, 1, 1), dt.datetime(2024, 1, 1, 12)
    regions = spark.createDataFrame([("A", "a"), ("A", "a"), (None, "a"), ("B" * 11, None), ("C", "c" * 101)], "code string, name string")
    stations = spark.createDataFrame(
        [("S", "A", "s", 1.0, 1.0), ("S", "A", "s", 1.0, 1.0), (None, "A", "s", 1.0, 1.0), ("T" * 21, "A", None, 1.0, 1.0),
         ("U", "Z", "s" * 101, 1.0, None)],
        "station_code string, region_code string, name string, latitude double, longitude double",
    )
    solar = spark.createDataFrame([("A", None, 1.0), ("A", noon, None), ("Z", noon, 1.0)], "region string, period timestamp_ntz, value_mwh double")
    hourly = spark.createDataFrame([("S", None, "x"), ("S", noon, "x" * 11), ("V", noon, None)], "station_code string, hour timestamp_ntz, wind_direction string")
    sun = spark.createDataFrame(
        [("A", day, noon, None, 1), ("Z", day, noon, noon, 1)],
        "region string, date date, sunrise timestamp_ntz, sunset timestamp_ntz, day_length_seconds int",
    )
    found = {(r["table"], r["rule"]): r["violations"] for r in quality.check_constraints(regions, stations, solar, hourly, sun).collect()}
    twice = {("regions", "code_unique"), ("weather_stations", "station_code_unique")}
    assert len(found) == 20 and found == {rule: 2 if rule in twice else 1 for rule in found}


def test_rejected_rows_complete_the_solar_records(wh, spark):
    from helio.operators.cleaning import rejected_generation_rows

    rejected = _rows(rejected_generation_rows(wh.feeds.generation_pages, wh.feeds.grid_regions), "respondent",
                     "value", "reason")
    assert sorted(rejected) == [("CISO", "", "non_numeric_value"), ("XXXX", "999", "unknown_respondent")]
    assert len(rejected) + wh.solar.count() == 10


def test_sun_replies_keep_next_day_sunsets(wh):
    row = wh.sun.filter("region = 'CISO' AND date = DATE'2024-01-30'").first()
    assert row["sunset"] == dt.datetime(2024, 1, 31, 1, 19, 30)


def test_monthly_generation_without_weather(wh):
    got = {(r["region"], r["month"]): tuple(r)[2:] for r in
           reports.monthly_generation_report(rollups.monthly_generation(wh.solar)).collect()}
    assert got[("CISO", D(2024, 1, 1))] == (700.0, 350.0, 405.0, 2)
