"""Hand-computed results of the generation, gap and station jobs on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helio.operators import dimensions, generation, quality

D = dt.datetime


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_restated_generation_counts_each_hour_once(spark):
    flat = spark.createDataFrame(
        [
            (1, D(2026, 1, 3), "2026-01-01T18", "A", "SUN", "10"), (2, D(2026, 1, 4), "2026-01-01T18", "A", "SUN", "12"),
            (1, D(2026, 1, 3), "2026-01-01T19", "A", "SUN", "5"), (2, D(2026, 1, 4), "2026-01-01T19", "A", "SUN", "NA"),
            (1, D(2026, 1, 3), "2026-01-02T19", "A", "SUN", "7"), (2, D(2026, 1, 4), "2026-01-02T19", "A", "SUN", ""),
            (1, D(2026, 1, 3), "2026-01-01T19", "A", "WND", "99"), (1, D(2026, 1, 3), "2026-01-01T19", "Z", "SUN", "99"),
        ],
        "page_id long, received_at timestamp_ntz, period_text string, respondent string, fueltype string, value_text string",
    )
    got = generation.restated_daily_generation(flat, spark.createDataFrame([("A",)], "code string"))
    assert _rows(got, "date") == [("A", dt.date(2026, 1, 1), 27.0, 3, 12.0, 1), ("A", dt.date(2026, 1, 2), 7.0, 1, None, 0)]


def test_year_over_year_takes_common_days_only(spark):
    days = [("2023-02-28", 10.0), ("2024-02-28", 15.0), ("2024-02-29", 100.0), ("2025-02-28", 30.0), ("2025-03-01", 1.0)]
    restated = spark.createDataFrame([("A", dt.date.fromisoformat(d), v) for d, v in days], "region string, date date, restated_mwh double")
    got = _rows(generation.year_over_year_generation(restated), "month")
    assert got == [
        ("A", dt.date(2023, 2, 1), 0, None, None, None), ("A", dt.date(2024, 2, 1), 1, 15.0, 10.0, 50.0),
        ("A", dt.date(2025, 2, 1), 1, 30.0, 15.0, 100.0), ("A", dt.date(2025, 3, 1), 0, None, None, None),
    ]


def test_outliers_depart_from_the_median_of_28_dates(spark):
    totals = {1: 10.0, 2: 20.0, 3: 45.0, 4: 46.0, 5: 0.0, 31: 60.0}
    solar = spark.createDataFrame([("A", D(2026, 1, d, 18), v) for d, v in totals.items()], "region string, period timestamp_ntz, value_mwh double")
    got = _rows(generation.daily_generation_outliers(solar, 3), "date")
    # Day 3 lies exactly at the bound; day 31 looks back to days 3, 4 and 5.
    assert got == [("A", dt.date(2026, 1, 5), 0.0, 32.5, 4)]
    with pytest.raises(ValueError, match="factor"):
        generation.daily_generation_outliers(solar, 1)


def test_generation_in_the_dark_shows_clocks_that_disagree(spark):
    columns = "region string, date date, sunrise timestamp_ntz, sunset timestamp_ntz, day_length_seconds int"
    sun = spark.createDataFrame([("A", dt.date(2026, 1, d), D(2026, 1, d, 14, 30), D(2026, 1, d + 1, 1, 10), 38400) for d in (1, 2, 3)], columns)
    hours = [D(2026, 1, 1, 15), D(2026, 1, 2, 1), D(2026, 1, 2, 13), D(2026, 1, 3, 0)]
    solar = spark.createDataFrame([("A", h, 1.0) for h in hours] + [("A", D(2026, 1, 3, 20), 0.0)], "region string, period timestamp_ntz, value_mwh double")
    got = [(r["date"].day, r["first_hour"], r["last_hour"], r["clocks_disagree"]) for r in generation.generation_sun_alignment(solar, sun).orderBy("date").collect()]
    assert got == [(1, hours[0], hours[1], False), (2, hours[2], hours[3], True), (3, None, None, None)]


def test_nearest_station_across_the_date_line(spark):
    regions = spark.createDataFrame([("A", 0.0, 179.9), ("B", 10.0, 10.0), ("C", None, 1.0)], "code string, sun_latitude double, sun_longitude double")
    columns = "station_code string, region_code string, latitude double, longitude double"
    stations = spark.createDataFrame([("2", "B", 0.0, -179.9), ("3", "A", 0.0, 170.0), ("1", "A", 0.0, -179.9)], columns)
    got = _rows(dimensions.nearest_weather_station(regions, stations), "region")
    assert got[0][:3] == ("A", "1", "A") and got[0][3] == pytest.approx(22.239, abs=1e-3)
    assert got[1][1] == "3" and got[2] == ("C", None, None, None)
    assert _rows(dimensions.nearest_weather_station(regions, stations.limit(0)), "region")[0] == ("A", None, None, None)


def test_refetch_plan_lists_unbroken_gaps(spark):
    regions, stations = spark.createDataFrame([("A",), ("B",)], "code string"), spark.createDataFrame([("S",), ("T",)], "station_code string")
    solar = spark.createDataFrame([("A", D(2026, 1, 1, h)) for h in (0, 1, 4, 4, 6)], "region string, period timestamp_ntz")
    hourly = spark.createDataFrame([("S", D(2026, 1, 1, 23)), ("S", D(2026, 1, 2, 0))], "station_code string, hour timestamp_ntz")
    sun = spark.createDataFrame([("A", dt.date(2026, 1, 1)), ("A", dt.date(2026, 1, 4)), ("B", dt.date(2026, 1, 4))], "region string, date date")
    got = _rows(quality.refetch_plan(solar, hourly, sun, regions, stations), "feed", "code", "first")
    assert got == [
        ("generation", "A", D(2026, 1, 1, 2), D(2026, 1, 1, 3), 2), ("generation", "A", D(2026, 1, 1, 5), D(2026, 1, 1, 5), 1),
        ("generation", "B", D(2026, 1, 1, 0), D(2026, 1, 1, 6), 7),
        ("sun", "A", D(2026, 1, 2), D(2026, 1, 3), 2), ("sun", "B", D(2026, 1, 1), D(2026, 1, 3), 3),
        ("weather", "T", D(2026, 1, 1, 23), D(2026, 1, 2, 0), 2),
    ]


def test_expected_generation_follows_the_weather_and_not_later_output(spark):
    causes = "avg_temperature double, avg_humidity double, avg_wind_speed double, avg_visibility double, avg_pressure double, day_length_seconds int"
    cutoff, daily, made = dt.date(2026, 1, 20), [], []
    for region, size in (("A", 100.0), ("B", 5000.0)):
        for d in range(1, 25):
            humidity = 40.0 + 7 * d % 31
            daily.append((region, dt.date(2026, 1, d), 10.0 + d % 5, humidity, 3.0, 16.0, 990.0 + d % 3, 36000 + 100 * d))
            made.append((region, dt.date(2026, 1, d), size * (2 - humidity / 50)))
    # C has no day before the cutoff, D no weather.
    daily += [("C", dt.date(2026, 1, 21), 10.0, 50.0, 3.0, 16.0, 990.0, 36000), ("D", dt.date(2026, 1, 21), None, 50.0, 3.0, 16.0, 990.0, 36000)]
    made += [("C", dt.date(2026, 1, 21), 1.0), ("D", dt.date(2026, 1, 19), 1.0), ("D", dt.date(2026, 1, 21), 1.0)]
    summary = spark.createDataFrame(daily, f"region string, date date, {causes}")
    restated = spark.createDataFrame(made, "region string, date date, restated_mwh double")
    got = _rows(generation.expected_generation(summary, restated, cutoff), "region", "date")
    assert [(r[0], r[1].day) for r in got] == [(region, d) for region in "AB" for d in range(20, 25)]
    assert all(expected == pytest.approx(actual, rel=0.05) for _, _, actual, expected in got)
    changed = restated.withColumn("restated_mwh", F.when(F.col("date") >= F.lit(cutoff), 7.0).otherwise(F.col("restated_mwh")))
    again = _rows(generation.expected_generation(summary, changed, cutoff), "region", "date")
    assert [r[3] for r in again] == [r[3] for r in got] and {r[2] for r in again} == {7.0}
    assert generation.expected_generation(summary, restated, dt.date(2025, 1, 1)).count() == 0
