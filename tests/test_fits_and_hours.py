"""Fits from stored months, lines that outliers don't bend, and hourly figures, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from helio import jobs
from helio.operators import hours, moments, regression, robust

DAILY = (
    "region string, date date, total_mwh double, avg_temperature double, avg_humidity double, avg_wind_speed double, "
    "avg_visibility double, avg_pressure double, day_length_seconds int"
)
CURRENT = "region string, period timestamp_ntz, value_mwh double"


@pytest.fixture(scope="module")
def daily(spark):
    """Two years of made-up days: a region with gaps, one that never varies and one with a single day."""
    rng = np.random.default_rng(6)
    rows = []
    for i in range(730):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        if 60 <= i < 200:
            continue
        warm = float(np.round(15 + 10 * math.sin(i / 58) + rng.normal(0, 2), 1))
        rows.append(("A", day, 900 + 30 * warm + float(rng.normal(0, 20)), warm, None if i % 3 else 50.0 + i % 7, 3.0, 16.0, 1013.0 + i % 5 / 10, 36000 + i))
        rows.append(("B", day, 5.0, warm, 1.0, 2.0, 3.0, 4.0, 36000))
    rows.append(("C", dt.date(2025, 3, 3), 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7))
    return spark.createDataFrame(rows, DAILY).cache()


def _fits(rows):
    return {(r["region"], r["metric"]): (r["count"], r["r_squared"], r["slope"], r["intercept"]) for r in rows.collect()}


def _same(got, want):
    assert got[0] == want[0]
    assert [x is None for x in got] == [x is None for x in want]
    assert [x for x in got if x is not None] == pytest.approx([x for x in want if x is not None], rel=1e-6, abs=1e-3)


def test_trailing_fits_equal_fits_over_the_days(spark, daily):
    regions = spark.createDataFrame([("A",), ("B",), ("C",)], "code string")
    stored = moments.monthly_moments(daily).cache()
    trailing = moments.trailing_fits(stored).collect()
    assert len(trailing) == len({(r["region"], r["date"].replace(day=1)) for r in daily.collect()}) * 6
    for month in (dt.date(2024, 1, 1), dt.date(2024, 10, 1), dt.date(2025, 3, 1), dt.date(2025, 12, 1)):
        first = dt.date(month.year - (month.month < 12), month.month % 12 + 1, 1)
        last = (month + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
        want = _fits(regression.correlation_matrix(daily, regions, first, last))
        for row in (r for r in trailing if r["month"] == month):
            _same((row["count"], row["r_squared"], row["slope"], row["intercept"]), want[row["region"], row["metric"]])
    some = _fits(moments.fits_between(stored, "2024-02-01", "2024-11-01"))
    want = _fits(regression.correlation_matrix(daily, regions, "2024-02-01", "2024-11-30"))
    for key, fit in some.items():
        _same(fit, want[key])


def test_one_absurd_day_hardly_moves_the_line(spark, daily):
    regions = spark.createDataFrame([("A",), ("B",), ("D",)], "code string")
    broken = daily.union(spark.createDataFrame([("A", dt.date(2025, 12, 31), 1e12, 40.0, 50.0, 3.0, 16.0, 1013.0, 40000)], DAILY))
    before, after = (
        {(r["region"], r["metric"]): r for r in robust.outlier_resistant_fits(d, regions).collect()} for d in (daily, broken)
    )
    assert len(before) == 18
    assert after["A", "temperature"]["slope"] == pytest.approx(before["A", "temperature"]["slope"], rel=0.01) == pytest.approx(30, rel=0.05)
    assert before["B", "temperature"][2:] == (590, 0.0, 0.0) and before["D", "pressure"][2:] == (0, 0.0, 0.0)


def test_median_slope_lies_within_its_rank_error():
    rng = np.random.default_rng(1)
    for n, levels in ((3, 3), (40, 5), (1500, 4), (1500, 1000)):
        x, y = rng.integers(0, levels, n).astype(float), np.round(rng.normal(0, 2, n))
        x[:2] = 0, 1
        slope = robust.median_slope(x, y)
        a, b = np.triu_indices(n, 1)
        a, b = a[x[a] != x[b]], b[x[a] != x[b]]
        slopes = (y[b] - y[a]) / (x[b] - x[a])
        assert (slopes < slope).mean() <= 0.51 and (slopes > slope).mean() <= 0.51
        assert robust.median_slope(x[::-1], y[::-1]) == slope


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))


def _names_down_to_aggregate(plan) -> list[str]:
    """Names of the steps between a join and the aggregate that feeds it."""
    names = []
    while plan.children().size() == 1 and plan.nodeName() != "Aggregate":
        names.append(plan.nodeName())
        plan = plan.children().apply(0)
    return names


def test_feed_three_hours_late_reads_three(spark):
    days = [dt.date(2026, 1, 30) + dt.timedelta(days=i) for i in range(20)]
    noon = dt.timedelta(hours=20)
    # Made-up sun times of a western region: the sun sets after midnight UTC.
    at = lambda day, hours: dt.datetime(day.year, day.month, day.day) + noon + dt.timedelta(hours=hours)
    sun = spark.createDataFrame([(r, d, at(d, -5), at(d, 5.5), 37800) for r in "AB" for d in days], "region string, date date, sunrise timestamp_ntz, sunset timestamp_ntz, day_length_seconds int")

    def output(day, hour):
        # The middle of the hour, against the middle of the day at a quarter past.
        return max(0.0, 100 - 3.5 * (hour + 0.5 - 0.25) ** 2)

    rows = [("A", at(d, h + 3), output(d, h)) for d in days for h in range(-11, 13)] + [("B", at(d, h), output(d, h)) for d in days for h in range(-11, 13)]
    rows += [("C", at(d, h), 5.0) for d in days for h in range(3)]
    found = {(r["region"], r["month"].month): r for r in hours.generation_clock_offset(spark.createDataFrame(rows, CURRENT), sun).collect()}
    assert [found[r, 2]["offset_hours"] for r in "AB"] == [3, 0]
    assert found["B", 2]["correlation"] > 0.95
    assert found["C", 2]["hours"] > 0 and found["C", 2]["offset_hours"] is None and found["C", 2]["correlation"] is None


def test_clock_offsets_join_days_not_every_shifted_hour(spark):
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    at = lambda day, hour: dt.datetime(day.year, day.month, day.day, hour)
    sun = spark.createDataFrame([("A", d, at(d, 6), at(d, 18), 43200) for d in days], "region string, date date, sunrise timestamp_ntz, sunset timestamp_ntz, day_length_seconds int")
    current = spark.createDataFrame([("A", at(d, h), float(h)) for d in days for h in range(24)], CURRENT)
    found = hours.generation_clock_offset(current, sun)
    assert [r["hours"] for r in found.collect()] == [720]
    # A broadcast side is held whole in memory, and no plan knows how many rows an explode makes.
    plan = found._jdf.queryExecution().optimizedPlan()
    joins = [node for node in _nodes(plan) if node.nodeName() == "Join"]
    sides = [join.children().apply(i) for join in joins for i in range(2)]
    assert joins and not [side for side in sides if "Generate" in _names_down_to_aggregate(side)]


@pytest.mark.parametrize("window", [{}, {"start": "2026-02-01"}])
def test_output_quantiles_stay_within_their_error(spark, sf001, window):
    values = defaultdict(list)
    for r in jobs.latest_generation_values(spark, sf001).collect():
        if r["fueltype"] == "SUN" and (r["value"] or 0) > 0 and (not window or r["period"] >= dt.datetime(2026, 2, 1)):
            values[r["respondent"]].append(r["value"])
    found = {r["region"]: r for r in jobs.hourly_output_quantiles(spark, sf001, **window).collect()}
    known = {r["code"] for r in jobs.load_regions(spark, sf001).collect()}
    assert set(found) == set(values) & known
    for region, row in found.items():
        own = np.array(values[region])
        assert row["hours"] == len(own)
        for q, value in zip(hours.LEVELS, row[2:], strict=True):
            assert (own < value).mean() <= q + 0.01 and (own <= value).mean() >= q - 0.01
        assert list(row[2:]) == sorted(row[2:])


def test_output_under_clouds(spark):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    current = spark.createDataFrame([("A", at(1, 12), 10.0), ("A", at(2, 12), 30.0), ("A", at(3, 12), 20.0), ("A", at(4, 12), 99.0), ("A", at(1, 13), 0.0)], CURRENT)
    sky = [(1, 12, "SCT:04 120 BKN:07 250"), (1, 12, "OVC:08 10"), (2, 12, "CLR:00"), (3, 12, "FEW:02 5 SCT:05 9"), (3, 12, "CLR:00 3"), (4, 12, "no layers"), (4, 12, None), (1, 13, "CLR:00")]
    reports = spark.createDataFrame([("s", f"2026-01-0{d}T{h}:20:00", text) for d, h, text in sky], "STATION string, DATE string, HourlySkyConditions string")
    found = hours.cloud_cover_effect(current, reports, spark.createDataFrame([("s", "A")], "station_code string, region string"))
    assert sorted(tuple(r) for r in found.collect()) == [("A", 0, 2, 30.0, 1.5), ("A", 3, 1, 20.0, 1.0), ("A", 8, 1, 10.0, 0.5)]
