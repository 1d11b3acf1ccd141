"""Column expressions: Python-style rounding, lenient numbers, zone-free time parsing, exact means."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helio.functions import (
    exact_avg,
    exact_sum,
    hhmm,
    hhmm_hours,
    parse_date,
    parse_hour,
    parse_number,
    parse_seconds,
    parse_utc,
    py_round,
    round_half_up,
    round_or_null,
)


def _one(spark, values, expr, dtype=T.DoubleType()):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype)]))
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


@pytest.mark.parametrize(
    "x, n, want",
    [
        (0.15, 1, 0.1),
        (0.25, 1, 0.2),
        (0.35, 1, 0.3),
        (0.45, 1, 0.5),
        (2.675, 2, 2.67),
        (1.0005, 3, 1.0),
        (-0.25, 1, -0.2),
        (-2.5, 0, -2.0),
        (0.5, 0, 0.0),
        (1.5, 0, 2.0),
        (15.785, 2, 15.79),
        (123456.789, 1, 123456.8),
    ],
)
def test_py_round_matches_python_on_ties(spark, x, n, want):
    got = _one(spark, [x], lambda c: py_round(c, n))[0]
    assert got == round(x, n) == want


def test_py_round_keeps_sign_of_zero_and_null(spark):
    got = _one(spark, [-0.04, 0.04, None], lambda c: py_round(c, 1))
    assert math.copysign(1.0, got[0]) == -1.0 and got[0] == 0.0
    assert got[1] == 0.0 and math.copysign(1.0, got[1]) == 1.0
    assert got[2] is None


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
            st.integers(min_value=-10**6, max_value=10**6).map(lambda k: k / 200),  # many exact ties
        ),
        min_size=1,
        max_size=40,
    ),
    st.sampled_from([1, 2, 4]),
)
def test_py_round_equals_python_round(spark, xs, n):
    got = _one(spark, xs, lambda c: py_round(c, n))
    assert got == [round(x, n) for x in xs]


def test_round_or_null_tests_zero_before_rounding(spark):
    assert _one(spark, [0.0, 0.04, None, -0.0], lambda c: round_or_null(c, 1)) == [None, 0.0, None, None]


def test_round_half_up_goes_up_on_ties(spark):
    assert _one(spark, [-2.5, 2.5, 0.49], round_half_up) == [-2, 3, 0]


@pytest.mark.parametrize(
    "text, want",
    [
        ("12", 12.0),
        ("-3", -3.0),
        ("0.25", 0.25),
        ("+4", 4.0),
        ("007", 7.0),
        ("", None),
        (None, None),
        ("NA", None),
        ("-", None),
        ("T", None),
        ("21.1s", None),
        ("10V", None),
        ("1e3", None),
        ("NaN", None),
        ("Infinity", None),
        (".5", None),
        ("5.", None),
        (" 1", None),
        ("0x10", None),
    ],
)
def test_parse_number_accepts_only_plain_decimals(spark, text, want):
    assert _one(spark, [text], parse_number, T.StringType()) == [want]


def test_time_parsers_are_zone_free_and_lenient(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        hours = _one(spark, ["2024-03-10T02", "2024-13-01T00", "bad", None], parse_hour, T.StringType())
        secs = _one(spark, ["2024-03-10T02:30:15", "2024-02-30T00:00:00"], parse_seconds, T.StringType())
        utc = _one(
            spark,
            ["2024-01-30T14:51:30+00:00", "2024-01-30T14:51:30-05:30", "2024-01-30T14:51:30Z", ""],
            parse_utc,
            T.StringType(),
        )
        dates = _one(spark, ["2024-02-29", "2023-02-29", "x"], parse_date, T.StringType())
        marks = spark.createDataFrame([(dt.datetime(2024, 1, 31, 1, 19, 59),)], "t timestamp_ntz").select(
            hhmm("t"), hhmm_hours("t")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == [dt.datetime(2024, 3, 10, 2), None, None, None]
    assert secs == [dt.datetime(2024, 3, 10, 2, 30, 15), None]
    assert utc == [
        dt.datetime(2024, 1, 30, 14, 51, 30),
        dt.datetime(2024, 1, 30, 20, 21, 30),
        dt.datetime(2024, 1, 30, 14, 51, 30),
        None,
    ]
    assert dates == [dt.date(2024, 2, 29), None, None]
    assert marks[0] == "01:19" and marks[1] == pytest.approx(1 + 19 / 60)


def test_exact_mean_does_not_depend_on_partitioning(spark):
    # The true mean of 27.1 and 27.2 is 27.15; its nearest double lies just
    # below 27.15, so Python rounds it to 27.1.  A plain double sum gives
    # 27.150000000000002 and would round to 27.2.
    rows = [(27.1,), (27.2,)] + [(v / 10,) for v in range(-50, 50)]
    df = spark.createDataFrame(rows, "x double")
    results = {
        df.repartition(k).agg(exact_avg("x").alias("m"), exact_sum("x").alias("s")).first() for k in (1, 3, 7)
    }
    assert len(results) == 1
    pair = spark.createDataFrame([(27.1,), (27.2,)], "x double").agg(exact_avg("x")).first()[0]
    assert pair == 27.15
    assert spark.createDataFrame([(27.1,), (27.2,)], "x double").agg(py_round(exact_avg("x"), 1)).first()[0] == 27.1


def test_exact_mean_falls_back_outside_the_integer_range(spark):
    df = spark.createDataFrame([(1e12,), (3e12,), (None,)], "x double")
    m, s = df.agg(exact_avg("x"), exact_sum("x")).first()
    assert m == 2e12 and s == 4e12
    empty = spark.createDataFrame([(None,)], "x double").agg(exact_avg("x"), exact_sum("x")).first()
    assert empty == (None, None)
