"""A small raw data set built in the test, with the awkward cases spelled out.

Two regions (CISO with one station, ERCO with one station) plus an unknown
respondent.  The rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from helio.schemas import HOURLY_FIELDS
from helio.sources.raw import RawFeeds

RECORD = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("respondent", T.StringType()),
        T.StructField("respondent-name", T.StringType()),
        T.StructField("fueltype", T.StringType()),
        T.StructField("type-name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("value-units", T.StringType()),
    ]
)
PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("total", T.StringType()),
        T.StructField("data", T.ArrayType(RECORD)),
    ]
)
REPORTS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("STATION", T.StringType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("LATITUDE", T.DoubleType()),
        T.StructField("LONGITUDE", T.DoubleType()),
        T.StructField("DATE", T.StringType()),
        T.StructField("REPORT_TYPE", T.StringType()),
    ]
    + [T.StructField(f, T.StringType()) for f in HOURLY_FIELDS]
)
RESULTS = T.StructType(
    [
        T.StructField("sunrise", T.StringType()),
        T.StructField("sunset", T.StringType()),
        T.StructField("solar_noon", T.StringType()),
        T.StructField("day_length", T.LongType()),
    ]
    + [
        T.StructField(f"{kind}_twilight_{edge}", T.StringType())
        for kind in ("civil", "nautical", "astronomical")
        for edge in ("begin", "end")
    ]
)
REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("results", RESULTS),
    ]
)

NAMES = {"CISO": "California", "ERCO": "Texas", "XXXX": "Unknown"}
STATIONS = {"CISO": ("72381023114", "EDWARDS AFB, CA US"), "ERCO": ("72266693943", "BROWNWOOD MUNICIPAL AIRPORT, TX US")}


def _rec(period: str, respondent: str, value, fuel: str = "SUN"):
    return (period, respondent, NAMES[respondent], fuel, "Solar" if fuel == "SUN" else "Wind", value, "megawatthours")


# (period, respondent, value): repeats, a negative, a zero, an empty value and an unknown respondent.
SOLAR = [
    ("2024-01-30T18", "CISO", "100"),
    ("2024-01-30T19", "CISO", "200"),
    ("2024-01-31T18", "CISO", "-5"),
    ("2024-01-31T19", "CISO", "405"),
    ("2024-02-01T18", "CISO", "0"),
    ("2024-02-01T19", "CISO", ""),
    ("2024-02-02T18", "CISO", "700"),
    ("2024-01-30T18", "ERCO", "50"),
    ("2024-01-30T18", "ERCO", "50"),
    ("2024-01-30T18", "XXXX", "999"),
]

# (DATE, temperature, dew point, humidity, wind, direction, gust, precipitation, visibility, pressure)
CISO_WEATHER = [
    ("2024-01-30T18:05:00", "10", "1", "40", "2", None, None, "T", "16", "930"),
    ("2024-01-30T18:55:00", "12", "3", "60", "4", "270", "9", "0.5", "16", "932"),
    ("2024-01-30T19:55:00", "13", "2", "50", "0", "VRB", None, None, "16", "931"),
    ("2024-01-30T20:55:00", "99", "2", "50", "1", "10", None, "0", "16", "931"),
    ("2024-01-31T18:55:00", "20", "4", "30", "5", "180", None, "0", "10V", "929"),
    ("2024-01-31T19:55:00", "21s", "4", "30", "5", "180", None, "0", None, "929"),
    ("2024-02-01T18:55:00", "0", "-3", "80", "1", "90", None, "0", "8", "935"),
]
ERCO_WEATHER = [("2024-01-30T03:15:00", "5", "1", "70", "3", "200", None, "0", "16", "965")]

# (region, date, sunrise, sunset, day length); CISO 02-02 lacks its sunset.
SUN = [
    ("CISO", "2024-01-30", "2024-01-30T14:51:30+00:00", "2024-01-31T01:19:30+00:00", 37680),
    ("CISO", "2024-01-31", "2024-01-31T14:50:30+00:00", "2024-02-01T01:20:30+00:00", 37800),
    ("CISO", "2024-02-01", "2024-02-01T14:49:30+00:00", "2024-02-02T01:21:30+00:00", 37920),
    ("CISO", "2024-02-02", "2024-02-02T14:48:30+00:00", "", 38040),
    ("CISO", "2024-02-03", "2024-02-03T14:47:30+00:00", "2024-02-04T01:23:30+00:00", 38160),
    ("ERCO", "2024-01-30", "2024-01-30T13:30:00+00:00", "2024-01-31T00:10:00+00:00", 38400),
]


def _report(region: str, row) -> tuple:
    date, temp, dew, hum, wind, direction, gust, precip, vis, press = row
    code, name = STATIONS[region]
    hourly = {
        "HourlyDryBulbTemperature": temp,
        "HourlyDewPointTemperature": dew,
        "HourlyRelativeHumidity": hum,
        "HourlyWindSpeed": wind,
        "HourlyWindDirection": direction,
        "HourlyWindGustSpeed": gust,
        "HourlyPrecipitation": precip,
        "HourlyVisibility": vis,
        "HourlyStationPressure": press,
    }
    return (region, code, name, 34.9, -117.9, date, "FM-15", *[hourly.get(f) for f in HOURLY_FIELDS])


def edge_feeds(spark: SparkSession) -> RawFeeds:
    regions = spark.createDataFrame(
        [("CISO", "California Independent System Operator", 36.7, -119.4), ("ERCO", "Electric Reliability", 31.0, -99.0)],
        "code string, name string, sun_latitude double, sun_longitude double",
    )
    stations = spark.createDataFrame(
        [(code, region, name, 34.9, -117.86667) for region, (code, name) in STATIONS.items()],
        "station_code string, region_code string, name string, latitude double, longitude double",
    )
    received = dt.datetime(2024, 2, 5, 12, 0, 0)
    records = [_rec(p, r, v) for p, r, v in SOLAR] + [_rec("2024-01-30T18", "CISO", "321", fuel="WND")]
    pages = spark.createDataFrame(
        [(1, 1, 0, received, str(len(records)), records[:6]), (2, 1, 6, received, str(len(records)), records[6:]),
         (3, 2, 0, received, "0", [])],
        PAGES,
    )
    reports = spark.createDataFrame(
        [_report("CISO", r) for r in CISO_WEATHER]
        + [_report("ERCO", r) for r in ERCO_WEATHER]
        # A day summary row: no hourly field is filled.
        + [("CISO", STATIONS["CISO"][0], STATIONS["CISO"][1], 34.9, -117.9, "2024-01-30T23:59:00", "SOD  ")
           + (None,) * len(HOURLY_FIELDS)],
        REPORTS,
    )
    fetched = dt.datetime(2024, 2, 5, 13, 0, 0)
    replies = [
        (i + 1, region, date, fetched, "OK", (sunrise, sunset, None, length, "", "", "", "", "", ""))
        for i, (region, date, sunrise, sunset, length) in enumerate(SUN)
    ]
    replies.append((100, "ERCO", "2024-01-31", fetched, "UNKNOWN_ERROR", None))
    return RawFeeds(regions, stations, pages, reports, spark.createDataFrame(replies, REPLIES))
