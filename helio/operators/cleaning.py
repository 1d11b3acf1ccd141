"""Cleaning: raw feed records to the typed base facts, plus feed selection and pruning.

Every step is a narrow transformation (filter, projection, parse) plus, where
a region must be known, a semi join against the broadcast region codes.
Nothing is deduplicated: repeated and revised records all stay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helio.functions import hour_of, is_number, parse_date, parse_hour, parse_number, parse_seconds, parse_utc
from helio.operators.dimensions import region_codes
from helio.schemas import HOURLY_FIELDS, REPORT_IDENTITY, WEATHER_NUMERIC_FIELDS
from helio.sources.pages import SOLAR_FIELDS, flatten_generation_pages
from helio.sources.sun import ok_replies

SOLAR_FUEL = "SUN"


def _as_hour(value: str | dt.datetime | None) -> dt.datetime | None:
    """Accept ``YYYY-MM-DDTHH`` text or a datetime for an hour bound."""
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.strptime(value, "%Y-%m-%dT%H")


def _as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


# --- generation -----------------------------------------------------------


def select_generation_feed(
    records: DataFrame,
    respondents: Sequence[str] | DataFrame | None,
    fuel: str = SOLAR_FUEL,
    start: str | dt.datetime | None = None,
    end: str | dt.datetime | None = None,
) -> DataFrame:
    """Records of chosen respondents and fuel whose period lies in [start, end] (hours, inclusive).

    ``respondents`` is a code, a list of codes, a one-column DataFrame of codes
    (semi-joined), or None for every respondent.
    Matching is exact and case-sensitive; repeats and revisions stay.
    """
    out = records.filter(F.col("fueltype") == F.lit(fuel))
    lo, hi = _as_hour(start), _as_hour(end)
    if lo is not None:
        out = out.filter(F.col("period") >= F.lit(lo).cast("timestamp_ntz"))
    if hi is not None:
        out = out.filter(F.col("period") <= F.lit(hi).cast("timestamp_ntz"))
    if isinstance(respondents, DataFrame):
        codes = respondents.select(F.col(respondents.columns[0]).alias("respondent")).distinct()
        out = out.join(codes, "respondent", "left_semi")
    elif respondents is not None:
        out = out.filter(F.col("respondent").isin([respondents] if isinstance(respondents, str) else list(respondents)))
    return out.select(*records.columns)


def clean_solar(pages: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """The hourly solar fact: region, period, value_mwh.

    Keeps records whose fuel is exactly ``SUN``, whose respondent is a known
    region code and whose value is a number.  Zeros, negatives, exact repeats
    and revised re-deliveries all stay.
    """
    flat = flatten_generation_pages(pages, SOLAR_FIELDS)
    return clean_solar_records(flat, grid_regions)


def clean_solar_records(flat: DataFrame, grid_regions: DataFrame, keep_page_id: bool = False) -> DataFrame:
    """``clean_solar`` over already flattened raw-text records.

    With ``keep_page_id`` each row also carries the page it came from, which
    the stored table keeps so that merging a page again replaces its rows
    instead of adding them twice.
    """
    known = region_codes(grid_regions).withColumnRenamed("code", "respondent")
    lineage = [F.col("page_id")] if keep_page_id else []
    return (
        flat.filter((F.col("fueltype") == SOLAR_FUEL) & is_number("value_text"))
        .join(known, "respondent", "left_semi")
        .select(
            F.col("respondent").alias("region"),
            parse_hour("period_text").alias("period"),
            parse_number("value_text").alias("value_mwh"),
            *lineage,
        )
    )


def rejected_generation_rows(pages: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """Solar records that ``clean_solar`` drops, each with the reason.

    ``unknown_respondent`` when the respondent is not a region code, else
    ``non_numeric_value``.  Together with ``clean_solar`` every ``SUN``
    record is counted exactly once.
    """
    known = region_codes(grid_regions).select(F.col("code").alias("respondent"), F.lit(True).alias("known"))
    solar = flatten_generation_pages(pages, SOLAR_FIELDS).filter(F.col("fueltype") == SOLAR_FUEL)
    tagged = solar.join(known, "respondent", "left")
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown_respondent"))
        .when(~F.coalesce(is_number("value_text"), F.lit(False)), F.lit("non_numeric_value"))
    )
    return (
        tagged.select(
            "page_id",
            F.col("period_text").alias("period"),
            "respondent",
            F.col("value_text").alias("value"),
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


# --- weather ----------------------------------------------------------------


def reports_between(reports: DataFrame, start: str | dt.date | None, end: str | dt.date | None) -> DataFrame:
    """Reports whose DATE falls on a date within [start, end].

    The bound is written on the raw ``DATE`` text (ISO text sorts like time),
    so it reaches the Parquet scan as a pushed filter; the exact date test
    on the parsed value follows.
    """
    lo, hi = _as_date(start), _as_date(end)
    out = reports
    if lo is not None:
        out = out.filter(F.col("DATE") >= F.lit(lo.isoformat()))
    if hi is not None:
        out = out.filter(F.col("DATE") < F.lit((hi + dt.timedelta(days=1)).isoformat()))
    day = parse_date(F.substring("DATE", 1, 10))
    if lo is not None:
        out = out.filter(day >= F.lit(lo))
    if hi is not None:
        out = out.filter(day <= F.lit(hi))
    return out


def select_weather_feed(
    reports: DataFrame,
    stations: Sequence[str] | DataFrame | None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Raw reports of chosen stations whose DATE falls within [start, end], unchanged, repeats kept.

    ``stations`` is a station code, a list of them, a DataFrame whose first column
    holds station codes (semi-joined), or None for all stations.
    """
    out = reports_between(reports, start, end)
    if isinstance(stations, DataFrame):
        codes = stations.select(F.col(stations.columns[0]).alias("STATION")).distinct()
        out = out.join(codes, "STATION", "left_semi")
    elif stations is not None:
        out = out.filter(F.col("STATION").isin([stations] if isinstance(stations, str) else list(stations)))
    return out.select(*reports.columns)


def has_hourly_data() -> Column:
    """True when at least one of the twelve hourly fields is non-null and not empty."""
    present = [F.coalesce(F.col(f) != "", F.lit(False)) for f in HOURLY_FIELDS]
    return reduce(lambda a, b: a | b, present)


def prune_weather_reports(reports: DataFrame) -> DataFrame:
    """Identity fields and the twelve hourly fields of reports that carry hourly data.

    DATE is parsed to a timestamp; the hourly fields stay text, flags
    included.  Day and month summaries, whose hourly fields are all empty,
    vanish; REPORT_TYPE is dropped.
    """
    identity = [F.col(c) for c in REPORT_IDENTITY if c != "DATE"]
    return reports.filter(has_hourly_data()).select(
        *identity, parse_seconds("DATE").alias("DATE"), *[F.col(f) for f in HOURLY_FIELDS]
    )


def clean_weather(reports: DataFrame) -> DataFrame:
    """Typed per-report weather values with the report's hour.

    Numeric fields become doubles only where their text is a plain number
    (flagged readings become NULL); wind direction stays text.  No unit is
    converted and repeats stay.
    """
    observed = parse_seconds("DATE")
    numeric = [parse_number(src).alias(dst) for src, dst in WEATHER_NUMERIC_FIELDS]
    return (
        reports.filter(has_hourly_data())
        .select(F.col("STATION").alias("station_code"), observed.alias("observed_at"), *numeric,
                F.col("HourlyWindDirection").alias("wind_direction"))
        .select(
            "station_code",
            "observed_at",
            hour_of("observed_at").alias("hour"),
            *[dst for _, dst in WEATHER_NUMERIC_FIELDS],
            "wind_direction",
        )
    )


def weather_flag_counts(reports: DataFrame) -> DataFrame:
    """Per station and numeric field: present values, and present values that are not numbers.

    Counts are combined per station first (partial aggregation on the map
    side), and only the small per-station result is unpivoted to one row per
    field.  Every row counts, repeats and summary rows included.
    """
    aggs = []
    for field, _ in WEATHER_NUMERIC_FIELDS:
        present = F.col(field).isNotNull() & (F.col(field) != "")
        aggs.append(F.count_if(present).alias(f"{field}__present"))
        aggs.append(F.count_if(present & ~is_number(field)).alias(f"{field}__flagged"))
    per_station = reports.groupBy(F.col("STATION").alias("station_code")).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(field).alias("field"),
                F.col(f"{field}__present").alias("present"),
                F.col(f"{field}__flagged").alias("flagged"),
            )
            for field, _ in WEATHER_NUMERIC_FIELDS
        ]
    )
    return per_station.select("station_code", F.inline(rows))


# --- sun times ----------------------------------------------------------------


def clean_sun_times(replies: DataFrame) -> DataFrame:
    """The daily sun-time fact from successful replies.

    Sunrise and sunset become UTC clock readings (offset applied, then
    dropped); day length is taken from the reply, never computed.  A reply
    missing its date, sunrise, sunset or day length is dropped.  Repeats
    stay, and a sunset after midnight UTC keeps its next-day date.
    """
    out = ok_replies(replies).select(
        "region",
        parse_date("date").alias("date"),
        parse_utc(F.col("results.sunrise")).alias("sunrise"),
        parse_utc(F.col("results.sunset")).alias("sunset"),
        F.col("results.day_length").try_cast("int").alias("day_length_seconds"),
    )
    return out.filter(
        F.col("date").isNotNull()
        & F.col("sunrise").isNotNull()
        & F.col("sunset").isNotNull()
        & F.col("day_length_seconds").isNotNull()
    )


def replies_between(replies: DataFrame, start: str | dt.date | None, end: str | dt.date | None) -> DataFrame:
    """Replies whose requested date lies in [start, end]; the bound reaches the Parquet scan."""
    lo, hi = _as_date(start), _as_date(end)
    out = replies
    if lo is not None:
        out = out.filter(F.col("date") >= F.lit(lo.isoformat()))
    if hi is not None:
        out = out.filter(F.col("date") <= F.lit(hi.isoformat()))
    return out
