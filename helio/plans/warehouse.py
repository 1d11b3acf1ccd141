"""The stored warehouse: full load, summary refresh, merges of late feeds and withdrawal of faulty requests.

The seven tables are kept in one folder together with what merges need: the ids of the
generation pages already loaded, and the state of every station-hour, into which later
reports fold.  Changes of the folder are are published together (:mod:`helio.sources.versions`), so a load or
merge that stops part-way changes nothing and can run again.  Facts and summaries
are partitioned by month: a merge writes only the months it touches, and readers of a
date range open no others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helio.functions import date_of, month_of
from helio.operators import cleaning, quality, rollups
from helio.operators.dimensions import load_regions, load_weather_stations, region_codes
from helio.plans.model import WarehouseModel, as_date
from helio.schemas import DAILY_COLUMNS, WAREHOUSE_TABLES
from helio.sources import csv_feeds, saved_replies
from helio.sources.pages import SOLAR_FIELDS, flatten_generation_pages
from helio.sources.raw import RawFeeds
from helio.sources.versions import TableSet

PART = "part_month"
APPLIED_PAGES = "applied_pages"
WEATHER_STATE = "weather_state"
TOUCHED_DAYS = "touched_days"
DAMAGED_FILES = "damaged_files"
LATEST_VALUES = "latest_values"

# Partitioned tables: the time column that decides the month, and the key that
# spreads a month over writer tasks.
_BY_MONTH = {
    "solar_generation": ("period", "region"),
    "weather_hourly": ("hour", "station_code"),
    WEATHER_STATE: ("hour", "station_code"),
    "sunrise_sunset": ("date", "region"),
    "daily_summary": ("date", "region"),
    "monthly_summary": ("month", "region"),
    LATEST_VALUES: ("period", "respondent"),
}

# A month of station-hour states spread over more loads than this is written anew as one.
MOST_PIECES = 24


class ConstraintViolation(ValueError):
    """Raised before any table changes when the warehouse rules are broken."""


def _refuse_violations(rules: DataFrame) -> None:
    problems = rules.filter(F.col("violations") > 0).collect()
    if problems:
        detail = ", ".join(f"{r['table']}.{r['rule']}={r['violations']}" for r in problems)
        raise ConstraintViolation(f"warehouse rules broken, nothing written: {detail}")


@contextmanager
def _all_or_nothing(tables: TableSet) -> Iterator[None]:
    """Publish the changes made inside, or remove them if anything fails."""
    try:
        yield
        tables.publish()
    except Exception:
        tables.discard()
        raise


def by_month(df: DataFrame, name: str) -> DataFrame:
    """Rows of a table with their month, spread over tasks by month and key, sorted by month, key and time."""
    time_col, key = _BY_MONTH[name]
    # Writers want the months in order; sorting by them here spares a second sort.
    return df.withColumn(PART, month_of(date_of(time_col))).repartition(PART, key).sortWithinPartitions(PART, key, time_col)


def states_by_month(clean_reports: DataFrame) -> DataFrame:
    """The station-hour states of cleaned reports, laid out like :func:`by_month` does.

    The reports themselves are dealt by month and station, once; their hours are then
    summed up and written where they are.
    """
    time_col, key = _BY_MONTH[WEATHER_STATE]
    dealt = clean_reports.withColumn(PART, month_of(date_of(time_col))).repartition(PART, key)
    states = rollups.weather_state(dealt, (PART, key, time_col))
    return states.select(*[c for c in states.columns if c != PART], PART)


def read_table(spark: SparkSession, wh_dir: str, name: str) -> DataFrame:
    """A stored table, without its month partition and the page each row came from."""
    return StoredWarehouse(TableSet(spark, wh_dir)).table(name)


@dataclass
class StoredWarehouse:
    """The stored tables under the names that :class:`WarehouseModel` gives them, optionally cut to a date window."""

    stored: TableSet
    first_date: dt.date | str | None = None
    last_date: dt.date | str | None = None

    def table(self, name: str) -> DataFrame:
        rows = self.stored.read(name, self._months(name))
        rows = rows.drop(PART, "page_id") if name == "solar_generation" else rows.drop(PART)
        if name not in _BY_MONTH or name == "monthly_summary":
            return rows
        day = date_of(_BY_MONTH[name][0])
        if self.first_date is not None:
            rows = rows.filter(day >= F.lit(as_date(self.first_date)))
        if self.last_date is not None:
            rows = rows.filter(day <= F.lit(as_date(self.last_date)))
        return rows

    def _months(self, name: str) -> list[str] | None:
        """The month partitions that can hold rows of the window."""
        if name not in _BY_MONTH or (self.first_date is None and self.last_date is None):
            return None
        low = f"{PART}={as_date(self.first_date).replace(day=1)}" if self.first_date is not None else ""
        high = f"{PART}={as_date(self.last_date)}" if self.last_date is not None else "~"
        return [part for part in self.stored.parts(name) if low <= part <= high]

    @property
    def regions(self) -> DataFrame:
        return self.table("regions")

    @property
    def stations(self) -> DataFrame:
        return self.table("weather_stations")

    @property
    def solar(self) -> DataFrame:
        return self.table("solar_generation")

    @property
    def weather_hourly(self) -> DataFrame:
        return self.table("weather_hourly")

    @property
    def sun(self) -> DataFrame:
        return self.table("sunrise_sunset")

    @cached_property
    def aligned(self) -> DataFrame:
        return rollups.align_solar_weather(self.solar, rollups.region_weather(self.weather_hourly, self.stations))

    @property
    def daily(self) -> DataFrame:
        return self.table("daily_summary")

    @property
    def monthly(self) -> DataFrame:
        return self.table("monthly_summary")

    def counts(self) -> DataFrame:
        return quality.table_counts({name: self.table(name) for name in WAREHOUSE_TABLES})


def daily_from_base(solar: DataFrame, hourly: DataFrame, stations: DataFrame, sun: DataFrame) -> DataFrame:
    """The daily summary from base tables (stored or lazy)."""
    aligned = rollups.align_solar_weather(
        solar.select("region", "period", "value_mwh"), rollups.region_weather(hourly, stations)
    )
    return rollups.daily_summary(aligned, sun)


# --- full load ------------------------------------------------------------------------


def build_warehouse(spark: SparkSession, feeds: RawFeeds, wh_dir: str, more: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Load the raw feeds into the seven warehouse tables and return their row counts.

    ``more`` are further tables to store with them, by name.
    """
    model = WarehouseModel.from_raw(feeds)
    solar = cleaning.clean_solar_records(model.generation_records, feeds.grid_regions, keep_page_id=True)
    pages = feeds.generation_pages.select("page_id", "request_id").distinct()
    return _load(spark, wh_dir, feeds.grid_regions, feeds.weather_stations, solar, model.clean_weather, model.sun, pages, more)


def load_from_saved_replies(spark: SparkSession, replies_dir: str, grid_regions: DataFrame, weather_stations: DataFrame, weather_reports: DataFrame, wh_dir: str) -> DataFrame:
    """Load the warehouse with generation and sun times from saved reply files; return the row counts.

    Damaged files add nothing; the stored table ``damaged_files`` names them.
    """
    pages, damaged_pages = saved_replies.read_generation_files(spark, replies_dir)
    replies, damaged_replies = saved_replies.read_sun_files(spark, replies_dir)
    feeds = RawFeeds(grid_regions, weather_stations, pages, weather_reports, replies)
    return build_warehouse(spark, feeds, wh_dir, {DAMAGED_FILES: damaged_pages.union(damaged_replies)})


def load_from_staged_files(
    spark: SparkSession, grid_regions: DataFrame, weather_stations: DataFrame,
    generation_dir: str, weather_dir: str, sun_dir: str, wh_dir: str,
) -> DataFrame:
    """Load the warehouse from staged CSV files and the two dimensions; return the row counts.

    The files don't say which pages their rows came from, so pages merged into such a
    warehouse later must be ones that were not staged.
    """
    staged = csv_feeds.read_solar_csv(spark, generation_dir).filter((F.col("fueltype") == cleaning.SOLAR_FUEL) & F.col("value").isNotNull())
    solar = staged.join(region_codes(grid_regions), F.col("respondent") == F.col("code"), "left_semi").select(
        F.col("respondent").alias("region"), "period", F.col("value").alias("value_mwh"), F.lit(None).cast("long").alias("page_id")
    )
    reports = cleaning.clean_weather(csv_feeds.read_weather_csv(spark, weather_dir))
    times = csv_feeds.read_sun_csv(spark, sun_dir)
    replies = times.select("region", "date", F.lit("OK").alias("status"), F.struct("sunrise", "sunset", "day_length").alias("results"))
    no_pages = spark.createDataFrame([], "page_id long, request_id long")
    return _load(spark, wh_dir, grid_regions, weather_stations, solar, reports, cleaning.clean_sun_times(replies), no_pages)


def _load(
    spark: SparkSession, wh_dir: str, grid_regions: DataFrame, weather_stations: DataFrame,
    solar: DataFrame, clean_reports: DataFrame, sun: DataFrame, pages: DataFrame, more: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Replace all tables of a warehouse and return their row counts.

    The base tables are written once, unpublished, and the constraint rules checked on
    them; on any violation they are removed again and the load raises.  Then the daily
    summary is built from the stored base tables, the monthly one from the stored daily
    table, and all are published together.
    """
    tables = TableSet(spark, wh_dir)
    wh = StoredWarehouse(tables)
    with _all_or_nothing(tables):
        tables.replace("regions", load_regions(grid_regions))
        tables.replace("weather_stations", load_weather_stations(weather_stations, grid_regions))
        for name, rows in (("solar_generation", solar), ("sunrise_sunset", sun)):
            tables.replace(name, by_month(rows, name), PART)
        tables.replace(WEATHER_STATE, states_by_month(clean_reports), PART)
        # The states lie by month and station already, and their hours stay there.
        hourly = rollups.finish_weather_state(tables.read(WEATHER_STATE)).withColumn(PART, month_of(date_of("hour")))
        tables.replace("weather_hourly", hourly.sortWithinPartitions(PART, "station_code", "hour"), PART)
        for name, rows in {APPLIED_PAGES: pages, **(more or {})}.items():
            tables.replace(name, rows)
        _refuse_violations(quality.check_constraints(wh.regions, weather_stations, wh.solar, wh.weather_hourly, wh.sun))
        _rebuild_summaries(tables)
    return wh.counts()


def _rebuild_summaries(tables: TableSet) -> None:
    wh = StoredWarehouse(tables)
    daily = daily_from_base(wh.solar, wh.weather_hourly, wh.stations, wh.sun)
    tables.replace("daily_summary", by_month(daily, "daily_summary"), PART)
    tables.replace("monthly_summary", by_month(rollups.monthly_summary(wh.daily), "monthly_summary"), PART)


def refresh_summaries(spark: SparkSession, wh_dir: str) -> DataFrame:
    """Rebuild the daily summary from the stored base tables, then the monthly one from it; return the monthly one."""
    tables = TableSet(spark, wh_dir)
    with _all_or_nothing(tables):
        _rebuild_summaries(tables)
    return StoredWarehouse(tables).monthly


# --- incremental merge ---------------------------------------------------------------------


def replace_days(tables: TableSet, days: DataFrame, fresh: DataFrame, parts: list[str]) -> None:
    """Put the daily rows ``fresh`` in place of those of ``days`` (region, date), and renew the months ``parts``.

    Monthly rows are always built from the daily rows as stored.
    """
    if "daily_summary" in tables:
        kept = tables.read("daily_summary", parts).drop(PART).join(days, ["region", "date"], "left_anti")
        fresh = kept.select(*DAILY_COLUMNS).unionByName(fresh.select(*DAILY_COLUMNS))
    tables.replace("daily_summary", by_month(fresh, "daily_summary"), PART, parts)
    monthly = rollups.monthly_summary(tables.read("daily_summary", parts))
    tables.replace("monthly_summary", by_month(monthly, "monthly_summary"), PART, parts)


def _refresh_touched(tables: TableSet, days: DataFrame, parts: list[str]) -> None:
    """Compute the summaries of the region-days ``days`` again, all of which lie in the months ``parts``."""

    def touched(name: str, time_col: str, keys: list[str]) -> DataFrame:
        rows = tables.read(name, parts).drop(PART).withColumn("date", date_of(time_col))
        return rows.join(days.select(*keys).distinct(), keys, "left_semi")

    fresh = daily_from_base(
        touched("solar_generation", "period", ["region", "date"]),
        touched("weather_hourly", "hour", ["date"]).drop("date"),
        tables.read("weather_stations"),
        touched("sunrise_sunset", "date", ["region", "date"]),
    )
    replace_days(tables, days, fresh, parts)


def _add_pages(tables: TableSet, pages: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the solar rows of pages not loaded before; return them and their months."""
    new_pages = pages.join(tables.read(APPLIED_PAGES), "page_id", "left_anti")
    new_ids, _ = tables.append(APPLIED_PAGES, new_pages.select("page_id", "request_id").distinct())
    new_pages = pages.join(new_ids, "page_id", "left_semi")
    solar = cleaning.clean_solar_records(flatten_generation_pages(new_pages, SOLAR_FIELDS), tables.read("regions"), keep_page_id=True)
    return tables.append("solar_generation", by_month(solar, "solar_generation"), PART)


def _add_reports(tables: TableSet, reports: DataFrame) -> tuple[DataFrame, list[str]]:
    """Fold reports into the states of their station-hours; return these hours as they now are, and their months."""
    added, parts = tables.append(WEATHER_STATE, states_by_month(cleaning.clean_weather(reports)), PART)
    keys = ["station_code", "hour"]
    fresh = rollups.finish_weather_state(rollups.merge_weather_state(tables.read(WEATHER_STATE, parts).join(added.select(*keys), keys, "left_semi")))
    kept = tables.read("weather_hourly", parts).drop(PART).join(added.select(*keys), keys, "left_anti")
    tables.replace("weather_hourly", by_month(kept.select(*fresh.columns).unionByName(fresh), "weather_hourly"), PART, parts)
    scattered = [part for part in parts if tables.pieces(WEATHER_STATE, part) > MOST_PIECES]
    if scattered:
        whole = rollups.merge_weather_state(tables.read(WEATHER_STATE, scattered))
        tables.replace(WEATHER_STATE, by_month(whole, WEATHER_STATE), PART, scattered)
    return tables.read("weather_hourly", parts).join(added.select(*keys), keys, "left_semi"), parts


def merge_late_feeds(
    spark: SparkSession, wh_dir: str, pages: DataFrame | None = None, reports: DataFrame | None = None,
    replies: DataFrame | None = None, load_id: str | None = None,
) -> DataFrame:
    """Merge late generation pages, station reports and sun-time replies into a stored warehouse.

    Returns the stored daily summary, which like every other table equals that of a full
    build over all input.  Only the station-hours, region-days and months that the input
    touches are computed again.  The added rows are checked against the warehouse rules
    first; a violation raises and changes nothing, and so does a merge that stops part-way.

    Pages already loaded are skipped.  Reports and replies have no ids to know them by: name
    the delivery with ``load_id``, and merging it again changes nothing.
    """
    tables = TableSet(spark, wh_dir)
    wh = StoredWarehouse(tables)
    delivery = f"merge:{load_id}"
    if load_id is not None and delivery in tables.batches:
        return wh.daily
    with _all_or_nothing(tables):
        none = {name: tables.read(name, []) for name in ("solar_generation", "weather_hourly", "sunrise_sunset")}
        solar, solar_months = _add_pages(tables, pages) if pages is not None else (none["solar_generation"], [])
        hourly, weather_months = _add_reports(tables, reports) if reports is not None else (none["weather_hourly"], [])
        sun, sun_months = none["sunrise_sunset"], []
        if replies is not None:
            sun, sun_months = tables.append("sunrise_sunset", by_month(cleaning.clean_sun_times(replies), "sunrise_sunset"), PART)
        _refuse_violations(quality.check_facts(wh.regions, wh.stations, solar, hourly, sun))
        months = sorted({*solar_months, *weather_months, *sun_months})
        if months:
            days = (
                solar.select("region", date_of("period").alias("date"))
                .unionByName(hourly.join(wh.stations, "station_code").select("region", date_of("hour").alias("date")))
                .unionByName(sun.select("region", "date"))
                .distinct()
            )
            _refresh_touched(tables, days, months)
        if load_id is not None:
            tables.batches[delivery] = 1
    return wh.daily


def merge_generation_pages(spark: SparkSession, wh_dir: str, pages: DataFrame) -> DataFrame:
    """Merge newly arrived generation pages alone, as :func:`merge_late_feeds` does."""
    return merge_late_feeds(spark, wh_dir, pages=pages)


def withdraw_generation_request(spark: SparkSession, wh_dir: str, request_id: int) -> DataFrame:
    """Take all pages of a generation request back out of a stored warehouse; return the stored daily summary.

    The tables are then as if the pages had never been loaded: records that other pages
    delivered too stay, and region-days that only these pages covered go.  Only the
    region-days and months of the pages' records are computed again.  A request that the
    warehouse doesn't hold changes nothing.  Withdrawn pages can be merged again.
    """
    tables = TableSet(spark, wh_dir)
    wh = StoredWarehouse(tables)
    applied = tables.read(APPLIED_PAGES)
    withdrawn = applied.filter(F.col("request_id") == request_id).select("page_id")
    if withdrawn.isEmpty():
        return wh.daily
    with _all_or_nothing(tables):
        rows = tables.read("solar_generation").join(withdrawn, "page_id", "left_semi")
        tables.replace(TOUCHED_DAYS, rows.select("region", date_of("period").alias("date"), PART).distinct())
        days = tables.read(TOUCHED_DAYS)
        parts = [f"{PART}={row[PART]}" for row in days.select(PART).distinct().collect()]
        kept = tables.read("solar_generation", parts).drop(PART).join(withdrawn, "page_id", "left_anti")
        tables.replace("solar_generation", by_month(kept.select("region", "period", "value_mwh", "page_id"), "solar_generation"), PART, parts)
        tables.replace(APPLIED_PAGES, applied.filter(~F.equal_null("request_id", F.lit(request_id))))
        if parts:
            _refresh_touched(tables, days.select("region", "date"), parts)
    return wh.daily


# --- latest values table -------------------------------------------------------------------


def merge_latest_values(spark: SparkSession, root: str, records: DataFrame) -> DataFrame:
    """Keep a table of current generation values up to date with newly read records.

    ``records`` are typed generation records (``read_generation_pages``).  The latest
    delivery per respondent, fuel and hour is a maximum, so merging takes that maximum
    over the stored rows and the new ones; merging records twice changes nothing.  Only
    the months of the new records are written; records without a period have their own.
    """
    tables = TableSet(spark, root)
    fresh = quality.latest_generation_values(records)
    with _all_or_nothing(tables):
        _, parts = tables.append(LATEST_VALUES, by_month(fresh, LATEST_VALUES), PART)
        if any(tables.pieces(LATEST_VALUES, part) > 1 for part in parts):
            merged = quality.latest_generation_values(tables.read(LATEST_VALUES, parts))
            tables.replace(LATEST_VALUES, by_month(merged, LATEST_VALUES), PART, parts)
    return tables.read(LATEST_VALUES).drop(PART)
