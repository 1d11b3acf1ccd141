"""The warehouse as lazy DataFrames derived from the raw feeds.

``WarehouseModel`` wires the cleaning and rollup operators together once, so
every report, export and check reads the same definitions.  Nothing runs
until an action; Catalyst prunes the columns a report does not use.

A date window, when given, is applied to the raw feeds themselves: the
report DATE text and the reply date text reach the Parquet scans as pushed
filters, and generation records are cut right after they are flattened.
Every daily figure depends only on inputs of its own date, so a window
changes which days exist, never their values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helio.functions import date_of
from helio.operators import cleaning, rollups
from helio.operators.dimensions import load_regions, load_weather_stations
from helio.sources.pages import SOLAR_FIELDS, flatten_generation_pages
from helio.sources.raw import RawFeeds


def as_date(value: str | dt.date | None) -> dt.date | None:
    """A date from ``YYYY-MM-DD`` text; dates and None stay as they are."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass
class WarehouseModel:
    """Lazy base tables and summaries of one load."""

    feeds: RawFeeds
    first_date: dt.date | None = None
    last_date: dt.date | None = None
    # Keep only this region's generation, stations and reports.
    region: str | None = None

    @classmethod
    def from_raw(cls, feeds: RawFeeds, first_date=None, last_date=None, region: str | None = None) -> WarehouseModel:
        return cls(feeds, as_date(first_date), as_date(last_date), region)

    # --- dimensions -------------------------------------------------------
    @cached_property
    def regions(self) -> DataFrame:
        return load_regions(self.feeds.grid_regions)

    @cached_property
    def stations(self) -> DataFrame:
        stations = load_weather_stations(self.feeds.weather_stations, self.feeds.grid_regions)
        return stations if self.region is None else stations.filter(F.col("region") == self.region)

    # --- base facts -------------------------------------------------------
    @cached_property
    def generation_records(self) -> DataFrame:
        """Flattened raw-text generation records inside the date window."""
        flat = flatten_generation_pages(self.feeds.generation_pages, SOLAR_FIELDS)
        if self.region is not None:
            flat = flat.filter(F.col("respondent") == self.region)
        if self.first_date is not None:
            flat = flat.filter(F.col("period_text") >= F.lit(self.first_date.isoformat()))
        if self.last_date is not None:
            flat = flat.filter(F.col("period_text") < F.lit((self.last_date + dt.timedelta(days=1)).isoformat()))
        return flat

    @cached_property
    def solar(self) -> DataFrame:
        solar = cleaning.clean_solar_records(self.generation_records, self.feeds.grid_regions)
        return self._in_window(solar, date_of("period"))

    @cached_property
    def clean_weather(self) -> DataFrame:
        reports = cleaning.reports_between(self.feeds.weather_reports, self.first_date, self.last_date)
        if self.region is not None:
            reports = reports.join(self.stations.select(F.col("station_code").alias("STATION")), "STATION", "left_semi")
        return cleaning.clean_weather(reports)

    @cached_property
    def weather_hourly(self) -> DataFrame:
        return rollups.weather_hourly(self.clean_weather)

    @cached_property
    def sun(self) -> DataFrame:
        replies = cleaning.replies_between(self.feeds.sun_replies, self.first_date, self.last_date)
        return self._in_window(cleaning.clean_sun_times(replies), F.col("date"))

    # --- derived ------------------------------------------------------------
    @cached_property
    def region_weather(self) -> DataFrame:
        return rollups.region_weather(self.weather_hourly, self.stations)

    @cached_property
    def aligned(self) -> DataFrame:
        return rollups.align_solar_weather(self.solar, self.region_weather)

    @cached_property
    def daily(self) -> DataFrame:
        return rollups.daily_summary(self.aligned, self.sun)

    @cached_property
    def monthly(self) -> DataFrame:
        return rollups.monthly_summary(self.daily)

    def _in_window(self, df: DataFrame, day) -> DataFrame:
        if self.first_date is not None:
            df = df.filter(day >= F.lit(self.first_date))
        if self.last_date is not None:
            df = df.filter(day <= F.lit(self.last_date))
        return df
