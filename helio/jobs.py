"""Job entry points: each takes a SparkSession and the folder of raw input tables.

A job reads ``grid_regions``, ``weather_stations``, ``generation_pages``,
``weather_reports`` and ``sun_replies`` (Parquet) from ``raw_dir``, builds
the lazy warehouse model and returns the job's result as a DataFrame.  Jobs
that write files take their output folder as an argument, or use a fresh
folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helio.operators import cleaning, dimensions, estimates, generation, hours, moments, quality, regression, robust, rollups
from helio.plans import exports, reports, staging, warehouse
from helio.plans.model import WarehouseModel
from helio.session import cut_lineage, scratch_dir
from helio.sources.pages import read_generation_pages as _read_pages
from helio.sources.raw import RawFeeds
from helio.sources.sun import read_sun_responses as _read_sun
from helio.sources.versions import TableSet, is_versioned


DEFAULT_REGION = "QSV"
DEFAULT_DAY = "2026-02-10"


def model(spark: SparkSession, raw_dir: str, start=None, end=None, region: str | None = None) -> WarehouseModel | warehouse.StoredWarehouse:
    """The warehouse tables, optionally cut to a date window and to what one region's reports need.

    ``raw_dir`` is a folder of raw tables, from which they are derived, or one that
    ``build_warehouse`` wrote, from which they are read.
    """
    if is_versioned(spark, raw_dir):
        return warehouse.StoredWarehouse(TableSet(spark, raw_dir), start, end)
    return WarehouseModel.from_raw(RawFeeds.load(spark, raw_dir), start, end, region)


def feeds(spark: SparkSession, raw_dir: str) -> RawFeeds:
    return RawFeeds.load(spark, raw_dir)


# --- sources and cleaning ---------------------------------------------------------


def read_generation_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _read_pages(feeds(spark, raw_dir).generation_pages)


def read_sun_responses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _read_sun(feeds(spark, raw_dir).sun_replies)


def load_regions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).regions


def load_weather_stations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).stations


def select_generation_feed(
    spark: SparkSession,
    raw_dir: str,
    respondents=(DEFAULT_REGION,),
    fuel: str = "SUN",
    start: str = "2026-02-01T00",
    end: str = "2026-02-14T23",
) -> DataFrame:
    records = _read_pages(feeds(spark, raw_dir).generation_pages)
    return cleaning.select_generation_feed(records, respondents, fuel, start, end)


def select_weather_feed(
    spark: SparkSession, raw_dir: str, stations=None, start: str = "2026-02-01", end: str = "2026-02-14"
) -> DataFrame:
    f = feeds(spark, raw_dir)
    if stations is None:
        stations = f.weather_stations.filter(F.col("region_code") == DEFAULT_REGION).select("station_code")
    return cleaning.select_weather_feed(f.weather_reports, stations, start, end)


def prune_weather_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.prune_weather_reports(feeds(spark, raw_dir).weather_reports)


def clean_solar(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).solar


def clean_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).clean_weather


def clean_sun_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).sun


def rejected_generation_rows(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the generation rows that cleaning rejects to a quarantine table and return its rows."""
    f = feeds(spark, raw_dir)
    rejected = cleaning.rejected_generation_rows(f.generation_pages, f.grid_regions)
    path = f"{_out(spark, out_dir, 'quarantine')}/rejected_generation"
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def weather_flag_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.weather_flag_counts(feeds(spark, raw_dir).weather_reports)


# --- rollups ----------------------------------------------------------------------


def weather_hourly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).weather_hourly


def align_solar_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).aligned


def daily_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).daily


def monthly_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).monthly


def monthly_generation_entry(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly generation per region straight from the generation pages."""
    return reports.monthly_generation_report(rollups.monthly_generation(model(spark, raw_dir).solar))


# --- reports ----------------------------------------------------------------------


def overview_region(spark: SparkSession, raw_dir: str, region: str = DEFAULT_REGION, start=None, end=None):
    return reports.overview(model(spark, raw_dir, start, end, region).daily, region, start, end)


def overview_all(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    return reports.overview(model(spark, raw_dir, start, end).daily, None, start, end)


def overview_by_region(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    return reports.overview_by_region(model(spark, raw_dir, start, end).daily, start, end)


def solar_daily(spark: SparkSession, raw_dir: str, region=None, start=None, end=None) -> DataFrame:
    return reports.solar_daily(model(spark, raw_dir, start, end, region).daily, region, start, end)


def weather_daily(spark: SparkSession, raw_dir: str, region=None, start=None, end=None) -> DataFrame:
    return reports.weather_daily(model(spark, raw_dir, start, end, region).daily, region, start, end)


def solar_hourly(spark: SparkSession, raw_dir: str, region: str = DEFAULT_REGION, date: str = DEFAULT_DAY):
    if date is None:
        raise ValueError("a date is required")
    return reports.solar_hourly(model(spark, raw_dir, date, date, region).aligned, region, date)


def sun_markers(spark: SparkSession, raw_dir: str, region: str = DEFAULT_REGION, date: str = DEFAULT_DAY):
    return reports.sun_markers(model(spark, raw_dir, date, date).sun, region, date)


def _month_window(start, end):
    """Dates whose month can pass a month-range filter on [start, end]."""
    lo = dt.date.fromisoformat(start) if isinstance(start, str) else start
    hi = dt.date.fromisoformat(end) if isinstance(end, str) else end
    first = lo.replace(day=1) if lo is not None else None
    if hi is not None:
        nxt = (hi.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        last = nxt - dt.timedelta(days=1)
    else:
        last = None
    return first, last


def _monthly(spark: SparkSession, raw_dir: str, start, end) -> DataFrame:
    first, last = _month_window(start, end)
    return model(spark, raw_dir, first, last).monthly


def solar_monthly(spark: SparkSession, raw_dir: str, region=None, start=None, end=None) -> DataFrame:
    return reports.solar_monthly(_monthly(spark, raw_dir, start, end), region, start, end)


def solar_comparison(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    m = model(spark, raw_dir, *_month_window(start, end))
    return reports.solar_comparison(m.monthly, m.regions, start, end)


def solar_comparison_long(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    return reports.solar_comparison_long(_monthly(spark, raw_dir, start, end), start, end)


def comparison_summary(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    # The report looks at the months from several sides; they are computed once.
    return reports.comparison_summary(cut_lineage(_monthly(spark, raw_dir, start, end)), start, end)


def daylight(spark: SparkSession, raw_dir: str, region=None, start=None, end=None) -> DataFrame:
    m = model(spark, raw_dir, start, end)
    return reports.daylight(m.sun, m.daily, region, start, end)


# --- regressions ------------------------------------------------------------------


def weather_correlation(spark: SparkSession, raw_dir: str, metric: str = "temperature", start=None, end=None):
    regression.check_metric(metric)
    m = model(spark, raw_dir, start, end)
    return regression.weather_correlation(m.daily, m.regions, metric, start, end)


def weather_scatter(spark: SparkSession, raw_dir: str, metric: str = "temperature", start=None, end=None):
    regression.check_metric(metric)
    return regression.weather_scatter(model(spark, raw_dir, start, end).daily, metric, start, end)


def weather_trendline(spark: SparkSession, raw_dir: str, metric: str = "temperature", start=None, end=None):
    regression.check_metric(metric)
    return regression.trendline(model(spark, raw_dir, start, end).daily, metric, start, end)


def daylight_correlation(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    m = model(spark, raw_dir, start, end)
    return regression.daylight_correlation(m.daily, m.regions, start, end)


def daylight_scatter(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    return regression.daylight_scatter(model(spark, raw_dir, start, end).daily, start, end)


def daylight_trendline(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    return regression.trendline(model(spark, raw_dir, start, end).daily, regression.DAY_LENGTH, start, end)


def correlation_matrix(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    m = model(spark, raw_dir, start, end)
    return regression.correlation_matrix(m.daily, m.regions, start, end)


def _stored_summary(spark: SparkSession, summary: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write a small summary table and return it as stored."""
    path = f"{_out(spark, out_dir, name)}/{name}"
    summary.write.parquet(path)
    return spark.read.schema(summary.schema).parquet(path)


def trailing_year_correlations(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store what fits need to know of each month, and fit every twelve months in a row from that alone."""
    stored = _stored_summary(spark, moments.monthly_moments(model(spark, raw_dir).daily), out_dir, "fit_moments")
    return moments.trailing_fits(stored)


def outlier_resistant_fits(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    m = model(spark, raw_dir, start, end)
    return robust.outlier_resistant_fits(m.daily, m.regions, start, end)


# --- hours at their current values ------------------------------------------------------


def _current_generation(m: WarehouseModel) -> DataFrame:
    return hours.current_generation(m.generation_records, m.feeds.grid_regions)


def generation_clock_offset(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = WarehouseModel.from_raw(feeds(spark, raw_dir))
    # The hours are summed and joined; the feed is read once for both.
    return hours.generation_clock_offset(cut_lineage(_current_generation(m)), m.sun)


def hourly_output_quantiles(spark: SparkSession, raw_dir: str, start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """Store a sketch of every month's hourly output, and take quantiles over a range of months from those alone."""
    m = WarehouseModel.from_raw(feeds(spark, raw_dir), *_month_window(start, end))
    stored = _stored_summary(spark, hours.output_sketches(_current_generation(m)), out_dir, "output_sketches")
    return hours.output_quantiles(stored, start, end)


def complete_sun_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = WarehouseModel.from_raw(feeds(spark, raw_dir))
    return estimates.complete_sun_times(cut_lineage(m.sun), m.feeds.grid_regions)


def day_ahead_forecast(spark: SparkSession, raw_dir: str, cutoff: str = "2026-02-05") -> DataFrame:
    day = dt.date.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    m = WarehouseModel.from_raw(feeds(spark, raw_dir), day - dt.timedelta(days=estimates.LEARNED_DAYS))
    return estimates.day_ahead_forecast(cut_lineage(_current_generation(m)), day)


def cloud_cover_effect(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = WarehouseModel.from_raw(feeds(spark, raw_dir))
    return hours.cloud_cover_effect(cut_lineage(_current_generation(m)), m.feeds.weather_reports, m.stations)


# --- quality ------------------------------------------------------------------------


def check_constraints(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return quality.check_constraints(m.regions, m.feeds.weather_stations, m.solar, m.weather_hourly, m.sun)


def table_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return quality.table_counts(warehouse_frames(m))


def warehouse_frames(m: WarehouseModel) -> dict[str, DataFrame]:
    """The seven warehouse tables of a model, by table name."""
    return {
        "regions": m.regions,
        "weather_stations": m.stations,
        "solar_generation": m.solar,
        "weather_hourly": m.weather_hourly,
        "sunrise_sunset": m.sun,
        "daily_summary": m.daily,
        "monthly_summary": m.monthly,
    }


def missing_sun_days(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    m = model(spark, raw_dir)
    return quality.missing_sun_days(m.sun, m.regions, start, end)


def missing_generation_hours(spark: SparkSession, raw_dir: str, start=None, end=None) -> DataFrame:
    m = model(spark, raw_dir)
    # Read the feed once; its bounds and its gaps both come from the distinct hours.
    hours = cut_lineage(m.solar.select("region", "period").distinct())
    return quality.missing_generation_hours(hours, m.regions, start, end)


def generation_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.generation_profile(_read_pages(feeds(spark, raw_dir).generation_pages))


def weather_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.weather_profile(feeds(spark, raw_dir).weather_reports)


def duplicate_generation_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_generation_rows(_read_pages(feeds(spark, raw_dir).generation_pages))


def latest_generation_values(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the generation pages into the table of current values in ``out_dir`` and return that table."""
    records = _read_pages(feeds(spark, raw_dir).generation_pages)
    return warehouse.merge_latest_values(spark, _out(spark, out_dir, "latest-values"), records)


def summary_completeness(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.summary_completeness(model(spark, raw_dir).daily)


def hourly_generation_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.hourly_generation_profile(model(spark, raw_dir).solar)


def station_hour_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return quality.station_hour_coverage(m.weather_hourly, m.stations)


def region_weather_hourly(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return rollups.region_weather_hourly(m.weather_hourly, m.stations)


def generation_sun_alignment(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return generation.generation_sun_alignment(m.solar, m.sun)


def daily_generation_outliers(spark: SparkSession, raw_dir: str, factor: float = 3.0) -> DataFrame:
    return generation.daily_generation_outliers(model(spark, raw_dir).solar, factor)


def restated_daily_generation(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = WarehouseModel.from_raw(feeds(spark, raw_dir))
    return generation.restated_daily_generation(m.generation_records, m.feeds.grid_regions)


def year_over_year_generation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return generation.year_over_year_generation(restated_daily_generation(spark, raw_dir))


def expected_generation(spark: SparkSession, raw_dir: str, cutoff: str = "2026-02-12") -> DataFrame:
    day = dt.date.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    m = WarehouseModel.from_raw(feeds(spark, raw_dir), day - dt.timedelta(days=generation.BASELINE_DAYS))
    restated = generation.restated_daily_generation(m.generation_records, m.feeds.grid_regions)
    return generation.expected_generation(m.daily, restated, day)


def nearest_weather_station(spark: SparkSession, raw_dir: str) -> DataFrame:
    f = feeds(spark, raw_dir)
    return dimensions.nearest_weather_station(f.grid_regions, f.weather_stations)


def refetch_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return quality.refetch_plan(m.solar, m.weather_hourly, m.sun, m.regions, m.stations)


def approx_feed_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.approx_feed_coverage(model(spark, raw_dir).solar)


# --- staging, exports and loads (these write files) -------------------------------------


# Where a staged feed's profile is stored, inside its output folder.
SUMMARY_FOLDER = "_profile"


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or scratch_dir(spark, label)


def stage_generation_feed(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, respondents=None, fuel="SUN", start=None, end=None
) -> DataFrame:
    """Write the staged hourly generation CSV and return its rows; the feed's profile is stored beside it."""
    f = feeds(spark, raw_dir)
    out = _out(spark, out_dir, "stage-generation")
    staged = staging.stage_generation_feed(f.generation_pages, f.grid_regions, out, respondents, fuel, start, end)
    staged.summary.write.parquet(f"{out}/{SUMMARY_FOLDER}")
    return staged.rows


def stage_weather_feed(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one pruned, sorted weather CSV per region and return the staged rows; the feed's profile is stored beside them."""
    out = _out(spark, out_dir, "stage-weather")
    staged = staging.stage_weather_feed(feeds(spark, raw_dir).weather_reports, out)
    staged.summary.write.parquet(f"{out}/{SUMMARY_FOLDER}")
    return staged.rows


def stage_sun_feed(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one sun-time CSV per region (warning about missing days) and return the staged rows."""
    f = feeds(spark, raw_dir)
    staged = staging.stage_sun_feed(f.sun_replies, f.grid_regions, _out(spark, out_dir, "stage-sun"))
    return staged.rows


def export_daily_records(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily report of all regions as JSON lines; return the written records."""
    docs = exports.daily_records(model(spark, raw_dir).daily)
    return exports.export(docs, _out(spark, out_dir, "export-daily"))


def export_hourly_documents(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one hourly-explorer document per region-day as JSON lines; return the written documents."""
    m = model(spark, raw_dir)
    return exports.export(exports.hourly_documents(m.aligned, m.sun), _out(spark, out_dir, "export-hourly"))


def export_correlation_documents(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, metric: str = "temperature", start=None, end=None
) -> DataFrame:
    """Write one fit-with-points document per region as JSON lines; return the written documents."""
    regression.check_metric(metric)
    m = model(spark, raw_dir, start, end)
    docs = exports.correlation_documents(m.daily, m.regions, metric, start, end)
    return exports.export(docs, _out(spark, out_dir, "export-correlation"))


def export_dashboard_documents(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, start=None, end=None, zero_as_null: bool = True
) -> DataFrame:
    """Write one dashboard document per region as JSON lines; return the written documents."""
    m = model(spark, raw_dir)
    docs = exports.dashboard_documents(m.regions, m.daily, m.monthly, start, end, zero_as_null)
    return exports.export(docs, _out(spark, out_dir, "export-dashboard"))


def build_warehouse(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw tables into a warehouse folder; return the seven tables' row counts."""
    return warehouse.build_warehouse(spark, feeds(spark, raw_dir), _out(spark, out_dir, "warehouse"))
