"""Feed profiles, data-quality checks, gap listings and row counts.

All checks are aggregates: per-table ``count_if`` rules combined map-side,
key uniqueness via a grouped count, foreign-key rules via anti joins.  No rows
are collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helio.functions import exact_avg, exact_sum, parse_seconds, py_round
from helio.operators.cleaning import SOLAR_FUEL, has_hourly_data
from helio.schemas import DAILY_COLUMNS, WAREHOUSE_TABLES
from helio.session import cut_lineage


def _rules(table: str, df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate boolean violation rules over ``df`` in one aggregate; one row per rule."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name in rules])
    return agg.select(F.lit(table).alias("table"), F.inline(rows))


def _duplicates(table: str, rule: str, df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL ``key`` value occurs more than once."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("v"))
    return total.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"), F.col("v").alias("violations"))


def _orphans(table: str, rule: str, df: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose ``key`` is not a value of ``parent_key`` (NULL keys included)."""
    codes = parent.select(F.col(parent_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    orphans = df.select(key).join(codes, key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table"), F.lit(rule).alias("rule"), "violations"
    )


def _all_rules(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "rule", F.col("violations").cast("bigint"))


def check_facts(regions: DataFrame, stations: DataFrame, solar: DataFrame, hourly: DataFrame, sun: DataFrame) -> DataFrame:
    """Violations of the fact tables' rules, one row per (table, rule).

    The facts may be all rows or only those about to be added: each rule judges a row by
    itself or against the keys of ``regions`` (code) and ``stations`` (station_code).
    """
    return _all_rules([
        _rules(
            "solar_generation",
            solar,
            {"period_not_null": F.col("period").isNull(), "value_not_null": F.col("value_mwh").isNull()},
        ),
        _orphans("solar_generation", "region_exists", solar, "region", regions, "code"),
        _rules(
            "weather_hourly",
            hourly,
            {
                "hour_not_null": F.col("hour").isNull(),
                "wind_direction_length": F.length("wind_direction") > 10,
            },
        ),
        _orphans("weather_hourly", "station_exists", hourly, "station_code", stations, "station_code"),
        _rules(
            "sunrise_sunset",
            sun,
            {
                "values_not_null": F.col("date").isNull()
                | F.col("sunrise").isNull()
                | F.col("sunset").isNull()
                | F.col("day_length_seconds").isNull()
            },
        ),
        _orphans("sunrise_sunset", "region_exists", sun, "region", regions, "code"),
    ])


def check_constraints(
    regions: DataFrame,
    raw_stations: DataFrame,
    solar: DataFrame,
    hourly: DataFrame,
    sun: DataFrame,
) -> DataFrame:
    """Violations of the warehouse tables' not-null, unique, length and foreign-key rules.

    One row per (table, rule), zeros included.  ``regions`` has code and
    name; ``raw_stations`` is the station list as given.
    """
    dimensions = _all_rules([
        _rules(
            "regions",
            regions,
            {
                "code_not_null": F.col("code").isNull(),
                "code_length": F.length("code") > 10,
                "name_not_null": F.col("name").isNull(),
                "name_length": F.length("name") > 100,
            },
        ),
        _duplicates("regions", "code_unique", regions, "code"),
        _rules(
            "weather_stations",
            raw_stations,
            {
                "station_code_not_null": F.col("station_code").isNull(),
                "station_code_length": F.length("station_code") > 20,
                "name_not_null": F.col("name").isNull(),
                "name_length": F.length("name") > 100,
                "position_not_null": F.col("latitude").isNull() | F.col("longitude").isNull(),
            },
        ),
        _duplicates("weather_stations", "station_code_unique", raw_stations, "station_code"),
        _orphans("weather_stations", "region_exists", raw_stations, "region_code", regions, "code"),
    ])
    return dimensions.unionByName(check_facts(regions, raw_stations, solar, hourly, sun))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of the seven warehouse tables, one row each, repeats counted."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name in WAREHOUSE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- gaps -------------------------------------------------------------------------


def _hour_lit(value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.strptime(value, "%Y-%m-%dT%H")
    return F.lit(value).cast("timestamp_ntz")


def missing_generation_hours(solar: DataFrame, regions: DataFrame, start=None, end=None) -> DataFrame:
    """Each region code and whole hour in [start, end] without a solar row of that region and period.

    The bounds default to the earliest and latest period of the solar fact.
    The hour grid is generated per region and day (spread across tasks by a
    repartition on region and day), expanded to hours inside each task, and
    compared with the solar keys by a shuffled anti join.
    """
    lo = _hour_lit(start) if start is not None else solar.select(F.min("period")).scalar()
    hi = _hour_lit(end) if end is not None else solar.select(F.max("period")).scalar()
    codes = regions.select(F.col("code").alias("region")).distinct()
    days = codes.select(
        "region", F.explode(F.sequence(F.to_date(lo), F.to_date(hi))).alias("day")
    ).repartition("region", "day")
    hours = days.select(
        "region",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(23)),
                lambda h: F.make_timestamp_ntz(
                    F.year("day"), F.month("day"), F.dayofmonth("day"), h, F.lit(0), F.lit(0)
                ),
            )
        ).alias("hour"),
    ).filter((F.col("hour") >= lo) & (F.col("hour") <= hi))
    present = solar.select("region", F.col("period").alias("hour")).filter(F.col("hour").isNotNull())
    return hours.join(present, ["region", "hour"], "left_anti")


def missing_sun_days(sun: DataFrame, regions: DataFrame, start=None, end=None) -> DataFrame:
    """Each region code and date in [start, end] without a clean sun-time row.

    The bounds default to the earliest and latest date among all sun rows, which are read once.
    """
    sun = cut_lineage(sun.select("region", "date").distinct())
    lo = F.lit(start).cast("date") if start is not None else sun.select(F.min("date")).scalar()
    hi = F.lit(end).cast("date") if end is not None else sun.select(F.max("date")).scalar()
    codes = regions.select(F.col("code").alias("region")).distinct()
    # A sequence runs backwards when its start lies after its end; no date is then in the range.
    days = codes.select("region", F.explode(F.sequence(lo, hi)).alias("date")).where((F.col("date") >= lo) & (F.col("date") <= hi))
    return days.join(sun.select("region", "date"), ["region", "date"], "left_anti")


def _gaps(present: DataFrame, codes: DataFrame, low: Column, high: Column) -> DataFrame:
    """Unbroken runs of missing numbers per code within [low, high]: code, first, last and missing.

    ``present`` holds (code, n).  A gap lies between neighbours that are more than one
    apart, so the missing numbers themselves are never listed.
    """
    codes = codes.toDF("code").distinct()
    edges = codes.select("code", F.explode(F.array(low - 1, high + 1)).alias("n"))
    known = present.join(codes, "code", "left_semi").select("code", "n").unionByName(edges).filter(F.col("n").isNotNull()).distinct()
    following = F.lead("n").over(Window.partitionBy("code").orderBy("n"))
    return (
        known.withColumn("following", following)
        .filter(F.col("following") > F.col("n") + 1)
        .select("code", (F.col("n") + 1).alias("first"), (F.col("following") - 1).alias("last"))
        .withColumn("missing", (F.col("last") - F.col("first") + 1).cast("long"))
    )


def refetch_plan(solar: DataFrame, hourly: DataFrame, sun: DataFrame, regions: DataFrame, stations: DataFrame) -> DataFrame:
    """The ranges to request again from each feed, one row per unbroken gap.

    Generation and weather gaps are counted in hours, sun-time gaps in dates.  Each
    feed is judged from its own first to its own last hour or date.
    """

    def plan(feed: str, rows: DataFrame, code: str, time: str, codes: DataFrame, per_day: int) -> DataFrame:
        number = F.unix_date(F.col(time).cast("date")) * per_day + (F.hour(time) if per_day == 24 else 0)
        # The feed is read once; its bounds and its gaps both come from the distinct hours or dates.
        present = cut_lineage(rows.select(F.col(code).alias("code"), number.alias("n")).distinct())
        gaps = _gaps(present, codes, present.select(F.min("n")).scalar(), present.select(F.max("n")).scalar())
        hours = 24 // per_day

        def clock(n: str) -> Column:
            return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col(n) * hours)

        return gaps.select(F.lit(feed).alias("feed"), "code", clock("first").alias("first"), clock("last").alias("last"), "missing")

    return (
        plan("generation", solar, "region", "period", regions.select("code"), 24)
        .unionByName(plan("sun", sun, "region", "date", regions.select("code"), 1))
        .unionByName(plan("weather", hourly, "station_code", "hour", stations.select("station_code"), 24))
    )


# --- feed profiles ------------------------------------------------------------------


def generation_profile(records: DataFrame) -> DataFrame:
    """Per respondent and name over SUN records: numeric count, sum and mean, and the feed's period span.

    ``first_period`` and ``last_period`` span every SUN record of every
    respondent and are the same on each row.  They come from the respondents'
    own spans, so the records are read once.
    """
    sun = records.filter(F.col("fueltype") == SOLAR_FUEL)
    per_respondent = cut_lineage(
        sun.groupBy("respondent", "respondent_name").agg(
            F.count("value").alias("value_count"),
            exact_sum("value").alias("value_sum"),
            exact_avg("value").alias("value_mean"),
            F.min("period").alias("first"),
            F.max("period").alias("last"),
        )
    )
    first, last = per_respondent.select(F.min("first")).scalar(), per_respondent.select(F.max("last")).scalar()
    return per_respondent.drop("first", "last").select("*", first.alias("first_period"), last.alias("last_period"))


def weather_profile(reports: DataFrame) -> DataFrame:
    """Per region file: raw rows, rows with hourly data, and the span of those rows."""
    kept = has_hourly_data()
    when_kept = F.when(kept, parse_seconds("DATE"))
    return reports.groupBy("region").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(kept).alias("kept_rows"),
        F.min(when_kept).alias("first_kept"),
        F.max(when_kept).alias("last_kept"),
    )


def duplicate_generation_rows(records: DataFrame) -> DataFrame:
    """Respondent-fuel-hours delivered more than once: records, distinct pages, distinct numeric values."""
    return (
        records.groupBy("respondent", "fueltype", "period")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("page_id").alias("pages"),
            F.count_distinct("value").alias("distinct_values"),
        )
        .filter(F.col("records") > 1)
    )


def latest_generation_values(records: DataFrame) -> DataFrame:
    """Current value per respondent, fuel and hour from the most recently received page.

    The page with the latest ``received_at`` (greatest ``page_id`` among
    equal times) decides alone; its largest numeric value is the value, NULL
    when none of its records is a number.  One ``max`` over a struct
    ordered (received_at, page_id, value) does it in a single partial
    aggregate: NULL values sort lowest within the page.
    """
    latest = F.max(F.struct("received_at", "page_id", "value"))
    return (
        records.groupBy("respondent", "fueltype", "period")
        .agg(latest.alias("_l"))
        .select(
            "respondent",
            "fueltype",
            "period",
            F.col("_l.value").alias("value"),
            F.col("_l.received_at").alias("received_at"),
            F.col("_l.page_id").alias("page_id"),
        )
    )


def summary_completeness(daily: DataFrame) -> DataFrame:
    """Per region and month: daily rows, days without temperature, without sun times, with zero output."""
    return daily.groupBy("region", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("avg_temperature").isNull()).alias("days_without_temperature"),
        F.count_if(F.col("day_length_seconds").isNull()).alias("days_without_sun"),
        F.count_if(F.col("total_mwh") == 0).alias("days_zero_generation"),
    )


# Relative standard deviation of the distinct-hours sketch (about 1%).
COVERAGE_RSD = 0.01


def approx_feed_coverage(solar: DataFrame) -> DataFrame:
    """Per region: exact solar row count and a HyperLogLog estimate of its distinct hours.

    The sketch is mergeable, so the estimate is one partial-then-final
    aggregate with fixed memory per region however many rows it covers.
    """
    return solar.groupBy("region").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("period", COVERAGE_RSD).cast("double").alias("hours"),
    )


# Relative difference below which two loads' numbers count as equal.
SAME_NUMBER = 1e-9


def daily_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """What differs between two loads' daily summaries, one row per changed region-day.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns`` names the
    columns that differ in a changed row, in the summary's order.
    """
    keys, kinds = ["region", "date"], dict(current.dtypes)
    before = previous.select(*keys, F.struct(*DAILY_COLUMNS).alias("old"))
    rows = before.join(current.select(*keys, F.struct(*DAILY_COLUMNS).alias("new")), keys, "full")

    def differs(name: str) -> Column:
        old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
        same = F.equal_null(old, new)
        if kinds[name] == "double":
            same = same | F.coalesce(F.abs(old - new) < SAME_NUMBER * F.greatest(F.abs(old), F.abs(new)), F.lit(False))
        return ~same

    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    names = F.array_compact(F.array(*[F.when(both & differs(c), F.lit(c)) for c in DAILY_COLUMNS if c not in keys]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("changed_columns") > 0, "changed")
    return rows.withColumn("changed_columns", names).withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *keys, "change", "changed_columns", F.col("old.total_mwh").alias("previous_mwh"), F.col("new.total_mwh").alias("current_mwh")
    )


def station_hour_coverage(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Per known station and month: hours with a report, hours in the month, and their ratio.

    ``hourly`` is the station-hour weather table, ``stations`` the station
    dimension.  Every month from the first to the last report of any known station
    counts, so a station that is silent for a whole month shows with ratio 0.  The
    ratio (4 places) shows which stations leave gaps that turn into NULL weather in
    the daily summary.
    """
    dim = stations.select("region", "station_code")
    month = F.trunc(F.col("hour").cast("date"), "month")
    found = hourly.join(dim, "station_code", "left_semi").groupBy("station_code", month.alias("month")).agg(F.count(F.lit(1)).alias("found"))
    # Read the reports once; the months' bounds come from the same counts.
    reported = cut_lineage(found)
    lo, hi = reported.select(F.min("month")).scalar(), reported.select(F.max("month")).scalar()
    all_months = dim.select("*", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    hours_in_month = (F.dayofmonth(F.last_day("month")) * 24).cast("bigint")
    hours_reported = F.coalesce("found", F.lit(0).cast("bigint"))
    return all_months.join(reported, ["station_code", "month"], "left").select(
        "region",
        "station_code",
        "month",
        hours_reported.alias("hours_reported"),
        hours_in_month.alias("hours_in_month"),
        py_round(hours_reported / hours_in_month, 4).alias("coverage"),
    )
