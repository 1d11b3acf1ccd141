"""Saved pages of the hourly generation API, flattened to one row per record.

A page holds a bounded array of records (the API's page size), so flattening
is a per-row ``inline`` inside the scan stage: no shuffle, and the work splits
across as many tasks as there are page row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helio.functions import parse_hour, parse_number


# Record fields of a page and the column each becomes when flattened.
RECORD_FIELDS = {
    "period": "period_text",
    "respondent": "respondent",
    "respondent-name": "respondent_name",
    "fueltype": "fueltype",
    "type-name": "type_name",
    "value": "value_text",
    "value-units": "value_units",
}

# The record fields the solar fact is built from.
SOLAR_FIELDS = ("period", "respondent", "fueltype", "value")


def flatten_generation_pages(pages: DataFrame, fields=tuple(RECORD_FIELDS)) -> DataFrame:
    """One row per record of every page, repeats included, record fields as raw text.

    Columns: page_id, received_at, then the requested record fields under
    their flat names (period_text, respondent, respondent_name, fueltype,
    type_name, value_text, value_units).  The records are rebuilt from the
    per-field arrays (``data.period``, ``data.value`` ...), so the Parquet
    scan reads only the requested fields of the nested records.  A page with
    an empty or NULL data array gives no rows.
    """
    zipped = F.arrays_zip(*[F.col(f"data.`{f}`") for f in fields])
    flat = pages.select("page_id", "received_at", F.inline(zipped))
    return flat.toDF("page_id", "received_at", *[RECORD_FIELDS[f] for f in fields])


def type_generation_records(flat: DataFrame) -> DataFrame:
    """Give flattened records their types: ``period`` as the hour, ``value`` as a number or NULL."""
    return flat.select(
        "page_id",
        "received_at",
        parse_hour("period_text").alias("period"),
        "respondent",
        "respondent_name",
        "fueltype",
        "type_name",
        parse_number("value_text").alias("value"),
        "value_units",
    )


def read_generation_pages(pages: DataFrame) -> DataFrame:
    """Flatten saved generation pages into one typed row per record.

    Keeps each record's page id and fetch time; filters nothing out.
    """
    return type_generation_records(flatten_generation_pages(pages))
