"""Saved replies of the sun-time API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helio.schemas import SUN_RESULT_FIELDS


def ok_replies(replies: DataFrame) -> DataFrame:
    """Replies whose status is exactly ``OK`` and that carry results; repeats stay."""
    return replies.filter((F.col("status") == "OK") & F.col("results").isNotNull())


def read_sun_responses(replies: DataFrame) -> DataFrame:
    """Successful replies as text: region, request date and the ten result fields.

    Timestamps stay exactly as given, the day length becomes its decimal
    integer text, and a missing field becomes the empty string.
    """
    fields = [
        F.coalesce(F.col(f"results.{name}").cast("string"), F.lit("")).alias(name) for name in SUN_RESULT_FIELDS
    ]
    return ok_replies(replies).select("region", "date", *fields)
