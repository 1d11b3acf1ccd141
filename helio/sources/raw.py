"""Access to the five raw input tables of the warehouse."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from helio.schemas import RAW_TABLES


def raw_path(raw_dir: str, name: str) -> str:
    """Location of a raw table: ``<raw_dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(raw_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Lazily scan one raw table.  Column pruning and filters reach the Parquet scan."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}; expected one of {RAW_TABLES}")
    return spark.read.parquet(raw_path(raw_dir, name))


@dataclass(frozen=True)
class RawFeeds:
    """The raw inputs of one load: two dimensions and three feeds, as lazy DataFrames."""

    grid_regions: DataFrame
    weather_stations: DataFrame
    generation_pages: DataFrame
    weather_reports: DataFrame
    sun_replies: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, raw_dir: str) -> RawFeeds:
        return cls(*(read_raw(spark, raw_dir, name) for name in RAW_TABLES))

    def replace(self, **tables: DataFrame) -> RawFeeds:
        current = {name: getattr(self, name) for name in RAW_TABLES}
        current.update(tables)
        return RawFeeds(**current)
