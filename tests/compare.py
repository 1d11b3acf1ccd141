"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("grid_regions", "weather_stations", "generation_pages", "weather_reports", "sun_replies")


def duckdb_over(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``raw_dir`` registered as views."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(raw_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows_of(records, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in records), key=repr)


def diff(spark_rows, sql_rows, places: int = 6, show: int = 5) -> str | None:
    """None when both sides hold the same multiset of rows, else a short description."""
    a, b = rows_of(spark_rows, places), rows_of(sql_rows, places)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:show]
    only_b = list((cb - ca).elements())[:show]
    return f"spark {len(a)} rows, sql {len(b)} rows\nonly spark: {only_a}\nonly sql: {only_b}"
