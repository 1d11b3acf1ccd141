"""Tables under one folder that change together or not at all.

Data folders are written once and never rewritten.  A small numbered file lists
which of them make up each table; writing the next number publishes every change of
a run at once.  A run that stops before that leaves the tables as they were, and can
simply run again.

    <root>/<table>/load=<id>/<partition column>=<value>/*.parquet
    <root>/_versions/<number>.json

One run may write to a folder at a time; readers are never disturbed.  Folders that
no version names any more can be removed by whoever looks after the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from helio.sources.files import list_names, path_exists, publish_text, read_text, remove_own_folder

VERSIONS = "_versions"


def is_versioned(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` holds published tables."""
    return path_exists(spark, f"{root.rstrip('/')}/{VERSIONS}")


class TableSet:
    """The tables of a folder as last published, plus this run's own changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: list[str] = []
        self._new_root = not path_exists(spark, self.root)
        numbers = [int(n.removesuffix(".json")) for n in list_names(spark, f"{self.root}/{VERSIONS}") if n.endswith(".json")]
        self._number = max(numbers, default=0)
        state = json.loads(read_text(spark, self._file(self._number))) if numbers else {"tables": {}, "batches": {}}
        self._tables: dict[str, dict] = state["tables"]
        # Last batch taken in from each stream.
        self.batches: dict[str, int] = state["batches"]

    def _file(self, number: int) -> str:
        return f"{self.root}/{VERSIONS}/{number:010d}.json"

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def _frame(self, name: str, folders: list[str]) -> DataFrame:
        schema = T.StructType.fromJson(self._tables[name]["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = f"{self.root}/{name}"
        rows = self.spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{f}" for f in folders])
        return rows.select(*schema.names)

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """A table, or only those of its partitions that ``parts`` names."""
        held = self._tables[name]["parts"]
        wanted = held if parts is None else [p for p in parts if p in held]
        return self._frame(name, [f"{load}/{part}".rstrip("/") for part in wanted for load in held[part]])

    def pieces(self, name: str, part: str) -> int:
        """Number of loads that a partition is spread over."""
        return len(self._tables[name]["parts"].get(part, []))

    def parts(self, name: str) -> list[str]:
        return list(self._tables[name]["parts"])

    def _write(self, name: str, df: DataFrame, by: str | None) -> tuple[str, list[str]]:
        load = f"load=v{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{name}/{load}"
        self._own.append(path)
        (df.write.partitionBy(by) if by else df.write).parquet(path)
        known = self._tables.setdefault(name, {"parts": {}})
        known["schema"] = json.loads(df.schema.json())
        return load, [n for n in list_names(self.spark, path) if n.startswith(f"{by}=")] if by else [""]

    def append(self, name: str, df: DataFrame, by: str | None = None) -> tuple[DataFrame, list[str]]:
        """Add rows to a table; return them as stored, and the partitions they fell in."""
        load, parts = self._write(name, df, by)
        for part in parts:
            self._tables[name]["parts"].setdefault(part, []).append(load)
        return self._frame(name, [f"{load}/{part}".rstrip("/") for part in parts]), parts

    def replace(self, name: str, df: DataFrame, by: str | None = None, parts: Iterable[str] | None = None) -> None:
        """Replace a whole table, or only the partitions ``parts``, which may be read by ``df``."""
        load, written = self._write(name, df, by)
        held = self._tables[name]["parts"]
        for part in list(held) if parts is None else parts:
            held.pop(part, None)
        held.update({part: [load] for part in written})

    def publish(self) -> None:
        """Make all changes of this run visible at once."""
        publish_text(self.spark, self._file(self._number + 1), json.dumps({"tables": self._tables, "batches": self.batches}))
        self._number += 1
        self._own, self._new_root = [], False

    def discard(self) -> None:
        """Remove what this run wrote and did not publish."""
        for path in [self.root] if self._new_root and self._own else self._own:
            remove_own_folder(self.spark, path)
        self._own = []
