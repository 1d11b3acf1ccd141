"""Helpers the text operations share: stored intermediate tables, word rules, connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helio.session import scratch_dir

# Words are runs of anything but space, tab, newline, vertical tab, form feed and return.
WORD_BREAKS = " \t\n\x0b\x0c\r"
WORD_BREAK_PATTERN = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    The plan behind it runs a single time, later steps know its size, and a
    lost executor costs a re-read instead of a recomputation.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null, empty or blank text."""
    trimmed = F.btrim(text, F.lit(WORD_BREAKS))
    words = F.size(F.split(trimmed, WORD_BREAK_PATTERN)).cast("long")
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit(0).cast("long")).otherwise(words)


def whole_groups(frames: Iterable[pd.DataFrame], keys: list[str], rows: int) -> Iterator[pd.DataFrame]:
    """Regroup a key-sorted stream into frames of at least ``rows`` rows that never split a key.

    Memory stays at ``rows`` plus the largest group plus one incoming frame.
    """
    waiting: list[pd.DataFrame] = []
    held = 0
    for frame in frames:
        if frame.empty:
            continue
        waiting.append(frame)
        held += len(frame)
        if held < rows:
            continue
        block = pd.concat(waiting, ignore_index=True)
        last = block[keys].iloc[-1]
        tail = (block[keys] == last).all(axis=1).to_numpy()
        cut = len(block) - int(tail[::-1].argmin()) if not tail.all() else 0
        if cut:
            yield block.iloc[:cut].reset_index(drop=True)
        waiting, held = [block.iloc[cut:]], len(block) - cut
    if held:
        yield pd.concat(waiting, ignore_index=True)


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the rows ``a`` and ``b`` pairwise; ``root`` keeps the lowest row of each set."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of the graph whose edges are the long columns ``a`` and ``b``.

    Returns one row per node that has an edge: ``node`` and ``component``, a
    label equal exactly for connected nodes.  Each round gives every node a
    fresh pseudo-random rank (``xxhash64`` of one long never collides), merges
    it into its lowest-ranked neighbour and keeps the edges between merged
    nodes, so the number of rounds grows with the logarithm of the graph and
    no component is gathered in one place.
    """
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    members = None
    while True:
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        merged = stored(
            ends.groupBy("a").agg(F.min(F.xxhash64("b")).alias("low")).select(F.col("a").alias("old"), F.least(F.xxhash64("a"), "low").alias("new")),
            "merged",
        )
        if members is None:
            members = merged.select(F.col("old").alias("node"), F.col("new").alias("component"))
        else:
            members = stored(
                members.join(merged, members["component"] == merged["old"], "left").select(
                    "node", F.coalesce("new", F.xxhash64("component")).alias("component")
                ),
                "members",
            )
        left = merged.select(F.col("old").alias("a"), F.col("new").alias("na"))
        right = merged.select(F.col("old").alias("b"), F.col("new").alias("nb"))
        edges = stored(
            edges.join(left, "a").join(right, "b").where("na <> nb").select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b")).distinct(),
            "edges",
        )
        if edges.isEmpty():
            return members


def text_slices(texts: Iterable[str | None], chars: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Group consecutive texts into lists of about ``chars`` characters, each with its first row."""
    held: list[str] = []
    size, first = 0, 0
    for row, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= chars:
            yield first, held
            held, size, first = [], 0, row + 1
    if held:
        yield first, held


def bucket_of(key: Column, buckets: int) -> Column:
    """A fixed bucket from 0 for every key, by the CRC-32 of its text; null keys have none."""
    return F.crc32(key.cast("string").cast("binary")) % buckets
