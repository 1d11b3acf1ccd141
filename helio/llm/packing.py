"""Packing documents into training sequences of several permitted lengths.

Variable-capacity best fit: pieces go, longest first, into the open sequence that
they fill best; when none fits, a new sequence of the least cost per word is
opened; at the end every sequence shrinks to the smallest permitted length that
holds its contents.  Every range of lengths to open is tried, so short pieces may
share a longer sequence, and the cheapest packing kept.  Shards of documents are
packed independently.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helio.llm.shared import stored, word_count

CAPACITIES = (512, 1024, 2048, 4096)
# Cost of a sequence: its length, plus its attention (growing with the square), plus a fixed part.
ATTENTION = 1 / 16384
FIXED = 16.0
# Documents packed together by one task.
SHARD_ROWS = 4096


def sequence_cost(capacity: int) -> float:
    """Relative training cost of one sequence of ``capacity`` words."""
    return FIXED + capacity + ATTENTION * capacity * capacity


def opening_rules(sizes: Sequence[int]) -> list[tuple[int, ...]]:
    """Distinct ways to open sequences: for a piece that needs ``sizes[i]``, the length to open is at place i.

    Each way opens the least cost per word within a range of lengths; a piece above the range gets what it needs.
    """
    rules = []
    for least in sizes:
        for most in sizes[sizes.index(least) :]:
            within = [[c for c in sizes if max(least, need) <= c <= most] or [max(least, need)] for need in sizes]
            rules.append(tuple(min(choice, key=lambda c: (sequence_cost(c) / c, c)) for choice in within))
    return list(dict.fromkeys(rules))


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` (descending, none above the largest capacity).

    Returns each piece's sequence number and each sequence's final capacity.
    """
    sizes = sorted(set(capacities))
    best = None
    for rule in opening_rules(sizes):
        room: list[tuple[int, int]] = []
        limit: list[int] = []
        into = np.empty(len(lengths), np.int64)
        for i, length in enumerate(lengths):
            at = bisect_left(room, (length, -1))
            if at < len(room):
                left, number = room.pop(at)
            else:
                left, number = rule[bisect_left(sizes, length)], len(limit)
                limit.append(left)
            into[i] = number
            if left > length:
                insort(room, (left - length, number))
        filled = np.bincount(into, weights=np.asarray(lengths, float), minlength=len(limit)).astype(np.int64)
        final = np.asarray(sizes)[np.searchsorted(sizes, filled)] if len(limit) else np.zeros(0, np.int64)
        cost = sum(map(sequence_cost, final.tolist()))
        if best is None or cost < best[0]:
            best = cost, into, final
    return best[1], best[2]


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Place every word of every document into a sequence.

    Returns one row per piece: the id, ``text_hash`` (``xxhash64`` of the whole text,
    which tells texts with the same id or none apart), ``copy`` (numbering rows that
    repeat both), ``piece`` and ``start_word`` (its place in the document), ``n_words``,
    ``sequence``, ``position`` (where it begins in the sequence) and ``capacity``.
    Documents longer than the largest capacity are cut into full pieces and a rest,
    so no word is lost.  Texts without words take no room and give no row.  Reruns
    give the same packing.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), word_count(F.col(text_col)).alias("words")).where("words > 0")
    counted = stored(sizes.groupBy("id", "text_hash", "words").agg(F.count("*").alias("copies")), "sizes")
    shards = max(1, -(-(counted.agg(F.sum("copies")).first()[0] or 0) // SHARD_ROWS))
    largest = max(capacities)
    id_type = docs.schema[id_col].dataType.simpleString()
    dealt = counted.select("id", "text_hash", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"), "words").withColumn(
        "shard", F.pmod(F.xxhash64("id", "text_hash", "copy"), F.lit(shards))
    )

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["words", "id", "text_hash", "copy"], ascending=[False, True, True, True], ignore_index=True)
        words = frame["words"].to_numpy()
        pieces = -(-words // largest)
        row = np.repeat(np.arange(len(frame)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(words[row] - piece * largest, largest)
        order = np.argsort(-length, kind="stable")
        row, piece, length = row[order], piece[order], length[order]
        into, capacity = best_fit(length.tolist(), capacities)
        by_sequence = np.argsort(into, kind="stable")
        before = np.cumsum(length[by_sequence]) - length[by_sequence]
        first = np.searchsorted(into[by_sequence], into[by_sequence])
        position = np.empty(len(row), np.int64)
        position[by_sequence] = before - before[first] if len(row) else before
        return pd.DataFrame({
            "id": frame["id"].to_numpy()[row], "text_hash": frame["text_hash"].to_numpy()[row], "copy": frame["copy"].to_numpy()[row], "piece": piece, "start_word": piece * largest, "n_words": length,
            "sequence": frame["shard"].to_numpy()[row] * (1 << 32) + into, "position": position, "capacity": capacity[into],
        })

    columns = f"id {id_type}, text_hash long, copy long, piece long, start_word long, n_words long, sequence long, position long, capacity long"
    return dealt.groupBy("shard").applyInPandas(place, columns).withColumnRenamed("id", id_col)


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """The packing of the whole ``documents`` table."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
