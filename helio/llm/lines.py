"""Removing lines that many documents share, with two Bloom filters.

A first pass hashes every line into two filters: one for hashes seen once, one
for hashes seen again.  Only lines that the second filter suspects are shuffled,
to be confirmed by their exact text and to choose the document that keeps them.
A false suspicion costs a little shuffling and never a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helio.llm.shared import WORD_BREAKS, free_name, stored

MIN_CHARS = 20
MIN_DOCUMENTS = 3
# Size of each filter in bits: 32 MB, whatever the input.  A fuller filter suspects more lines.
FILTER_BITS = 28
# Each filter is built in this many parts (2**6), one per hash prefix.
PART_BITS = 6
# Line hashes gathered before they are sent on.
BATCH_HASHES = 1 << 20


def line_key(line: str) -> str:
    """The text by which lines are compared: outer blanks stripped, A-Z in lower case."""
    return line.strip(WORD_BREAKS).encode("utf-8", "replace").lower().decode("utf-8")


def _keys(text: str | None, min_chars: int) -> dict[int, str]:
    """The distinct keys of a text that are long enough, by hash."""
    found = {}
    for line in (text or "").split("\n"):
        if len(line) >= min_chars:
            key = line_key(line)
            if len(key) >= min_chars:
                found[xxhash.xxh64_intdigest(key)] = key
    return found


def _probes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that a hash sets inside its part of the filter."""
    mask = np.uint64((1 << (FILTER_BITS - PART_BITS)) - 1)
    return hashes & mask, (hashes >> np.uint64(28)) & mask


def _at_most_twice(hashes: np.ndarray) -> np.ndarray:
    values, counts = np.unique(hashes, return_counts=True)
    return np.concatenate([values, values[counts > 1]])


def _seen_again(docs: DataFrame, text_col: str, min_chars: int) -> np.ndarray:
    """The filter of line hashes that occur in more than one row, as booleans by part and bit."""

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def parts(held: list[int]) -> pd.DataFrame:
            hashes = np.sort(_at_most_twice(np.array(held, np.uint64)))
            part = (hashes >> np.uint64(64 - PART_BITS)).astype(np.int64)
            names, starts = np.unique(part, return_index=True)
            return pd.DataFrame({"part": names, "hashes": [x.tobytes() for x in np.split(hashes, starts[1:])] if len(names) else []})

        held: list[int] = []
        for frame in frames:
            for text in frame[text_col]:
                held.extend(_keys(text, min_chars))
                if len(held) >= BATCH_HASHES:
                    yield parts(held)
                    held = []
        yield parts(held)

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = 1 << (FILTER_BITS - PART_BITS)
        part, once, again = None, None, None
        for frame in frames:
            for name, packed in zip(frame["part"], frame["hashes"], strict=True):
                if name != part:
                    if part is not None:
                        yield pd.DataFrame({"part": [part], "bits": [np.packbits(again).tobytes()]})
                    part, once, again = name, np.zeros(bits, bool), np.zeros(bits, bool)
                values, counts = np.unique(np.frombuffer(packed, np.uint64), return_counts=True)
                first, second = _probes(values)
                repeat = (once[first] & once[second]) | (counts > 1)
                again[first[repeat]] = again[second[repeat]] = True
                once[first] = once[second] = True
        if part is not None:
            yield pd.DataFrame({"part": [part], "bits": [np.packbits(again).tobytes()]})

    sent = docs.select(text_col).mapInPandas(send, "part long, hashes binary")
    built = sent.repartition(1 << PART_BITS, "part").sortWithinPartitions("part").mapInPandas(build, "part long, bits binary")
    whole = np.zeros((1 << PART_BITS, 1 << (FILTER_BITS - PART_BITS - 3)), np.uint8)
    for row in built.toLocalIterator():
        whole[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return whole


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop lines found in ``min_documents`` or more documents, except where the largest id holds them.

    Returns the input with ``text`` rewritten and two added columns (replacing any
    of the same name): ``n_lines``, counted before dropping, and ``n_dropped``.
    Lines are compared without outer blanks and with A-Z in lower case; shorter ones
    than ``min_chars`` always stay.  Null text stays null and counts as one empty
    line.  Rows that repeat an id count as one document and are treated alike; rows
    without an id form one document that never is the largest.
    """
    suspected = docs.sparkSession.sparkContext.broadcast(_seen_again(docs, text_col, min_chars))

    def suspects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        again = suspected.value
        for frame in frames:
            rows: list[int] = []
            hashes: list[int] = []
            keys: list[str] = []
            for row, text in enumerate(frame["text"]):
                found = _keys(text, min_chars)
                rows.extend([row] * len(found))
                hashes.extend(found)
                keys.extend(found.values())
            packed = np.array(hashes, np.uint64)
            part = (packed >> np.uint64(64 - PART_BITS)).astype(np.int64)
            hit = np.ones(len(packed), bool)
            for bit in _probes(packed):
                bit = bit.astype(np.int64)
                hit &= (again[part, bit >> 3] >> (7 - (bit & 7)) & 1).astype(bool)
            at = np.flatnonzero(hit)
            yield pd.DataFrame({
                "id": frame["id"].iloc[np.array(rows, np.int64)[at]].to_numpy() if len(at) else pd.Series([], dtype=frame["id"].dtype),
                "line_hash": packed[at].astype(np.int64),
                "line": [keys[i] for i in at],
            })

    id_type = docs.schema[id_col].dataType.simpleString()
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = stored(plain.mapInPandas(suspects, f"id {id_type}, line_hash long, line string"), "suspected-lines")
    held = lines.groupBy("line_hash", "line", "id").agg(F.count("*").alias("rows"))
    repeated = stored(
        held.groupBy("line_hash", "line")
        .agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select(F.col("line_hash").alias("repeated_hash"), F.col("line").alias("repeated_line"), "keeper"),
        "repeated-lines",
    )
    same = (lines["line_hash"] == repeated["repeated_hash"]) & (lines["line"] == repeated["repeated_line"])
    lost = stored(lines.join(repeated, same).where(~F.equal_null("id", "keeper")).select("id", "line_hash"), "lost-lines")
    drops = stored(lost.groupBy("id").agg(F.collect_set("line_hash").alias("lost_lines")).select(F.col("id").alias("lost_id"), "lost_lines"), "drops")

    def rewrite(texts: pd.Series, lost_lines: pd.Series) -> pd.DataFrame:
        kept, dropped = [], []
        for text, lost in zip(texts, lost_lines, strict=True):
            if text is None or lost is None:
                kept.append(text)
                dropped.append(0)
                continue
            gone = {int(x) & 0xFFFFFFFFFFFFFFFF for x in lost}
            before = text.split("\n")
            after = [x for x in before if len(x) < min_chars or len(k := line_key(x)) < min_chars or xxhash.xxh64_intdigest(k) not in gone]
            kept.append("\n".join(after))
            dropped.append(len(before) - len(after))
        return pd.DataFrame({"text": kept, "dropped": dropped})

    rewritten = F.pandas_udf(rewrite, "text string, dropped long")
    text = F.col(text_col)
    # Names that the input doesn't use.
    lost_id, lost_lines = (free_name(docs, name) for name in ("lost_id", "lost_lines"))
    drops = drops.toDF(lost_id, lost_lines)
    return (
        docs.join(drops, docs[id_col].eqNullSafe(drops[lost_id]), "left")
        .withColumn(lost_lines, rewritten(text, F.col(lost_lines)))
        .withColumn("n_lines", F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))), F.lit(0)).cast("long") + 1)
        .withColumn("n_dropped", F.col(f"{lost_lines}.dropped"))
        .withColumn(text_col, F.col(f"{lost_lines}.text"))
        .drop(lost_id, lost_lines)
    )


def documents_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of what stays, for the whole ``documents`` table."""
    kept = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
