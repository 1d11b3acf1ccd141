"""Quality scoring by nearest-neighbour voting over latent-semantic vectors.

A text's terms are its words, hashed, and its three-character shapes (letters,
capitals, digits, kinds of punctuation), plus the words that repeat the word before.
A truncated singular value decomposition of labelled texts gives the latent space.
The labelled vectors are broadcast, every text is compared with all of them in
blocks of exact cosine products, and the nearest labels vote by similarity.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from helio.llm.shared import bucket_of, text_slices

# Labelled rows the neighbours are chosen from, at most; the rows of lowest id hash are used.
LABELLED_ROWS = 6000
LATENT = 32
NEIGHBOURS = 15
WORD_TERMS = 512
# Weight of the word terms against the shape terms.
WORD_WEIGHT = 0.25
BLOCK = 1024
SHAPES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "blank": b" \t\r\x0b\x0c", "line": b"\n", "stop": b".,;:'\"-()", "call": b"!?", "bar": b"|<>{}[]=_/\\", "sign": b"#$%&*@^~+`"}
KINDS = len(SHAPES) + 1
TERMS = KINDS**3 + 1 + WORD_TERMS


def _terms(texts: list[str]) -> np.ndarray:
    """Counts of all terms: one row per text, shapes first, then repeats, then hashed words."""
    kind = np.zeros(256, np.int64)
    for number, chars in enumerate(SHAPES.values(), 1):
        kind[list(chars)] = number
    packed = [t.encode("utf-8", "replace") + b"\n" for t in texts]
    data = np.frombuffer(b"".join(packed), np.uint8)
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in packed])
    kinds = kind[data]
    shape = kinds[:-2] * KINDS**2 + kinds[1:-1] * KINDS + kinds[2:]
    inside = owner[:-2] == owner[2:]
    counts = np.zeros((len(texts), TERMS), np.float32)
    last = KINDS**3
    counts[:, :last] = np.bincount(owner[:-2][inside] * last + shape[inside], minlength=len(texts) * last).reshape(-1, last)
    # A word's hash is the sum of its characters' mixed values and places.
    blank = (kinds == 3) | (kinds == 4)
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if len(starts):
        place = np.arange(len(data)) - np.maximum.accumulate(np.where(blank, np.arange(len(data)) + 1, 0))
        mixed = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ (place.astype(np.uint64) + np.uint64(7)) * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed = np.where(blank, np.uint64(0), mixed * (mixed >> np.uint64(29) | np.uint64(1)))
        words = np.add.reduceat(mixed, starts)
        whose = owner[starts]
        again = (words[1:] == words[:-1]) & (whose[1:] == whose[:-1])
        counts[:, last] = np.bincount(whose[1:][again], minlength=len(texts))
        term = (words >> np.uint64(20)).astype(np.int64) % WORD_TERMS
        counts[:, last + 1 :] = np.bincount(whose * WORD_TERMS + term, minlength=len(texts) * WORD_TERMS).reshape(-1, WORD_TERMS)
    return counts


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Square roots of the shares of all terms, weighted by rarity."""
    split = KINDS**3
    shares = np.empty_like(counts)
    shares[:, : split + 1] = np.sqrt(counts[:, : split + 1] / np.maximum(counts[:, :split].sum(axis=1, keepdims=True), 1))
    shares[:, split + 1 :] = WORD_WEIGHT * np.sqrt(counts[:, split + 1 :] / np.maximum(counts[:, split + 1 :].sum(axis=1, keepdims=True), 1))
    return shares * rarity


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _fit(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rarity of every term and the latent directions of the labelled texts."""
    counts = np.concatenate([_terms(part) for _, part in text_slices(texts)])
    rarity = np.log1p(len(counts) / (1.0 + (counts > 0).sum(axis=0))).astype(np.float32)
    weighted = _weighted(counts, rarity).astype(np.float64)
    values, directions = np.linalg.eigh(weighted.T @ weighted)
    return rarity, directions[:, np.argsort(-values)[:LATENT]].astype(np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", learn_from: Column | None = None) -> DataFrame:
    """Score every text from 0 to 1 by how much the labelled texts nearest to it are marked 1.

    ``labels`` holds ids and 0/1 labels; at most ``LABELLED_ROWS`` of the rows that
    ``learn_from`` selects are used.  Returns one row per input row: the id and
    ``score``.  Null and empty texts, and every text when nothing is labelled, get the
    share of labels that are 1 (0.5 without labels).  Labels that are null are ignored.
    """
    chosen = F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    marked = labels.select(F.col(id_col).alias("marked_id"), F.col(label_col).cast("int").alias("mark")).where("mark is not null")
    texts = docs.where(chosen).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    # Choose ids first, so that only the chosen texts travel.
    picked = marked.join(texts.select("id"), marked["marked_id"] == F.col("id"), "left_semi").dropDuplicates(["marked_id"]).orderBy(F.xxhash64("marked_id")).limit(LABELLED_ROWS)
    sample = texts.join(F.broadcast(picked), F.col("id") == F.col("marked_id")).select("id", "text", "mark").dropDuplicates(["id"]).toPandas()
    sample = sample.sort_values("id", ignore_index=True)
    marks = sample["mark"].to_numpy(np.float64)
    usual = float(marks.mean()) if len(marks) else 0.5
    if len(marks):
        rarity, directions = _fit(sample["text"].tolist())
        vectors = np.concatenate([_unit(_weighted(_terms(part), rarity) @ directions) for _, part in text_slices(sample["text"])])
        model = (rarity, directions, vectors.astype(np.float32), marks)
    else:
        model = None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def vote(texts: pd.Series) -> pd.Series:
        scores = np.full(len(texts), usual)
        if shared.value is None:
            return pd.Series(scores)
        rarity, directions, vectors, marks = shared.value
        nearest = min(NEIGHBOURS, len(marks))
        for first, part in text_slices(texts):
            for start in range(0, len(part), BLOCK):
                some = part[start : start + BLOCK]
                likeness = _unit(_weighted(_terms(some), rarity) @ directions) @ vectors.T
                near = np.argpartition(-likeness, nearest - 1, axis=1)[:, :nearest]
                weight = np.maximum(np.take_along_axis(likeness, near, axis=1), 0.0) ** 8 + 1e-9
                votes = (weight * marks[near]).sum(axis=1) / weight.sum(axis=1)
                filled = np.array([bool(t) for t in some])
                scores[first + start : first + start + len(some)] = np.where(filled, votes, usual)
        return pd.Series(np.clip(scores, 0.0, 1.0))

    return docs.select(F.col(id_col), F.pandas_udf(vote, DoubleType())(F.col(text_col)).alias("score"))


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole ``documents`` table; a quarter of it is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = bucket_of(F.col("doc_id"), 4) == 2
    scored = score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), learn_from=~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
