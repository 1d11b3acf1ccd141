"""Near-duplicate embeddings through an inverted multi-index.

The two halves of every unit vector are quantised by codebooks of their own, whose
product is a grid of cells.  A vector visits, nearest first, all cells within half the
distance at which two vectors are still near-duplicates.  The point half-way between two
near-duplicates is no farther from either, so both visit its cell: there the pair is
verified by its exact cosine, and no pair is missed.  Only vectors with the same label
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helio.llm.shared import connected_components, stored, unite

MIN_COSINE = 0.98
# Vectors the codebooks are fitted on, at most; those of lowest id hash.  All vectors are indexed.
FITTED_ROWS = 20000
# Mean vectors per cell that the grid aims at, and the largest codebook.
CELL_ROWS = 2048
MAX_CODES = 256
# Vectors of a cell that one task compares with as many others, and how many at once.
BLOCK = 4096
ROWS_AT_ONCE = 512
PAIRS_AT_ONCE = 4096


def _codebook(half: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``half``'s rows by k-means, starting from evenly spaced rows."""
    centres = half[np.linspace(0, len(half) - 1, codes).astype(int)].copy()
    for _ in range(rounds):
        near = (half @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        sizes = np.bincount(near, minlength=codes)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, half)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _borders(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance from every row to the border of each centre's region; 0 for its own."""
    apart = ((half[:, None, :] - centres[None]) ** 2).sum(axis=2)
    own = apart.argmin(axis=1)
    between = np.sqrt(((centres[own][:, None, :] - centres[None]) ** 2).sum(axis=2))
    border = (apart - apart.min(axis=1, keepdims=True)) / np.maximum(2 * between, 1e-12)
    border[np.arange(len(half)), own] = 0
    return border**2


def visited_cells(first: np.ndarray, second: np.ndarray, limit: float) -> np.ndarray:
    """Grid cells whose two squared border distances sum to at most ``limit``, nearest first."""
    rows, columns = np.flatnonzero(first <= limit), np.flatnonzero(second <= limit)
    sums = first[rows][:, None] + second[columns][None]
    order = np.argsort(sums, axis=None, kind="stable")
    order = order[: np.searchsorted(sums.ravel()[order], limit, side="right")]
    return rows[order // len(columns)] * len(second) + columns[order % len(columns)]


def _unit(rows: pd.Series) -> np.ndarray:
    vectors = np.stack(rows.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _links(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """Per node with links: ``node``, ``links`` (rows linked, copies counted) and ``peer``, a node it is connected to."""
    total = distinct.count()
    codes = int(np.clip(np.ceil(np.sqrt(total / CELL_ROWS)), 1, MAX_CODES))
    sample = distinct.orderBy(F.xxhash64("node")).limit(FITTED_ROWS).select("node", "vector").toPandas().sort_values("node")
    books = {}
    for size, rows in sample.groupby(sample["vector"].map(len)):
        unit = _unit(rows["vector"])
        books[size] = [_codebook(half, min(codes, len(rows))) for half in (unit[:, : size // 2], unit[:, size // 2 :])]
    shared = distinct.sparkSession.sparkContext.broadcast(books)
    # A little more than the square of half the distance, for rounding.
    limit = (2 - 2 * min_cosine) / 4 * (1 + 1e-9) + 1e-12

    def centres_of(size: int) -> list[np.ndarray]:
        # A length that the fitted sample lacks has a single cell.
        return shared.value.get(size) or [np.zeros((1, size // 2)), np.zeros((1, size - size // 2))]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame["vector"].map(len)):
                unit = _unit(rows["vector"])
                halves, centres = (unit[:, : size // 2], unit[:, size // 2 :]), centres_of(size)
                for start in range(0, len(rows), 256):
                    part = rows.iloc[start : start + 256]
                    borders = [_borders(half[start : start + 256], c) for half, c in zip(halves, centres, strict=True)]
                    visits = [visited_cells(a, b, limit) for a, b in zip(*borders, strict=True)]
                    yield part.assign(size=size, visits=[v.tolist() for v in visits])

    kind = distinct.schema["vector"].dataType.simpleString()
    label = distinct.schema["label"].dataType.simpleString()
    placed = distinct.select("node", "label", "copies", "vector").mapInPandas(place, f"node long, label {label}, copies long, vector {kind}, size int, visits array<int>")
    placed = stored(placed, "placed-vectors")
    cell = ["label", "size", "cell"]
    visits = placed.select("label", "size", "node", "copies", "vector", F.explode("visits").alias("cell"))
    sizes = visits.groupBy(*cell).agg(F.count("*").alias("visitors")).where("visitors > 1")
    sizes = sizes.select(*cell, F.ceil(F.col("visitors") / BLOCK).cast("int").alias("blocks"))
    # Each pair of a cell's blocks is one group.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(other, "own").alias("i"), F.greatest(other, "own").alias("j")))
    dealt = visits.join(sizes, cell).withColumn("own", own).select(*cell, "node", "copies", "vector", "own", F.explode(pairs).alias("pair"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        here, size = int(frame["cell"].iloc[0]), int(frame["size"].iloc[0])
        own, copies, node, unit = frame["own"].to_numpy(), frame["copies"].to_numpy(), frame["node"].to_numpy(), _unit(frame["vector"])
        a, b = np.flatnonzero(own == frame["i"].iloc[0]), np.flatnonzero(own == frame["j"].iloc[0])
        centres = centres_of(size)
        root, links = np.arange(len(frame)), np.zeros(len(frame))
        for start in range(0, len(a), ROWS_AT_ONCE):
            left, right = np.nonzero(unit[a[start : start + ROWS_AT_ONCE]] @ unit[b].T >= min_cosine)
            left, right = a[start + left], b[right]
            if frame["i"].iloc[0] == frame["j"].iloc[0]:
                left, right = left[left < right], right[left < right]
            for at in range(0, len(left), PAIRS_AT_ONCE):
                one, other = left[at : at + PAIRS_AT_ONCE], right[at : at + PAIRS_AT_ONCE]
                # Pairs may meet in several cells; they count in that of the point half-way.
                middle = (unit[one] + unit[other]) / 2
                near = [((half[:, None] - c) ** 2).sum(axis=2).argmin(axis=1) for half, c in zip((middle[:, : size // 2], middle[:, size // 2 :]), centres, strict=True)]
                counted = near[0] * len(centres[1]) + near[1] == here
                one, other = one[counted], other[counted]
                unite(root, one, other)
                links += np.bincount(one, copies[other], len(frame)) + np.bincount(other, copies[one], len(frame))
        found = (links > 0) | (root != np.arange(len(frame)))
        return pd.DataFrame({"node": node[found], "links": links[found].astype(np.int64), "peer": node[root[found]]})

    return dealt.select("*", "pair.i", "pair.j").drop("pair").groupBy(*cell, "i", "j").applyInPandas(compare, "node long, links long, peer long")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether that is the
    row's own id).  Equal vectors are compared once and all counted.  Rows whose label or
    id is null, and vectors that are null, empty, zero or hold a null or non-finite
    component, link with nothing; neither do vectors of different lengths.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.when(usable & F.col(label_col).isNotNull() & F.col(id_col).isNotNull(), F.col(vector_col)).alias("vector"))
    distinct = stored(
        rows.where("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    found = stored(_links(distinct, min_cosine), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = connected_components(found.select(F.col("node").alias("a"), F.col("peer").alias("b"))).withColumnRenamed("node", "member")
    grouped = stored(distinct.join(counts, "node", "left").join(members, F.col("node") == F.col("member"), "left").select("label", "vector", "first_id", "copies", "links", "component"), "vector-groups")
    lowest = grouped.where("component is not null").groupBy("component").agg(F.min("first_id").alias("lowest"))
    named = stored(
        grouped.join(lowest, "component", "left").select(
            F.col("label").alias("own_label"), F.col("vector").alias("own_vector"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("lowest", "first_id").alias("component_id")
        ),
        "named-vectors",
    )
    return (
        rows.join(named, (F.col("label") == F.col("own_label")) & (F.col("vector") == F.col("own_vector")), "left")
        .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.equal_null(id_col, "component_id"))
    )


def embeddings_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
