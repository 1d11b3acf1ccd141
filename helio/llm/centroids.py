"""Exact k-means over integer vectors, searched the way a shallot is peeled: from the inside out.

Every vector remembers its nearest and second-nearest centroid and bounds on their
distances.  After the centroids have moved, most bounds still settle the assignment.
Where they don't, the search starts at the closer of the two remembered centroids and
looks at its neighbours in order of distance, inside a ball that shrinks with every
better find.  Distances are compared as integers, so ties and rounding never depend on
the machine or the partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helio.session import scratch_dir
from helio.sources.files import remove_own_folder

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
# Components are multiplied by this and rounded down.
SCALE = 256
# Larger components count as this, so that a squared distance fits in 64 bits.
LARGEST = 1 << 27
# Bounds must be apart by this much, relative and absolute, to settle anything: far above rounding errors.
MARGIN = 1e-9, 1e-3

_STATE = "vector binary, near int, second int, upper double, lower double, distance long, members long, sums array<long>"


def squared(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of corresponding rows, as exact integers."""
    apart = vectors - others
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """Centroids with all that a search among them needs."""

    def __init__(self, rows: np.ndarray, before: np.ndarray | None = None):
        self.rows = rows
        self.apart = np.sqrt(np.stack([squared(rows, row[None]) for row in rows]).astype(float))
        # Of every centroid, all centroids by distance; itself comes first, also among equal ones.
        order = self.apart.copy()
        np.fill_diagonal(order, -1)
        self.order = np.argsort(order, axis=1, kind="stable")
        self.moved = np.zeros(len(rows)) if before is None else np.sqrt(squared(rows, before).astype(float))
        farthest = np.sort(self.moved)[::-1]
        self.others_moved = np.where(np.arange(len(rows)) == self.moved.argmax(), farthest[min(1, len(rows) - 1)], farthest[0])

    def assign(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the state of ``vectors`` up to date; of equally near centroids the first counts."""
        if len(self.rows) == 1:
            near[:] = second[:] = 0
            return
        upper += self.moved[near]
        lower -= self.others_moved[near]
        closest = self.apart[near, self.order[near, 1]] / 2
        relative, absolute = MARGIN

        def open_rows(rows: np.ndarray) -> np.ndarray:
            return rows[upper[rows] * (1 + relative) + absolute >= np.maximum(lower[rows], closest[rows])]

        rows = open_rows(np.arange(len(vectors)))
        to_near = squared(vectors[rows], self.rows[near[rows]])
        upper[rows] = np.sqrt(to_near)
        still = open_rows(rows)
        to_near, rows = to_near[np.isin(rows, still, assume_unique=True)], still
        if not len(rows):
            return
        own = vectors[rows]
        best, runner = near[rows].astype(np.int64), second[rows].astype(np.int64)
        to_best, to_runner = to_near, squared(own, self.rows[runner])
        swap = (to_runner < to_best) | ((to_runner == to_best) & (runner < best))
        best, runner = np.where(swap, runner, best), np.where(swap, best, runner)
        to_best, to_runner = np.where(swap, to_runner, to_best), np.where(swap, to_best, to_runner)
        start, reach = best.copy(), np.sqrt(to_best)
        known = best.copy(), runner.copy()
        active = np.arange(len(rows))
        for place in range(1, len(self.rows)):
            other = self.order[start[active], place]
            # Nothing beyond this ball is nearer than the second-best so far.
            ball = (reach[active] + np.sqrt(to_runner[active])) * (1 + relative) + absolute
            inside = self.apart[start[active], other] <= ball
            active, other = active[inside], other[inside]
            if not len(active):
                break
            new = (other != known[0][active]) & (other != known[1][active])
            at, other = active[new], other[new]
            found = squared(own[at], self.rows[other])
            first = (found < to_best[at]) | ((found == to_best[at]) & (other < best[at]))
            next_best = ~first & ((found < to_runner[at]) | ((found == to_runner[at]) & (other < runner[at])))
            runner[at[first]], to_runner[at[first]] = best[at[first]], to_best[at[first]]
            best[at[first]], to_best[at[first]] = other[first], found[first]
            runner[at[next_best]], to_runner[at[next_best]] = other[next_best], found[next_best]
        near[rows], second[rows] = best, runner
        upper[rows], lower[rows] = np.sqrt(to_best), np.sqrt(to_runner)


def _quantised(vectors: pd.Series, scale: int) -> np.ndarray:
    whole = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * scale)
    return np.clip(whole, -LARGEST, LARGEST).astype(np.int32)


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    dimensions: int = DIMENSIONS, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 2,
) -> DataFrame:
    """Cluster vectors around ``clusters`` centroids after ``rounds`` rounds of k-means.

    Components are taken as whole numbers, ``floor(scale * x)``.  The first centroids are
    the vectors whose id, hashed with ``seed``, comes first.  Each round assigns every
    vector to the nearest centroid (the first of equally near ones) and moves the
    centroids to the means of their vectors, rounded down; empty ones stay.

    Returns one row per clustered vector: the id, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all)
    and ``centroid_sha256``, the digest of the centroid's components.  Vectors that are
    null, have another length or hold a null or non-finite component are left out.
    Repeated rows and rows without an id count like any other.  With fewer vectors than
    ``clusters`` each starts a cluster of its own; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    usable = (F.size(vector_col) == dimensions) & F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, {_STATE}"
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), F.col(vector_col).alias("raw"))
    written: list[str] = []

    def store(table: DataFrame) -> DataFrame:
        """Write the vectors' state; the table it was made from has then served its purpose."""
        path = scratch_dir(spark, "clustered-vectors")
        table.write.parquet(path)
        for old in written:
            remove_own_folder(spark, old)
        written[:] = [path]
        return spark.read.schema(schema).parquet(path)

    def quantise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                packed = [row.tobytes() for row in _quantised(frame["raw"], scale)]
                yield pd.DataFrame({"id": frame["id"], "vector": packed, "near": 0, "second": 1, "upper": np.inf, "lower": 0.0, "distance": None, "members": None, "sums": None})

    def unpacked(packed) -> np.ndarray:
        return np.frombuffer(b"".join(packed), np.int32).reshape(-1, dimensions).astype(np.int64)

    state = store(rows.mapInPandas(quantise, schema))
    by_hash = F.sha2(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")), 256)
    first = state.select("vector", by_hash.alias("digest")).orderBy("digest", "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"`{id_col}` {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = Centroids(unpacked(row["vector"] for row in first))

    def assigned(table: DataFrame, centroids: Centroids) -> DataFrame:
        """Every vector with its new state, and from every task the sums of its vectors by cluster."""
        count = len(centroids.rows)

        def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums, members = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
            for frame in frames:
                if frame.empty:
                    continue
                own = unpacked(frame["vector"])
                near, second, upper, lower = (frame[c].to_numpy(copy=True) for c in ("near", "second", "upper", "lower"))
                centroids.assign(own, near, second, upper, lower)
                # Products of whole numbers this small are exact in floating point.
                sums += ((np.arange(count)[:, None] == near).astype(float) @ own.astype(float)).astype(np.int64)
                members += np.bincount(near, minlength=count)
                yield frame.assign(near=near, second=second, upper=upper, lower=lower, distance=squared(own, centroids.rows[near]), members=None, sums=None)
            filled = np.flatnonzero(members)
            yield pd.DataFrame({"id": None, "vector": None, "near": filled, "second": None, "upper": None, "lower": None, "distance": None, "members": members[filled], "sums": list(sums[filled])})

        return store(table.mapInPandas(assign, schema))

    for _ in range(rounds):
        state = assigned(state, centroids)
        totals = state.where("members is not null").groupBy("near").agg(F.sum("members").alias("members"), F.array(*[F.sum(F.col("sums")[i]) for i in range(dimensions)]).alias("sums"))
        moved = centroids.rows.copy()
        for row in totals.collect():
            moved[row["near"]] = [total // row["members"] for total in row["sums"]]
        state, centroids = state.where("members is null"), Centroids(moved, centroids.rows)
    state = assigned(state, centroids).where("members is null")

    inertias = {row["near"]: row["inertia"] for row in state.groupBy("near").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest() for row in centroids.rows]
    whole = sum(inertias.values())
    summary = spark.createDataFrame(
        [(near, inertia, whole, digests[near]) for near, inertia in inertias.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    )
    found = state.select(F.col("id").alias(id_col), F.col("near").alias("cluster"), "distance")
    # One row per cluster.
    return found.join(F.broadcast(summary), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embeddings_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the whole ``embeddings`` table."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
