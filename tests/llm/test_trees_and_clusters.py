"""The tree of conversation beginnings and exact k-means, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from helio.llm.centroids import Centroids, cluster_vectors
from helio.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth int, owner string"


def plain_tree(rows, silent=()):
    """Per node (smallest conversation, depth): parent, members, children, leaves, saved code points, digest of the ends."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv in silent:
        turns[conv] += []
    # No two turns of the test rows share a number and differ, so their order is plain.
    paths = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
            if depth:
                children[paths[conv][: depth - 1]].add(paths[conv][:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    found = set()
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if paths[c] == node)
        parent = members[node[:-1]][0] if node else None
        found.add((own[0], len(node), parent, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.fixture()
def many_tasks(spark):
    """Keep small shuffles in several tasks, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("band", [2, 3, 16])
def test_tree_equals_brute_force(many_tasks, band):
    # Made-up turns: many conversations alike, a very long one and odd rows.
    rng = random.Random(band)
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(0, 9)):
            rows.append((conv, turn, "user" if turn % 2 else "assistant", rng.choice(["hi", "hello there", "ça va", ""]), 1, "x"))
    rows += [(200 + conv, turn, "user", f"same {turn}", 1, "x") for conv in range(40) for turn in range(3)]
    rows += [(conv, turn, "user", f"long {turn}" if turn < 250 or conv == 300 else "other", 1, "x") for conv in (300, 301) for turn in range(400)]
    rows += [(400, None, None, None, None, None), (400, 1, "user", None, 1, "x"), (400, 1, "user", None, 1, "x"), (None, 1, "user", "lost", 1, "x")]
    silent = [5, 500, 501, None]
    turns = many_tasks.createDataFrame(rows, TURNS).repartition(5)
    tree = prefix_tree(turns, many_tasks.createDataFrame([(c,) for c in silent], "conv_id long"), band=band)
    assert {tuple(r) for r in tree.collect()} == plain_tree(rows, silent[:3])


def test_tree_of_nothing_is_empty(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).collect() == []


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda row: (hashlib.sha256((f"2:{row[0]}" if row[0] is not None else "2").encode()).hexdigest(), np.array(row[1], np.int32).tobytes())
    centres = [v for _, v in sorted(kept, key=digest)[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min((distance(v, c), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        own = defaultdict(list)
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        for k, found in own.items():
            centres[k] = [sum(x) // len(found) for x in zip(*found, strict=True)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    whole = sum(f[2] for f in found)
    inertia = defaultdict(int)
    for _, k, d in found:
        inertia[k] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted(((i, k, d, inertia[k], whole, digests[k]) for i, k, d in found), key=str)


@pytest.mark.parametrize("clusters", [1, 2, 7, 500])
def test_clusters_equal_brute_force(spark, clusters):
    rng = random.Random(3)
    # A coarse grid gives many equal distances and repeated vectors.
    rows = [(i, [rng.randint(-3, 3) / 8 for _ in range(4)]) for i in range(300)]
    rows += [rows[5], rows[5], (None, [0.5, 0.1, -0.2, 0.0]), (901, None), (902, [1.0]), (903, [1.0, None, 0.0, 0.0]), (904, [float("nan"), 0.0, 0.0, 0.0]), (905, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, near int, vector string").repartition(4)
    # Components of a float column are floats of lower precision.
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    found = cluster_vectors(table, dimensions=4, clusters=clusters, rounds=3)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_clusters(rows, clusters, 3)
    assert cluster_vectors(table.limit(0), dimensions=4).collect() == []


def test_bounds_kept_over_rounds_never_hide_a_nearer_centroid():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-300, 300, (2000, 8))
    rows = vectors[:25].copy()
    state = np.zeros(2000, np.int32), np.ones(2000, np.int32), np.full(2000, np.inf), np.zeros(2000)
    before = None
    for step in (0, 90, 40, 5, 1, 0, 60):
        rows = rows + rng.integers(-step, step + 1, rows.shape)
        Centroids(rows, before).assign(vectors, *state)
        before = rows
        assert (state[0] == ((vectors[:, None] - rows[None]) ** 2).sum(axis=2).argmin(axis=1)).all()
