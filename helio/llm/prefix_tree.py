"""The tree of conversation beginnings, with totals over every subtree.

Conversations that begin with the same turns share a path from the root, so text that
many of them repeat stands in the tree once.  Totals over subtrees are rolled up by
bands of depth: a node is exploded only to its ancestors within its band, and the
finished totals of the bands' top nodes, which form a smaller tree of the same kind,
are passed up between bands.  So neither the number of steps nor the rows per node
grow with the depth of the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helio.llm.shared import stored

# Depths of a band: the most ancestors a node is exploded to at once.
BAND = 16
# Odd multipliers of the two running hashes; a turn's hash counts times the power of its place.
MULTIPLIERS = (6364136223846793005, 3935559000370003845)


def powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each exponent, modulo 2**64."""
    result, square, left = np.ones(len(exponents), np.uint64), np.uint64(base), exponents.astype(np.uint64)
    with np.errstate(over="ignore"):
        while left.any():
            result = np.where(left & np.uint64(1), result * square, result)
            square, left = square * square, left >> np.uint64(1)
    return result


def _running(group_start: np.ndarray, values: np.ndarray, carried: int) -> np.ndarray:
    """Running sums of ``values`` from the start of each group; the first group continues from ``carried``."""
    sums = np.cumsum(values, dtype=values.dtype)
    before = np.where(group_start > 0, sums[group_start - 1], values.dtype.type(0))
    return sums - before + np.where(group_start > 0, values.dtype.type(0), values.dtype.type(carried))


def ordered_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Number every conversation's turns and hash every beginning.

    Returns ``conv``, ``depth`` (from 1), ``key1`` and ``key2``, a hash of the turns up to
    this one, and ``size``, the code points of its text.  The turns are sorted over all
    tasks at once, so a conversation of any length is spread over many; what a task needs
    of the turns before its own is one row per task.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    digests = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("hash1"),
        F.xxhash64(F.lit(1), text, role).alias("hash2"), F.length(text).cast("long").alias("size"),
    )
    order = ["conv", F.col("turn").asc_nulls_first(), "hash1", "hash2"]
    placed = digests.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    conv_type = turns.schema[conv_col].dataType.simpleString()
    schema = f"conv {conv_type}, part int, depth long, key1 long, key2 long, size long, closing boolean"

    def number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Depths and hashes as far as this task knows them; its last row is marked."""
        held, last, depth, keys = None, None, 0, [0, 0]
        for frame in frames:
            if frame.empty:
                continue
            if held is not None:
                yield held
            conv = frame["conv"].to_numpy()
            starts = np.concatenate([[last is None or conv[0] != last], conv[1:] != conv[:-1]])
            if starts[0]:
                depth, keys = 0, [0, 0]
            start = np.maximum.accumulate(np.where(starts, np.arange(len(conv)), 0))
            depths = _running(start, np.ones(len(conv), np.int64), depth)
            sums = [
                _running(start, frame[f"hash{i + 1}"].to_numpy().astype(np.uint64) * powers(MULTIPLIERS[i], depths), keys[i]) for i in range(2)
            ]
            last, depth, keys = conv[-1], int(depths[-1]), [int(s[-1]) for s in sums]
            held = pd.DataFrame({
                "conv": frame["conv"], "part": frame["part"], "depth": depths, "key1": sums[0].view(np.int64), "key2": sums[1].view(np.int64),
                "size": frame["size"], "closing": False,
            })
        if held is not None:
            held.loc[held.index[-1], "closing"] = True
            yield held

    numbered = stored(placed.mapInPandas(number, schema), "numbered-turns")
    # One row per task that had rows: where its last conversation stood.
    closings = numbered.where("closing").orderBy("part").collect()
    carried: dict[int, tuple] = {}
    for before, after in zip(closings, closings[1:], strict=False):
        depth, keys = before["depth"], [before["key1"] % 2**64, before["key2"] % 2**64]
        if before["part"] in carried and carried[before["part"]][0] == before["conv"]:
            _, more, sums = carried[before["part"]]
            keys = [(s + int(powers(m, np.array([more]))[0]) * k) % 2**64 for s, m, k in zip(sums, MULTIPLIERS, keys, strict=True)]
            depth += more
        carried[after["part"]] = before["conv"], depth, keys

    def carry(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add what the tasks before had of the same conversation."""
        for frame in frames:
            for part in frame["part"].unique():
                if part in carried:
                    conv, more, sums = carried[part]
                    rows = ((frame["part"] == part) & (frame["conv"] == conv)).to_numpy()
                    frame.loc[rows, "depth"] += more
                    for name, multiplier, total in zip(("key1", "key2"), MULTIPLIERS, sums, strict=True):
                        own = frame.loc[rows, name].to_numpy().astype(np.uint64)
                        frame.loc[rows, name] = (own * powers(multiplier, np.array([more]))[0] + np.uint64(total)).view(np.int64)
            yield frame[["conv", "depth", "key1", "key2", "size"]]

    return numbered.mapInPandas(carry, f"conv {conv_type}, depth long, key1 long, key2 long, size long")


def _subtree_sums(nodes: DataFrame, paths: DataFrame, measures: list[str], deepest: int, step: int = 1, band: int = BAND) -> DataFrame:
    """Add up ``measures`` over the subtree of every node (``owner``, ``depth``).

    ``paths`` names the node (``conv``, ``depth``) -> ``owner`` that each conversation passes.
    Only nodes whose depth is a multiple of ``step`` take part.
    """
    height = step * band

    def upwards(rows: DataFrame, offset: int) -> DataFrame:
        """Sums of ``rows`` at all their ancestors in the band of the depth ``offset`` above them."""
        ways = paths.where(F.col("depth") % step == 0).select("conv", F.floor(F.col("depth") / height).alias("band"), F.col("depth").alias("above"), F.col("owner").alias("upper"))
        from_rows = rows.select(F.col("owner").alias("conv"), F.floor((F.col("depth") - offset) / height).alias("band"), (F.col("depth") - offset).alias("below"), *measures)
        return from_rows.join(ways, ["conv", "band"]).where("above <= below").groupBy(F.col("upper").alias("owner"), F.col("above").alias("depth")).agg(*[F.sum(m).alias(m) for m in measures])

    within = upwards(nodes, 0)
    if deepest < height:
        return within
    within = stored(within, "band-sums")
    tops = _subtree_sums(within.where(F.col("depth") % height == 0), paths, measures, deepest, height, band)
    # A top node's total also counts for its ancestors in the band above.
    passed = upwards(stored(tops, "top-sums").where("depth > 0"), step)
    return within.unionByName(passed).groupBy("owner", "depth").agg(*[F.sum(m).alias(m) for m in measures])


def _ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ``conv`` of every node's rows, in ascending order.

    A digest needs its text in order, so one task reads a node's ids; they come as joined
    pieces, one per range of ids, of which it holds one at a time.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("depth", "key1", "key2", "part").agg(ids.alias("ids"))
    keys = ["depth", "key1", "key2"]

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, running = None, None
        for frame in frames:
            done = []
            for *key, ids in frame[[*keys, "ids"]].itertuples(index=False, name=None):
                if key == at:
                    running.update(b"," + ids.encode())
                    continue
                if at is not None:
                    done.append((*at, running.hexdigest()))
                at, running = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*keys, "ends_sha256"])
        if at is not None:
            yield pd.DataFrame([(*at, running.hexdigest())], columns=[*keys, "ends_sha256"])

    return pieces.repartition(*keys).sortWithinPartitions(*keys, "part").mapInPandas(digest, "depth long, key1 long, key2 long, ends_sha256 string")


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None,
    conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", band: int = BAND,
) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (depth 0) on.

    Turns stand in the order of ``turn_col``, null first; those that share a number stand in
    an order fixed by their contents.  Null roles and texts count as empty, and rows without a
    conversation id are ignored.  ``conversations`` (``conv_col``) may name more conversations,
    which then have no turns.

    Columns: ``conv_id``, the smallest conversation beginning like this, which together with
    ``depth`` identifies the node; ``parent_conv_id`` (null for the root); ``n_convs``, the
    conversations that begin like this; ``n_children``; ``n_leaves``, nodes without children in
    its subtree, itself included; ``saved_tokens``, code points that the subtree's nodes save by
    standing there once; ``ends_sha256``, the digest of the ids that end here.  Without
    conversations the tree is empty.
    """
    rows = stored(ordered_turns(turns, conv_col, turn_col, role_col, text_col), "turns")
    last = rows.groupBy("conv").agg(F.max(F.struct("depth", "key1", "key2")).alias("last"))
    if conversations is not None:
        silent = conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).alias("conv")).distinct()
        last = last.join(silent, "conv", "full")
    root = [F.lit(0).cast("long").alias(c) for c in ("depth", "key1", "key2")]
    # Conversations without turns end at the root.
    ends = last.select("conv", *[F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in ("depth", "key1", "key2")])
    ends = stored(ends.repartitionByRange("conv").withColumn("part", F.spark_partition_id()), "last-turns")
    passes = rows.select("conv", "depth", "key1", "key2", "size").unionByName(ends.select("conv", *root, F.lit(0).cast("long").alias("size")))
    keys = ["depth", "key1", "key2"]
    nodes = stored(passes.groupBy(*keys).agg(F.min("conv").alias("owner"), F.count("*").alias("n_convs"), F.max("size").alias("size")), "beginnings")
    paths = stored(passes.join(nodes.select(*keys, "owner"), keys).select("conv", "depth", "owner"), "paths")
    above = paths.select(F.col("conv").alias("owner"), (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent_conv_id"))
    linked = stored(nodes.join(above, ["owner", "depth"], "left"), "linked-beginnings")
    children = linked.where("depth > 0").groupBy(F.col("parent_conv_id").alias("owner"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    counted = stored(
        linked.join(children, ["owner", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("size")),
        "counted-beginnings",
    )
    measures = ["n_leaves", "saved_tokens"]
    deepest = counted.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(counted.select("owner", "depth", *measures), paths, measures, deepest, band=band)
    digests = _ends_digests(ends)
    return (
        counted.drop(*measures).join(sums, ["owner", "depth"]).join(digests, keys, "left")
        .select(F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", *measures, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
