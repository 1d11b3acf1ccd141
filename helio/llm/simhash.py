"""SimHash near-duplicate detection with a binary-trie self-join.

Every text becomes a 64-bit fingerprint whose bits are majority votes over its
word shingles.  Two fingerprints link when at most ``max_bits`` bits differ.
Pairs are found by walking a binary trie against itself: node pairs descend
together, differing bits accumulate, and a pair is dropped as soon as it
exceeds the budget.

To spread the walk over a cluster the fingerprint is cut into ``max_bits + 1``
bands.  Two linked fingerprints agree on at least one whole band, so one trie is
kept per band value, with that band rotated to the top.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from helio.llm.shared import connected_components, stored, unite, whole_groups

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints of one trie node that one task compares; larger nodes are split into block pairs.
BLOCK = 2048
# Shingle hashes expanded to bits at a time.
SLICE = 1 << 16
# Fingerprint pairs compared at a time, and the node-pair size below which all pairs are compared.
PAIRS_AT_ONCE = 1 << 21
LEAF_PAIRS = 64


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of ``text``: bit set when over half of the shingle hashes set it.

    Words are lower-cased (A-Z only) and joined by single spaces; a text with
    fewer than ``width`` words is one shingle, a text without words is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= width:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    total = len(words) - width + 1
    votes = np.zeros(64, np.int64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, total)
    for start in range(0, total, SLICE):
        part = hashes[start : start + SLICE].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: ``id`` and ``bits``, the fingerprint as a signed long."""

    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype=np.uint64).astype(np.int64)

    return docs.select(F.col(id_col).alias("id"), F.pandas_udf(of_texts, LongType())(F.col(text_col)).alias("bits"))


def _compare(keys: np.ndarray, root: np.ndarray, nodes: np.ndarray, same: np.ndarray, max_bits: int) -> None:
    """Compare all fingerprints under the node pairs ``nodes`` (rows: a_from, a_to, b_from, b_to)."""
    a_from, a_to, b_from, b_to = nodes
    wide = b_to - b_from
    sizes = (a_to - a_from) * wide
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS_AT_ONCE)))
        part = np.repeat(np.arange(start, stop), sizes[start:stop])
        at = np.arange(len(part)) - np.repeat(ends[start:stop] - sizes[start:stop] - (ends[start - 1] if start else 0), sizes[start:stop])
        a, b = a_from[part] + at // wide[part], b_from[part] + at % wide[part]
        near = (np.bitwise_count(keys[a] ^ keys[b]) <= max_bits) & (~same[part] | (a < b))
        unite(root, a[near], b[near])
        start = stop


def trie_links(keys: np.ndarray, nodes: np.ndarray, same: np.ndarray, depth: int, max_bits: int = MAX_BITS) -> np.ndarray:
    """Walk trie node pairs together and return, per key, the lowest row it is linked to.

    ``keys`` are unsigned fingerprints, ascending inside every node.  ``nodes``
    holds the starting node pairs as row ranges (a_from, a_to, b_from, b_to) that
    agree on the bits above ``depth``; ``same`` marks a node paired with itself.
    """
    root = np.arange(len(keys))
    stack = [(nodes, same, np.zeros(len(same), np.int64), depth)]
    while stack:
        nodes, same, spent, bit = stack.pop()
        small = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= LEAF_PAIRS
        if bit == 0:
            small[:] = True
        _compare(keys, root, nodes[:, small], same[small], max_bits)
        nodes, same, spent, bit = nodes[:, ~small], same[~small], spent[~small], bit - 1
        if not len(same):
            continue
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_from, a_to, b_from, b_to = nodes
        a_mid, b_mid = a_to - (ones[a_to] - ones[a_from]), b_to - (ones[b_to] - ones[b_from])
        mixed = ~same
        children = [
            (np.stack([a_from, a_mid, b_from, b_mid]), same, spent),
            (np.stack([a_mid, a_to, b_mid, b_to]), same, spent),
            (np.stack([a_from, a_mid, b_mid, b_to]), np.zeros_like(same), spent + 1),
            (np.stack([a_mid, a_to, b_from, b_mid])[:, mixed], np.zeros(mixed.sum(), bool), spent[mixed] + 1),
        ]
        nodes, same, spent = (np.concatenate([c[i] for c in children], axis=-1) for i in range(3))
        alive = (spent <= max_bits) & (nodes[1] > nodes[0]) & (nodes[3] > nodes[2])
        nodes, same, spent = nodes[:, alive], same[alive], spent[alive]
        half = len(same) // 2 if len(same) > PAIRS_AT_ONCE // 4 else 0
        stack.append((nodes[:, half:], same[half:], spent[half:], bit))
        if half:
            stack.append((nodes[:, :half], same[:half], spent[:half], bit))
    return root


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``bits`` within ``max_bits`` of each other.

    Only a spanning set of links leaves each trie, never all pairs of a group.
    A trie with more than ``block`` fingerprints is dealt out as pairs of blocks.
    """
    bands = max_bits + 1
    width = 64 // bands
    turned = F.explode(
        F.array(*[
            F.struct(
                F.lit(i).alias("band"),
                (F.shiftleft("bits", i * width).bitwiseOR(F.shiftrightunsigned("bits", 64 - i * width)) if i else F.col("bits")).alias("turned"),
            )
            for i in range(bands)
        ])
    ).alias("t")
    rows = prints.select("bits", turned).select("bits", "t.*").withColumn("top", F.shiftrightunsigned("turned", 64 - width))
    # At most bands * 2**width tries exist, so this table has a fixed bound.
    crowded = rows.groupBy("band", "top").count().where(F.col("count") > block)
    blocks = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    dealt = (
        rows.join(F.broadcast(crowded), ["band", "top"], "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("band", "top", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).alias("second"), "turned", "bits")
    )
    keys = ["band", "top", "i", "j"]

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys, 1 << 17):
            turned = frame["turned"].to_numpy().astype(np.uint64)
            second = frame["second"].to_numpy()
            new = np.concatenate([[True], (frame[keys].to_numpy()[1:] != frame[keys].to_numpy()[:-1]).any(axis=1)])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(frame))
            split = last - np.add.reduceat(second.astype(np.int64), first)
            same = frame["i"].to_numpy()[first] == frame["j"].to_numpy()[first]
            nodes = np.where(same, np.stack([first, last, first, last]), np.stack([first, split, split, last]))
            filled = (nodes[1] > nodes[0]) & (nodes[3] > nodes[2]) & (last - first > 1)
            root = trie_links(turned, nodes[:, filled], same[filled], 64 - width, max_bits)
            linked = np.flatnonzero(root != np.arange(len(root)))
            bits = frame["bits"].to_numpy()
            yield pd.DataFrame({"a": bits[linked], "b": bits[root[linked]]})

    # Flipping the top bit makes the signed order of the sort the unsigned order of the trie.
    placed = dealt.repartition(*keys).sortWithinPartitions(*keys, "second", F.col("turned").bitwiseXOR(F.lit(-(1 << 63))))
    return placed.mapInPandas(walk, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are connected by links of at most ``max_bits`` differing bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group.  Null, empty and blank texts
    have fingerprint zero and link like any other; repeated rows each get a row;
    a null id never names a group unless the group has no other.  An empty table
    gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    members = connected_components(near_links(distinct, max_bits))
    linked = distinct.join(members, distinct["bits"] == members["node"]).select("bits", "first_id", "component")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("lowest"))
    named = stored(linked.join(lowest, "component").select(F.col("bits").alias("linked_bits"), "lowest"), "named")
    groups = stored(
        distinct.join(named, distinct["bits"] == named["linked_bits"], "left").select(
            F.col("bits").alias("group_bits"), F.coalesce("lowest", "first_id").alias("component_id")
        ),
        "groups",
    )
    return prints.join(groups, prints["bits"] == groups["group_bits"]).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
