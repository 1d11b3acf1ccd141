"""Mixing sources to target weights with hash-threshold histograms.

Each source gets a share of all words by weight.  Its documents are then chosen
by the hash of their id: sizes are summed per source and hash bucket, the bucket
in which the running sum crosses the source's budget is split again by the next
hash bits, and after the last level a plain comparison with the threshold decides
every document.  Nothing is sorted or ranked document by document.

A long document at the threshold can leave much of a small source's budget unused.
A few documents beyond it, at most one for each of some sizes, fill that rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helio.llm.shared import stored, word_count

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# The most often a document may be repeated.
MAX_REPEATS = 3
# Hash bits decided by each histogram, and the number of histograms.
BUCKET_BITS = 10
LEVELS = 4
# Sizes told apart, for each doubling, among the documents that may fill the rest of a budget.
SIZES_PER_DOUBLING = 4


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should contribute: ``source``, ``source_size``, ``target``.

    Sources share the total of all sizes by weight.  No target exceeds
    ``max_repeats`` times its source's size; what a capped source leaves is shared
    by the others in proportion to weight.  Weights repeat over the sources in
    order of their names, a null source last.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows hold one row per source, not per document.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    # Sources are capped in order of cap per weight: the first whose fair share of the rest fits ends the capping.
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    place = F.row_number().over(by_room)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    levels = ranked.withColumn("place", place).withColumn("level", level)
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    shared = F.min(F.when(fits, F.struct("place", "level"))).over(everywhere)["level"]
    return levels.withColumn("shared", shared).select(
        "source", "source_size", F.least(F.col("cap"), F.coalesce(F.col("shared") * F.col("weight"), F.col("cap"))).alias("target")
    )


def _bucket(level: int) -> Column:
    """The hash bits that histogram ``level`` decides."""
    return F.shiftrightunsigned("draw", 64 - BUCKET_BITS * (level + 1)).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def _head() -> Column:
    """The hash bits that all histograms together decide."""
    return F.shiftrightunsigned("draw", 64 - BUCKET_BITS * LEVELS)


def _fillers(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Documents from each source's border on that bring it closest to its budget: ``name`` and their ``draws``.

    One document of each size class is looked at, a few hundred for a source at most.
    The longest that fits the rest of the budget is taken first; a last one may pass
    the budget if that ends nearer to it.
    """
    size_class = F.floor(F.log2("size") * SIZES_PER_DOUBLING)
    first = (
        rows.join(budgets, "name")
        .where((_head() >= F.col("prefix")) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("budget")))
        .groupBy("name", size_class)
        .agg(F.min("draw").alias("draw"))
        .select("name", "draw")
        .distinct()
    )
    # Rows with the same id are taken together, so their sizes add up.
    sized = rows.join(first, ["name", "draw"]).groupBy("name", "draw").agg(F.sum("size").cast("double").alias("size"))
    spares = sized.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("size", "draw")), asc=False).alias("spares")).join(budgets, "name")
    start = F.struct(F.col("budget").alias("left"), F.array().cast("array<bigint>").alias("draws"))
    fitted = F.aggregate(
        "spares",
        start,
        lambda done, spare: F.when(
            spare["size"] <= done["left"], F.struct((done["left"] - spare["size"]).alias("left"), F.array_append(done["draws"], spare["draw"]).alias("draws"))
        ).otherwise(done),
    )
    filled = spares.select("name", "spares", fitted.alias("fitted")).select("name", "spares", "fitted.*")
    others = F.filter("spares", lambda spare: ~F.array_contains("draws", spare["draw"]) & (spare["size"] < 2 * F.col("left")))
    nearest = F.array_min(F.transform(others, lambda spare: F.struct(F.abs(spare["size"] - F.col("left")).alias("off"), spare["draw"].alias("draw"))))
    return filled.select("name", F.when(nearest.isNull(), F.col("draws")).otherwise(F.array_append("draws", nearest["draw"])).alias("draws"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often to take each document so that every source meets its target number of words.

    Returns one row per input row: the id, ``size`` (words), ``source_size`` and
    ``target`` of its source, ``repeats`` (0 to ``max_repeats``) and ``taken``, size
    times repeats.  A source whose target is r times its size repeats everything
    floor(r) times and takes a hash-chosen part once more, so reruns agree and the
    choice of one document never depends on how rows are partitioned.  Rows with the
    same id are chosen together.  Null texts have size 0; a null source is a source of
    its own; an empty table gives an empty result.
    """
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.col(id_col), F.lit("mix")).alias("draw"),
        ),
        "sizes",
    )
    targets = stored(
        source_targets(sizes, weights, max_repeats)
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("name", F.struct("source")),
        "targets",
    )
    # A struct key also matches sources that are null.
    budgets = targets.select("name", "budget", F.lit(0).cast("long").alias("prefix"))
    rows = sizes.select(F.struct("source").alias("name"), "size", "draw")
    for level in range(LEVELS):
        at_border = rows if level == 0 else rows.join(budgets.select("name", "prefix"), "name").where(
            F.shiftrightunsigned("draw", 64 - BUCKET_BITS * level) == F.col("prefix")
        ).drop("prefix")
        histogram = at_border.groupBy("name", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("name").orderBy("bucket"))
        # The border bucket is the first whose running sum passes the budget; all buckets below it are taken.
        crossed = (
            budgets.join(histogram.withColumn("upto", running), "name", "left")
            .groupBy("name")
            .agg(
                F.first("budget").alias("budget"),
                F.first("prefix").alias("prefix"),
                F.min(F.when(F.col("upto") > F.col("budget"), F.struct("bucket", "upto", "words"))).alias("border"),
            )
        )
        last = F.lit((1 << BUCKET_BITS) - 1)
        budgets = stored(
            crossed.select(
                "name",
                (F.col("budget") - F.coalesce(F.col("border.upto") - F.col("border.words"), F.lit(0))).alias("budget"),
                (F.shiftleft("prefix", BUCKET_BITS) + F.coalesce("border.bucket", last)).alias("prefix"),
            ),
            "budgets",
        )
    limits = budgets.join(stored(_fillers(rows, budgets), "fillers"), "name", "left")
    plan = targets.join(limits.select("name", "prefix", "draws"), "name", "left").select(F.struct("source").alias("name"), "source_size", "target", "whole", "prefix", "draws")
    chosen = (_head() < F.col("prefix")) | F.coalesce(F.array_contains("draws", F.col("draw")), F.lit(False))
    repeats = F.least(F.col("whole") + chosen.cast("int"), F.lit(max_repeats))
    return (
        sizes.withColumn("name", F.struct("source"))
        .join(plan, "name")
        .withColumn("repeats", repeats)
        .select(F.col("id").alias(id_col), "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken"))
    )


def documents_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
