"""From raw documents to packed training sequences, in five stages.

Documents in no known language go, lines that many documents share are cut, one
document of each group of near-duplicates stays, sources are mixed to their target
weights, and what remains is packed into sequences.  Every stage works on all that
the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helio.llm.language import identify_languages
from helio.llm.lines import drop_repeated_lines
from helio.llm.mixing import mix
from helio.llm.packing import pack
from helio.llm.shared import stored
from helio.llm.simhash import near_duplicates


def _with_keys(docs: DataFrame) -> DataFrame:
    """Add ``decided_key``, which tells texts apart even if they share an id or have none; in order of id, missing ones last."""
    return docs.withColumn("decided_key", F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("text").alias("digest")))


def _with_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Put ``decisions`` (column ``decided_key`` and one row per key) beside their documents; others go."""
    return _with_keys(docs).join(decisions, "decided_key")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents unlike any language of the corpus and name the language of the others."""
    found = identify_languages(_with_keys(docs), id_col="decided_key").where("accepted")
    decisions = found.groupBy("decided_key").agg(F.min("language").alias("decided_lang"))
    return _with_decisions(docs, decisions).withColumn("lang", F.col("decided_lang")).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that several documents share from all but one of them."""
    # Each text without an id is a document of its own, named by its hash and smaller than those with an id.
    owner = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63)))).alias("owner")
    # The other columns travel together, so none is taken for one of the counts that the cut adds.
    others = F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")]).alias("others")
    cut = drop_repeated_lines(docs.select(owner, "text", others), id_col="owner")
    own = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")}
    return cut.select(*[own.get(c, F.col(f"others.`{c}`")) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    keepers = near_duplicates(_with_keys(docs), id_col="decided_key").where("component_id = decided_key").select("decided_key").distinct()
    # Rows that repeat an id and its text are copies too.
    row = F.min(F.struct(*docs.columns)).alias("decided_row")
    return _with_decisions(docs, keepers).groupBy("decided_key").agg(row).select("decided_row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the target weight of its source asks for."""
    decisions = mix(_with_keys(docs), id_col="decided_key").where("repeats > 0").groupBy("decided_key").agg(F.max("repeats").alias("decided_repeats"))
    copies = F.explode(F.sequence(F.lit(1), "decided_repeats")).alias("decided_copy")
    return _with_decisions(docs, decisions).select(*docs.columns, copies).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every word into a training sequence."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
