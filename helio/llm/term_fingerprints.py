"""I-Match document fingerprints from terms of middling rarity.

Very common terms say little about a text and very rare ones are often slips, so
only terms whose inverse document frequency lies in a band form the lexicon.  A
text's fingerprint has one hash for each of several random subsets of the lexicon:
the combined hash of the text's distinct terms in that subset.  Small changes leave
many of these hashes as they were.

Combining term hashes by exclusive or depends on no order, which is what sorting the
terms is for, and needs no list of them.  The subsets differ in size, so that texts
of any length have some subsets that hold just a few of their terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helio.llm.shared import WORD_BREAK_PATTERN, stored

# The band, as shares of all documents that hold a term.  At most (mean distinct terms of a
# document) / MIN_SHARE terms reach the lower end, however many documents there are.
MIN_SHARE = 0.002
MAX_SHARE = 0.3
# Each density splits the lexicon into 2**density random subsets, of which SUBSETS are used.
SUBSETS = 16
DENSITIES = (4, 7, 9)
MARKS = SUBSETS * len(DENSITIES)
# Consecutive documents that are put in order together.
RUN_ROWS = 4000


def distinct_terms(text: Column) -> Column:
    """The distinct words of a text in lower case, and always the empty word."""
    return F.array_distinct(F.array_append(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK_PATTERN), ""))


def band_lexicon(docs: DataFrame, text_col: str = "text", min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> DataFrame:
    """Hashes (``term``) of the terms held by at least ``min_share`` and at most ``max_share`` of all rows."""
    total = docs.count()
    held = docs.select(F.explode(distinct_terms(F.col(text_col))).alias("word")).groupBy(F.hash("word").alias("term")).agg(F.count("*").alias("held"))
    return stored(held.where((F.col("held") >= min_share * total) & (F.col("held") <= max(max_share * total, 2)) & (F.col("term") != F.hash(F.lit("")))).select("term"), "lexicon")


def fingerprints(texts: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by ``marks``, the hash of each lexicon subset.

    The other columns must tell the rows apart.  A subset without any term of the
    text has hash 0.  A text without lexicon terms (null and empty texts too) is
    marked by its whole text instead, so only equal ones match.
    """
    others = [F.col(c) for c in texts.columns if c != text_col]
    whole = F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("whole")
    words = texts.select(*others, whole, F.explode(distinct_terms(F.col(text_col))).alias("word")).withColumn("held", F.hash("word"))
    # Every text has the empty word, so each keeps a row when all other terms are dropped.
    empty = F.hash(F.lit(""))
    known = words.join(F.broadcast(lexicon.union(lexicon.sparkSession.range(1).select(empty))), words["held"] == F.col("term"))
    names, marks = [], []
    for density in DENSITIES:
        subset = F.hash("term", F.lit(density)).bitwiseAND(F.lit((1 << density) - 1))
        known = known.withColumn(f"subset_{density}", F.when(F.col("term") != empty, subset)).withColumn(f"value_{density}", F.hash("term", F.lit(-density)))
        for i in range(SUBSETS):
            names.append(f"mark_{density}_{i}")
            marks.append(F.bit_xor(F.when(F.col(f"subset_{density}") == i, F.col(f"value_{density}"))).alias(names[-1]))
    found = known.groupBy(*others, "whole").agg(F.count("*").alias("terms"), *marks)
    own = F.array(*[F.hash("whole", F.lit(i)) for i in range(MARKS)])
    return found.select(*others, F.when(F.col("terms") > 1, F.array(*[F.coalesce(n, F.lit(0)) for n in names])).otherwise(own).alias("marks"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    For each density this is the share of equal hashes among the subsets that either
    text has terms in; the density that shows most agreement decides, which is the one
    whose subsets hold few of these texts' terms.
    """
    shares = []
    for i in range(len(DENSITIES)):
        pairs = F.arrays_zip(F.slice(a, i * SUBSETS + 1, SUBSETS).alias("x"), F.slice(b, i * SUBSETS + 1, SUBSETS).alias("y"))
        used = F.size(F.filter(pairs, lambda p: (p["x"] != 0) | (p["y"] != 0)))
        equal = F.size(F.filter(pairs, lambda p: (p["x"] != 0) & (p["x"] == p["y"])))
        # With few subsets in use, agreement could be luck.
        shares.append(equal / F.greatest(used, F.lit(SUBSETS // 2)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(*shares))


def _with_runs(plain: DataFrame) -> DataFrame:
    """Add ``run``: cuts rows, by descending ``id`` and then ``digest``, into pieces of about ``RUN_ROWS``.

    Ids are cut evenly over their range, crowded parts of it once more over their own
    range, and the rows of one id, or without any, by their digest.
    """
    crowded = F.col("n") > 2 * RUN_ROWS
    low, high, rows = F.min("id").cast("double").alias("low"), F.max("id").cast("double").alias("high"), F.count("*").alias("n")
    width = F.greatest(F.lit(1.0), (F.col("high") - F.col("low") + 1) * RUN_ROWS / F.col("n"))
    whole = plain.agg(low, high, rows).withColumn("width", width).first()
    top, step = whole["high"] or 0.0, whole["width"] or 1.0
    placed = plain.withColumn("far", F.coalesce(F.floor((F.lit(top) - F.col("id")) / F.lit(step)), F.lit(1 << 62)).cast("long"))
    parts = stored(placed.groupBy("far").agg(low, high, rows).where(crowded).select("far", "high", width.alias("width")), "crowded-ids")
    near = F.coalesce(F.floor((F.col("high") - F.col("id")) / F.col("width")), F.lit(0)).cast("long")
    placed = placed.join(parts, "far", "left").withColumn("near", near).drop("high", "width")
    shift = (64 - F.ceil(F.log2(F.col("n") / RUN_ROWS))).cast("int").alias("shift")
    same = stored(placed.groupBy("far", "near").agg(low, high, rows).where(crowded & F.equal_null("low", "high")).select("far", "near", shift), "repeated-ids")
    piece = F.coalesce(F.call_function("shiftright", F.col("digest"), F.col("shift")), F.lit(0)).alias("piece")
    return placed.join(same, ["far", "near"], "left").select(*plain.columns, F.struct("far", "near", piece).alias("run"))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document beside the next one by descending id; after the last comes the first.

    Returns ``id``, ``text``, ``next_text`` and the places ``run``, ``row``, ``next_run``
    and ``next_row``.  Documents are cut into runs of about ``RUN_ROWS`` that are ordered
    independently; the first document of each run also ends the run before it.  Rows
    without an id come last; rows with the same id are in order of their texts' hashes.
    """
    plain = _with_runs(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("digest")))
    order = [F.col("id").desc_nulls_last(), F.col("digest")]
    # One row per run: its first document, and the run that document closes.
    firsts = plain.groupBy(F.col("run").alias("opens")).agg(F.min(F.struct(F.bitwise_not("id").alias("rank"), "digest")).alias("first"))
    by_run = Window.orderBy("opens")
    closes = F.coalesce(F.lag("opens").over(by_run), F.max("opens").over(Window.partitionBy()))
    firsts = stored(firsts.select("opens", F.col("first.digest").alias("first_digest"), closes.alias("closes")), "runs")
    placed = plain.withColumn("last", F.lit(0)).withColumn("next_run", F.lit(None).cast(plain.schema["run"].dataType))
    opening = Window.partitionBy("run").orderBy(*order)
    heads = (
        plain.join(F.broadcast(firsts), (F.col("run") == F.col("opens")) & (F.col("digest") == F.col("first_digest")))
        .withColumn("row", F.row_number().over(opening))
        .where("row = 1")
        .select("id", "text", "digest", F.col("closes").alias("run"), F.lit(1).alias("last"), F.col("opens").alias("next_run"))
    )
    within = Window.partitionBy("run").orderBy("last", *order)
    return (
        placed.unionByName(heads)
        .withColumn("row", F.row_number().over(within))
        .withColumn("next_text", F.lead("text").over(within))
        .withColumn("head_of", F.lead("next_run").over(within))
        .where("last = 0")
        .select("id", "text", "next_text", "run", "row", F.coalesce("head_of", "run").alias("next_run"), F.when(F.col("head_of").isNull(), F.col("row") + 1).otherwise(1).alias("next_row"))
    )


def documents_term_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table, each text compared with an edited one and with its neighbour.

    The edited text keeps the first half and takes the rest from the next document.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    lexicon = band_lexicon(docs)
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    size = F.length(text)
    replaced = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), size - replaced), F.substring(following, F.lit(1), replaced))
    place = ["id", "run", "row", "next_run", "next_row"]
    both = (
        with_next(docs)
        .select(*place, size.cast("long").alias("n_chars"), F.explode(F.array(F.struct(F.lit(False).alias("edited"), text.alias("text")), F.struct(F.lit(True).alias("edited"), edited.alias("text")))).alias("t"))
        .select(*place, "n_chars", "t.*")
        .withColumn("digest", F.when(F.col("edited"), F.sha2("text", 256)))
    )
    marked = stored(fingerprints(both, lexicon), "term-fingerprints")
    plain = marked.where("not edited").drop("edited", "digest")
    changed = marked.where("edited").select("run", "row", F.col("digest").alias("edited_sha256"), F.col("marks").alias("edited_marks"))
    after = plain.select(F.col("run").alias("next_run"), F.col("row").alias("next_row"), F.col("marks").alias("next_marks"))

    def shown(marks: Column) -> Column:
        return F.array_join(F.transform(marks, lambda m: F.lpad(F.lower(F.hex(m.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")

    return plain.join(changed, ["run", "row"]).join(after, ["next_run", "next_row"]).select(
        F.col("id").alias("doc_id"),
        "n_chars",
        "edited_sha256",
        shown(F.col("marks")).alias("fingerprint"),
        shown(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )
