"""Secret scanning with linked credential parts.

Clear cases - assignments to secret names, access identifiers, long hexadecimal
keys - are reported by themselves.  Weak candidates, such as a bare random-looking
string or a service address, mean little alone.  They are reported only when a part
that completes a credential lies within the same scope, which an interval join over
the parts' positions finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helio.llm.shared import stored

# Each clear kind: a lead-in, the value, and the characters that the value or whole match needs.
ASSIGN = (r"""(?i)((?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 8)
ACCESS = (r"()(AKIA[A-Z0-9]{12,})", 16)
HEX = (r"()([0-9a-f]{32,})", 32)
# Weak kinds: a bare key-like string, and the address of a service.
BARE = (r"()((?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/_=-]))", 40)
ENDPOINT = (r"""()((?:https?|wss?|ftp|s3|amqp|redis|mysql|postgres(?:ql)?|mongodb)://[^\x00-\x20"'<>]+|\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b)""", 7)
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "bare": BARE, "endpoint": ENDPOINT}
CLEAR = ("assign", "access", "hex")
# Kinds that complete a weak candidate to a credential.
COMPLETED_BY = {"bare": ("access", "endpoint"), "endpoint": ("access", "assign", "hex")}
# Pieces of a text that are read together.
BLOCK = 512
# Characters within which parts belong together.
SCOPE = 200
# Marks that stand around matches while they are counted; texts' own ones are replaced beforehand.
EDGE, MIDDLE, OTHER = "\x01", "\x02", "\x03"
SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"


def find_spans(text: Column, kind: str) -> Column:
    """Positions of all matches of ``kind`` in code points, end exclusive."""
    pattern, least = KINDS[kind]
    rank = list(KINDS).index(kind)
    pieces = F.split(F.regexp_replace(text, pattern, f"{EDGE}$1{MIDDLE}$2{EDGE}"), EDGE)

    def add(found: Column, piece: Column) -> Column:
        # Only matches hold the middle mark, which is not part of the text.
        match = F.instr(piece, MIDDLE) > 0
        end = found["at"] + F.length(piece) - match.cast("int")
        value = F.length(piece) - F.instr(piece, MIDDLE)
        span = F.struct(found["at"].alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(match & (value >= least), F.array_append(found["spans"], span)).otherwise(found["spans"]).alias("spans"))

    def from_(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans"))

    def read(pieces: Column) -> Column:
        # Appending copies a list, so pieces are read in blocks with a short list each.
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / BLOCK).cast("int")), lambda b: F.slice(pieces, b * BLOCK + 1, F.lit(BLOCK)))
        done = F.aggregate(blocks, F.array(from_(F.lit(0))), lambda done, block: F.array_append(done, F.aggregate(block, from_(F.element_at(done, -1)["at"]), add)))
        return F.flatten(F.transform(done, lambda block: block["spans"]))

    # As a bound variable the pieces are computed once, not once a block.
    spans = F.transform(F.array(pieces), read)[0]
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of every text.

    Returns one row per input row: the id, ``clear``, the spans that need no support,
    and ``linked``, the weak candidates that a complementary part within ``SCOPE``
    characters confirms.  Weak candidates that overlap a clear span are not reported but
    still confirm others.  Spans hold ``start``, ``end`` (code points, end exclusive) and
    ``kind`` and are in order.  Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.when(F.contains(text, F.lit(EDGE)) | F.contains(text, F.lit(MIDDLE)), F.translate(text, EDGE + MIDDLE, OTHER + OTHER)).otherwise(text)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), plain.alias("plain"))
    found = stored(
        texts.select(
            "id",
            "digest",
            F.array_sort(F.concat(*[find_spans(F.col("plain"), k) for k in CLEAR])).alias("clear"),
            F.concat(*[find_spans(F.col("plain"), k) for k in COMPLETED_BY]).alias("weak"),
        ),
        "secret-parts",
    )
    # Rows with the same id and text have the same parts, so one of them is enough for the links.
    parts = found.where(F.size("weak") > 0).dropDuplicates(["id", "digest"])
    key = [F.coalesce(F.col("id").cast("string"), F.lit("")).alias("part_of"), F.col("digest").alias("part_digest")]
    # A span lies in every cell from its start to its end.
    cells = lambda span: F.explode(F.sequence(F.floor(F.col(f"{span}.start") / SCOPE), F.floor(F.col(f"{span}.end") / SCOPE)))
    weak = parts.select(*key, F.explode("weak").alias("w")).select("*", cells("w").alias("cell"))
    clear = parts.select(*key, F.explode("clear").alias("c")).select(*[F.col(c).alias(f"clear_{c}") for c in ("part_of", "part_digest")], "c", cells("c").alias("clear_cell"))
    meet = (F.col("part_of") == F.col("clear_part_of")) & (F.col("part_digest") == F.col("clear_part_digest")) & (F.col("cell") == F.col("clear_cell"))
    overlap = (F.col("c.start") < F.col("w.end")) & (F.col("w.start") < F.col("c.end"))
    covered = weak.join(clear, meet & overlap, "left_semi").select("part_of", "part_digest", "w").distinct()
    weak = weak.join(covered, ["part_of", "part_digest", "w"], "left_anti")
    others = parts.select(*key, F.explode(F.concat("clear", "weak")).alias("o"))
    # An interval reaches every cell that holds a position within the scope of it.
    reach = F.sequence(F.floor(F.col("o.start") / SCOPE) - 1, F.floor(F.col("o.end") / SCOPE) + 1)
    others = others.select(F.col("part_of").alias("other_of"), F.col("part_digest").alias("other_digest"), "o", F.explode(reach).alias("other_cell"))
    completes = F.lit(False)
    for kind, by in COMPLETED_BY.items():
        completes = completes | ((F.col("w.kind") == kind) & F.col("o.kind").isin(*by))
    near = (F.col("o.start") - F.col("w.end") <= SCOPE) & (F.col("w.start") - F.col("o.end") <= SCOPE)
    same = (F.col("part_of") == F.col("other_of")) & (F.col("part_digest") == F.col("other_digest")) & (F.col("cell") == F.col("other_cell"))
    linked = weak.join(others, same & near & completes, "left_semi").groupBy("part_of", "part_digest").agg(F.array_sort(F.collect_set("w")).alias("linked"))
    return found.join(linked, (F.coalesce(F.col("id").cast("string"), F.lit("")) == F.col("part_of")) & (F.col("digest") == F.col("part_digest")), "left").select(
        F.col("id").alias(id_col), "clear", F.coalesce("linked", F.array().cast(SPANS)).alias("linked")
    )


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the whole ``documents`` table: counts by kind, a digest of the clear ones, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    kinds = F.transform("clear", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in CLEAR]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("clear")), 256).alias("base_sha256"), listed(F.array_sort(F.concat("clear", "linked"))).alias("spans"))
