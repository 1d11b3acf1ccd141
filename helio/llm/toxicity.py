"""Toxicity scoring by maximum-scoring segments of word log-odds.

Words and word beginnings get the log-odds of standing in toxic rather than clean
labelled texts, smoothed by a Dirichlet prior.  A linear scan finds every maximal
segment of a text, toxic words adding to its score and others taking a little away.
How strong a segment must be is calibrated by the extremes that clean texts reach:
the expected number of equally strong segments in a clean text of that length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helio.llm.shared import bucket_of, stored

# Labelled rows of each class the word scores are learned from, at most; those of lowest id hash.
LABELLED_ROWS = 10000
# Beginnings of a word that are scored besides the whole word.
STEMS = (4, 5, 6, 7)
# Total strength of the Dirichlet prior, in documents.
PRIOR = 10.0
# A word counts as toxic from this log-odds on, if chance would produce not even
MIN_LOG_ODDS = 3.0
# this many such words among all that are tested.
CHANCE_FINDS = 0.05
# What every other word takes from a segment's score.
DRIFT = 0.1
# Expected number of equally strong segments in a clean text below which a passage is reported.
SIGNIFICANT = 0.05
KNOWN_WORDS = 1 << 18
WORDS = re.compile(r"[^\W_]+")


def units(word: str) -> list[str]:
    """The word and its beginnings, the latter marked with a dash."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


def maximal_segments(hits: Sequence[tuple[int, float]], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of a text whose toxic words are ``hits``.

    ``hits`` holds (place, positive score) in order; every place between two hits costs ``drift``.
    """
    # Each entry: start, end, sum before, sum after, last earlier entry with a smaller sum before.
    found: list[tuple[int, int, float, float, int]] = []
    total, after = 0.0, 0
    for place, score in hits:
        total -= drift * (place - after)
        start, before = place, total
        total += score
        after = place + 1
        back = len(found) - 1
        while True:
            while back >= 0 and found[back][2] >= before:
                back = found[back][4]
            if back < 0 or found[back][3] >= total:
                found.append((start, after, before, total, back))
                break
            start, before = found[back][0], found[back][2]
            del found[back:]
            back = len(found) - 1
    return [(start, end, top - low) for start, end, low, top, _ in found]


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-odds of occurring in a toxic against a clean text under a Dirichlet prior."""
    prior = PRIOR * (toxic + clean + 0.5) / (n_toxic + n_clean + 1)
    with_prior = toxic + prior, clean + prior
    odds = [np.log(y / np.maximum(n + PRIOR - y, 0.5)) for y, n in zip(with_prior, (n_toxic, n_clean), strict=True)]
    return odds[0] - odds[1]


def _surprise(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Negative logarithm of a bound on the chance that so many of a word's texts are toxic."""
    share = n_toxic / (n_toxic + n_clean)
    both = np.maximum(toxic + clean, 1e-9)
    lean = toxic * np.log(np.maximum(toxic, 1e-9) / (both * share)) + clean * np.log(np.maximum(clean, 1e-9) / (both * max(1 - share, 1e-9)))
    return np.where(toxic > both * share, lean, 0.0)


def learn_words(sample: DataFrame) -> dict[str, float]:
    """Scores of the toxic words and beginnings in ``sample`` (columns ``text`` and ``mark``)."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = {0: Counter(), 1: Counter()}
            for text, mark in zip(frame["text"], frame["mark"], strict=True):
                seen[mark].update({u for w in set(WORDS.findall(text.lower())) for u in units(w)})
            for mark, counts in seen.items():
                # Clean texts matter only for units that toxic texts have; those are joined below.
                if counts:
                    yield pd.DataFrame({"unit": list(counts), "toxic": [n * mark for n in counts.values()], "clean": [n * (1 - mark) for n in counts.values()]})

    sizes = {row["mark"]: row["count"] for row in sample.groupBy("mark").count().collect()}
    if not sizes.get(1):
        return {}
    counts = sample.select("text", "mark").mapInPandas(count, "unit string, toxic long, clean long").groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # The sample is bounded, and so is the number of units that several of its toxic texts share.
    table = counts.where((F.col("toxic") >= 3) & (F.col("toxic") * sizes.get(0, 0) > F.col("clean") * sizes[1])).toPandas()
    clean = table["clean"].to_numpy(float)
    needed = np.log(max(len(table), 1) / CHANCE_FINDS)

    def toxic_by_nature(toxic: np.ndarray) -> np.ndarray:
        found = _surprise(toxic, clean, sizes[1], sizes.get(0, 0)) >= needed
        return found & (_log_odds(toxic, clean, sizes[1], sizes.get(0, 0)) >= MIN_LOG_ODDS)

    table["found"] = toxic_by_nature(table["toxic"].to_numpy(float))
    candidates = set(table.loc[table["found"], "unit"])

    def neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = set()
            for text in frame["text"]:
                words = ["", *WORDS.findall(text.lower()), ""]
                found.update((u, f"{words[i - 1]} {words[i + 1]}") for i in range(1, len(words) - 1) for u in units(words[i]) if u in candidates)
            if found:
                yield pd.DataFrame(list(found), columns=["unit", "around"])

    around = sample.where("mark = 1").select("text").mapInPandas(neighbours, "unit string, around string")
    # A text's copies repeat a word between the same neighbours; they count as one occurrence.
    variety = around.distinct().groupBy("unit").count().toPandas().set_index("unit")["count"]
    toxic = np.minimum(table["toxic"], table["unit"].map(variety).fillna(0)).to_numpy(float)
    found = toxic_by_nature(toxic)
    scores = _log_odds(toxic, clean, sizes[1], sizes.get(0, 0))
    return dict(zip(table["unit"][found], scores[found].tolist(), strict=True))


def calibrate(evidence: np.ndarray, marks: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Base and slope of the logistic curve that turns evidence into the belief that a text is toxic.

    Without toxic labels the belief is close to 0 for every text.
    """
    if not marks.any():
        return -10.0, 0.0
    features = np.stack([np.ones(len(evidence)), evidence])
    curve = np.array([np.log(np.average(marks, weights=weight) + 1e-6), 1.0])
    for _ in range(50):
        belief = 1 / (1 + np.exp(-np.clip(curve @ features, -30, 30)))
        slope = features @ (weight * (marks - belief)) - 0.01 * curve
        bend = (features * (weight * belief * (1 - belief))) @ features.T + 0.01 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(curve[0]), max(float(curve[1]), 0.0)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", learn_from: Column | None = None) -> DataFrame:
    """Find toxic passages in every text and score it from 0 to 1.

    ``labels`` holds ids and 0/1 labels; the rows that ``learn_from`` selects are
    learned from, at most ``LABELLED_ROWS`` of each label.  Returns one row per input
    row: the id, ``score`` (the belief that the text is toxic) and ``passages``, the
    significant segments with their first and last word (end exclusive, counting runs
    of letters and digits) and score.  Texts without toxic words, null and empty ones
    included, all get the same low score.  Labels other than 0 and 1 are ignored.
    """
    chosen = F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    marked = labels.select(F.col(id_col).alias("marked_id"), F.col(label_col).cast("int").alias("mark")).where("mark in (0, 1)")
    texts = docs.where(chosen).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    usable = stored(marked.join(texts.select("id"), marked["marked_id"] == F.col("id"), "left_semi").dropDuplicates(["marked_id"]), "labelled-ids")
    picked = [usable.where(F.col("mark") == mark).orderBy(F.xxhash64("marked_id")).limit(LABELLED_ROWS) for mark in (0, 1)]
    sample = stored(texts.join(F.broadcast(picked[0].union(picked[1])), F.col("id") == F.col("marked_id")).select("id", "text", "mark"), "labelled-texts")
    sizes = {row["mark"]: row["count"] for row in usable.groupBy("mark").count().collect()}
    scores = docs.sparkSession.sparkContext.broadcast(learn_words(sample))

    def scan(texts: pd.Series) -> pd.DataFrame:
        known: dict[str, float] = {}
        toxic = scores.value
        sizes, passages = [], []
        for text in texts:
            words = WORDS.findall((text or "").lower())
            if len(known) > KNOWN_WORDS:
                known.clear()
            for word in set(words).difference(known):
                known[word] = max((toxic.get(u, 0.0) for u in units(word)), default=0.0)
            sizes.append(len(words))
            passages.append(maximal_segments([(i, s) for i, s in enumerate(map(known.__getitem__, words)) if s]))
        return pd.DataFrame({"words": sizes, "passages": [[{"start": a, "end": b, "score": s} for a, b, s in p] for p in passages]})

    kind = "words long, passages array<struct<start: int, end: int, score: double>>"
    scanned = F.pandas_udf(scan, kind)
    strongest = F.coalesce(F.array_max(F.transform("found.passages", lambda x: x["score"])), F.lit(0.0))
    odds = F.aggregate("found.passages", F.lit(0.0), lambda a, x: a + F.exp(x["score"]))
    # A row of numbers for each sampled text; the sample is bounded.
    seen = sample.select("mark", scanned("text").alias("found")).select("mark", "found.words", odds.alias("odds"), strongest.alias("strongest")).toPandas()
    clean = seen[seen["mark"] == 0]
    # Log-odds segments of clean texts thin out as exp(-score); what is fitted is how many there are per word.
    rate = (float(clean["odds"].sum()) + 1) / (int(clean["words"].sum()) + 1)
    evidence = np.where(seen["strongest"] > 0, -np.log(-np.expm1(-np.maximum(rate * seen["words"] * np.exp(-seen["strongest"]), 1e-300))), 0.0)
    weight = seen["mark"].map(sizes).to_numpy(float) / seen["mark"].map(seen["mark"].value_counts()).to_numpy(float) if len(seen) else evidence
    base, slope = calibrate(evidence, seen["mark"].to_numpy(float), weight)

    def expected(score: Column) -> Column:
        return F.greatest(rate * F.col("found.words") * F.exp(-score), F.lit(1e-300))

    found = docs.select(F.col(id_col), scanned(F.col(text_col)).alias("found"))
    surprise = F.when(strongest > 0, -F.log(-F.expm1(-expected(strongest)))).otherwise(0.0)
    belief = 1 / (1 + F.exp(-(base + slope * surprise)))
    return found.select(id_col, belief.alias("score"), F.filter("found.passages", lambda x: expected(x["score"]) <= SIGNIFICANT).alias("passages"))


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table; a fifth of it is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = bucket_of(F.col("doc_id"), 5) == 0
    scored = score_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), learn_from=~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
