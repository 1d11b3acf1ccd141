"""Language identification with interpolated Kneser-Ney character models.

Each language gets a model of letter 4-grams, smoothed through all shorter
orders.  The models stand side by side in sorted key arrays, so one search per
character serves all languages.  A text gets the language whose model needs the
fewest bits per character; a text that even the best model explains far worse
than that language's own texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helio.llm.shared import bucket_of, stored, text_slices

ORDER = 4
SYMBOL_BITS = 16
DISCOUNT = 0.75
# N-grams seen less often than this times the square root of a language's text are left out, so what a model holds
# grows with its text, but more slowly.
RARE = 1e-3
# A text is rejected when its bits per character exceed the language's median by so many standard deviations
# and by a share of that median.
DEVIATIONS = 8.0
MARGIN = 0.3
# Short texts vary more: twice the variance at this many characters.
SHORT_CHARS = 1500
# Models explain new texts worse than those they learned from: at this many learned characters by as much again as
# the median, and by less the more there are.
FEW_CHARS = 1300
# Confidence stops growing at this many characters.
EVIDENCE_CHARS = 40
TRAINING_CHARS = 1 << 22
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    """Symbol of each code point: letters in lower case, 0 for the text border, a blank for all else."""
    table = np.full((1 << SYMBOL_BITS) + 1, 32, np.uint64)
    for code in range(1, 1 << SYMBOL_BITS):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 and ord(lower) < 1 << SYMBOL_BITS else code
    table[0] = 0
    return table


def _grams(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all letter ``ORDER``-grams of ``texts`` and the text each belongs to; runs of blanks count once."""
    border = "\0" * (ORDER - 1)
    whole = border + border.join(texts) + border
    codes = np.frombuffer(whole.encode("utf-32-le", "replace"), np.uint32)
    rare = codes >> SYMBOL_BITS > 0
    symbols = table[np.where(rare, 0x20, codes)]
    for at in np.flatnonzero(rare):
        if chr(codes[at]).isalpha():
            symbols[at] = (1 << SYMBOL_BITS) - 1
    owner = np.repeat(np.arange(len(texts)), [len(t) + ORDER - 1 for t in texts])
    owner = np.concatenate([owner, np.full(len(codes) - len(owner), len(texts) - 1)])
    blank = symbols == 32
    keep = np.ones(len(symbols), bool)
    keep[1:] = ~(blank[1:] & (blank[:-1] | (symbols[:-1] == 0)))
    symbols, owner = symbols[keep], owner[keep]
    keys = symbols[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        keys |= symbols[ORDER - 1 - back : len(symbols) - back] << np.uint64(SYMBOL_BITS * back)
    inside = symbols[ORDER - 1 :] != 0
    return keys[inside], owner[ORDER - 1 :][inside]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys`` and whether each is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted


# One order of a model: known grams and their own share, contexts and what they leave to shorter orders.
Order = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def smoothed_grams(counts: DataFrame) -> DataFrame:
    """Kneser-Ney shares from the columns ``lang``, ``gram`` and ``n`` of the longest order.

    Returns ``lang``, ``length``, ``gram`` and ``own``, the gram's discounted share of all
    that follows its context.  All grams count for the shares and for the shorter
    orders; only then are rare ones left out.
    """
    kept = []
    for length in range(ORDER, 0, -1):
        context = F.shiftrightunsigned("gram", SYMBOL_BITS).alias("context")
        totals = counts.groupBy("lang").agg(F.sum("n").alias("all"))
        followed = counts.groupBy("lang", context).agg(F.sum("n").alias("total"))
        common = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= RARE * F.sqrt("all")).withColumn("context", context)
        kept.append(common.join(followed, ["lang", "context"]).select("lang", F.lit(length).alias("length"), "gram", ((F.col("n") - DISCOUNT) / F.col("total")).alias("own")))
        if length > 1:
            # A shorter gram counts once for every symbol seen before it.
            shorter = F.col("gram").bitwiseAND(F.lit((1 << SYMBOL_BITS * (length - 1)) - 1)).alias("gram")
            counts = stored(counts.groupBy("lang", shorter).agg(F.count("*").alias("n")), "shorter-grams")
    return reduce(DataFrame.unionByName, kept)


def model_order(keys: np.ndarray, own: np.ndarray) -> Order:
    """One order in sorted arrays; what a context's grams leave of its probability goes to the shorter order."""
    order = np.argsort(keys)
    keys, own = keys[order], own[order]
    contexts, first = np.unique(keys >> np.uint64(SYMBOL_BITS), return_index=True)
    return keys, own, contexts, 1 - np.add.reduceat(own, first)


def probability(orders: list[Order], alphabet: int, keys: np.ndarray) -> np.ndarray:
    """Probability of each gram's last symbol after the symbols before it."""
    result = np.full(len(keys), 1.0 / alphabet)
    for used, (known, own, contexts, backoff) in enumerate(reversed(orders), 1):
        short = keys & np.uint64((1 << SYMBOL_BITS * used) - 1)
        at, there = _find(contexts, short >> np.uint64(SYMBOL_BITS))
        result *= np.where(there, backoff[at], 1.0)
        at, there = _find(known, short)
        result += np.where(there, own[at], 0.0)
    return result


def train(docs: DataFrame, text_col: str, lang_col: str) -> tuple[list[str], np.ndarray, np.ndarray, list[list[Order]], int]:
    """Learn one model per language from all rows with a language.

    Counting runs where the rows are; only the n-grams that are common enough (``RARE``) reach the driver.
    Returns the languages, the sorted keys known to any of them, their bits per
    language, the models and the size of the alphabet.
    """
    table = _symbols()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[str]] = {}
        sizes: dict[str, int] = {}

        def flush(lang: str) -> pd.DataFrame:
            keys, counts = np.unique(_grams(held.pop(lang), table)[0], return_counts=True)
            sizes.pop(lang)
            return pd.DataFrame({"lang": lang, "gram": keys.astype(np.int64), "n": counts})

        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"], strict=True):
                held.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] >= TRAINING_CHARS:
                    yield flush(lang)
        for lang in list(held):
            yield flush(lang)

    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = stored(known.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "letter-grams")
    found = smoothed_grams(counts).toPandas()
    found["gram"] = found["gram"].to_numpy().astype(np.uint64)
    languages = sorted(found["lang"].unique())
    keys = np.unique(found.loc[found["length"] == ORDER, "gram"].to_numpy())
    alphabet = found.loc[found["length"] == 1, "gram"].nunique() + 1
    parts = {name: model_order(part["gram"].to_numpy(), part["own"].to_numpy()) for name, part in found.groupby(["lang", "length"])}
    # Stands in for an order without a common gram: no text has a gram of borders alone.
    nothing = model_order(np.zeros(1, np.uint64), np.zeros(1))
    models = [[parts.get((lang, length), nothing) for length in range(ORDER, 0, -1)] for lang in languages]
    bits = np.stack([-np.log2(probability(m, alphabet, keys)) for m in models], axis=1).astype(np.float32) if models else np.zeros((0, 0), np.float32)
    return languages, keys, bits, models, alphabet


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", learn_from: Column | None = None) -> DataFrame:
    """Predict the language of every text, learning from the rows that ``learn_from`` selects (default: all).

    Returns one row per input row: the id, ``language``, ``score`` (0 to 1, the share
    of belief in that language), ``bits_per_char`` and ``accepted``, false for texts
    unlike any learned language.  Null texts and texts without a letter get language
    ``und``, score 0 and are not accepted; so does every text when no row has a
    language.  Only the text decides a prediction.
    """
    chosen = F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    learned = train(docs.where(chosen), text_col, lang_col)
    model = docs.sparkSession.sparkContext.broadcast(learned)
    table = _symbols()

    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, keys, bits, models, alphabet = model.value
        sums = np.zeros((len(texts), len(languages)))
        chars = np.zeros(len(texts), np.int64)
        letters = np.zeros(len(texts), bool)
        for first, part in text_slices(texts):
            grams, owner = _grams(part, table)
            at, there = _find(keys, grams)
            owner += first
            chars += np.bincount(owner, minlength=len(texts))
            letters[owner[(grams & np.uint64((1 << SYMBOL_BITS) - 1)) != 32]] = True
            new = grams[~there]
            for i, one in enumerate(models):
                cost = bits[at, i]
                cost[~there] = -np.log2(probability(one, alphabet, new))
                sums[:, i] += np.bincount(owner, weights=cost, minlength=len(texts))
        if not languages:
            return pd.DataFrame({"language": [UNKNOWN] * len(texts), "score": 0.0, "bits": None, "chars": chars})
        mean = sums / np.maximum(chars, 1)[:, None]
        best = mean.argmin(axis=1)
        low = mean.min(axis=1)
        belief = 1 / np.exp2(-(mean - low[:, None]) * np.minimum(chars, EVIDENCE_CHARS)[:, None]).sum(axis=1)
        named = np.where(letters, np.array(languages, object)[best], UNKNOWN)
        return pd.DataFrame({"language": named, "score": np.where(letters, belief, 0.0), "bits": np.where(letters, low, np.nan), "chars": chars})

    guess = F.pandas_udf(predict, "language string, score double, bits double, chars long")(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), (chosen & F.col(lang_col).isNotNull()).alias("learned"), guess.alias("guess")).select("id", "learned", "guess.*")
    rows = stored(rows.withColumn("bits", F.nanvl("bits", F.lit(None).cast("double"))), "languages")
    # Quantiles, unlike a mean, don't follow the few odd texts that should be rejected.
    middle, high = (F.percentile_approx("bits", share) for share in (0.5, 0.84))
    usual = (
        rows.where("learned and bits is not null")
        .groupBy(F.col("language").alias("usual_language"))
        .agg(middle.alias("usual"), (high - middle).alias("spread"), F.sum("chars").alias("learned_chars"))
    )
    varied = DEVIATIONS * F.col("spread") * F.sqrt(1 + SHORT_CHARS / F.col("chars"))
    allowed = F.col("usual") + F.greatest(varied, F.col("usual") * (MARGIN + F.sqrt(FEW_CHARS / F.col("learned_chars"))))
    return rows.join(F.broadcast(usual), rows["language"] == usual["usual_language"], "left").select(
        F.col("id").alias(id_col), "language", "score", F.col("bits").alias("bits_per_char"), F.coalesce(F.col("bits") <= allowed, F.lit(False)).alias("accepted")
    )


def documents_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of the whole ``documents`` table; a third of it is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = bucket_of(F.col("doc_id"), 3) == 1
    found = identify_languages(docs, learn_from=~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("language").alias("lang_pred"), "score", "bits_per_char", "accepted")
