"""Personal data in texts: plain patterns, and a conditional random field for what they miss.

Patterns find addresses and numbers in their usual form.  A linear-chain conditional
random field, learned from a small labelled table, reads the shapes of words and of
their neighbours and finds other spellings, such as local telephone numbers and
addresses written out.  Shapes are computed, and the best labels decoded by Viterbi's
method, in numpy over many texts at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helio.llm.contact_examples import EXAMPLES
from helio.llm.shared import WORD_BREAKS, text_slices

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"

# --- plain patterns -----------------------------------------------------------------------

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Starting with a plain set of characters lets the search skip ahead; numbers are only tried from their first digit.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        # What a match took is not free for the next one.
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(int(d) for digit in digits[-2::-2] for d in str(2 * int(digit)))
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data in its usual form: start, rank of the kind and end, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _NOT_DIGITS.sub("", match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


# --- shapes of words ------------------------------------------------------------------------

# Classes of characters: 0 blank, 1 small letter, 2 capital, 3 digit, 4 other; these signs have their own.
_SIGNS = ".-@+():/,_[]#&=\"'"
_CLASSES = np.full(129, 4, np.uint8)
_CLASSES[[ord(c) for c in WORD_BREAKS]] = 0
_CLASSES[ord("a") : ord("z") + 1] = _CLASSES[128] = 1
_CLASSES[ord("A") : ord("Z") + 1] = 2
_CLASSES[ord("0") : ord("9") + 1] = 3
_CLASSES[[ord(c) for c in _SIGNS]] = np.arange(5, 5 + len(_SIGNS))
# Signs that a sentence, not the word, puts at the end of a word.
_ENDING = np.zeros(256, bool)
_ENDING[_CLASSES[[ord(c) for c in ".,:;!?\"'#&"]]] = True
_LOWER = np.arange(129, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Digits in a row and places in a word are told apart up to this number.
_LONG = 12


def _hashed(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A pseudo-random number for every code at its place."""
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * _MIX + (places.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


@dataclass
class Words:
    """The words of several texts: their places in the joined text, texts, shapes and spellings."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    shape: np.ndarray
    word: np.ndarray


def read_words(texts: Sequence[str]) -> Words:
    """Split texts into words and hash the shape and the spelling (A-Z in lower case) of each."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    codes = np.minimum(codes, 128)
    classes = _CLASSES[codes]
    inked = np.concatenate([[False], classes != 0, [False]])
    start, end = np.flatnonzero(inked[1:] & ~inked[:-1]), np.flatnonzero(inked[:-1] & ~inked[1:])
    if not len(start):
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64))
    # Leave out the sentence's signs at the end, unless the word has nothing else.
    places = np.arange(len(codes))
    last = np.maximum.accumulate(np.where(_ENDING[classes] | (classes == 0), -1, places))[end - 1] + 1
    end = np.where(last > start, last, end)
    word_of = np.zeros(len(codes) + 1, np.int64)
    word_of[start] += 1
    word_of = np.cumsum(word_of)[:-1] - 1
    within = (word_of >= 0) & (places < end[word_of])
    at, word_of = places[within], word_of[within]
    kind, place = classes[at], at - start[word_of]
    word = np.zeros(len(start), np.uint64)
    first = np.searchsorted(at, start)
    word = np.add.reduceat(_hashed(_LOWER[codes[at]], place), first)
    # Runs of one class count once, runs of digits with their length.
    new = np.concatenate([[True], (kind[1:] != kind[:-1]) | (word_of[1:] != word_of[:-1])])
    run = np.flatnonzero(new)
    length = np.minimum(np.diff(np.append(run, len(at))), _LONG)
    number = np.arange(len(run)) - np.searchsorted(run, first)[word_of[run]]
    code = kind[run].astype(np.int64) * (_LONG + 1) + np.where(kind[run] == 3, length, 0)
    shape = np.add.reduceat(_hashed(code, number), np.searchsorted(run, first))
    return Words(start, end, np.searchsorted(text_ends, start, side="right"), shape, word)


# --- the conditional random field -------------------------------------------------------------

# What a label depends on: a property of the word so many places away.
FEATURES = (
    ("shape", 0), ("word", 0), ("shape", -1), ("shape", 1),
    ("word", -3), ("word", -2), ("word", -1), ("word", 1), ("word", 2), ("word", 3),
)
LABELS = 1 + len(KINDS)


@dataclass
class Model:
    """Known shapes and spellings, a score per feature value and label, and one per pair of neighbouring labels.

    Label 0 is ordinary text; texts begin and end next to it.  Unknown values score 0.
    """

    known: dict[str, np.ndarray]
    weights: list[np.ndarray]
    bias: np.ndarray
    steps: np.ndarray

    def values(self, words: Words) -> list[np.ndarray]:
        """Per feature, the row of ``weights`` for every word; 0 if unknown or outside the text."""
        rows = {}
        for name, known in self.known.items():
            own = getattr(words, name)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            rows[name] = np.where(known[at] == own, at + 1, 0)
        out = []
        for name, away in FEATURES:
            moved = np.zeros_like(rows[name])
            if abs(away) < len(moved) or not away:
                here, there = (slice(None, -away or None), slice(away, None)) if away >= 0 else (slice(-away, None), slice(None, away))
                moved[here] = np.where(words.text[here] == words.text[there], rows[name][there], 0)
            out.append(moved)
        return out

    def scores(self, values: list[np.ndarray]) -> np.ndarray:
        """The score of every label (row) for every word (column)."""
        return np.stack([bias + sum(w[:, k][v] for w, v in zip(self.weights, values, strict=True)) for k, bias in enumerate(self.bias)])

    def labels(self, words: Words) -> np.ndarray:
        """The best labels of all words.

        A stretch of personal data must gain over ordinary text.  Words outside every
        stretch that could are settled at once; the others are decoded for all texts
        together, place by place.
        """
        scores = self.scores(self.values(words))
        steps = self.steps - self.steps[0, 0]
        stay = steps[1:, 1:].max()
        entry = steps[0, 1:].max() + steps[1:, 0].max() - stay
        sums = np.concatenate([[0.0], np.cumsum(scores[1:].max(axis=0) - scores[0] + stay)])
        # The most that any stretch around a word can gain.
        gain = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(sums[:-1]) + entry
        unsettled = np.flatnonzero(gain >= -1e-6)
        labels = np.zeros(len(words.start), np.int8)
        if not len(unsettled):
            return labels
        scores = scores[:, unsettled].T
        new = np.concatenate([[True], (np.diff(unsettled) > 1) | (np.diff(words.text[unsettled]) > 0)])
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(unsettled)))
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        open_at = np.searchsorted(-length, -np.arange(length[0]), side="left")
        best = self.steps[0] + scores[first]
        came = np.zeros((len(unsettled), LABELS), np.int8)
        for place in range(1, length[0]):
            rows = first[: open_at[place]] + place
            ways = best[: len(rows), :, None] + self.steps
            came[rows] = ways.argmax(axis=1)
            best[: len(rows)] = ways.max(axis=1) + scores[rows]
        at = (best + self.steps[:, 0]).argmax(axis=1)
        for place in range(length[0] - 1, -1, -1):
            rows = first[: open_at[place]] + place
            labels[unsettled[rows]] = at[: len(rows)]
            at[: len(rows)] = came[rows, at[: len(rows)]]
        return labels


_MARKED = re.compile(r"\[(email|ip|card|phone)\|(.+?)\](?=[\s.,;:!?]|$)")


def read_examples(examples: Sequence[str]) -> tuple[list[str], list[list[tuple[int, int, int]]]]:
    """Texts without their marks, and the marked spans: start, label and end."""
    texts, spans = [], []
    for marked in examples:
        text, at, found = "", 0, []
        for match in _MARKED.finditer(marked):
            text += marked[at : match.start()]
            found.append((len(text), 1 + KINDS.index(match[1]), len(text) + len(match[2])))
            text, at = text + match[2], match.end()
        texts.append(text + marked[at:])
        spans.append(found)
    return texts, spans


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - most).sum(axis=axis, keepdims=True)) + most).squeeze(axis)


def learn(examples: Sequence[str] = EXAMPLES, rounds: int = 300, penalty: float = 0.02, rate: float = 0.1) -> Model:
    """Fit the field to marked examples by gradient ascent (Adam) on their penalised likelihood.

    Runs in the calling process; meant for a table of hundreds of short texts.
    """
    texts, spans = read_examples(examples)
    words = read_words(texts)
    offsets = np.cumsum([0, *[len(t) + 1 for t in texts]])
    truth = np.zeros(len(words.start), np.int64)
    for offset, found in zip(offsets, spans, strict=False):
        for start, label, end in found:
            truth[(words.start < offset + end) & (words.end > offset + start)] = label
    known = {name: np.unique(getattr(words, name)) for name in ("shape", "word")}
    model = Model(known, [np.zeros((len(known[name]) + 1, LABELS)) for name, _ in FEATURES], np.zeros(LABELS), np.zeros((LABELS, LABELS)))
    values = model.values(words)
    first = np.flatnonzero(np.concatenate([[True], np.diff(words.text) > 0]))
    length = np.diff(np.append(first, len(truth)))
    # Texts side by side, padded at the end.
    grid = first[:, None] + np.arange(length.max())
    filled = np.arange(length.max()) < length[:, None]
    grid = np.where(filled, grid, 0)
    follows = np.concatenate([[0], truth[:-1]])
    follows[first] = 0
    seen_steps = np.zeros((LABELS, LABELS))
    np.add.at(seen_steps, (follows, truth), 1)
    np.add.at(seen_steps, (truth[first + length - 1], 0), 1)
    parameters = [*model.weights, model.bias, model.steps]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    rows = np.arange(len(first))
    for turn in range(1, rounds + 1):
        scores = model.scores(values).T
        # Forward and backward sums over all ways to label the rest of a text.
        ahead, back = np.zeros((*grid.shape, LABELS)), np.zeros((*grid.shape, LABELS))
        ahead[:, 0] = model.steps[0] + scores[grid[:, 0]]
        for i in range(1, grid.shape[1]):
            ahead[:, i] = _log_sum(ahead[:, i - 1, :, None] + model.steps, 1) + scores[grid[:, i]]
        back[rows, length - 1] = model.steps[:, 0]
        for i in range(grid.shape[1] - 2, -1, -1):
            inner = _log_sum(model.steps + (scores[grid[:, i + 1]] + back[:, i + 1])[:, None, :], 2)
            back[:, i] = np.where((i < length - 1)[:, None], inner, back[:, i])
        whole = _log_sum(ahead[rows, length - 1] + model.steps[:, 0], 1)
        chance = np.exp(ahead + back - whole[:, None, None])[filled]
        pairs = ahead[:, :-1, :, None] + model.steps + (scores[grid[:, 1:]] + back[:, 1:])[:, :, None, :] - whole[:, None, None, None]
        expected_steps = np.exp(pairs[filled[:, 1:]]).sum(axis=0)
        expected_steps[0] += chance[first].sum(axis=0)
        expected_steps[:, 0] += chance[first + length - 1].sum(axis=0)
        missing = -chance
        missing[np.arange(len(truth)), truth] += 1
        slopes = []
        for weights, value in zip(model.weights, values, strict=True):
            slope = np.zeros_like(weights)
            np.add.at(slope, value, missing)
            slope[0] = 0
            slopes.append(slope)
        slopes += [missing.sum(axis=0), seen_steps - expected_steps]
        for parameter, slope, (mean, square) in zip(parameters, slopes, moments, strict=True):
            slope = slope - penalty * parameter
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            parameter += rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return model


def learned_spans(model: Model, texts: Sequence[str], taken: Sequence[list[tuple[int, int, int]]] | None = None) -> list[list[tuple[int, int, int]]]:
    """Per text, the spans that the field labels as personal data: start, rank of the kind and end.

    Neighbouring words of one kind form one span.  Words that overlap the spans ``taken``,
    which are in order, belong to none.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    words = read_words(texts)
    labels = model.labels(words)
    marked = np.flatnonzero(labels)
    offsets = np.cumsum([0, *[len(t) + 1 for t in texts]])
    held = [(offset + start, offset + end) for offset, spans in zip(offsets, taken or (), strict=False) for start, _, end in spans]
    if len(marked) and held:
        # Spans of different kinds may overlap; the farthest end so far decides.
        starts, ends = np.array(held).T
        before = np.searchsorted(starts, words.end[marked])
        marked = marked[(before == 0) | (np.maximum.accumulate(ends)[before - 1] <= words.start[marked])]
    if len(marked):
        same = (np.diff(marked) == 1) & (np.diff(labels[marked]) == 0) & (np.diff(words.text[marked]) == 0)
        first, last = marked[np.concatenate([[True], ~same])], marked[np.concatenate([~same, [True]])]
        for a, b in zip(first, last, strict=True):
            text = int(words.text[a])
            found[text].append((int(words.start[a] - offsets[text]), int(labels[a]) - 1, int(words.end[b] - offsets[text])))
    return found


# --- whole tables -----------------------------------------------------------------------------


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: Model | None = None) -> DataFrame:
    """Personal data in every whole text.

    Returns one row per input row: the id, ``plain``, the spans in their usual form, and
    ``learned``, those that only the random field finds.  Spans hold ``start``, ``end``
    (code points, end exclusive) and ``kind`` and are in order; learned ones never overlap
    plain ones.  Null and empty texts have none; repeated rows each get a row.
    """
    field = docs.sparkSession.sparkContext.broadcast(model or learn())

    def find(texts: pd.Series) -> pd.DataFrame:
        plain, learned = [], []

        def listed(spans: list[tuple[int, int, int]]) -> list[dict]:
            return [{"start": start, "rank": rank, "end": end, "kind": KINDS[rank]} for start, rank, end in spans]

        for _, part in text_slices(texts):
            own = [plain_spans(text) for text in part]
            plain.extend(map(listed, own))
            learned.extend(map(listed, learned_spans(field.value, part, own)))
        return pd.DataFrame({"plain": plain, "learned": learned})

    found = F.pandas_udf(find, f"plain {SPANS}, learned {SPANS}")
    return docs.select(F.col(id_col), found(F.col(text_col)).alias("found")).select(id_col, "found.*")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of the whole ``documents`` table: counts by kind, a digest of the plain spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("plain")), 256).alias("base_sha256"), listed(F.array_sort(F.concat("plain", "learned"))).alias("spans"))
