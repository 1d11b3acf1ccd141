"""Personal data: plain patterns and label decoding against brute force, held-out texts for the learned part."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from helio.llm import personal_data
from helio.llm.personal_data import KINDS, LABELS, documents_personal_data, find_personal_data, learn, learned_spans, plain_spans, read_words
from tests.llm.rows import no_documents, odd_documents

# All names, numbers and addresses here are made up for the test.
HELD_OUT = {
    "Ring me on 555-0199 please": [("phone", "555-0199")],
    "phone 030 5559911 today": [("phone", "030 5559911")],
    "reach joe at lake dot org soon": [("email", "joe at lake dot org")],
    "card 4111.1111.1111.1111 ok": [("card", "4111.1111.1111.1111")],
    "In 2024 there were 123 cases, 45-50 percent": [],
    "at 10:15 we left for 12 days at sea": [],
    "Licensed under CC BY-NC 4.0. Copyright 1999": [],
    "He ate at eight at the pier at sea": [],
    "Order 9876543210987654 has 3 parts.": [],
}


@pytest.fixture(scope="module")
def model():
    return learn()


def simple_spans(text):
    luhn = lambda digits: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), rank, m.end()) for rank, (pattern, right) in enumerate(kinds) for m in re.finditer(pattern, text) if right(m))


def test_plain_spans_equal_the_plain_patterns():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", "x@y.z", "_", ".", "-", " ", "+", "1", "25", "256", "0", "(", ")", "4111 1111 1111 1111", "4111111111111111", "1.2.3.4", "+1 555", "é", "\n", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert plain_spans(text) == simple_spans(text), text


def test_time_grows_with_the_text_only():
    # Each of these would take hours if every start were tried to the end.
    for part in ("a", "1", "a.", "1.", "+", "+1 ", "@", "a@", "1 "):
        assert len(plain_spans(part * (400_000 // len(part)))) < 200_000


def test_held_out_texts(model):
    texts = list(HELD_OUT)
    found = [[(KINDS[rank], text[a:b]) for a, rank, b in spans] for text, spans in zip(texts, learned_spans(model, texts), strict=True)]
    assert dict(zip(texts, found, strict=True)) == HELD_OUT


def test_labels_are_the_best_of_all(model):
    rng = np.random.default_rng(4)
    # Scores close together leave many words unsettled.
    close = personal_data.Model(model.known, [w * 0.3 for w in model.weights], model.bias * 0.1, rng.normal(0, 1, (LABELS, LABELS)))
    texts = ["call 555-0199 now", "", "a at b dot", "1.2 at", "x", "phone 12 34 56"]
    words = read_words(texts)
    for field in (model, close):
        scores, labels = field.scores(field.values(words)).T, field.labels(words)
        for text in range(len(texts)):
            own = scores[words.text == text]
            value = lambda way, own=own, steps=field.steps: sum(own[i, k] for i, k in enumerate(way)) + sum(steps[a, b] for a, b in itertools.pairwise((0, *way, 0)))
            best = max((value(way) for way in itertools.product(range(LABELS), repeat=len(own))), default=0)
            assert not len(own) or value(tuple(labels[words.text == text])) == pytest.approx(best)


def test_a_text_is_read_alike_alone_and_among_others(model):
    texts = ["phone", "555-0199", "Ring me on 555-0199, please.", "", "\U0001d4d0 é phone 030 5559911"]
    assert learned_spans(model, texts) == [learned_spans(model, [t])[0] for t in texts]


def test_odd_documents(spark, model):
    rows = odd_documents(spark).withColumnRenamed("lang", "plain").withColumnRenamed("source", "found")
    more = spark.createDataFrame([(90, "mail a.b@c.example or phone 030 5559911, +1 (555) 010-4477 from 10.0.0.1")], "doc_id long, text string")
    found = find_personal_data(rows.unionByName(more, allowMissingColumns=True), model=model).collect()
    assert len(found) == rows.count() + 1
    row = next(r for r in found if r["doc_id"] == 90)
    assert [s["kind"] for s in row["plain"]] == ["email", "phone", "ip"]
    assert [(s["kind"], s["end"] - s["start"]) for s in row["learned"]] == [("phone", 11)]
    assert all(r["plain"] == [] and r["learned"] == [] for r in found if r["doc_id"] != 90)
    assert find_personal_data(no_documents(spark), model=model).collect() == []


def test_whole_table_equals_the_plain_patterns(spark, sf001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = documents_personal_data(spark, sf001).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = simple_spans(texts[row["doc_id"]])
        listed = [f"{KINDS[rank]}:{start}:{end}" for start, rank, end in spans]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(s[1] == rank for s in spans) for rank in range(len(KINDS))]
        assert set(listed) <= set(row["spans"].split(","))
