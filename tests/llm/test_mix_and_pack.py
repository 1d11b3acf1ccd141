"""Mixing and packing: targets by plain arithmetic, and packings that lose no word."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import corpus_pipeline
from helio.llm import lines, mixing, packing
from tests.llm.rows import no_documents, odd_documents


def plain_targets(sizes):
    """Shares by weight 5, 2, 1; what exceeds three times a source's size is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        total = sum(weight[s] for s in order if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] / total for s in order}
        over = {s for s in order if s not in capped and target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


def test_targets_and_taken_words(spark):
    rows = [(i, "w " * (1 + i % 9), None if i % 11 == 0 else f"s{i % 7 if i % 5 else 0}") for i in range(4000)] + [(9000, "one two", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    want = plain_targets(sizes)
    source_of = {r[0]: r[2] for r in rows}
    found = mixing.mix(docs).collect()
    taken = Counter()
    for r in found:
        assert abs(r["target"] - want[source_of[r["doc_id"]]]) < 1e-6 and 0 <= r["repeats"] <= 3
        taken[source_of[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 9 for s in want)
    assert sorted(found) == sorted(mixing.mix(docs.repartition(7)).collect())


def test_small_sources_with_long_documents_meet_their_targets(spark):
    rng = random.Random(12)
    # One document in four is as long as a small source's whole target.
    rows = [(i, "w " * (rng.randint(600, 1500) if i % 4 == 0 else rng.randint(1, 60)), f"s{i % 12:02}") for i in range(960)]
    # Rows that share an id are taken together.
    rows += [(5000 + i // 3, "w " * 40, "s03") for i in range(30)]
    docs = spark.createDataFrame([(i, t * (20 if s == "s00" else 1), s) for i, t, s in rows], "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for r in mixing.mix(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect():
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 5 for s in target if s != "s00")
    assert abs(taken["s00"] - target["s00"]) <= 0.01 * target["s00"]


def test_packing_places_every_word_once(spark):
    docs = odd_documents(spark)
    sizes = Counter()
    for r in docs.collect():
        sizes[r["doc_id"]] += len((r["text"] or "").encode().split())
    pieces = packing.pack(docs).collect()
    placed, used = Counter(), defaultdict(list)
    for p in pieces:
        placed[p["doc_id"]] += p["n_words"]
        used[p["sequence"], p["capacity"]].append((p["position"], p["position"] + p["n_words"]))
    assert placed == +sizes
    assert len({s for s, _ in used}) == len(used)
    for (_, capacity), spans in used.items():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= capacity and all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))
        assert capacity == min(c for c in packing.CAPACITIES if c >= spans[-1][1])


def test_best_fit_uses_room_before_opening():
    into, capacity = packing.best_fit([600, 400, 300, 100], (512, 1024))
    assert len(capacity) == 2 and sorted(capacity.tolist()) == [512, 1024]
    assert into[0] == into[1]


def test_short_pieces_share_longer_sequences_when_cheaper():
    into, capacity = packing.best_fit([300] * 30)
    assert capacity.tolist() == [1024] * 10 and set(Counter(into.tolist()).values()) == {3}
    # Two of these fill a sequence of the smallest length.
    assert packing.best_fit([256] * 30)[1].tolist() == [512] * 15


def test_one_of_each_near_duplicate_group_stays_whatever_the_ids(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(random.Random(i).choices(words, k=60)) for i in range(12)]
    rows = [(None, t, "a") for t in texts[:5]] + [(7, t, "b") for t in texts[5:9]] + [(i, t, "c") for i, t in enumerate(texts[9:], 20)]
    # Copies with and without an id, and whole rows that repeat.
    copies = [(None, texts[9], "a"), (30, texts[0], "c"), (31, texts[5], "c"), rows[1], rows[6], rows[10], (None, texts[2], "d")]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string, source string").repartition(5)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    want = [(30, texts[0], "c"), *rows[1:]]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, want))


def test_stages_decide_each_text_by_itself_whatever_the_ids(spark):
    rng = random.Random(11)
    known = [" ".join(rng.choices(["bana", "lumi", "tolu", "miba"], k=60)) for _ in range(40)]
    unknown = "Жщцъ ыэюя " * 30
    rows = [(i % 2 or None, t, "xx", "s") for i, t in enumerate(known)] + [(None, unknown, None, "s"), (1, unknown, None, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r["text"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == sorted(known)


def test_pipeline_stages_keep_the_columns(spark):
    docs = odd_documents(spark).drop("component_id", "id")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert 0 < kept.count()
    empty = no_documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0


def test_every_piece_leads_back_to_its_text(spark):
    # Texts with the same id, or none, and as many words.
    rows = [(1, "a b c"), (1, "d e f"), (None, "g h i"), (None, "j k l"), (1, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hashes = {r["h"]: r["text"] for r in docs.selectExpr("text", "xxhash64(text) AS h").collect()}
    pieces = [(p["doc_id"], hashes[p["text_hash"]], p["copy"]) for p in packing.pack(docs).collect()]
    assert sorted(map(repr, pieces)) == sorted(map(repr, [(1, "a b c", 1), (1, "a b c", 2), (1, "d e f", 1), (None, "g h i", 1), (None, "j k l", 1)]))


def test_cutting_lines_leaves_columns_of_any_name_alone(spark):
    line = "This line stands in all of these documents"
    docs = spark.createDataFrame([(i, f"{i}\n{line}", i, "x", i, "y") for i in range(4)], "doc_id long, text string, n_chars int, lost_lines string, n_lines long, lost_id string")
    kept = corpus_pipeline.cut_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(i, f"{i}", 1, "x", i, "y") for i in range(3)] + [(3, f"3\n{line}", 2 + len(line), "x", 3, "y")]
    found = lines.drop_repeated_lines(docs).collect()
    assert [(r["lost_lines"], r["lost_id"], r["n_lines"]) for r in found] == [("x", "y", 2)] * 4


def test_texts_without_an_id_share_lines_like_other_documents(spark):
    line = "This line stands in all of these documents"
    rows = [(i, f"text {n}\n{line}", 0) for n, i in enumerate([None, None, None, 4])]
    own = "A line that only texts without an id share"
    rows += [(None, f"more {n}\n{own}", 0) for n in range(3)]
    kept = corpus_pipeline.cut_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars int"), "").collect()
    texts = sorted(r["text"] for r in kept)
    assert [t for t in texts if line in t] == [f"text 3\n{line}"]
    assert sum(own in t for t in texts) == 1 and len(texts) == 7
