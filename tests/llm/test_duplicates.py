"""Near-duplicate texts, repeated lines and near-duplicate vectors against brute force."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import xxhash

from helio.llm import lines, shared, simhash, vectors
from tests.llm.rows import BREAKS, no_documents, odd_documents


def groups(links, nodes):
    """Smallest reachable node by plain search."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    lowest = {}
    for node in sorted(nodes):
        waiting = [node]
        while waiting:
            at = waiting.pop()
            if at not in lowest:
                lowest[at] = node
                waiting.extend(near[at])
    return lowest


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else " " if c in BREAKS else c for c in text or "").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_a_majority_vote():
    for text in (None, "", "One", "one TWO", "a b c a b c a", "É é   x\x0by z", "x " * 500):
        assert simhash.simhash(text) == plain_simhash(text)


def test_trie_finds_every_close_pair(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {0, (1 << 64) - 1, *centres}
    for _ in range(600):
        value = rng.choice(centres)
        for _ in range(rng.randint(0, 6)):
            value ^= 1 << rng.randrange(64)
        prints.add(value)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "bits long")
    want = groups([(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3], signed)
    for block in (7, 5000):
        found = [(r["a"], r["b"]) for r in simhash.near_links(table, block=block).collect()]
        assert groups(found, signed) == want


def test_near_duplicates_of_odd_documents(spark):
    docs = odd_documents(spark)
    rows = [(r["doc_id"], plain_simhash(r["text"])) for r in docs.collect()]
    prints = sorted({p for _, p in rows})
    reach = groups([(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3], prints)
    smallest = {}
    for doc, print_ in rows:
        if doc is not None:
            smallest[reach[print_]] = min(doc, smallest.get(reach[print_], doc))
    want = sorted((str(d), f"{p:016x}", str(smallest.get(reach[p]))) for d, p in rows)
    assert sorted((str(r[0]), r[1], str(r[2])) for r in simhash.near_duplicates(docs).collect()) == want
    assert simhash.near_duplicates(no_documents(spark)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(1000, i) for i in range(1001, 1100)]
    pairs = chain + star + [(5000, 5000), (-7, -9)]
    found = {r["node"]: r["component"] for r in shared.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = groups([p for p in pairs if p[0] != p[1]], found)
    assert len(set(found.values())) == len({want[n] for n in found}) == 3
    assert len({(want[n], found[n]) for n in found}) == 3


def test_repeated_lines_of_odd_documents(spark):
    docs = odd_documents(spark)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BREAKS))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc)
    keeper = {k: max(d for d in v if d is not None) for k, v in holders.items() if len(v) >= 3}
    assert keeper
    want = []
    for doc, text in rows:
        kept = [x for x in (text or "").split("\n") if keeper.get(key(x), doc) == doc]
        want.append((str(doc), text and "\n".join(kept), (text or "").count("\n") + 1, (text or "").count("\n") + 1 - len(kept) if text else 0))
    found = lines.drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted(map(repr, want)) == sorted(repr((str(r["doc_id"]), r["text"], r["n_lines"], r["n_dropped"])) for r in found.collect())
    assert lines.drop_repeated_lines(no_documents(spark)).count() == 0


def test_vectors_against_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    near = base[rng.integers(0, 6, 240)] + rng.normal(size=(240, 16)) * 0.03
    data = np.concatenate([base, near, near[:20]]).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    same = (unit @ unit.T >= 0.98) & (np.arange(len(data))[:, None] % 2 == np.arange(len(data)) % 2) & ~np.eye(len(data), dtype=bool)
    reach = groups(zip(*map(np.ndarray.tolist, np.nonzero(same)), strict=True), range(len(data)))
    want = {i: (int(same[i].sum()), reach[i], reach[i] == i) for i in range(len(data))}
    want |= {r[0]: (0, r[0], True) for r in rows[len(data) :]}
    # Small cells and blocks, so that vectors visit other cells and cells are split.
    monkeypatch.setattr(vectors, "CELL_ROWS", 20)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_duplicate_vectors(table).collect()}
    assert found == want
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_no_link_is_lost_between_the_cells_of_a_fine_grid(spark, monkeypatch):
    # Pairs of 64 dimensions just within reach, over so many cells that most lie across borders.
    monkeypatch.setattr(vectors, "CELL_ROWS", 8)
    monkeypatch.setattr(vectors, "BLOCK", 50)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(6, 64))
    base = centres[rng.integers(0, 6, 900)] + rng.normal(scale=0.4, size=(900, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = rng.uniform(0.975, 0.985, (900, 1))
    rows = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * aside])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    near = rows @ rows.T >= 0.98
    lowest = groups(zip(*np.nonzero(near), strict=True), range(len(rows)))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_duplicate_vectors(table).collect()}
    assert near.sum() > len(rows) + 800
    assert found == {i: (int(near[i].sum()) - 1, int(lowest[i])) for i in range(len(rows))}
