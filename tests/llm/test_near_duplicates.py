"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from hourcast.llm import near_duplicates
from hourcast.llm.near_duplicates import _to_roots, linked_pairs, near_duplicate_groups


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def all_pairs(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def corpus(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = [" ".join(rng.choice(words) for _ in range(40)) for _ in range(3)]
    rows = []
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.choice([2, 5, 12, 60, 300]))]
        for _ in range(rng.randint(1, 6)):
            new = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                new[rng.randrange(len(new))] = rng.choice(words)
            text = " ".join(new).capitalize() + (" " + rng.choice(shared) if rng.random() < 0.3 else "")
            rows.append((len(rows) * 3, text))
    return rows


@pytest.mark.parametrize(("size", "percent", "small_tasks"), [(4, 85, False), (5, 80, True), (4, 85, True)])
def test_same_as_all_pairs(spark, monkeypatch, size, percent, small_tasks):
    if small_tasks:
        monkeypatch.setattr(near_duplicates, "SHINGLES_PER_TASK", 400)
        monkeypatch.setattr(near_duplicates, "KEYS_PER_TASK", 500)
    rows = [*corpus(size), (5000, None), (5001, ""), (5002, " \n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, size, percent).collect()}
    want = all_pairs(rows, size, percent)
    assert got == want
    assert len({c for _, c in want.values()}) < len(rows) - 20


def test_signature_trees_find_every_link():
    rng = np.random.default_rng(1)
    base = [rng.integers(0, 1 << 60, 200, dtype=np.uint64) for _ in range(30)]
    sets = [np.unique(np.concatenate([b[k:], rng.integers(0, 1 << 60, k, dtype=np.uint64)])) for b in base for k in (0, 5, 40)]
    links = linked_pairs(sets, None, 80)
    assert sorted((min(x), max(x)) for x in links) == [(3 * i, 3 * i + 1) for i in range(30)]


def test_roots():
    src, dst = _to_roots(np.array([5, 4, 3, 9, 8]), np.array([4, 3, 2, 8, 8]))
    assert dict(zip(src.tolist(), dst.tolist(), strict=True)) == {5: 2, 4: 2, 3: 2, 9: 8}


def test_odd_rows(spark):
    rows = [(1, "a b c d e f", 9), (1, "a b c d e f", 9), (None, "a b c d e f", 9), (7, "a b c d e f", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_duplicate_groups(docs).collect() if r.doc_id)
    assert got == [(1, 1), (1, 1), (7, 1)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_all_texts_of_a_document_have_links(spark):
    rows = [(1, "a b c d e f"), (2, "u v w x y z"), (3, "a b c d e f"), (3, "u v w x y z"), (4, "o o o o o o")]
    got = {(r.doc_id, r.component_id) for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 4)}


def test_large_group_over_several_blocks(spark, monkeypatch):
    """Near copies of one text, a chain that links them only through neighbours, and a pair beside them."""
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_TASK", 600)
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(60)]
    rows = [(i, " ".join([*base[:-1], f"end{i}"])) for i in range(40)]
    chain = list(base)
    for i in range(12):
        chain[i * 5 : i * 5 + 5] = [f"c{i}{k}" for k in range(5)]
        rows.append((100 + i, " ".join(chain)))
    rows += [(200, " ".join([*base[:30], *"abcdefghijklmnop"])), (201, " ".join([*base[:30], *"abcdefghijklmnoq"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, 4, 75).collect()}
    assert got == all_pairs(rows, 4, 75)
