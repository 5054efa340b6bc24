"""Edit matching against a full table of distances."""

from __future__ import annotations

import random

import pytest

from hourcast.llm.decontamination import benchmark_matches, edit_distance_within, normalize, pieces


def least_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(rng, text, n):
    for _ in range(n):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "q", "q" + text[i]]) + text[i + 1 :]
    return text


def test_distance():
    rng = random.Random(2)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 120)))
        want = least_edits(item, text)
        got = edit_distance_within(item, text, len(item))
        assert got[0] == want
        assert edit_distance_within(item, text, want - 1) is None


def test_pieces_cover_an_item():
    assert "".join(p for _, p in pieces("abcdefghij", 3)) == "abcdefghij" and len(pieces("abcdefghij", 3)) == 4


def test_same_as_every_distance(spark):
    rng = random.Random(4)
    words = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do".split()
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, say(12)) for i in range(6)] + [(6, "again and again and again and again and so on to the end")]
    docs = []
    for i in range(60):
        _, item = rng.choice(items)
        docs.append((i, f"{say(5)}\n{edited(rng, item, rng.randint(0, 7)).upper()}  {say(4)}"))
    found = benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 0.06
    )
    got = {(r.doc_id, r.item_id): r.edits for r in found.collect()}
    want = {}
    for doc_id, text in docs:
        for item_id, item in items:
            n = least_edits(normalize(item), normalize(text))
            if n <= int(len(normalize(item)) * 0.06):
                want[doc_id, item_id] = n
    assert got == want and len(want) > 20


@pytest.mark.parametrize("items", [[], [(1, None), (2, "  "), (None, "x y z")]])
def test_nothing_to_find(spark, items):
    docs = spark.createDataFrame([(1, "x y z", "a"), (2, None, "b"), (3, "", "c")], "doc_id long, text string, item_id string")
    assert benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "x Y  z"), (1, "x Y  z"), (None, "x y z"), (2, "x y z " * 300_000)], "doc_id long, text string")
    items = spark.createDataFrame([(9, "x y z"), (9, "x y z")], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.item_id, r.edits, r.end) for r in benchmark_matches(docs, items).collect())
    assert got == [(0, 9, 0, 5), (1, 9, 0, 5), (1, 9, 0, 5), (2, 9, 0, 5)]
