"""Line dedup against a plain version that remembers every chunk it has seen."""

from __future__ import annotations

import random
from itertools import groupby

import numpy as np

from hourcast.llm.line_dedup import LEAST_CHARACTERS, line_chunks, remove_repeated_lines

WORDS = "amber basin cedar delta ember frost grove haven inlet jetty knoll larch mesa north ocean pine".split()


def chunks_of(text):
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _, size = line_chunks(data, np.array([0, len(data)]))
    return [(data[a:b].tobytes().decode(), n) for a, b, n in zip(starts, ends, size, strict=True)]


def one_by_one(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        left, chunks = [], []
        for chunk, size in chunks_of(text):
            assert size == len("".join(chunk.split()))
            content = chunk.removesuffix("\n")
            chunks.append((content in seen, chunk, size))
            seen.add(content)
        for again, run in groupby(chunks, lambda x: x[0]):
            run = list(run)
            if not again or sum(size for *_, size in run) < LEAST_CHARACTERS:
                left += [chunk for _, chunk, _ in run]
        out[doc_id] = "".join(left)
    return out


def line(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_same_as_one_by_one(spark):
    rng = random.Random(3)
    shared = ["\n".join(line(rng, rng.randint(4, 15)) for _ in range(12)) for _ in range(4)] + [line(rng, 60)]
    rows = []
    for i in range(60):
        parts = [line(rng, rng.randint(1, 12)) for _ in range(rng.randint(0, 10))]
        parts.insert(rng.randint(0, len(parts)), rng.choice(shared))
        rows.append((i, "\n".join(parts)))
    rows += [(100, rows[5][1]), (101, ""), (102, "\n\n\n"), (103, "one line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == one_by_one(rows)
    assert got[100] == ""  # a copy of document 5
    for passage in shared:
        assert sum(passage in x for x in got.values()) == 1


def test_passages_of_short_lines(spark):
    rng = random.Random(5)
    menu = "\n".join(f"{rng.choice(WORDS)} {i}" for i in range(40))
    unspaced = "\n".join("".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(12)) for _ in range(20))
    mixed = "\n".join(line(rng, 30 if i % 2 else 2) for i in range(21))
    rows = [(i * 10 + copy, text) for i, text in enumerate([menu, unspaced, mixed]) for copy in range(2)]
    rows += [(50, "amber"), (51, "amber")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: menu, 1: "", 10: unspaced, 11: "", 20: mixed, 21: "", 50: "amber", 51: "amber"}


def test_insertions_shift_no_boundaries():
    rng = random.Random(1)
    lines = [line(rng, 9) for _ in range(300)]
    one = {c for c, _ in chunks_of("\n".join(lines))}
    two = {c for c, _ in chunks_of("\n".join([*lines[:50], "put in here", *lines[50:]]))}
    assert len(one - two) <= 3


def test_odd_rows(spark):
    passage = "\n".join(f"{w} {line(random.Random(i), 11)}" for i, w in enumerate(WORDS))
    rows = [(1, passage, "a", 7), (1, passage, "b", 8), (None, passage, "c", 9), (2, None, None, None), (3, passage + "\nend", "d", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, nth long")
    got = {(r.doc_id, r.hash): (r.text, r.nth) for r in remove_repeated_lines(docs).collect()}
    assert got[None, "c"] == (passage, 9)  # a null doc_id comes first
    assert got[1, "a"][0] == got[1, "b"][0] and len(got[1, "a"][0]) < len(passage) / 3
    assert got[2, None] == (None, None)
    assert got[3, "d"][0].endswith("end")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    found = remove_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "lang", "n_removed"] and found.count() == 0
