"""Token alignment against a plain version that goes through both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from hourcast.llm import token_alignment
from hourcast.llm.token_alignment import aligned_documents, byte_level_entries, counted_links, document_bitmaps, returned_scores

TEXTS = [
    "The cat sat on the mat, and the cat sat there.",
    "The cat sat on the mat, and the cat sat there.",
    "unbelievably internationalisation  of   the\n\nthing\tis 12345678",
    "été naïve 中文字符 😀 \x00 end",
    "<|endoftext|> </s> <0x0A>",
    "a space sign ▁ comes back as a space",
    "",
    None,
    " leading and trailing ",
    "ааабббввв где " * 300,
    "word " * 30_000,
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def one_by_one(texts, files):
    import sentencepiece
    from tokenizers import Tokenizer

    one, two = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    of_a = byte_level_entries(one.get_vocab())
    pieces = [two.id_to_piece(i) for i in range(two.get_piece_size())]
    of_b = [bytes.fromhex(p[3:5]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    found, documents = [], Counter()
    for text in texts:
        a, b = (one.encode(f" {text}", add_special_tokens=False).ids, two.encode(text)) if text else ([], [])
        if any(b"".join(of[i] for i in ids) != f" {text}".encode() for of, ids in ((of_a, a), (of_b, b)) if text):
            a, b = [], []
        groups, ends, left, right = [], {}, 0, 0
        for i in b:
            right += len(of_b[i])
            ends[right] = i
        at, group = 0, []
        rest = sorted(ends)
        for i in a:
            left += len(of_a[i])
            group.append(i)
            if left in ends:
                stop = rest.index(left, at) + 1
                groups.append((group, [ends[e] for e in rest[at:stop]]))
                group, at = [], stop
        links = Counter((i, j) for x, y in groups for i in x for j in y)
        documents.update(links.keys())
        found.append((len(a), len(b), groups, links))
    best = {}
    for (i, _), n in documents.items():
        best[i] = max(best.get(i, 0), n)
    for n_a, n_b, groups, links in found:
        named = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (
            n_a,
            n_b,
            len(groups),
            links.total(),
            sum(n for pair, n in links.items() if documents[pair] == best[pair[0]]),
            sum(n * documents[pair] for pair, n in links.items()),
            hashlib.sha256(named.encode()).hexdigest() if groups else "",
        )


def test_same_as_one_by_one(spark, files, monkeypatch):
    want = dict(enumerate(one_by_one(TEXTS, files)))
    assert want[4][0] > 10 and want[5] == want[6] == want[7] == (0,) * 6 + ("",)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(4)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = {r.doc_id: tuple(r[c] for c in columns) for r in aligned_documents(docs, *files).collect()}
    assert got == want


def test_small_blocks_and_parts_of_links(monkeypatch):
    rng = np.random.default_rng(1)
    monkeypatch.setattr(token_alignment, "LINKS_AT_ONCE", 7)
    a, b = rng.integers(0, 5, 40), rng.integers(0, 4, 30)
    group, n = np.sort(rng.integers(0, 10, 40)), np.full(10, 3)
    doc = group // 4
    keys, counts = counted_links(a, b, group, np.arange(10) * 3, n, doc)
    want = Counter((int(d) << 32 | int(x) << 16 | int(y)) for x, g, d in zip(a, group, doc) for y in b[g * 3 : g * 3 + 3])
    assert dict(zip(keys.tolist(), counts.tolist())) == want


def test_bitmaps_give_documents_and_links_back():
    rng = np.random.default_rng(2)
    links = {(int(d), int(p)): int(n) for d, p, n in zip(rng.integers(0, 3000, 5000), rng.integers(0, 50, 5000), rng.integers(1, 40, 5000))}
    keys = np.array(sorted(d << 32 | p for d, p in links), np.uint64)
    counts = np.array([links[int(k) >> 32, int(k) & 0xFFFFFFFF] for k in keys])
    maps = document_bitmaps(keys, counts)
    assert dict(zip(maps["pairs"].tolist(), maps["documents"].tolist())) == Counter(p for _, p in links)
    score = rng.integers(0, 1000, len(maps["pairs"]))
    got = returned_scores(maps["bitmaps"], maps["places"], maps["bytes"], score, 3000)
    want = np.zeros(3000, int)
    at = {p: i for i, p in enumerate(maps["pairs"].tolist())}
    for (d, p), n in links.items():
        want[d] += n * score[at[p]]
    assert (got == want).all()


def test_odd_rows_and_empty_table(spark, files):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_a) for r in aligned_documents(docs, *files).collect()) == [(0, 1), (1, 2), (1, 2), (2, 0)]
    assert aligned_documents(docs.limit(0), *files).count() == 0
