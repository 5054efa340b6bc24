"""The token store against the tokenizer applied to each whole text."""

from __future__ import annotations

import os

import numpy as np
import pytest

from hourcast.llm.token_store import END_OF_TEXT, KeyIndex, PerfectHash, byte_pair_encoder, key_hashes, write_token_store

TEXTS = [
    "",
    None,
    "One  two\n\n three\t\tfour ",
    "it's   'll don't    x    y\r\n  z",
    "été où naïve 中文 😀😀 word" * 3,
    "   leading and trailing   ",
    "<|endoftext|> is an id of its own, also within<|endoftext|>words <|endoftext",
    "a" * 5000,
    "long text with many words " * 20000,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(tokenizer_file, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, END_OF_TEXT] for t in texts]


def test_perfect_hash_gives_each_key_its_own_slot():
    for n in (0, 1, 2, 1000, 30_000):
        hashes = key_hashes(np.arange(n) * 7 - 50)
        assert sorted(PerfectHash.build(hashes).slots(hashes)) == list(range(n))


def test_index_finds_stored_keys_only():
    keys = np.arange(0, 20_000, 2)
    index = KeyIndex.from_bytes(KeyIndex.build(keys, keys % 5, keys * 10, keys + 1).to_bytes())
    known, slots = index.find(np.arange(20_000))
    assert known[::2].all() and known[1::2].sum() <= 1
    assert (slots["offset"][: len(keys)] == keys * 10).all() if known[1::2].sum() == 0 else True


@pytest.mark.parametrize("n_ids", [50_257, 1 << 20])
def test_ids_come_back_by_key(spark, tmp_path, tokenizer_file, n_ids):
    rows = [(10 * i - 20, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, offset string").repartition(3)
    store = write_token_store(docs, str(tmp_path / "store"), byte_pair_encoder(tokenizer_file), n_ids)
    asked = spark.createDataFrame([(r[0],) for r in rows] + [(5,), (None,), (-20,)], "doc_id long")
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in store.read(asked).collect()}
    start, want = 0, {}
    for (doc_id, _, _), ids in zip(rows, expected(tokenizer_file, TEXTS), strict=True):
        want[doc_id] = start, ids
        start += len(ids)
    assert got == want


def test_repeated_and_null_keys(spark, tmp_path, tokenizer_file):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, "c d")], "doc_id long, text string")
    store = write_token_store(docs, str(tmp_path / "store"), byte_pair_encoder(tokenizer_file))
    got = {r.doc_id: r.start for r in store.read(docs).collect()}
    assert got == {1: 2, 2: 6}


def test_empty_table(spark, tmp_path, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    store = write_token_store(docs, str(tmp_path / "store"), byte_pair_encoder(tokenizer_file))
    assert store.read(spark.createDataFrame([(1,)], "doc_id long")).count() == 0
