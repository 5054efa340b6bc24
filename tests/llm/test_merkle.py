"""Merkle fingerprints of edited texts."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from hourcast.llm import merkle


def test_edits_of_a_table(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_ROWS", 3)
    texts = ["", None, "é😀 one. Two three.\nfour\n\nfive", "a", "same text. Here", "same text. Here", "long words " * 50_000] * 3
    rows = [(i * 5 - 10, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in merkle.fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string, leaves string")).collect()}
    assert len(got) == len(rows)
    for (doc_id, text, _), (_, following, _) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following, r = text or "", following or "", got[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)
        assert 0 <= r.near_edited <= 1 and (r.near_next == 1 if text == following else r.near_next < 1)


def test_differing_branches_locate_edits(spark):
    rows = [("a. b\nc\n\nd\ne\n\nf", "a. b\nc\n\nd\nE\n\nf")]
    trees = spark.createDataFrame(rows, "one string, two string").select(
        *(merkle.paragraph_hashes(merkle.merkle_tree(F.col(c))).alias(c) for c in ("one", "two"))
    )
    assert trees.select(merkle.changed_paragraphs(F.col("one"), F.col("two"))).head()[0] == [[], [1], []]


def test_empty_table(spark):
    assert merkle.fingerprint_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hashed_ids_and_spaces_in_blank_lines(spark):
    texts = ["a\n\nb", "a\n \nb", "a\n\t\nb", "a\n\n\nb", "a\nb", "a\n\nb\n"]
    ids = [-(2**63), -(2**62), -5, 7, 2**62, 2**63 - 1]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in merkle.fingerprint_edits(docs).collect()}
    assert len({r.fingerprint[:16] for r in found.values()}) == len(texts)
    for i, following in zip(ids, texts[1:] + texts[:1]):
        text = texts[ids.index(i)]
        half = len(text) // 2
        assert found[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
