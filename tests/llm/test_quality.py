"""Co-training on texts whose words and shape both follow their quality."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hourcast.llm.quality import (
    PAGE,
    PER_ROUND,
    SCORES,
    WORD_BUCKETS,
    Logistic,
    _matrices,
    _surest,
    _with_features,
    document_quality,
    fit_quality_model,
    score_quality,
)

GOOD = "garden window letter morning kitchen summer village story answer bridge".split()
BAD = "click buy cheap winner bonus offer deal prize cash free".split()
BOTH = "the of and to a in is it that for with as".split()


def text(rng, good):
    words = GOOD if good else BAD
    say = lambda: " ".join(rng.choice(words if rng.random() < 0.35 else BOTH) for _ in range(rng.randint(6, 14)))
    return "\n".join(say() + ("." if good or rng.random() < 0.3 else rng.choice(["!!!", " $$$"])) for _ in range(rng.randint(2, 7)))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(8)
    truth = [rng.random() < 0.6 for _ in range(1200)]
    docs = spark.createDataFrame([(i, text(rng, good)) for i, good in enumerate(truth)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(truth[i])) for i in range(120)] + [(5, None), (None, 1)], "doc_id long, quality int")
    return docs, labels, truth


def test_unlabelled_documents_are_told_apart(corpus):
    docs, labels, truth = corpus
    rows = score_quality(docs, fit_quality_model(docs, labels)).filter("doc_id >= 120").collect()
    right = lambda name: sum((r[name] >= 0.5) == truth[r.doc_id] for r in rows) / len(rows)
    assert right("quality_score") > 0.95
    assert right("text_score") > 0.8 and right("page_score") > 0.8
    assert right("quality_score") >= min(right("text_score"), right("page_score"))


def test_every_unlabelled_document_takes_part(spark):
    rng = random.Random(9)
    rows = [(i, text(rng, i % 2 == 0)) for i in range(6000)]
    # one document that each view is surer of than of any other, wherever it stands
    sure = "\n".join(" ".join(GOOD) + "." for _ in range(3))
    docs = spark.createDataFrame([*rows, (77_777, sure)], "doc_id long, text string")
    features = _with_features(docs, {})
    models = {
        "text": Logistic(_matrices(features.filter("doc_id = 77777").toArrow())[0][0], -0.5, np.zeros(WORD_BUCKETS), np.ones(WORD_BUCKETS)),
        "page": Logistic(np.zeros(len(PAGE)), 0.0, np.zeros(len(PAGE)), np.ones(len(PAGE))),
    }
    models["text"].weights = models["text"].weights * 20
    key = features.filter("doc_id = 77777").first().key
    labelled = spark.createDataFrame([(1,)], "labelled long")
    got = _surest(features, labelled, models, {"text": [], "page": []})
    assert got["page", 1][0] == key and len(got["page", 1]) == PER_ROUND
    assert key not in _surest(features, labelled, models, {"text": [], "page": [key]})["page", 1]
    assert key not in _surest(features, spark.createDataFrame([(77_777,)], "labelled long"), models, {"text": [], "page": []})["page", 1]


def test_odd_rows(spark, corpus):
    docs, labels, _ = corpus
    model = fit_quality_model(docs, labels)
    rows = [(1, None, 3.0), (1, None, 3.0), (None, "", None), (2, "garden " * 400_000, 1.0), (3, "\n\n", 2.0)]
    got = score_quality(spark.createDataFrame(rows, "doc_id long, text string, page_score double"), model)
    assert got.columns == ["doc_id", "text", "text_score", "page_score", "quality_score"]
    assert all(0 <= r[n] <= 1 for r in got.collect() for n in got.columns[2:]) and got.count() == 5
    assert score_quality(docs.limit(0), model).count() == 0


def test_both_classes_are_needed(spark, corpus):
    docs, labels, _ = corpus
    with pytest.raises(ValueError, match="good and bad"):
        fit_quality_model(docs, labels.filter("quality = 1"))


def test_metadata_tell_documents_apart(spark):
    # words and shape say nothing here
    rng = random.Random(10)
    rows = [(i, " ".join(rng.choice(BOTH) for _ in range(30)), "press" if i % 2 else "adverts", None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    got = score_quality(docs, fit_quality_model(docs, labels)).filter("doc_id >= 200").collect()
    assert sum((r.page_score >= 0.5) == (r.source == "press") for r in got) == len(got)


def test_without_labels_scores_are_null(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a text", None, "web")], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for i, rows in enumerate((docs, docs.limit(0))):
        rows.write.parquet(str(tmp_path / str(i) / "documents.parquet"))
        labels.write.parquet(str(tmp_path / str(i) / "labels.parquet"))
        got = document_quality(spark, str(tmp_path / str(i)))
        assert got.columns == ["doc_id", *SCORES]
        assert [tuple(r) for r in got.collect()] == [(1, None, None, None)][i:]
