"""The byte network on held-out texts, and its gradients against differences."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from corpus_pipeline import keep_known_languages
from hourcast.llm.language import PAD, WINDOW, Predictor, document_languages, fit_language_network, gradients, identify_languages, new_network

PARTS = {"aa": "ka lo mi tu re pa so".split(), "bb": "sch ung ver ßen ich tz äu".split(), "cc": "ción que ñar lla os".split()}


def text(rng, lang, n):
    return " ".join("".join(rng.choice(PARTS[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, lang, rng.randint(5, 80)), lang) for i, lang in enumerate([*PARTS] * 60)] + [(900, None, "aa"), (901, "x", None)]
    return fit_language_network(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_held_out_texts(spark, network):
    rng = random.Random(4)
    rows = [(lang, text(rng, lang, rng.randint(5, 200))) for lang in [*PARTS] * 50]
    got = identify_languages(spark.createDataFrame(rows, "score string, text string").withColumnRenamed("score", "truth"), network)
    assert sum(r.truth == r.lang_pred for r in got.collect()) >= 147


def test_odd_rows(spark, network):
    rows = [(None, 1), ("", 2), ("123 !?", 3), ("ka lo mi tu re pa so " * 90_000, 4), ("tu re pa so mi", 5), ("tu re pa so mi", 5)]
    got = identify_languages(spark.createDataFrame(rows, "text string, score int"), network).collect()
    assert [r.lang_pred for r in got] == ["und"] * 3 + ["aa"] * 3
    assert [r.score for r in got[:3]] == [0] * 3 and all(0 < r.score <= 1 for r in got[3:])


def test_languages_without_labels_go(spark):
    rng = random.Random(6)
    known = [(i, text(rng, lang, rng.randint(5, 80)), lang) for i, lang in enumerate([*PARTS] * 60)]
    known += [(500 + i, text(rng, lang, rng.randint(5, 80)), None) for i, lang in enumerate([*PARTS] * 20)]
    other = [
        "Вчера вечером мы гуляли вдоль реки, а потом вернулись домой, чтобы приготовить ужин для всей семьи.",
        "今天天气很好，我们一起去公园散步，然后在附近的小饭馆吃午饭。下午还要去图书馆看书。",
        "Wczoraj wieczorem poszliśmy na spacer wzdłuż rzeki, a potem wróciliśmy do domu, żeby przygotować kolację.",
    ]
    rows = known + [(900 + i, x, None) for i, x in enumerate(other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in keep_known_languages(spark, docs, "").collect()}
    assert not kept & {900, 901, 902}
    assert len(kept) >= 0.98 * len(known)


def test_gradients():
    rng = np.random.default_rng(0)
    net = new_network(["a", "b"])
    for name in ("embedding", "biases", "out", "out_bias"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    net.filters = [f.astype(np.float64) for f in net.filters]
    x, y = rng.integers(0, PAD + 1, (4, WINDOW)), np.array([0, 1, 1, 0])
    _, grads = gradients(net, x, y)
    for weight, grad in zip(net.parameters(), grads, strict=True):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        weight[at] += 1e-6
        up, _ = gradients(net, x, y)
        weight[at] -= 2e-6
        down, _ = gradients(net, x, y)
        weight[at] += 1e-6
        assert grad[at] == pytest.approx((up - down) / 2e-6, rel=1e-3)


def test_nothing_to_learn_from(spark, tmp_path):
    docs = spark.createDataFrame([(1, "ka lo mi", None)], "doc_id long, text string, lang string")
    for name, rows in (("unlabelled", docs), ("empty", docs.limit(0))):
        rows.write.parquet(str(tmp_path / name / "documents.parquet"))
    got = document_languages(spark, str(tmp_path / "unlabelled")).collect()
    assert [(r.doc_id, r.lang_pred, r.score) for r in got] == [(1, "und", 0.0)]
    assert document_languages(spark, str(tmp_path / "empty")).count() == 0


def test_long_text_takes_little_memory():
    predictor, data = Predictor(new_network(["aa", "bb"])), np.full(1 << 20, ord("a"), np.uint8)
    tracemalloc.start()
    predictor.texts(data, np.array([0, len(data)]))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 16 << 20
