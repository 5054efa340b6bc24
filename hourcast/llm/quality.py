"""Document quality by co-training: two classifiers that see different things teach each other.

One classifier sees the words of a text.  The other sees only the page: its
size and shape, and how good labelled documents of its source and language are.
Both learn from the same few labels.  In each round each of them reads all
documents without a label and labels those it is surest of, and the other one
learns from these too.  At the end both views are calibrated on labelled
documents that neither has learned from, and their log odds are added into one
score for every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.errors import NothingToLearn
from hourcast.llm.words import SpanHasher, U, chunks, text_buffer, word_spans
from hourcast.plans.common import snapshot
from hourcast.session import ship_package
from hourcast.sources.tables import read_table

#: Most labelled documents of each class that training reads.
LABELLED_PER_CLASS = 1_500
#: Rounds of exchange, and the documents of each class that each view labels in one: the surest of all.
ROUNDS, PER_ROUND = 5, 100
#: A view passes a label on only from this probability on.
CONFIDENT = 0.9
WORD_BUCKETS = 1 << 12
#: Every so many labelled documents one is kept for calibration.
CALIBRATION = 4
SCORES = ("text_score", "page_score", "quality_score")
#: Columns with metadata of a page.  Their values are counted in so many buckets by hash, and a bucket's rate of good
#: documents is drawn towards the rate of all, as if so many more documents had been counted.
METADATA, RATE_BUCKETS, DRAWN = ("source", "lang"), 512, 20
PAGE = (
    "log_characters",
    "characters_per_line",
    "letters",
    "digits",
    "capitals",
    "spaces",
    "punctuation",
    "other_symbols",
    "repeated_lines",
    "short_lines",
    *METADATA,
)


def page_figures(text: Column) -> Column:
    """Figures about the shape of a text, the first ones of ``PAGE``; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.length(F.regexp_replace(text, pattern, "")) / size
    lines = F.split(text, "\n")
    return F.array(
        F.log1p(F.length(text)),
        F.log1p(size / F.size(lines)),
        share(r"\P{L}+"),
        share(r"[^0-9]+"),
        share(r"\P{Lu}+"),
        share(r"\S+"),
        share(r"""[^.,;:!?'"()-]+"""),
        share(r"""[\p{L}\s0-9.,;:!?'"()-]+"""),
        1 - F.size(F.array_distinct(lines)) / F.size(lines),
        F.size(F.filter(lines, lambda x: F.length(x) < 20)) / F.size(lines),
    )


def word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the buckets of its words and their weights, which have length 1 together."""
    data, offsets = text_buffer(texts)
    for first, last in chunks(offsets):
        own = offsets[first : last + 1]
        part = data[own[0] : own[-1]]
        starts, ends, bounds = word_spans(part, own - own[0])
        bucket = (SpanHasher(part)(starts, ends) % U(WORD_BUCKETS)).astype(np.int64)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            count = np.bincount(bucket[a:b], minlength=WORD_BUCKETS) if b > a else np.zeros(WORD_BUCKETS)
            at = np.flatnonzero(count)
            weight = np.log1p(count[at])
            yield at, weight / max(np.sqrt((weight**2).sum()), 1e-9)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Logistic:
    """Logistic regression on standardized columns."""

    weights: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 200) -> Logistic:
        """Fit by gradient descent with momentum; both classes weigh the same."""
        y = y.astype(x.dtype)  # mixed types would copy the rows in every step
        mean, scale = x.mean(axis=0), x.std(axis=0)
        scale = np.where(scale > 1e-9, scale, 1)
        z = (x - mean) / scale
        balance = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(x.dtype)
        w, b = np.zeros(x.shape[1], x.dtype), 0.0
        step_w, step_b = np.zeros_like(w), 0.0
        rate = 4 / (1 + (balance @ (z**2)).sum() + 4 * penalty)  # below the curvature's bound
        for _ in range(steps):
            error = balance * (_sigmoid(z @ w + b) - y)
            step_w = 0.9 * step_w - rate * (z.T @ error + penalty * w)
            step_b = 0.9 * step_b - rate * error.sum()
            w, b = w + step_w, b + step_b
        return cls(w, b, mean, scale)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights + self.bias


@dataclass
class Calibrated:
    """A view, and the line that turns its log odds into calibrated ones."""

    view: Logistic
    slope: float
    offset: float

    @classmethod
    def fit(cls, view: Logistic, x: np.ndarray, y: np.ndarray) -> Calibrated:
        """Platt's scaling on held-back labels: Newton steps for two parameters, with softened targets."""
        odds = view.log_odds(x)
        target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
        columns, line = np.stack([odds, np.ones_like(odds)], axis=1), np.array([1.0, 0.0])
        for _ in range(30):
            p = _sigmoid(columns @ line)
            slope = columns.T @ (p - target) + 1e-3 * (line - [1, 0])
            line = line - np.linalg.solve((columns.T * (p * (1 - p))) @ columns + 1e-3 * np.eye(2), slope)
        return cls(view, max(float(line[0]), 0.0), float(line[1]))

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.view.log_odds(x) * self.slope + self.offset


@dataclass
class QualityModel:
    text: Calibrated
    page: Calibrated
    prior: float
    #: For each metadata column the log odds of its buckets.
    rates: dict[str, list[float]] = field(default_factory=dict)

    def scores(self, words: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of good quality: by text, by page and by both."""
        a, b = self.text.log_odds(words), self.page.log_odds(page)
        return _sigmoid(a), _sigmoid(b), _sigmoid(a + b - self.prior)  # both views contain the prior odds


#: For each view the features and labels of documents that the other view is sure of.
Lessons = dict[str, tuple[np.ndarray, np.ndarray]]


def co_train(
    words: np.ndarray, page: np.ndarray, labels: np.ndarray, exchange: Callable[[dict[str, Logistic]], Lessons], rounds: int = ROUNDS
) -> QualityModel:
    """Train on labelled rows with two views, and on what ``exchange`` finds with the models of each round.

    Every ``CALIBRATION``-th row of each class is kept for calibration.
    """
    held = np.zeros(len(labels), bool)
    for kind in (0, 1):
        held[np.flatnonzero(labels == kind)[::CALIBRATION]] = True
    views, penalties = {"text": words, "page": page}, {"text": 0.3, "page": 0.01}
    known = {name: (x[~held], labels[~held]) for name, x in views.items()}
    learn = lambda: {name: Logistic.fit(*known[name], penalties[name]) for name in views}
    models = learn()
    for _ in range(rounds):
        for name, (x, y) in exchange(models).items():
            known[name] = np.concatenate([known[name][0], x]), np.concatenate([known[name][1], y])
        models = learn()
    y = labels[held]
    calibrated = {name: Calibrated.fit(models[name], views[name][held], y) for name in views}
    return QualityModel(calibrated["text"], calibrated["page"], float(np.log((y.sum() + 1) / ((1 - y).sum() + 1))))


def _matrices(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The dense word features and the page figures of ``rows`` (buckets, weights, page)."""
    words = np.zeros((rows.num_rows, WORD_BUCKETS), np.float32)
    for row, at, weight in zip(words, rows["buckets"].to_pylist(), rows["weights"].to_pylist(), strict=True):
        row[np.frombuffer(at, np.uint16)] = np.frombuffer(weight, np.float16)
    return words, np.array(rows["page"].to_pylist(), float).reshape(-1, len(PAGE))


def _surest(features: DataFrame, known: DataFrame, models: dict[str, Logistic], taken: dict[str, list[int]]) -> dict[tuple[str, int], list[int]]:
    """For each learning view and class the keys of the documents that the other view is surest of.

    All of ``features`` (doc_id, key, page, buckets, weights) are scored, and
    only the sure ones go on, without their features.  Those in ``known``
    (labelled) are left out.  Copies count once.
    """
    shared = features.sparkSession.sparkContext.broadcast((models, taken))
    least = float(np.log(CONFIDENT / (1 - CONFIDENT)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, taken = shared.value
        text = models["text"]
        weights = text.weights / text.scale
        bias = text.bias - text.mean @ weights
        for b in batches:
            sizes = [len(x) // 2 for x in b.column(2).to_pylist()]
            at = np.frombuffer(b"".join(b.column(2).to_pylist()), np.uint16)
            weight = np.frombuffer(b"".join(b.column(3).to_pylist()), np.float16)
            words = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[at] * weight, len(sizes)) + bias
            page = models["page"].log_odds(b.column(1).flatten().to_numpy().reshape(-1, len(PAGE)))
            keys = b.column(0).to_numpy()
            for name, odds in (("page", words), ("text", page)):
                new = ~np.isin(keys, taken[name])
                for kind, sure in ((0, -odds), (1, odds)):
                    some = new & (sure >= least)
                    columns = {"doc_id": b.column(4).filter(pa.array(some)), "view": pa.array([name] * some.sum(), pa.string())}
                    columns |= {"kind": pa.array([kind] * some.sum(), pa.int32()), "key": keys[some], "sure": sure[some]}
                    yield pa.RecordBatch.from_pydict(columns)

    doc_id = features.schema["doc_id"].dataType.simpleString()
    sure = features.select("key", "page", "buckets", "weights", "doc_id").mapInArrow(find, f"doc_id {doc_id}, view string, kind int, key long, sure double")
    new = sure.join(known, sure.doc_id == known.labelled, "left_anti").groupBy("view", "kind", "key").agg(F.max("sure").alias("sure"))
    nth = F.row_number().over(Window.partitionBy("view", "kind").orderBy(F.desc("sure"), "key"))
    found: dict[tuple[str, int], list[int]] = {}
    for view, kind, key in new.withColumn("nth", nth).filter(F.col("nth") <= PER_ROUND).orderBy("nth").select("view", "kind", "key").collect():
        found.setdefault((view, kind), []).append(key)
    return found


def _bucket(name: str) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(RATE_BUCKETS)).cast("int")


def metadata_rates(docs: DataFrame, known: DataFrame) -> dict[str, list[float]]:
    """How much better than all the labelled documents of each bucket are, as log odds, for each metadata column.

    ``docs`` has doc_id and may have the columns in ``METADATA``; ``known`` has labelled and quality.
    """
    names = [n for n in METADATA if n in docs.columns]
    there = docs.select("doc_id", *(_bucket(n).alias(n) for n in names)).join(known, F.col("doc_id") == F.col("labelled"))
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("bucket")) for n in names))) if names else None
    counts = [] if each is None else there.select("quality", each.alias("of")).groupBy("of").agg(F.sum("quality"), F.count("*")).collect()
    rates = {n: [0.0] * RATE_BUCKETS for n in names}
    for name in names:
        own = [(of.bucket, good, n) for of, good, n in counts if of.name == name]
        share = (sum(good for _, good, _ in own) + 1) / (sum(n for _, _, n in own) + 2)
        for bucket, good, n in own:
            odds = (good + DRAWN * share) / (n - good + DRAWN * (1 - share))
            rates[name][bucket] = float(np.log(odds * (1 - share) / share))
    return rates


def _page(docs: DataFrame, rates: dict[str, list[float]]) -> Column:
    """All figures of ``PAGE``; a metadata column that ``docs`` or ``rates`` doesn't have says nothing."""
    rate = lambda n: F.get(F.lit(rates[n]), _bucket(n)) if n in rates and n in docs.columns else F.lit(0.0)
    return F.concat(page_figures(F.col("text")), F.array(*(rate(n) for n in METADATA)))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on ``docs`` (doc_id, text, and source and lang if there) and ``labels`` (doc_id, quality).

    Of each class the ``LABELLED_PER_CLASS`` documents that come first in
    order of a hash are learned from.  All documents without a label take part
    in every round of the exchange.  Both classes must occur at least twice.
    """
    known = labels.filter("quality in (0, 1)").groupBy(F.col("doc_id").alias("labelled")).agg(F.min("quality").alias("quality"))
    # written without the labels, so that only ids are joined with them
    rates = metadata_rates(docs, known)
    features = snapshot(docs.sparkSession, _with_features(docs.filter("doc_id is not null"), rates), "quality_features")
    draw = F.xxhash64("doc_id", F.lit("draw"))
    there = features.select("doc_id").join(known, F.col("doc_id") == F.col("labelled"))
    first = lambda kind: (
        there.filter(F.col("quality") == kind)
        .select(F.col("doc_id").alias("chosen"), draw.alias("draw"), "quality")
        .distinct()
        .orderBy("draw", "chosen")
        .limit(LABELLED_PER_CLASS)
    )
    chosen = features.join(F.broadcast(first(0).union(first(1))), F.col("doc_id") == F.col("chosen"))
    rows = chosen.select("draw", "key", "quality", "page", "buckets", "weights").orderBy("draw", "key").toArrow()
    y = rows["quality"].to_numpy()
    if min((y == 0).sum(), (y == 1).sum()) < 2:
        raise NothingToLearn("good and bad labelled documents are needed, two of each at least")
    taken: dict[str, list[int]] = {"text": [], "page": []}

    def exchange(models: dict[str, Logistic]) -> Lessons:
        chosen = _surest(features, known, models, taken)
        keys = sorted({key for some in chosen.values() for key in some})
        if not keys:
            return {}
        # copies may differ in their metadata
        one = F.min(F.struct("page", "buckets", "weights")).alias("one")
        found = features.filter(F.col("key").isin(keys)).groupBy("key").agg(one).select("key", "one.*").orderBy("key").toArrow()
        views, lessons = dict(zip(("text", "page"), _matrices(found), strict=True)), {}
        for name, x in views.items():
            some = [(key, kind) for kind in (0, 1) for key in chosen.get((name, kind), [])]
            taken[name] += [key for key, _ in some]
            at = np.searchsorted(keys, [key for key, _ in some]).astype(int)
            lessons[name] = x[at], np.array([kind for _, kind in some], y.dtype)
        return lessons

    return replace(co_train(*_matrices(rows), y, exchange), rates=rates)


def _with_features(docs: DataFrame, rates: dict[str, list[float]]) -> DataFrame:
    """(doc_id, key, page, buckets, weights) of ``docs`` (doc_id, text, ...): equal texts have equal keys."""
    ship_package(docs.sparkSession)
    figures = docs.select("doc_id", F.xxhash64("text").alias("key"), _page(docs, rates).alias("page"), "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = [(at.astype(np.uint16).tobytes(), weight.astype(np.float16).tobytes()) for at, weight in word_features(b.column(3))]
            columns = [pa.array([x[i] for x in words], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*b.columns[:3], *columns], names=["doc_id", "key", "page", "buckets", "weights"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return figures.mapInArrow(read, f"doc_id {doc_id}, key long, page array<double>, buckets binary, weights binary")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` (text, ...) with ``text_score``, ``page_score`` and ``quality_score``, all from 0 to 1.

    Whole texts count.  A null or empty text is scored like any other, by its
    lack of words.  Other columns and repeated rows stay, and columns with
    these three names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    names = list(SCORES)
    kept = docs.drop(*names)
    at = kept.columns.index("text")
    shared = spark.sparkContext.broadcast(model)  # some thousand weights, whatever the input

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        view = model.text.view
        weights = view.weights / view.scale
        bias = view.bias - view.mean @ weights
        for b in batches:
            words = np.array([weight @ weights[i] for i, weight in word_features(b.column(at))]) + bias
            page = b.column(b.num_columns - 1).flatten().to_numpy().reshape(-1, len(PAGE))
            one = words * model.text.slope + model.text.offset
            two = model.page.log_odds(page)
            scores = [pa.array(_sigmoid(x)) for x in (one, two, one + two - model.prior)]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *scores], names=[*b.schema.names[:-1], *names])

    schema = kept.withColumns({n: F.lit(0.0) for n in names}).schema
    return kept.select("*", _page(docs, model.rates).alias("__page")).mapInArrow(score, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from the ``labels`` table.

    If fewer than two documents of either class are labelled, all scores are null.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", *METADATA])
    try:
        model = fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    except NothingToLearn:
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(n) for n in SCORES))
    return score_quality(docs, model).select("doc_id", *SCORES)
