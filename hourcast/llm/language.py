"""Language identification with a small convolutional network over bytes.

Texts are cut into fixed windows of UTF-8 bytes.  Filters of several widths
run over each window, the strongest response of every filter is kept, and a
softmax layer turns these into language probabilities.  A text's prediction is
the mean over all of its windows.

The network is trained in NumPy on a bounded sample of labelled texts and
applied to whole texts inside Spark tasks.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.errors import NothingToLearn
from hourcast.llm.words import chunks, text_buffer
from hourcast.session import ship_package
from hourcast.sources.tables import read_table

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
#: The symbol after the end of a text; bytes are 0 to 255.
PAD = 256
#: Windows that one step of the prediction holds in memory, about 6 MB.
STEP = 256
#: Most labelled texts per language and windows per text that training reads.
TEXTS_PER_LANGUAGE, WINDOWS_PER_TEXT = 600, 4

#: Alphabets that stand for languages without labels: Latin letters with marks, Greek, Cyrillic, Armenian, Hebrew,
#: Arabic, Devanagari, Thai, Georgian, kana, Chinese characters and Hangul.
ALPHABETS = (
    [*"abcdefghijklmnopqrstuvwxyząćęłńśźżčšžřőűğışåøæõãâîțș"],
    *(
        [c for c in map(chr, range(first, last)) if c.isalpha()]
        for first, last in (
            (0x370, 0x400),
            (0x400, 0x460),
            (0x530, 0x590),
            (0x5D0, 0x5EB),
            (0x620, 0x64B),
            (0x900, 0x980),
            (0xE00, 0xE50),
            (0x10D0, 0x1100),
            (0x3040, 0x3100),
            (0x4E00, 0x9FA6),
            (0xAC00, 0xD7A4),
        )
    ),
)

FOLD = np.arange(257, dtype=np.int32)
FOLD[65:91] += 32


@dataclass
class ByteNetwork:
    """Weights: ``filters[i]`` is (width, EMBEDDING, FILTERS); ``out`` is (widths * FILTERS, languages)."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.biases, self.out, self.out_bias]


def new_network(languages: list[str], seed: int = 0) -> ByteNetwork:
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    return ByteNetwork(
        languages,
        draw(PAD + 1, EMBEDDING, scale=0.5),
        [draw(w, EMBEDDING, FILTERS, scale=(2 / (w * EMBEDDING)) ** 0.5) for w in WIDTHS],
        np.zeros(len(WIDTHS) * FILTERS, np.float32),
        draw(len(WIDTHS) * FILTERS, len(languages), scale=0.3),
        np.zeros(len(languages), np.float32),
    )


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def gradients(net: ByteNetwork, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Cross-entropy of windows ``x`` with language numbers ``y``, and its gradients in order of ``parameters()``."""
    n, rows = len(x), np.arange(len(x))
    e = net.embedding[x]
    pooled, places = [], []
    for f in net.filters:
        w = len(f)
        r = sum(e[:, k : WINDOW - w + 1 + k] @ f[k] for k in range(w))
        at = r.argmax(axis=1)
        places.append(at)
        pooled.append(np.take_along_axis(r, at[:, None], axis=1)[:, 0])
    pre = np.concatenate(pooled, axis=1) + net.biases
    h = np.maximum(pre, 0)
    p = _softmax(h @ net.out + net.out_bias)
    loss = float(-np.log(p[rows, y] + 1e-9).mean())
    p[rows, y] -= 1
    p /= n
    dh = (p @ net.out.T) * (pre > 0)
    de, dfs = np.zeros_like(net.embedding), []
    for i, (f, at) in enumerate(zip(net.filters, places, strict=True)):
        d = dh[:, i * FILTERS : (i + 1) * FILTERS]
        df = np.empty_like(f)
        for k in range(len(f)):
            symbols = np.take_along_axis(x, at + k, axis=1)  # only the strongest place has a gradient
            df[k] = np.einsum("nfe,nf->ef", net.embedding[symbols], d)
            np.add.at(de, symbols, d[:, :, None] * f[k].T[None])
        dfs.append(df)
    return loss, [de, *dfs, dh.sum(axis=0), h.T @ p, p.sum(axis=0)]


def train(x: np.ndarray, y: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 64, seed: int = 0) -> ByteNetwork:
    """Fit a network with Adam to windows ``x`` (n, WINDOW) of symbols with language numbers ``y``."""
    net, rng = new_network(languages, seed), np.random.default_rng(seed)
    weights = net.parameters()
    m, v, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        rate = 0.01 * 0.6**epoch
        order = rng.permutation(len(x))
        for i in range(0, len(order), batch):
            step += 1
            some = order[i : i + batch]
            _, grads = gradients(net, x[some], y[some])
            for w, g, a, b in zip(weights, grads, m, v, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-7)
    return net


def windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """(n, WINDOW) symbols from each start, padded from its end on."""
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < ends[:, None]
    return np.where(inside, FOLD[data[np.where(inside, at, 0)]], PAD)


class Predictor:
    """A network with its filters laid out as tables of symbol pairs.

    The response of a filter is the sum of one table row per pair of bytes,
    which replaces the products with the embedding.
    """

    def __init__(self, net: ByteNetwork):
        self.net, self.tables = net, []
        for f in net.filters:
            one = [net.embedding @ f[k] for k in range(len(f))]
            pairs = [(k, (one[k][:, None] + one[k + 1][None]).reshape(-1, FILTERS)) for k in range(0, len(f) - 1, 2)]
            self.tables.append((len(f), pairs + ([(len(f) - 1, one[-1])] if len(f) % 2 else [])))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        pair = x[:, :-1] * (PAD + 1) + x[:, 1:]
        pooled = []
        for w, tables in self.tables:
            n = WINDOW - w + 1
            r = None
            for k, table in tables:
                part = np.take(table, (pair if len(table) > PAD + 1 else x)[:, k : k + n], axis=0)
                r = part if r is None else np.add(r, part, out=r)
            pooled.append(r.max(axis=1))
        h = np.maximum(np.concatenate(pooled, axis=1) + self.net.biases, 0)
        return _softmax(h @ self.net.out + self.net.out_bias)

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities (texts, languages), weighted by bytes; text i is data[offsets[i]:offsets[i + 1]]."""
        data = data if len(data) else np.zeros(1, np.uint8)
        sizes = np.diff(offsets)
        counts = np.maximum(-(-sizes // WINDOW), 1)
        text = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts, ends = offsets[text] + nth * WINDOW, offsets[text + 1]
        total = np.zeros((len(sizes), len(self.net.languages)))
        for i in range(0, len(text), STEP):
            s = slice(i, i + STEP)
            weight = np.clip(ends[s] - starts[s], 1, WINDOW)
            np.add.at(total, text[s], self.probabilities(windows(data, starts[s], ends[s])) * weight[:, None])
        return total / total.sum(axis=1, keepdims=True)


def other_language(text: str, rng: random.Random) -> str:
    """``text`` with every letter exchanged for another one, so that it reads like a language nobody has labelled."""
    letters = sorted({c for c in text.lower() if c.isalpha()})
    # a third keeps its own letters, and a third has Latin ones: such languages are the hardest to tell apart
    alphabet = (letters, ALPHABETS[0], rng.choice(ALPHABETS[1:]))[rng.randrange(3)]
    to = rng.sample(alphabet, len(letters)) if len(letters) <= len(alphabet) else rng.choices(alphabet, k=len(letters))
    return text.lower().translate(str.maketrans(dict(zip(letters, to, strict=True))))


def _with_others(pieces: list[str], labels: np.ndarray, seed: int) -> tuple[list[str], np.ndarray]:
    """Add short pieces, which say less, and pieces of other languages with the label "und"."""
    rng = random.Random(seed)
    short = [(p[: rng.randint(8, 80)], label) for p, label in zip(pieces, labels, strict=True) if rng.random() < 0.25]
    pieces, labels = pieces + [p for p, _ in short], np.append(labels, [label for _, label in short])
    others = [other_language(p, rng) for p in pieces if rng.random() < 0.5 and any(c.isalpha() for c in p)]
    return pieces + others, np.append(labels, [UNKNOWN] * len(others))


def fit_language_network(labelled: DataFrame, seed: int = 0, others: bool = False) -> ByteNetwork:
    """Train on ``labelled`` (doc_id, text, lang).

    With ``others`` the network also learns the label "und" for languages that
    no text is labelled with.  Its examples are labelled texts with exchanged
    letters, because the probabilities of known languages alone are as high
    for unknown ones.

    The sample is bounded: the ``TEXTS_PER_LANGUAGE`` texts of each language
    that come first in order of a hash, and ``WINDOWS_PER_TEXT`` windows from
    anywhere in each.  Rows without text, letters or language are left out.
    """
    start = lambda i: F.pmod(F.xxhash64("doc_id", F.lit(i)), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))) + 1
    pieces = [F.substring("text", start(i).cast("int"), F.lit(WINDOW)) for i in range(WINDOWS_PER_TEXT)]
    order = Window.partitionBy("lang").orderBy("draw", "text_draw")
    # the windows are cut first, so that no whole text is shuffled
    chosen = (
        labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", F.xxhash64("doc_id", "lang").alias("draw"), F.xxhash64("text").alias("text_draw"), F.array(*pieces).alias("pieces"))
        .withColumn("nth", F.row_number().over(order))
        .filter(F.col("nth") <= TEXTS_PER_LANGUAGE)
    )
    rows = chosen.select("lang", F.explode("pieces").alias("piece")).distinct().orderBy("lang", "piece").toArrow()
    if not rows.num_rows:
        raise NothingToLearn("no labelled text to learn from")
    labels = rows["lang"].to_numpy(zero_copy_only=False)
    pieces = rows["piece"].combine_chunks()
    if others:
        texts, labels = _with_others(pieces.to_pylist(), labels.astype(str), seed)
        pieces = pa.array(texts, pa.string())
    languages, y = np.unique(labels.astype(str), return_inverse=True)
    data, offsets = text_buffer(pieces)
    x = windows(data, offsets[:-1], offsets[1:])
    return train(x, y, [str(z) for z in languages], seed=seed)


def identify_languages(docs: DataFrame, net: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language from 0 to 1.

    The whole text counts.  A text that is null or has no letter gets "und"
    with the score 0, and a network that was trained with other languages gives
    "und" to them, too.  Columns of ``docs`` with these two names are replaced;
    all others, and repeated rows, stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kept = docs.drop("lang_pred", "score")
    model = spark.sparkContext.broadcast(net)  # some ten thousand weights, whatever the input

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(model.value)
        names = np.array(model.value.languages)
        for batch in batches:
            data, offsets = text_buffer(batch.column(batch.schema.get_field_index(text)))
            # whole batches would take their size in memory again on the way back
            for first, last in chunks(offsets):
                b = batch.slice(first, last - first)
                p = predictor.texts(data, offsets[first : last + 1])
                letters = b.column(b.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool)
                label = np.where(letters, names[p.argmax(axis=1)], UNKNOWN)
                score = np.where(letters, p.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*b.columns[:-1], pa.array(label.astype(object), pa.string()), pa.array(score, pa.float64())],
                    names=[*b.schema.names[:-1], "lang_pred", "score"],
                )

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    schema = kept.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return kept.select("*", has_letter.alias("__letters")).mapInArrow(predict, schema)


def is_held_out(doc_id) -> F.Column:
    """A fixed quarter of the documents, kept from training to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of those that aren't held out.

    Without any label to learn from, all documents get "und" with the score 0.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))
    try:
        net = fit_language_network(docs.filter(~held_out))
    except NothingToLearn:
        return docs.select("doc_id", held_out.alias("held_out"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), net)
    return found.select("doc_id", "held_out", "lang_pred", "score")
