"""Passages of lines that occur in several places of a corpus, kept once.

Texts are cut into chunks of lines.  A chunk ends where a rolling hash over the
last lines is smaller than before and after, so a passage is cut alike wherever
it stands and lines put in before it shift nothing.  Chunks have several lines, but a long
line is one of its own.  A chunk that occurs again is removed everywhere but in
its first place, unless it stands alone and is short: neighbouring repeated
chunks are one passage, and only the size of the whole passage counts.

Equal hashes only nominate chunks; their bytes are compared before anything
is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.words import SEPARATOR, SpanHasher, U, chunks, mix, text_buffer, word_spans
from hourcast.plans.common import snapshot
from hourcast.session import ship_package
from hourcast.sources.tables import read_table

ROLLING_LINES = 2
#: A line of this many words is a chunk of its own.
LONG_LINE_WORDS = 20
#: Fewest characters, without spaces, of a passage that is removed.
LEAST_CHARACTERS = 30
NEWLINE = 0x0A
KEY = ["doc_id", "digest"]


def line_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of texts in one buffer: starts, ends, the text of each, and its characters without spaces.

    ``offsets`` start at 0 and end at ``len(data)``.  The chunks of a text
    cover it whole, with the line breaks at their ends.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[1:] = data == NEWLINE
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1])
    if not len(starts):
        return starts, starts, starts, starts
    ends = np.append(starts[1:], len(data))
    text = np.searchsorted(offsets, starts, side="right") - 1
    words, _, _ = word_spans(data, offsets)
    n_words = np.searchsorted(words, ends) - np.searchsorted(words, starts)

    # a line reads the same with and without the break after it
    lines = SpanHasher(data)(starts, ends - (data[ends - 1] == NEWLINE))
    rolling = lines.copy()
    for back in range(1, ROLLING_LINES):
        same = text[back:] == text[:-back]
        rolling[back:] += np.where(same, mix(lines[:-back] + U(back)), U(0))
    long_ = n_words >= LONG_LINE_WORDS
    rolling = mix(rolling)
    final = np.append(text[1:] != text[:-1], True)
    last = final | long_
    # a text's first and last lines don't stand alone
    inner = (rolling[1:-1] < rolling[:-2]) & (rolling[1:-1] < rolling[2:])
    last[1:-1] |= inner & ~final[:-2] & ~final[2:]
    last[:-1] |= long_[1:]

    to = np.flatnonzero(last)
    since = np.concatenate([[0], to[:-1] + 1])
    # bytes from 0x80 to 0xBF continue a character
    characters = np.concatenate([[0], np.cumsum(~SEPARATOR[data] & (data & 0xC0 != 0x80))])
    return starts[since], ends[to], text[since], characters[ends[to]] - characters[starts[since]]


def in_passages(repeated: np.ndarray, text: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which of the ``repeated`` chunks belong to a run of them with ``LEAST_CHARACTERS`` within one text."""
    if not len(text):
        return repeated
    run = np.cumsum(np.append(False, (repeated[1:] != repeated[:-1]) | (text[1:] != text[:-1])))
    return repeated & (np.bincount(run, weights=size)[run] >= LEAST_CHARACTERS)


def _cut(texts: pa.Array) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of ``texts``: (bytes, number of the first text, starts, ends, text within the part, size)."""
    data, offsets = text_buffer(texts)
    for first, last in chunks(offsets):
        own = offsets[first : last + 1]
        part = data[own[0] : own[-1]]
        yield part, first, *line_chunks(part, own - own[0])


def _content(part: np.ndarray, start: int, end: int) -> bytes:
    return part[start:end].tobytes().removesuffix(b"\n")


def chunk_places(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, nth, hash) of every chunk of ``docs`` (doc_id, digest, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, first, starts, ends, text, _ in _cut(b.column(2)):
                nth, row = np.arange(len(text)) - np.searchsorted(text, text), pa.array(text + first)
                hashes = SpanHasher(part)(starts, ends - (part[ends - 1] == NEWLINE)) if len(starts) else starts.astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(row), b.column(1).take(row), pa.array(nth), pa.array(hashes.view(np.int64))],
                    names=["doc_id", "digest", "nth", "hash"],
                )

    return docs.select(*KEY, "text").mapInArrow(find, "doc_id long, digest long, nth long, hash long")


def _chunk_texts(docs: DataFrame) -> DataFrame:
    """(hash, place, is_first, content) of the chunks that ``docs`` (doc_id, digest, text, found) lists in ``found``.

    Repeated chunks that are too short and stand alone are left out.
    """
    schema = "doc_id long, digest long, nth long, hash long, is_first boolean, content binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column(3)
            found = lists.flatten()
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            nth, hashes, is_first = (found.field(n).to_numpy(zero_copy_only=False) for n in ("nth", "hash", "is_first"))
            for part, first, starts, ends, text, size in _cut(b.column(2)):
                own = slice(*np.searchsorted(owner, [first, first + text[-1] + 1])) if len(text) else slice(0)
                at = np.searchsorted(text, owner[own] - first) + nth[own]
                repeated = np.zeros(len(text), bool)
                repeated[at] = ~is_first[own]
                kept = is_first[own] | in_passages(repeated, text, size)[at]
                at, row = at[kept], pa.array(owner[own][kept])
                content = [_content(part, x, y) for x, y in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        b.column(0).take(row),
                        b.column(1).take(row),
                        pa.array(nth[own][kept]),
                        pa.array(hashes[own][kept]),
                        pa.array(is_first[own][kept]),
                        pa.array(content, pa.binary()),
                    ],
                    names=["doc_id", "digest", "nth", "hash", "is_first", "content"],
                )

    return docs.select(*KEY, "text", "found").mapInArrow(read, schema)


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, nth): the chunks of ``docs`` (doc_id, digest, text) that repeat an earlier one byte by byte."""
    spark = docs.sparkSession
    places = snapshot(spark, chunk_places(docs), "chunk_places")
    place = F.struct(*KEY, "nth")
    firsts = places.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    # a written table is shuffled anew for the join, which can then split a chunk of very many places
    firsts = snapshot(spark, firsts.drop("n"), "first_chunks")
    again = (
        places.join(firsts, "hash")
        .withColumn("is_first", place == F.col("first"))
        .groupBy(*KEY)
        .agg(F.collect_set(F.struct("nth", "hash", "is_first")).alias("found"))
    )
    texts = snapshot(spark, _chunk_texts(docs.join(again, KEY)), "repeated_chunks")
    kept = texts.filter("is_first").groupBy("hash").agg(F.first("content").alias("kept"))
    return texts.filter("not is_first").join(kept, "hash").filter("content = kept").select(*KEY, "nth")


def _without(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages of chunks that the last column lists; ``n_removed`` replaces that column."""
    at = docs.columns.index("text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            listed = b.column(b.num_columns - 1)
            texts, n_removed = b.column(at).to_pylist(), np.zeros(b.num_rows, np.int32)
            some = np.flatnonzero(listed.is_valid().to_numpy(zero_copy_only=False))
            for part, first, starts, ends, text, size in _cut(b.column(at).take(pa.array(some))):
                bounds = np.searchsorted(text, np.arange(text[-1] + 2)).tolist() if len(text) else [0]
                repeated = np.zeros(len(text), bool)
                for i, begin in enumerate(bounds[:-1]):
                    repeated[np.array(listed[int(some[first + i])].as_py()) + begin] = True
                removed = in_passages(repeated, text, size)
                for i, (begin, end) in enumerate(pairwise(bounds)):
                    row, left = int(some[first + i]), np.flatnonzero(~removed[begin:end]) + begin
                    n_removed[row] = end - begin - len(left)
                    if n_removed[row]:
                        texts[row] = b"".join(part[starts[k] : ends[k]].tobytes() for k in left).decode()
            columns = [*b.columns[:at], pa.array(texts, b.schema.field(at).type), *b.columns[at + 1 : -1], pa.array(n_removed)]
            yield pa.RecordBatch.from_arrays(columns, names=[*b.schema.names[:-1], "n_removed"])

    schema = docs.select(*docs.columns[:-1], F.lit(0).alias("n_removed")).schema
    return docs.mapInArrow(remove, schema)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the passages that an earlier document or line has.

    The first place, in order of doc_id, keeps its passage.  ``n_removed``
    counts the chunks taken out of each text, which is empty if nothing else
    was in it.  Passages of fewer than ``LEAST_CHARACTERS`` characters always stay.

    Rows that agree in doc_id and text are one document: all of them keep or
    lose the same chunks.  Rows with a null doc_id come first.  A null text
    stays null.  All other columns stay, but one called ``n_removed`` is
    replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.drop("n_removed")
    doc_id, digest = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))), F.xxhash64("text")
    keyed = docs.select(doc_id.alias("doc_id"), digest.alias("digest"), "text").filter("text is not null")
    removed = (
        repeated_chunks(keyed)
        .groupBy(*KEY)
        .agg(F.collect_set("nth").alias("__removed"))
        .select(F.col("doc_id").alias("__doc"), F.col("digest").alias("__digest"), "__removed")
    )
    found = rows.join(removed, (doc_id == F.col("__doc")) & (digest == F.col("__digest")), "left")
    return _without(found.select(*rows.columns, "__removed"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table with every repeated passage in its first place only."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
