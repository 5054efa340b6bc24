"""Benchmark items that occur in documents, copied exactly or with small edits.

An item may be changed by a few inserted, deleted or replaced characters.  If
it is cut into one piece more than there are edits, at least one piece is
unchanged.  So every text is searched for all pieces at once, and the place
around each hit is verified with Myers' bit-parallel edit distance.

Letter case and white space don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import ship_package
from hourcast.sources.tables import read_table

#: Edits that are tolerated, as a share of an item's characters.
EDIT_SHARE = 0.05
#: Most characters of all items that one search holds; more items are searched for in groups.
CHARACTERS_PER_SEARCH = 4_000_000


def normalize(text: str) -> str:
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length with their places; ``edits`` changes leave one whole."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def edit_distance_within(item: str, text: str, most: int) -> tuple[int, int] | None:
    """(edits, end) of the best match of ``item`` anywhere in ``text``, or None beyond ``most`` edits.

    Myers' algorithm keeps the differences of one column of the distance
    table in two integers and advances all rows at once.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score = full, 0, len(item)
    best, end = score, 0
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(across | plus) & full, plus & across
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if score < best:
            best, end = score, at
    return (best, end) if best <= most else None


class ItemSearch:
    """Finds all ``items`` (id, text) in a text."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        self.items = [(i, x, int(len(x) * edit_share)) for i, x in items]
        found: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item, edits) in enumerate(self.items):
            for at, piece in pieces(item, edits):
                found.setdefault(piece, []).append((k, at))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in found.items():
            self.pieces.add_word(piece, (len(piece), uses))
        if found:
            self.pieces.make_automaton()

    def __call__(self, text: str) -> list[tuple[int, int, int]]:
        """(item id, edits, end in the normalized text) of each item that occurs, once at its best place."""
        if not self.items:
            return []
        text = normalize(text)
        best: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for end, (size, uses) in self.pieces.iter(text):
            for k, at in uses:
                _, item, edits = self.items[k]
                start = end + 1 - size - at
                # the pieces of one unchanged copy all point to the same start
                if best.get(k, (1, 0))[0] == 0 or (k, start) in tried:
                    continue
                tried.add((k, start))
                low = max(0, start - edits)
                match = edit_distance_within(item, text[low : start + len(item) + 2 * edits], edits)
                if match and match[0] < best.get(k, (edits + 1, 0))[0]:
                    best[k] = match[0], low + match[1]
        return [(self.items[k][0], edits, end) for k, (edits, end) in sorted(best.items())]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """(doc_id, item_id, edits, end) for each item of ``benchmark`` (item_id, text) found in ``docs`` (doc_id, text).

    An item counts once per document, at its best place: ``edits`` are its
    changed characters there and ``end`` is where it ends in the normalized
    text.  Whole texts are searched.  Null or blank texts and items, and items
    without an id, match nothing.  Repeated rows of ``docs`` repeat, and those
    of ``benchmark`` don't.  An item of few letters matches wherever they occur.

    Benchmarks are small beside a corpus.  Their items are read to the driver
    in groups of bounded size, and each group is one search over ``docs``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select("item_id", "text").filter(F.col("text").rlike(r"\S")).distinct()
    sizes = items.select("item_id", F.length("text").alias("n"))
    groups = (sizes.agg(F.sum("n")).head()[0] or 0) // CHARACTERS_PER_SEARCH + 1
    schema = "doc_id long, item_id long, edits int, end long"
    found = None
    for group in range(groups):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        shared = spark.sparkContext.broadcast(sorted((r.item_id, normalize(r.text)) for r in rows if r.item_id is not None))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            find = ItemSearch(shared.value, edit_share)
            for b in batches:
                hits = [
                    (doc, *hit)
                    for doc, text in zip(b.column(0).to_pylist(), b.column(1), strict=True)
                    if text.is_valid
                    for hit in find(text.as_py())
                ]
                columns = list(zip(*hits, strict=True)) or [[]] * 4
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["doc_id", "item_id", "edits", "end"]
                )

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the ``documents`` table."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
