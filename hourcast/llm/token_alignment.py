"""How the tokens of two tokenizers line up in a corpus, counted with inverted bitmaps.

Both tokenizers cut the same bytes.  Where tokens of both end at one byte, a
group of tokens ends, and every token of one tokenizer is linked with every
token of the other in its group.  How many documents hold a linked pair of ids
tells how well the two go together.

1. Each task encodes blocks of documents.  For each pair of ids a block keeps
   compressed bitmaps over its documents, one for each binary digit of the
   number of links (a multiplicity plane), without their empty bytes.
2. The planes of a pair joined by OR give the documents that hold it.  Their
   number is summed over all blocks, with one small row for each pair and block.
3. The sums return to the blocks, whose bitmaps hand them on to the documents.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.token_store import byte_pair_words, word_starts
from hourcast.llm.words import U, encoded_texts, text_buffer
from hourcast.plans.common import snapshot
from hourcast.session import ship_package
from hourcast.sources.tables import read_table

#: A block ends with the batch of texts that brings it to this many bytes, or to this many documents.
BLOCK_BYTES, BLOCK_DOCUMENTS = 1 << 22, 1 << 19
#: Bytes of text that are aligned at once, and links that are written out at once.
PART_BYTES, LINKS_AT_ONCE = 1 << 19, 1 << 20

FIGURES = ("n_a", "n_b", "n_groups", "n_links")
BLOCKS = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, pairs binary, documents binary, bitmaps binary, places binary, bytes binary"
)


def flat_places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the runs that begin at ``starts``, one run after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


@dataclass
class Entries:
    """The byte strings of a vocabulary, one after the other, with their starts and sizes."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes]) -> Entries:
        sizes = np.array([len(s) for s in strings])
        return cls(np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.data[flat_places(self.starts[ids], self.sizes[ids])]


def byte_level_entries(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary.

    Such a vocabulary writes printable Latin-1 bytes as themselves and the
    others, in order, as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    out = [b""] * (max(vocabulary.values()) + 1)
    for entry, i in vocabulary.items():
        out[i] = bytes(byte[c] for c in entry) if all(c in byte for c in entry) else entry.encode()
    return out


class Tokenizers:
    """Both tokenizers, with the bytes of their ids and the text that names an id within a group."""

    def __init__(self, definition: str, piece_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.words = byte_pair_words(definition, specials_are_text=True)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        a = byte_level_entries(Tokenizer.from_str(definition).get_vocab())
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        b = [bytes([int(x[3:5], 16)]) if self.pieces.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.a, self.b = Entries.of(a), Entries.of(b)
        # an id is followed by a comma, or by what ends its side of a group
        self.names = Entries.of([f"{i}{sign}".encode() for n, signs in ((len(a), ",|"), (len(b), ",;")) for sign in signs for i in range(n)])
        self.name_of_b = 2 * len(a)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Parts of ``texts``, which start with a space unless empty: (number of texts, ids and counts of either)."""
        done = 0
        for a, size_a in encoded_texts(texts, word_starts, self.words, PART_BYTES):
            some = texts.slice(done, len(size_a)).to_pylist()
            found = self.pieces.encode([t[1:] if t else "" for t in some], num_threads=1)
            size_b = np.fromiter(map(len, found), np.int64, len(found))
            b = np.fromiter((i for ids in found for i in ids), np.int64, size_b.sum())
            yield len(size_a), a.astype(np.int64), size_a, b, size_b
            done += len(size_a)


@functools.lru_cache(maxsize=1)
def _tokenizers(definition: str, piece_model: bytes) -> Tokenizers:
    return Tokenizers(definition, piece_model)


def _only(keep: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the texts to keep; others have none."""
    return ids[np.repeat(keep, sizes)], np.where(keep, sizes, 0)


def counted_links(a: np.ndarray, b: np.ndarray, group: np.ndarray, first: np.ndarray, n: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``doc << 32 | a << 16 | b`` of all links, and the number of links of each.

    ``group`` and ``doc`` belong to the tokens ``a``; the tokens ``b`` of a
    group are the ``n`` from ``first`` on.  Links are written out in parts.
    """
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    until = np.cumsum(n[group])
    lo = 0
    while lo < len(a):
        hi = max(int(np.searchsorted(until, (until[lo - 1] if lo else 0) + LINKS_AT_ONCE, side="right")), lo + 1)
        sizes = n[group[lo:hi]]
        left = doc[lo:hi].astype(np.uint64) << U(32) | a[lo:hi].astype(np.uint64) << U(16)
        links = np.repeat(left, sizes) | b[flat_places(first[group[lo:hi]], sizes)].astype(np.uint64)
        new, times = np.unique(links, return_counts=True)
        keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, times]), len(keys)).astype(np.int64)
        lo = hi
    return keys, counts


def align(tokenizers: Tokenizers, texts: pa.Array) -> Iterator[tuple[np.ndarray, list[str], np.ndarray, np.ndarray]]:
    """Parts of ``texts``: (figures by text, digests of their groups, linked pairs by text, links of each)."""
    done = 0
    for count, a, size_a, b, size_b in tokenizers.encode(texts):
        data, offsets = text_buffer(texts.slice(done, count))
        done += count
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        # only texts that both tokenizers give back byte for byte have tokens
        same = np.ones(count, bool)
        for entries, ids, sizes in ((tokenizers.a, a, size_a), (tokenizers.b, b, size_b)):
            ends = np.concatenate([[0], np.cumsum(entries.sizes[ids])])[np.concatenate([[0], np.cumsum(sizes)])]
            joined = entries.join(ids)
            if not np.array_equal(joined, data):
                same &= [
                    np.array_equal(joined[p:q], data[r:s])
                    for p, q, r, s in zip(ends[:-1], ends[1:], offsets[:-1], offsets[1:], strict=True)
                ]
        a, size_a = _only(same, a, size_a)
        b, size_b = _only(same, b, size_b)
        ends_a, ends_b = np.cumsum(tokenizers.a.sizes[a]), np.cumsum(tokenizers.b.sizes[b])
        marks = np.zeros((2, (ends_a[-1] if len(a) else 0) + 1), bool)
        marks[0, ends_a], marks[1, ends_b] = True, True
        closed = np.cumsum(marks[0] & marks[1])  # groups that end up to a byte
        group_a, group_b = closed[ends_a - 1], closed[ends_b - 1]
        groups = int(closed[-1])
        n_a, n_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        doc_a = np.repeat(np.arange(count), size_a)
        doc_of_group = np.zeros(groups, np.int64)
        doc_of_group[group_a] = doc_a
        figures = np.stack([size_a, size_b, np.bincount(doc_of_group, minlength=count), np.bincount(doc_of_group, n_a * n_b, count).astype(np.int64)])

        # the ids by group, those of the first tokenizer before those of the second
        before_a, before_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        sequence = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[before_a + n_a - 1], last_b[before_b + n_b - 1] = True, True
        half_a, half_b = len(tokenizers.a.sizes), len(tokenizers.b.sizes)
        sequence[np.arange(len(a)) + before_b[group_a]] = a + last_a * half_a
        sequence[np.arange(len(b)) + (before_a + n_a)[group_b]] = b + last_b * half_b + tokenizers.name_of_b
        named = tokenizers.names.join(sequence).tobytes()
        ends = np.concatenate([[0], np.cumsum(tokenizers.names.sizes[sequence])])[np.concatenate([[0], np.cumsum(size_a + size_b)])].tolist()
        digests = [hashlib.sha256(named[p : q - 1]).hexdigest() if q > p else "" for p, q in zip(ends[:-1], ends[1:], strict=True)]
        yield figures, digests, *counted_links(a, b, group_a, before_b, n_b, doc_a)


def document_bitmaps(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Inverted bitmaps of sorted ``doc << 32 | pair`` keys and the number of links of each.

    ``pairs`` are the distinct pairs and ``documents`` how many documents hold
    each.  Byte k of all bitmaps covers the documents from ``8 * places[k]``
    on, and ``bitmaps[k]`` is its pair's position times 64 plus its plane.
    """
    pairs, pair = np.unique((keys & U(0xFFFFFFFF)).astype(np.uint32), return_inverse=True)
    doc = (keys >> U(32)).astype(np.int64)
    rows = []
    for plane in range(int(counts.max(initial=0)).bit_length()):
        has = np.flatnonzero(counts >> plane & 1)
        at = (pair[has] * 64 + plane) << 16 | doc[has] >> 3
        order = np.argsort(at, kind="stable")
        at = at[order]
        starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else at
        rows.append((at[starts], np.bitwise_or.reduceat((1 << (doc[has][order] & 7)).astype(np.uint8), starts) if len(at) else at.astype(np.uint8)))
    at, values = (np.concatenate(x) for x in zip(*rows, strict=True)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.uint8))
    # the planes of a pair joined by OR are its documents
    holds = (at >> 22) << 16 | at & 0xFFFF
    order = np.argsort(holds, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(holds[order]) != 0])) if len(at) else at
    joined = np.bitwise_or.reduceat(values[order], starts) if len(at) else values
    documents = np.bincount(holds[order][starts] >> 16, np.bitwise_count(joined), len(pairs))
    return {
        "pairs": pairs,
        "documents": documents.astype(np.int32),
        "bitmaps": (at >> 16).astype(np.int32),
        "places": (at & 0xFFFF).astype(np.uint16),
        "bytes": values,
    }


def returned_scores(bitmaps: np.ndarray, places: np.ndarray, values: np.ndarray, score: np.ndarray, documents: int) -> np.ndarray:
    """For each document the sum over its links of their pair's score."""
    out = np.zeros(documents, np.int64)
    weight = score[bitmaps >> 6] << (bitmaps & 63)
    for bit in range(8):
        has = np.flatnonzero(values >> bit & 1)
        np.add.at(out, places[has].astype(np.int64) * 8 + bit, weight[has])
    return out


def _encoded_blocks(docs: DataFrame, definition: str, piece_model: bytes) -> DataFrame:
    """Blocks of ``docs`` (doc_id, text) with their figures and inverted bitmaps."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, piece_model))  # two vocabularies, whatever the input

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizers = _tokenizers(*shared.value)
        block, ids, found, documents, size = TaskContext.get().partitionId() << 32, [], [], 0, 0

        def finished() -> pa.RecordBatch:
            figures, digests, keys, counts = zip(*found, strict=True)
            maps = document_bitmaps(np.concatenate(keys), np.concatenate(counts))
            columns = [[block], [pa.concat_arrays(ids).to_pylist()], *[[x] for x in np.concatenate(figures, axis=1)], [sum(digests, [])]]
            columns += [[x.tobytes()] for x in maps.values()]
            return pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(columns, arrow, strict=True)], schema=arrow)

        for batch in batches:
            at = 0
            for part in align(tokenizers, batch.column(1)):
                figures, digests, keys, counts = part
                n = len(digests)
                if documents and (documents + n > BLOCK_DOCUMENTS or size > BLOCK_BYTES):
                    yield finished()
                    block, ids, found, documents, size = block + 1, [], [], 0, 0
                found.append((figures, digests, keys + (U(documents) << U(32)), counts))
                ids.append(batch.column(0).slice(at, n))
                size += int(figures[0].sum()) * 4
                documents, at = documents + n, at + n
        if documents:
            yield finished()
        # the worker lives on, and its next task may need the memory for something else
        tokenizers.words.forget()
        pa.default_memory_pool().release_unused()

    numbers = pa.list_(pa.int64())
    arrow = pa.schema(
        [("block", pa.int64()), ("doc_id", numbers), *[(f, numbers) for f in FIGURES], ("groups_sha256", pa.list_(pa.string()))]
        + [(name, pa.binary()) for name in ("pairs", "documents", "bitmaps", "places", "bytes")]
    )
    return docs.mapInArrow(encode, BLOCKS)


def _pair_rows(blocks: DataFrame) -> DataFrame:
    """(block, a, b, documents) for each pair of each block."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, documents in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                pairs = np.frombuffer(pairs, np.uint32)
                columns = [np.full(len(pairs), block), (pairs >> 16).astype(np.int32), (pairs & 0xFFFF).astype(np.int32), np.frombuffer(documents, np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["block", "a", "b", "documents"])

    return blocks.select("block", "pairs", "documents").mapInArrow(spread, "block long, a int, b int, documents int")


def aligned_documents(docs: DataFrame, byte_pair_file: str, piece_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs`` (doc_id, text).

    The first tokenizer is a byte-level one of the tokenizers library, which
    reads a space before each text, and the second a SentencePiece model,
    which puts one there; each has up to 65,536 ids.  The count of a linked pair of ids is the number
    of rows that hold it.  ``count_sum`` adds it up over a row's links, and
    ``n_best`` is how many links have the highest count of their first id.
    ``groups_sha256`` is the digest of the groups, written as
    ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that either tokenizer doesn't give back
    byte for byte, has no tokens: its numbers are 0 and its digest is "".
    Repeated rows, ids and null ids each count as documents of their own.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_pair_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        definition, piece_model = f.read(), g.read()
    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise("").alias("text")
    blocks = snapshot(spark, _encoded_blocks(docs.select(F.col("doc_id").cast("long"), spaced), definition, piece_model), "aligned_blocks")

    pairs = _pair_rows(blocks)
    counts = pairs.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    counts = snapshot(spark, counts, "aligned_pairs")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    scores = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    back = pairs.join(scores, ["a", "b"]).select("block", "a", "b", "count", "best")

    def score(block: pa.Table, scored: pa.Table) -> pa.Table:
        row = {c: block[c][0] for c in block.column_names}
        order = np.lexsort((scored["b"].to_numpy(), scored["a"].to_numpy()))
        raw = [np.frombuffer(row[c].as_py(), kind) for c, kind in (("bitmaps", np.int32), ("places", np.uint16), ("bytes", np.uint8))]
        sums = [
            returned_scores(*raw, scored[c].to_numpy().astype(np.int64)[order], len(row["doc_id"])) for c in ("best", "count")
        ]
        columns = [row["doc_id"].values, *[row[c].values for c in FIGURES], *map(pa.array, sums), row["groups_sha256"].values]
        return pa.table(columns, names=["doc_id", *FIGURES, "n_best", "count_sum", "groups_sha256"])

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return blocks.drop("pairs", "documents").groupBy("block").cogroup(back.groupBy("block")).applyInArrow(score, schema)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the two tokenizers in TOKENIZER_DIR line up in each document of the ``documents`` table."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    return aligned_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
