"""Token ids of documents as raw binary files with constant-time access by document key.

A store is a folder.  Each *shard* file holds the ids of consecutive documents
as little-endian unsigned integers and nothing else, so a training loader can
map it into memory.  They have 16 bits if the vocabulary allows it, else 32.

The *index* files lead from a key to its place: a minimal perfect hash gives
every key a slot of its own, and the slot holds a fingerprint of the key, the
shard, the offset and the length.  A lookup reads one slot, and the
fingerprint tells keys that were never stored.

Tasks write files under names of their own, and the tables ``shards`` and
``index`` name those of the tasks that succeeded.  So a task that is lost or
repeated leaves no wrong file behind in the store.
"""

from __future__ import annotations

import functools
import itertools
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.words import SEPARATOR, U, WordTable, encoded_texts, mix
from hourcast.plans.common import store
from hourcast.session import new_run_id, ship_package
from hourcast.sources.tables import read_table

END_OF_TEXT = 2
CHARACTERS_PER_SHARD, KEYS_PER_INDEX = 16_000_000, 65_536
#: Bytes of ids that a task reads before it passes them on.
READ_AT_ONCE = 4_000_000
#: Bits of each level of the hash for every key that reaches it.
BITS_PER_KEY = 2
SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u8")])


def key_hashes(keys: np.ndarray) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) + U(0x9E3779B97F4A7C15))


class PerfectHash:
    """Gives n distinct hashes the slots 0 to n - 1, each its own.

    On every level the remaining keys are hashed to the bits of an array.  A
    key that is alone on its bit keeps it, and the others go to the next
    level.  A key's slot is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        words = np.concatenate([*levels, np.zeros(1, np.uint64)])
        self.words, self.before = words, np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(hashes):
            bits = -(-len(hashes) * BITS_PER_KEY // 64) * 64
            at = cls._place(hashes, len(levels), bits)
            alone = np.bincount(at, minlength=bits) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8").astype(np.uint64))
            hashes = hashes[~alone[at]]
        return cls(levels)

    @staticmethod
    def _place(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
        return (mix(hashes + U(level)) % U(bits)).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash; -1, or the slot of another, for one that was not built in."""
        out, open_, first = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), 0
        for level, words in enumerate(self.levels):
            at = self._place(hashes[open_], level, len(words) * 64)
            word, bit = first + (at >> 6), (at & 63).astype(np.uint64)
            found = (self.words[word] >> bit) & U(1) == 1
            below = self.words[word] & ((U(1) << bit) - U(1))
            out[open_[found]] = (self.before[word] + np.bitwise_count(below))[found]
            open_, first = open_[~found], first + len(words)
        return out


@dataclass
class KeyIndex:
    """One index file: the levels of its hash, then the slots."""

    places: PerfectHash
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, shard: np.ndarray, offset: np.ndarray, length: np.ndarray) -> KeyIndex:
        """An index of distinct ``keys``."""
        hashes = key_hashes(keys)
        places = PerfectHash.build(hashes)
        slots = np.zeros(len(keys), SLOT)
        at = places.slots(hashes)
        for name, values in (("fingerprint", hashes >> U(32)), ("shard", shard), ("offset", offset), ("length", length)):
            slots[name][at] = values
        return cls(places, slots)

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.places.levels), *map(len, self.places.levels)], "<u8")
        return b"".join(x.tobytes() for x in (sizes, *(w.astype("<u8") for w in self.places.levels), self.slots))

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyIndex:
        n = int(np.frombuffer(data, "<u8", 1)[0])
        sizes = np.frombuffer(data, "<u8", n, 8).astype(int)
        words = np.frombuffer(data, "<u8", int(sizes.sum()), 8 * (n + 1)).astype(np.uint64)
        levels = np.split(words, np.cumsum(sizes)[:-1]) if n else []
        return cls(PerfectHash(levels), np.frombuffer(data, SLOT, offset=8 * (n + 1 + len(words))))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is stored, and the slots of those that are."""
        hashes = key_hashes(keys)
        at = self.places.slots(hashes)
        known = at >= 0
        known[known] = self.slots["fingerprint"][at[known]] == hashes[known] >> U(32)
        return known, self.slots[at[known]]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _write_shards(docs: DataFrame, folder: str, encode: Callable[[], Callable], id_bytes: int) -> DataFrame:
    """Write one shard per partition of ``docs`` (doc_id, text): rows (doc_id, shard, path, offset, length)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, to_ids, offset = TaskContext.get().partitionId(), encode(), 0
        path = f"{folder}/shards/{shard:06d}-{uuid.uuid4().hex}.ids"
        files, name = _open(path)
        files.create_dir(os.path.dirname(name), recursive=True)
        with files.open_output_stream(name) as out:
            for b in batches:
                lengths = np.zeros(0, np.int64)
                for ids, size in to_ids(b.column(1)):
                    out.write(ids.astype(f"<u{id_bytes}").tobytes())
                    lengths = np.append(lengths, size)
                ends = offset + np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        b.column(0),
                        pa.array(np.full(len(lengths), shard)),
                        pa.array([path] * len(lengths), pa.string()),
                        pa.array(ends - lengths),
                        pa.array(lengths),
                    ],
                    names=["doc_id", "shard", "path", "offset", "length"],
                )
                offset = int(ends[-1]) if len(ends) else offset

    return docs.mapInArrow(write, "doc_id long, shard long, path string, offset long, length long")


def _write_index(entries: DataFrame, folder: str, parts: int) -> DataFrame:
    """Write the index files of ``entries``, one row for each key: rows (part, path)."""

    def write(table: pa.Table) -> pa.Table:
        column = lambda name: table[name].to_numpy()
        index = KeyIndex.build(*map(column, ("doc_id", "shard", "offset", "length")))
        part = int(column("part")[0])
        path = f"{folder}/index/{part:06d}-{uuid.uuid4().hex}.mph"
        files, name = _open(path)
        files.create_dir(os.path.dirname(name), recursive=True)
        with files.open_output_stream(name) as out:
            out.write(index.to_bytes())
        return pa.table({"part": [part], "path": [path]})

    return entries.withColumn("part", _part(parts)).groupBy("part").applyInArrow(write, "part long, path string")


def _part(parts: int) -> F.Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(parts).cast("long"))


@dataclass
class TokenStore:
    """A written store; ``open`` finds one by its folder."""

    spark: SparkSession
    folder: str

    @property
    def shards(self) -> DataFrame:
        """(shard, path, start, n_tokens, id_bytes): ``start`` counts the ids of all shards before."""
        return self.spark.read.parquet(f"{self.folder}/tables/shards")

    @property
    def index(self) -> DataFrame:
        """(part, path, parts)"""
        return self.spark.read.parquet(f"{self.folder}/tables/index")

    def locate(self, keys: DataFrame) -> DataFrame:
        """(doc_id, shard, offset, length) of each distinct key of ``keys`` (doc_id) that is stored."""
        parts = self.index.agg(F.max("parts")).head()[0] or 1

        def find(asked: pa.Table, index: pa.Table) -> pa.Table:
            kept = asked["doc_id"].to_numpy()
            known, slots = np.zeros(len(kept), bool), np.zeros(0, SLOT)
            if index.num_rows and len(kept):
                files, name = _open(index["path"][0].as_py())
                with files.open_input_stream(name) as f:
                    known, slots = KeyIndex.from_bytes(f.read()).find(kept)
            names = ("shard", "offset", "length")
            return pa.table({"doc_id": kept[known], **{n: slots[n].astype(np.int64) for n in names}})

        asked = keys.select(F.col("doc_id").cast("long")).filter("doc_id is not null").distinct()
        return (
            asked.withColumn("part", _part(parts))
            .groupBy("part")
            .cogroup(self.index.groupBy("part"))
            .applyInArrow(find, "doc_id long, shard long, offset long, length long")
        )

    def read(self, keys: DataFrame) -> DataFrame:
        """(doc_id, start, ids) of each distinct key of ``keys`` that is stored.

        ``ids`` are unsigned 32-bit integers as bytes, whatever the width in
        the files, and ``start`` counts the ids of all documents before.  Each shard's part of the keys is read in order of
        its places.
        """

        def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            path, source = None, None
            for b in batches:
                ids, size, done = [], 0, 0
                rows = list(zip(*(b.column(n).to_pylist() for n in ("path", "offset", "length", "id_bytes")), strict=True))
                for i, (name, offset, length, width) in enumerate(rows):
                    if name != path:
                        files, inner = _open(name)
                        path, source = name, files.open_input_file(inner)
                    raw = source.read_at(width * length, width * offset)
                    ids.append(raw if width == 4 else np.frombuffer(raw, "<u2").astype("<u4").tobytes())
                    size += 4 * length
                    if size > READ_AT_ONCE or i + 1 == len(rows):
                        some = b.slice(done, len(ids))
                        yield pa.RecordBatch.from_arrays(
                            [some.column(0), some.column(1), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"]
                        )
                        ids, size, done = [], 0, i + 1

        shards = self.shards.select("shard", "path", F.col("start").alias("first"), "id_bytes")
        placed = self.locate(keys).join(shards, "shard")
        return (
            placed.select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "path", "offset", "length", "id_bytes")
            .repartition("path")
            .sortWithinPartitions("path", "offset")
            .mapInArrow(load, "doc_id long, start long, ids binary")
        )


def write_token_store(docs: DataFrame, folder: str, encode: Callable[[], Callable], n_ids: int = 1 << 32) -> TokenStore:
    """Write ``docs`` (doc_id, text) in ascending order of doc_id as a store in the new folder ``folder``.

    ``encode()`` is called once in each task and returns a function from an
    Arrow array of texts to their ids, in parts: (ids, number of ids of each
    text).  All ids are below ``n_ids``.

    A null text counts as empty.  Rows with one doc_id are all written, in
    order of a hash of their texts, and the key leads to the first.  Rows with
    a null doc_id come first and have no key.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.length("text"))).head()[0] or 0
    order = ["doc_id", F.xxhash64("text")]
    in_order = docs.repartitionByRange(size // CHARACTERS_PER_SHARD + 1, *order).sortWithinPartitions(*order)
    id_bytes = 2 if n_ids <= 1 << 16 else 4
    _write_shards(in_order, folder, encode, id_bytes).write.parquet(f"{folder}/tables/entries")
    entries = spark.read.parquet(f"{folder}/tables/entries")

    shards = entries.groupBy("shard", "path").agg(F.sum("length").alias("n_tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    start = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    shards.select("shard", "path", start.alias("start"), "n_tokens", F.lit(id_bytes).alias("id_bytes")).write.parquet(f"{folder}/tables/shards")

    place = F.min(F.struct("shard", "offset", "length")).alias("place")
    keyed = entries.filter("doc_id is not null").groupBy("doc_id").agg(place).select("doc_id", "place.*")
    parts = entries.count() // KEYS_PER_INDEX + 1
    index = _write_index(keyed, folder, parts).withColumn("parts", F.lit(parts))
    index.write.parquet(f"{folder}/tables/index")
    return TokenStore(spark, folder)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their ids.

    Byte-level tokenizers part a text where white space follows other
    characters.  Here that is an ASCII space after a printable ASCII
    character or a two-byte letter; a longer word in other scripts does no harm.
    """
    before = np.concatenate([np.zeros(2, np.uint8), data])
    last, lead = before[1:-1], before[:-2]
    solid = ((last > 0x20) & (last < 0x7F)) | ((last >= 0x80) & (last < 0xC0) & (lead >= 0xC3) & (lead < 0xE0))
    cut = SEPARATOR[data] & solid
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


@functools.lru_cache(maxsize=2)
def byte_pair_words(definition: str, specials_are_text: bool = False) -> WordTable:
    """The words of a tokenizer, kept between the tasks of one worker, which often meet the same ones.

    The strings of special tokens in a text give those tokens, unless ``specials_are_text``.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = specials_are_text

    def encode(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        found = [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32, size.sum()), size

    return WordTable(encode)


def byte_pair_encoder(tokenizer_file: str, end: int = END_OF_TEXT) -> Callable[[], Callable]:
    """An ``encode`` for ``write_token_store``: a tokenizer's ids of each text, then the id ``end``.

    The file is read here and travels with the job, so executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def start() -> Callable:
        table = byte_pair_words(definition)

        def ids(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for found, size in encoded_texts(texts, word_starts, table):
                yield np.insert(found, np.cumsum(size), end), size + 1

        return ids

    return start


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of the whole ``documents`` table, then read every document back by its key.

    The result names each document's place and the checksum of its ids as
    they are in the files.  The tokenizer is ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names.
    """
    from tokenizers import Tokenizer

    docs = read_table(spark, tables_dir, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder, n_ids = store(spark, "tokens", new_run_id()), Tokenizer.from_file(tokenizer).get_vocab_size()
    written = write_token_store(docs, folder, byte_pair_encoder(tokenizer), n_ids)
    return written.read(docs).select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
