"""SentencePiece ids of texts, and texts of ids, for byte-pair models with byte fallback.

The ids of a word are found by a batched Viterbi search.  Words of one length
advance together, a character at a time: every piece that can end there is
looked up by the hash of its characters, and the best one's start is kept as a
backpointer.  A byte-pair model has exactly one best path.  It is the one on
which no two neighbouring pieces would have been merged, so that is what a step
from one piece to the next is scored by.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.words import CHUNK, U, WordTable, encoded_texts, mix
from hourcast.session import ship_package
from hourcast.sources.tables import read_table

SPACE = "▁"
SPACE_BYTES = SPACE.encode()
NEVER = 1 << 40
#: Words that advance together, at most.
TOGETHER = 1 << 16
KEPT_PAIRS = 1 << 20
#: Ids that are decoded together; those of a longer text are taken alone.
IDS_AT_ONCE = 1 << 20
BASE, BASE_INVERSE = 0xD6E8FEB86659FD93, pow(0xD6E8FEB86659FD93, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _symbols(characters: np.ndarray) -> np.ndarray:
    return mix(characters.astype(np.uint64) + U(1))


def last_merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts that are merged last when a piece is built from its characters; None if it is never built."""
    parts = list(piece)
    while len(parts) > 2:
        best = min((rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if best[0] == NEVER:
            return None
        parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


@dataclass
class PieceModel:
    """A vocabulary as arrays by id.

    ``rank`` orders the merges, and single characters have -1.  ``left`` and
    ``right`` are the parts of a piece's last merge.  ``keys`` are the sorted
    hashes of the pieces and ``ids`` their ids in that order.  ``text`` holds
    the bytes that each id stands for.  ``neighbours`` are all pairs of
    characters that follow each other in a piece, as sorted numbers.
    """

    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    sums: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    text: list[bytes]
    first_byte: int
    neighbours: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> PieceModel:
        """Read a model; one that isn't a byte-pair model with byte fallback raises ValueError."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        first_byte = next((i for i in range(n) if model.is_byte(i)), None)
        own = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        merged = [i for i in own if len(names[i]) > 1]
        scores = [model.get_score(i) for i in merged]
        if first_byte is None or any(s != int(s) for s in scores) or any(SPACE in names[i].lstrip(SPACE) or "\n" in names[i] for i in own):
            raise ValueError(f"{model_file} is not a byte-pair model with byte fallback")
        rank = {names[i]: int(-s) for i, s in zip(merged, scores, strict=True)}
        at = {names[i]: i for i in own}

        numbers = lambda value: np.full(n, value, np.int64)
        ranks, left, right, size, sums = numbers(-1), numbers(-1), numbers(-1), numbers(0), np.zeros(n, np.uint64)
        longest = max(len(names[i]) for i in own)
        up, known = _powers(BASE, longest), []
        for i in own:
            piece = names[i]
            if len(piece) > 1:
                parts = last_merge(piece, rank)
                if parts is None or not all(p in at for p in parts):
                    continue
                ranks[i], left[i], right[i] = rank[piece], at[parts[0]], at[parts[1]]
            size[i] = len(piece)
            sums[i] = (_symbols(np.array([ord(c) for c in piece])) * up[: len(piece)]).sum(dtype=np.uint64)
            known.append(i)
        ids = np.array(known)
        keys = mix(sums[ids] + size[ids].astype(np.uint64))
        order = np.argsort(keys)
        text = [names[i].replace(SPACE, " ").encode() if size[i] else b"" for i in range(n)]
        text[first_byte : first_byte + 256] = [bytes([b]) for b in range(256)]
        pairs = {(ord(a) << 21) | ord(b) for piece in rank for a, b in zip(piece, piece[1:], strict=False)}
        return cls(ranks, left, right, size, sums, keys[order], ids[order], text, first_byte, np.array(sorted(pairs), np.int64))

    def find(self, sums: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """The id of each string of characters by its hash sum and length, or -1."""
        keys = mix(sums + np.asarray(size).astype(np.uint64))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ids[at], -1)


class PieceEncoder:
    """Encodes distinct words with a model."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.up = _powers(BASE, 64)
        self.pairs, self.apart = np.full(KEPT_PAIRS, -1), np.zeros(KEPT_PAIRS, bool)

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pieces a and b, one after the other, are never merged across their border.

        Both are taken apart again, latest merge first.  At every step the two
        parts at the border must not have had a merge that came before the
        next merge of either.
        """
        m = self.model
        a, b, apart = a.copy(), b.copy(), np.ones(len(a), bool)
        next_a, next_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            both = m.find(m.sums[x] + m.sums[y] * self.up[m.size[x]], m.size[x] + m.size[y])
            merge = np.where(both >= 0, m.rank[both], NEVER)
            # of equal merges the left one comes first
            meets = (merge < next_a[open_]) & (merge <= next_b[open_]) & (merge < NEVER)
            apart[open_[meets]] = False
            going = ~meets & ((m.left[x] >= 0) | (m.left[y] >= 0))
            open_, x, y = open_[going], x[going], y[going]
            second = m.rank[y] >= m.rank[x]
            next_b[open_[second]] = m.rank[y[second]]
            b[open_[second]] = m.left[y[second]]
            next_a[open_[~second]] = m.rank[x[~second]]
            a[open_[~second]] = m.right[x[~second]]
        return apart

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """As above, with the latest answers kept in a table by hash."""
        pairs = a * len(self.model.rank) + b
        at = (mix(pairs.astype(np.uint64)) % U(KEPT_PAIRS)).astype(np.int64)
        new = np.flatnonzero(self.pairs[at] != pairs)
        out = self.apart[at]
        if len(new):
            out[new] = self._stay_apart(a[new], b[new])
            # of several pairs for one place the last one stays
            self.pairs[at[new]] = pairs[new]
            kept = new[self.pairs[at[new]] == pairs[new]]
            self.apart[at[kept]] = out[kept]
        return out

    def _search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi over ``words`` (n, length) of characters: the piece that ends after each character, and its size.

        Both have a column for every place on the path; others hold rubbish.
        A character without a piece is a step of its own with the id -1.
        """
        m, (n, length) = self.model, words.shape
        longest = int(m.size.max())
        up, down = _powers(BASE, length + 1), _powers(BASE_INVERSE, length + 1)
        sums = np.zeros((n, length + 1), np.uint64)
        np.cumsum(_symbols(words) * up[:length], axis=1, out=sums[:, 1:])
        best, size = np.full((n, length + 1), -1, np.int64), np.zeros((n, length + 1), np.int64)
        for end in range(1, length + 1):
            # a single character comes first, so that one without a piece has a way on
            for start in range(end - 1, max(end - longest, 0) - 1, -1):
                piece = m.find((sums[:, end] - sums[:, start]) * down[start], end - start)
                score = (piece >= 0) | (end - start == 1)
                before = best[:, start]
                check = np.flatnonzero((piece >= 0) & (before >= 0)) if start else np.zeros(0, np.int64)
                score[check] = self.stay_apart(before[check], piece[check])
                better = score > (size[:, end] > 0)
                best[better, end], size[better, end] = piece[better], end - start
        return best[:, 1:], size[:, 1:]

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, which are spans of UTF-8 bytes, and the number of ids of each.

        Words are cut between characters that no piece has side by side, so
        long runs of characters without a space don't make long searches.
        """
        raw = data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        pairs = (characters[:-1].astype(np.int64) << 21) | characters[1:]
        known = self.model.neighbours
        cut = np.ones(len(characters) + 1, bool)
        cut[1:-1] = known[np.minimum(np.searchsorted(known, pairs), len(known) - 1)] != pairs
        cut[word_ends] = True
        bounds = np.flatnonzero(cut)
        first, lengths = bounds[:-1], np.diff(bounds)
        order = np.argsort(lengths, kind="stable")
        groups = np.flatnonzero(np.concatenate([[True], np.diff(lengths[order]) != 0, [True]]))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # part of a word, place, id
        for lo, hi in zip(groups[:-1].tolist(), groups[1:].tolist(), strict=True):
            length = int(lengths[order[lo]])
            for i in range(lo, hi, TOGETHER):
                some = order[i : min(i + TOGETHER, hi)]
                found += self._paths(some, characters[first[some][:, None] + np.arange(length)])
        part, place, ids = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
        order = np.lexsort((place, part))
        word = np.searchsorted(word_ends, first[part], side="right")
        return ids[order].astype(np.uint32), np.bincount(word, minlength=len(words))

    def _paths(self, some: np.ndarray, block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The pieces on the best paths, from the last one back; characters without a piece as bytes."""
        best, size = self._search(block)
        row, end = np.arange(len(block)), np.full(len(block), block.shape[1])
        while len(row):
            piece = best[row, end - 1]
            known = piece >= 0
            yield some[row[known]], end[known] * 4, piece[known]
            if not known.all():
                r, e = row[~known], end[~known]
                code = block[r, e - 1].astype(np.int64)
                n = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
                for k in range(4):  # the k-th byte of UTF-8
                    has = k < n
                    bits = code[has] >> (6 * (n[has] - 1 - k))
                    lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[n[has]]
                    byte = np.where(n[has] == 1, bits, lead | bits if k == 0 else 0x80 | (bits & 0x3F))
                    yield some[r[has]], e[has] * 4 + k, byte + self.model.first_byte
            end = end - size[row, end - 1]
            row, end = row[end > 0], end[end > 0]


def piece_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start: at a space sign after another character, at and after a line break, and where a text starts."""
    space = np.zeros(len(data) + 3, bool)
    one, two, three = SPACE_BYTES
    space[3:][:-2] = (data[:-2] == one) & (data[1:-1] == two) & (data[2:] == three) if len(data) > 2 else False
    line = data == ord("\n")
    cut = (space[3:] & ~space[:-3]) | line
    cut[1:] |= line[:-1]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


@functools.lru_cache(maxsize=1)
def _kept_words(name: str) -> list[WordTable]:
    """A place for the words of one model, kept between the tasks of a worker."""
    return []


def encode_pieces(docs: DataFrame, model: PieceModel, name: str = "model", decoded: bool = False) -> DataFrame:
    """``docs`` (text, ...) with ``piece_ids``, the ids of the whole text.

    They equal those of the SentencePiece library.  An empty text has none,
    and a null text has null.  Other columns and repeated rows stay, and one
    called ``piece_ids`` is replaced.  ``name`` tells models apart that one
    application uses.  With ``decoded``, a column of that name has the text of
    the ids, as ``decode_pieces`` gives it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = {"piece_ids": "array<int>"} | ({"decoded": "string"} if decoded else {})
    kept = docs.drop(*added)
    shared = spark.sparkContext.broadcast(model)  # one vocabulary, whatever the input
    # the model writes spaces as a sign of their own and puts one before each text
    marked = F.when(F.col("text") != "", F.concat(F.lit(SPACE), F.replace("text", F.lit(" "), F.lit(SPACE)))).otherwise(F.col("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _kept_words(name)
        if not words:
            words.append(WordTable(PieceEncoder(shared.value)))
        pieces = pa.array(shared.value.text, pa.binary())
        for b in batches:
            texts, done = b.column(b.num_columns - 1), 0
            for ids, size in encoded_texts(texts, piece_word_starts, words[0], CHUNK):
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                null = texts.slice(done, len(size)).is_null()
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)), mask=null)
                new = [lists, pa.array(_joined(lists, pieces), pa.string())] if decoded else [lists]
                part = b.slice(done, len(size))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=[*b.schema.names[:-1], *added])
                done += len(size)

    schema = kept.withColumns({n: F.lit(None).cast(t) for n, t in added.items()}).schema
    return kept.select("*", marked.alias("__marked")).mapInArrow(encode, schema)


def _joined(lists: pa.ListArray, pieces: pa.BinaryArray) -> Iterator[str | None]:
    """The text of each list of ids."""
    bounds = lists.offsets.to_numpy()
    first = 0
    while first < len(lists):
        last = max(int(np.searchsorted(bounds, bounds[first] + IDS_AT_ONCE, side="right")) - 1, first + 1)
        # the bytes of an Arrow array's values lie one after the other
        taken = pieces.take(lists.values[bounds[first] : bounds[last]])
        offsets = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset : taken.offset + len(taken) + 1]
        data = taken.buffers()[2].to_pybytes() if len(taken) else b""
        at = offsets[bounds[first : last + 1] - bounds[first]].tolist() if len(taken) else [0] * (last - first + 1)
        for valid, a, b in zip(lists[first:last].is_valid().to_pylist(), at[:-1], at[1:], strict=True):
            yield data[a:b].removeprefix(b" ").decode(errors="replace") if valid else None
        first = last


def decode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` (piece_ids, ...) with ``decoded``, the text of the ids.

    Decoding restores every encoded text, but for space signs, which become
    spaces.  Ids of control pieces have no text, bytes that are not UTF-8
    become U+FFFD, and null ids give null.  Ids outside of the vocabulary
    fail.  Other columns stay, and one called ``decoded`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kept = docs.drop("decoded")
    at = kept.columns.index("piece_ids")
    shared = spark.sparkContext.broadcast(model.text)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.binary())
        for b in batches:
            joined = list(_joined(b.column(at), pieces))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(joined, pa.string())], names=[*b.schema.names, "decoded"])

    return kept.mapInArrow(decode, kept.withColumn("decoded", F.lit(None).cast("string")).schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, piece_ids, decoded) of the whole ``documents`` table.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return encode_pieces(docs, model, decoded=True).drop("text")
