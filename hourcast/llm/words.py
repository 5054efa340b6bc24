"""Words of many texts at once: NumPy helpers over the UTF-8 bytes of an Arrow string column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes of text that are hashed at once; a longer text is taken alone.
CHUNK = 1 << 19
#: Bytes whose words are looked up at once, unless a caller has less memory for them.
WORDS_AT_ONCE = 1 << 21

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, and where each text starts and the last one ends; nulls are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U(27))
    x = x * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SpanHasher:
    """Hashes of any spans of a byte buffer, from one running sum over it.

    Byte i adds its symbol times the i-th power of an odd base, so the
    difference of two sums, divided by the power at the span's start, depends
    on the span's bytes alone.
    """

    up = down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        cls = type(self)
        if len(cls.up) <= len(data):
            cls.up, cls.down = _powers(BASE, max(len(data), CHUNK)), _powers(pow(BASE, -1, 1 << 64), max(len(data), CHUNK))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(SYMBOLS[data] * cls.up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def chunks(offsets: np.ndarray, size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``size`` bytes: (first, one past the last)."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1
        j = min(max(j, i + 1), n)
        yield i, j
        i = j


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of the first word of each text (and of the end).

    ``offsets`` start at 0 and end at ``len(data)``.  Space and the control
    characters from tab to carriage return part words.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``size`` words, with A-Z lower-cased.

    A text of fewer words gives one run of all its words; one without words gives none.
    """
    factors = mix(np.arange(1000, 1000 + size, dtype=np.uint64)) | U(1)
    for first, last in chunks(offsets):
        own = offsets[first : last + 1]
        part = LOWER[data[own[0] : own[-1]]]
        starts, ends, bounds = word_spans(part, own - own[0])
        words = np.concatenate([SpanHasher(part)(starts, ends), np.zeros(size, np.uint64)])
        runs = sum((words[k : len(words) - size + k] * factors[k] for k in range(size)), start=np.zeros(len(starts), np.uint64))
        runs = mix(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= size:
                h = np.sort(runs[a : b - size + 1])
                yield h[np.concatenate([[True], h[1:] != h[:-1]])]
            elif b > a:
                yield mix((words[a:b] * factors[: b - a]).sum(keepdims=True, dtype=np.uint64) + U(b - a))
            else:
                yield runs[:0]


class WordTable:
    """Token ids of words, kept for those that come again.

    ``encode`` takes a byte buffer and the starts and ends of distinct words
    in it, and returns all their ids in one array and the number of ids of
    each.  Words are told apart by 64-bit hashes.
    """

    #: Most words that are kept; beyond it the table starts anew.
    KEPT = 2_000_000

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        """Start anew, without the memory that the words took."""
        self.keys, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        ids, size = self.encode(data, starts, ends)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + len(ids), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        at = np.searchsorted(self.keys, keys)
        self.first = np.insert(self.first, at, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.keys = np.insert(self.keys, at, keys)
        self.used += len(ids)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and the number of ids of each."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        keys, at, word = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > self.KEPT:
            self.forget()
        place = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[place] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            self._learn(keys[new], data, starts[at[new]], ends[at[new]])
            place = np.searchsorted(self.keys, keys)
        first, size = self.first[place][word], self.size[place][word]
        nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return self.ids[np.repeat(first, size) + nth], size


def encoded_texts(
    texts: pa.Array, split: Callable[[np.ndarray, np.ndarray], np.ndarray], table: WordTable, at_once: int = WORDS_AT_ONCE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids of all texts, in parts of about ``at_once`` bytes: (ids, number of ids of each text).

    ``split`` takes a byte buffer and the offsets of its texts and returns the
    sorted starts of all words; a word ends where the next one starts.
    """
    data, offsets = text_buffer(texts)
    for first, last in chunks(offsets, at_once):
        own = offsets[first : last + 1]
        part, own = data[own[0] : own[-1]], own - own[0]
        starts = split(part, own)
        ids, size = table(part, starts, np.append(starts[1:], len(part)))
        total = np.concatenate([[0], np.cumsum(size)])
        yield ids, np.diff(total[np.searchsorted(starts, own)])
