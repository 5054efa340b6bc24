"""Groups of near-duplicate documents: an exact Jaccard join over word shingles.

Two documents are linked when their sets of shingles have a Jaccard
similarity of at least a threshold.  The join has four steps.

1. *Survivors.*  A linked set shares most of its shingles with another one.
   Shingles are counted, and sets with too many that no other set has are left
   out.  A fixed part of all shingles, chosen by hash, is enough to tell.
2. *Candidates.*  If two sets are that similar, they differ in few elements.
   Hash ranges cut the elements into more segments than that, so the pair
   agrees in at least one whole segment.  Sets that share a segment are joined
   into candidate groups; no link lies outside them.  Common passages chain
   unlike sets together, so the groups are cut by those of further hash
   functions, which no link leaves either.
3. *Signature trees.*  In each group the sets are leaves of a tree whose nodes
   hold the combined bitmap of the shingles below and the range of set sizes.
   Walking two trees at once drops every pair of nodes whose bitmaps and sizes
   rule out a link.  Pairs of sets that remain are compared exactly, unless
   they are already connected.
4. *Components* of the links are the groups.

Equal sets count as one until the end.  A group too large for one task is cut
into blocks.  Each is linked by itself, then by one set of every other block;
after that, only sets outside of the group's largest part are compared with the
other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.components import connected_components, smallest_connected
from hourcast.llm.words import U, mix, shingle_hashes, text_buffer
from hourcast.plans.common import snapshot
from hourcast.session import checkpoint_dir, ship_package
from hourcast.sources.tables import read_table

#: Segment keys that one task sorts at once, and shingles that one task compares.
KEYS_PER_TASK, SHINGLES_PER_TASK = 1_000_000, 1_500_000
#: Hash functions whose candidate groups are cut by one another.
CUTS = 2
FANOUT = 8
#: Pairs of nodes that are looked at together.
FRONT = 1 << 15


def size_levels(percent: int, up_to: int) -> list[tuple[int, int]]:
    """(smallest size, differences) of each size class up to the one that holds ``up_to``.

    Two linked sets of at most ``high`` elements differ in at most
    ``2 * high * (100 - percent) / (100 + percent)`` elements.
    """
    levels, low = [], 1
    while low <= up_to:
        following = max(low + 1, low * 7 // 5)
        levels.append((low, 2 * (following - 1) * (100 - percent) // (100 + percent)))
        low = following
    return levels


def segment_keys(hashes: np.ndarray, levels: list[tuple[int, int]], percent: int) -> np.ndarray:
    """Keys of the segments of a set of sorted hashes; linked sets share at least one.

    A set has the segments of its own size class and of every class above
    that holds sizes it can still be linked with.  There is one segment more
    than differences, and a reserve of segments that may be empty.  Empty
    segments have keys only in a set with more of them than the reserve.
    """
    n, out, spread = len(hashes), [], mix(hashes ^ U(0x5555555555555555))
    for i, (low, differences) in enumerate(levels):
        if i + 1 < len(levels) and levels[i + 1][0] <= n:
            continue
        if low * percent > n * 100:
            break
        reserve = 1 + differences // 40 if differences else 0
        segments = differences + 1 + reserve
        segment = ((hashes >> U(32)) * U(segments)) >> U(32)
        starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        tag = U((i << 40) + (1 << 39))
        out.append(mix(np.add.reduceat(spread, starts) + mix(segment[starts] + tag)))
        if segments - len(starts) > reserve:
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), segment[starts])
            out.append(mix(mix(empty + tag)))
    return np.concatenate(out) if out else hashes[:0]


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A number for each set of hashes that tells different sets apart; 0 for the empty one."""
    return np.array([int(mix(h.sum(keepdims=True, dtype=np.uint64) + mix(mix(h + U(1)).sum(keepdims=True, dtype=np.uint64)))[0]) if len(h) else 0 for h in sets], np.uint64).view(np.int64)


def _sampled(hashes: np.ndarray, share: int) -> np.ndarray:
    """The part of sorted hashes that lies in the lowest ``share`` percent of all values."""
    return hashes if share >= 100 else hashes[: np.searchsorted(hashes, U((1 << 64) // 100 * share))]


def shingle_sets(docs: DataFrame, size: int, share: int) -> DataFrame:
    """(doc_id, n_shingles, sampled, set_id) for every row of ``docs`` (doc_id, text); ``sampled`` counts the sampled ones."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, n, sampled = [np.zeros(0, np.int64)], [], []
            for h in shingle_hashes(*text_buffer(b.column(1)), size):
                ids.append(_set_ids([h]))
                n.append(len(h))
                sampled.append(len(_sampled(h, share)))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(sampled, pa.int64()), pa.array(np.concatenate(ids))],
                names=["doc_id", "n_shingles", "sampled", "set_id"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, sampled long, set_id long")


def _packed(buckets: int, keys: np.ndarray, *columns: np.ndarray) -> tuple[list, ...]:
    """One row for each bucket of keys: its number, and the bytes of its part of each column."""
    bucket = (keys % U(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    some = np.flatnonzero(np.diff(cuts))
    parts = [order[cuts[i] : cuts[i + 1]] for i in some]
    return some.tolist(), *[[c[p].tobytes() for p in parts] for c in columns]


def shared_shingles(texts: DataFrame, sampled: int, size: int, share: int) -> DataFrame:
    """(set_id, shared): how many sampled shingles of each set of ``texts`` (text) other texts have too.

    ``sampled`` is the number of sampled shingles in all texts.  Sets without
    any are absent, and those of equal texts are counted together.  A batch
    counts the shingles that several of its own texts have, and sends each of
    them on once, so a shingle of very many texts stays small.
    """
    buckets = sampled // KEYS_PER_TASK + 1
    ranges = sampled // (4 * KEYS_PER_TASK) + 1  # of sets, which have an entry for each bucket at most

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            whole = list(shingle_hashes(*text_buffer(b.column(0)), size))
            sets = [_sampled(h, share) for h in whole]
            ids, keys = _set_ids(whole), np.concatenate([np.zeros(0, np.uint64), *sets])
            owners = np.repeat(np.arange(len(sets)), [len(h) for h in sets])
            keys, first, place, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            here = np.bincount(owners[times[place] > 1], minlength=len(sets))
            # 0 is the empty set, which has no shingles
            rows = _packed(buckets, keys, keys, np.where(times > 1, 0, ids[owners[first]] if len(keys) else ids[:0]))
            known = np.flatnonzero(here)
            rows[0].append(int(ids[known[0]]) % buckets if len(known) else 0)
            rows[1].append(ids[known].tobytes())
            rows[2].append(here[known].astype(np.int64).tobytes())
            counted = [False] * (len(rows[0]) - 1) + [True]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip((rows[0], counted, *rows[1:]), (pa.int64(), pa.bool_(), pa.binary(), pa.binary()), strict=True)],
                names=["bucket", "counted", "a", "b"],
            )

    def count(table: pa.Table) -> pa.Table:
        counted = table["counted"].to_pylist()
        read = lambda name, of, kind: np.frombuffer(b"".join(x for x, y in zip(table[name].to_pylist(), counted, strict=True) if y == of), kind)
        _, place, times = np.unique(read("a", False, np.uint64), return_inverse=True, return_counts=True)
        owners = read("b", False, np.int64)[times[place] > 1]
        owners = owners[owners != 0]
        ids, at = np.unique(np.concatenate([owners, read("a", True, np.int64)]), return_inverse=True)
        shared = np.bincount(at, np.concatenate([np.ones(len(owners)), read("b", True, np.int64)]), len(ids)).astype(np.int64)
        rows = _packed(ranges, ids.view(np.uint64), shared, ids)
        return pa.table([pa.array(x, t) for x, t in zip(rows, (pa.int64(), pa.binary(), pa.binary()), strict=True)], names=["range", "shared", "ids"])

    def total(table: pa.Table) -> pa.Table:
        read = lambda name: np.frombuffer(b"".join(table[name].to_pylist()), np.int64)
        ids, at = np.unique(read("ids"), return_inverse=True)
        return pa.table({"set_id": ids, "shared": np.bincount(at, read("shared"), len(ids)).astype(np.int64)})

    rows = texts.select("text").mapInArrow(pack, "bucket long, counted boolean, a binary, b binary")
    counts = rows.groupBy("bucket").applyInArrow(count, "range long, shared binary, ids binary")
    return counts.groupBy("range").applyInArrow(total, "set_id long, shared long")


def _hubs(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys in order, their documents, and for each the smallest document that has the key."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    return keys, docs, docs[np.flatnonzero(first)][np.cumsum(first) - 1] if len(keys) else docs


def _to_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One edge for each document that the edges (a, b) connect: to the smallest it is connected with."""
    docs, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[: len(a)], ends[len(a) :]
    root = smallest_connected(one, two, len(docs))
    moved = root != np.arange(len(docs))
    return docs[moved], docs[root[moved]]


def candidate_edges(docs: DataFrame, shingles: int, size: int, percent: int, seed: int) -> DataFrame:
    """(src, dst) edges that connect all of ``docs`` (doc_id, text) sharing a segment key.

    ``shingles`` is their number in all texts.  Keys travel packed, in
    buckets.  Before the shuffle each batch connects its own documents of one
    key and sends that key once, so a key of very many documents stays small.
    Batches and buckets send one edge for each connected document.
    """
    buckets = shingles // (3 * KEYS_PER_TASK) + 1  # there is about one key for three shingles
    turn = mix(np.array([seed], np.uint64))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = size_levels(percent, 1 << 16)
        for b in batches:
            found = []
            for h in shingle_hashes(*text_buffer(b.column(1)), size):
                if len(h) * 100 >= levels[-1][0] * percent:
                    levels = size_levels(percent, len(h) * 4)
                found.append(segment_keys(np.sort(mix(h ^ turn)) if seed else h, levels, percent))
            docs = np.repeat(b.column(0).to_numpy(), [len(x) for x in found])
            keys, docs, hubs = _hubs(np.concatenate([np.zeros(0, np.uint64), *found]), docs)
            src, dst = _to_roots(docs, hubs)
            lead = docs == hubs
            keys, hubs = keys[lead], hubs[lead]
            bucket = (keys % U(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [
                (i, False, keys[order[lo:hi]].tobytes(), hubs[order[lo:hi]].tobytes())
                for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
                if hi > lo
            ]
            rows.append((int(src[0]) % buckets if len(src) else 0, True, src.tobytes(), dst.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.bool_(), pa.binary(), pa.binary()), strict=True)],
                names=["bucket", "linked", "a", "b"],
            )

    def connect(table: pa.Table) -> pa.Table:
        linked = np.array(table["linked"].to_pylist(), bool)
        read = lambda name, of, kind: np.frombuffer(
            b"".join(x for x, y in zip(table[name].to_pylist(), linked, strict=True) if y == of), kind
        )
        _, docs, hubs = _hubs(read("a", False, np.uint64), read("b", False, np.int64))
        src, dst = _to_roots(
            np.concatenate([docs, read("a", True, np.int64)]), np.concatenate([hubs, read("b", True, np.int64)])
        )
        return pa.table({"src": src, "dst": dst})

    packed = docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(
        pack, "bucket long, linked boolean, a binary, b binary"
    )
    return packed.groupBy("bucket").applyInArrow(connect, "src long, dst long")


class SignatureTree:
    """Levels of nodes over an ordered list of sets, the sets themselves first.

    Each level holds the OR of the bitmaps below, the range of set sizes, and
    the most elements by which a set exceeds its bits.
    """

    def __init__(self, sets: list[np.ndarray], bits: int):
        maps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, h in zip(maps, sets, strict=True):
            at = h & U(bits - 1)
            np.bitwise_or.at(row, (at >> U(6)).astype(np.int64), U(1) << (at & U(63)))
        n = np.array([len(h) for h in sets])
        self.levels = [(maps, n, n, n - np.bitwise_count(maps).sum(axis=1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, excess = self.levels[-1]
            starts = np.arange(0, len(maps), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(maps, starts),
                    np.minimum.reduceat(low, starts),
                    np.maximum.reduceat(high, starts),
                    np.maximum.reduceat(excess, starts),
                )
            )


def _possible(one: tuple, two: tuple, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets below nodes i and j can be linked, going by sizes and most possible overlap."""
    (maps_a, low_a, high_a, more_a), (maps_b, low_b, high_b, more_b) = one, two
    fits = (high_a[i] * 100 >= low_b[j] * percent) & (high_b[j] * 100 >= low_a[i] * percent)
    i, j = i[fits], j[fits]
    overlap = np.bitwise_count(maps_a[i] & maps_b[j]).sum(axis=1, dtype=np.int64) + np.minimum(more_a[i], more_b[j])
    fits[fits] = overlap * (100 + percent) >= (low_a[i] + low_b[j]) * percent
    return fits


def linked_pairs(one: list[np.ndarray], two: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all linked sets of ``one`` (with ``two``: between the lists) as positions in both, joined.

    Pairs that earlier links connect already are left out.
    """
    sets = one + (two or [])
    if len(sets) < 2:
        return []
    bits = max(256, 1 << int(2 * max(map(len, sets)) - 1).bit_length())
    a = SignatureTree(one, bits)
    b, shift = (SignatureTree(two, bits), len(one)) if two else (a, 0)
    label, links = np.arange(len(sets)), []

    def compare(i: np.ndarray, j: np.ndarray) -> None:
        step = 64
        while len(i):
            apart = label[i] != label[j]
            i, j = i[apart], j[apart]
            for x, y in zip(i[:step].tolist(), j[:step].tolist(), strict=True):
                if label[x] != label[y]:
                    p, q = sets[x], sets[y]
                    both = len(p) + len(q)
                    common = both - len(np.union1d(p, q))
                    if common * 100 >= (both - common) * percent:
                        links.append((x, y))
                        label[label == label[y]] = label[x]
            i, j = i[step:], j[step:]

    top = max(len(a.levels), len(b.levels)) - 1
    level_of = lambda tree, k: tree.levels[min(k, len(tree.levels) - 1)]
    stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        k, i, j = stack.pop()
        if len(i) > FRONT:
            stack += [(k, i[s : s + FRONT], j[s : s + FRONT]) for s in range(0, len(i), FRONT)]
            continue
        if k == 0:
            apart = label[i] != label[j + shift]
            i, j = i[apart], j[apart]
        keep = _possible(level_of(a, k), level_of(b, k), i, j, percent)
        i, j = i[keep], j[keep]
        if k == 0:
            compare(i, j + shift)
        elif len(i):
            split = lambda tree, x: (
                np.minimum(x[:, None] * FANOUT + np.arange(FANOUT), len(tree.levels[k - 1][0]))
                if k < len(tree.levels)
                else np.concatenate([x[:, None], np.full((len(x), FANOUT - 1), len(tree.levels[-1][0]))], axis=1)
            )
            x, y = np.repeat(split(a, i), FANOUT, axis=1).ravel(), np.tile(split(b, j), (1, FANOUT)).ravel()
            real = (x < len(level_of(a, k - 1)[0])) & (y < len(level_of(b, k - 1)[0]))
            if two is None:
                real &= x <= y if k > 1 else x < y
            stack.append((k - 1, x[real], y[real]))
    return links


def _grouped(members: DataFrame) -> DataFrame:
    """``members`` whose component has others too."""
    several = members.groupBy("component").agg(F.count("*").alias("n")).filter("n > 1").select("component")
    return members.join(several, "component")


def _compared(rows: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(src, dst) links that connect all linked sets of each unit.

    ``rows`` (large, unit, i, j, across, asked, grp, set_id) name what each
    task compares: sets of one group (``grp``), or those that are asked for
    with the others if ``across``.
    """

    def compare(table: pa.Table) -> pa.Table:
        text = table["text"].combine_chunks()
        text = pa.concat_arrays(text.chunks) if isinstance(text, pa.ChunkedArray) else text
        sets = list(shingle_hashes(*text_buffer(text), size))
        ids, group, side = (table[c].to_numpy() for c in ("set_id", "grp", "asked"))
        across = table.num_rows and table["across"][0].as_py()
        lead = np.array([int(h[0]) if len(h) else 0 for h in sets], np.uint64)
        # similar sets often have the same smallest hash, so they become neighbours in the tree
        order = np.lexsort((ids, [len(h) for h in sets], lead, side, group))
        cuts = np.flatnonzero(np.concatenate([[True], np.diff(group[order]) != 0, [True]]))
        src, dst = [], []
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            some = order[lo:hi]
            left, right = some[side[some] == 0], some[side[some] == 1]
            if across and not (len(left) and len(right)):
                continue
            both = np.concatenate([left, right])
            found = linked_pairs([sets[x] for x in left], [sets[x] for x in right] or None, percent)
            src += [int(ids[both[x]]) for x, _ in found]
            dst += [int(ids[both[y]]) for _, y in found]
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return rows.join(texts.select("set_id", "text"), "set_id").groupBy("large", "unit", "i", "j").applyInArrow(compare, "src long, dst long")


def _verified_links(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """(src, dst) links between ``texts`` (set_id, text) that connect all linked ones of each component of ``members``."""
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    blocks = F.when(F.col("size") > SHINGLES_PER_TASK, F.ceil(2 * F.col("size") / SHINGLES_PER_TASK)).otherwise(1)
    sizes = sizes.withColumn("blocks", blocks).checkpoint()
    small, large = sizes.agg(F.sum(F.when(F.col("blocks") == 1, F.col("size"))), F.max("blocks")).head()
    placed = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    nothing, zero = F.lit(False), F.lit(0).cast("long")
    # small groups share a unit, and each block of a large one is a unit of its own
    unit = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit((small or 0) // SHINGLES_PER_TASK + 1))).otherwise(F.col("component"))
    within = placed.select(
        (F.col("blocks") > 1).alias("large"), unit.alias("unit"), F.col("own").alias("i"), zero.alias("j"),
        nothing.alias("across"), F.lit(0).alias("asked"), F.col("component").alias("grp"), "set_id",
    )
    links = _compared(within, texts, size, percent)
    if (large or 1) == 1:
        return links
    links = links.checkpoint()
    placed = placed.filter("blocks > 1").select("component", "blocks", "own", "set_id", "n_shingles").checkpoint()

    def labelled() -> DataFrame:
        """The members of large groups with the part that their links connect them with, and its number of members."""
        found = connected_components(links).select(F.col("node").alias("set_id"), F.col("component").alias("part"))
        parts = placed.join(found, "set_id", "left").withColumn("part", F.coalesce("part", "set_id"))
        return parts.join(parts.groupBy("component", "part").agg(F.count("*").alias("members")), ["component", "part"])

    def across(asked: DataFrame) -> DataFrame:
        """Links of ``asked`` with the sets in all other blocks of their groups."""
        heavy = asked.groupBy("component").agg(F.ceil(F.sum("n_shingles") / SHINGLES_PER_TASK).alias("shares"))
        asked = asked.join(heavy, "component").select(
            "component", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("shares")).alias("j"), "own", "set_id",
            F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("i"),
        ).filter("i != own")
        others = placed.join(heavy, "component").select(
            "component", F.explode(F.sequence(zero, F.col("shares") - 1)).alias("j"), F.col("own").alias("i"), "set_id"
        )
        rows = asked.select("component", "i", "j", F.lit(1).alias("asked"), "set_id").union(others.select("component", "i", "j", F.lit(0), "set_id"))
        rows = rows.select(F.lit(True).alias("large"), F.col("component").alias("unit"), "i", "j", F.lit(True).alias("across"), "asked", F.col("component").alias("grp"), "set_id")
        return _compared(rows, texts, size, percent).checkpoint()

    # the largest part of each block meets the other blocks through one of its sets
    part = F.struct(F.count("*").alias("members"), F.min(F.struct("set_id", "n_shingles")).alias("lead"))
    leads = labelled().groupBy("component", "blocks", "own", "part").agg(part.alias("p")).groupBy("component", "blocks", "own").agg(F.max("p").alias("p"))
    links = links.union(across(leads.select("component", "blocks", "own", "p.lead.*")))
    # a link that is still missing has an end outside of the group's largest part
    parts = labelled()
    largest = parts.groupBy("component").agg(F.max(F.struct("members", "part")).alias("most")).select("component", F.col("most.part").alias("main"))
    rest = parts.join(largest, "component").filter("part != main").select("component", "blocks", "own", "set_id", "n_shingles")
    return links.union(across(rest))


def _similar_to_others(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """(set_id, n_shingles, text) for each distinct set that shares enough shingles with others to have a link."""
    spark = docs.sparkSession
    few_own = F.expr(f"(sampled - coalesce(shared, 0)) * 100 <= {100 - percent} * n_shingles")
    total = sets.agg(F.sum("sampled")).head()[0] or 0
    counts = shared_shingles(docs.filter("doc_id is not null"), total, size, 2 * (100 - percent))
    leads = sets.groupBy("set_id", "n_shingles", "sampled").agg(F.min("doc_id").alias("lead"))
    leads = leads.join(counts, "set_id", "left").filter(few_own).select("set_id", "n_shingles", "lead").checkpoint()
    found = docs.join(leads.select("lead").distinct(), docs.doc_id == F.col("lead")).select("doc_id", "text")

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = _set_ids(list(shingle_hashes(*text_buffer(b.column(0)), size)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), b.column(0)], names=["set_id", "text"])

    texts = found.select("text").mapInArrow(name, "set_id long, text string").dropDuplicates(["set_id"])
    texts = snapshot(spark, texts.join(leads.select("set_id", "n_shingles"), "set_id"), "similar_texts")
    # without copies and all that was left out, fewer shingles are shared
    counts = shared_shingles(texts, texts.agg(F.sum("n_shingles")).head()[0] or 0, size, 100)
    texts = texts.withColumn("sampled", F.col("n_shingles")).join(counts, "set_id", "left").filter(few_own)
    return snapshot(spark, texts.select("set_id", "n_shingles", "text"), "similar_texts")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach, the row's own
    included.  A text of fewer than ``shingle_words`` words is one shingle; a
    null text, or one without words, has none and no links.  Rows with one
    doc_id are one document, with the links of all their texts.  A null doc_id
    has no links and a null component.  Columns besides these are ignored.
    ``percent`` is above 50.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = snapshot(spark, shingle_sets(docs, shingle_words, 2 * (100 - percent)), "shingle_sets")
    known = sets.filter("doc_id is not null and n_shingles > 0")

    texts = _similar_to_others(docs, known, shingle_words, percent)
    total = texts.agg(F.sum("n_shingles")).head()[0] or 0
    members = texts.select("set_id", "n_shingles", F.lit(0).cast("long").alias("component"))
    for seed in range(CUTS):
        named = texts.select(F.col("set_id").alias("doc_id"), "text")
        group = connected_components(candidate_edges(named, total, shingle_words, percent, seed)).withColumnRenamed("component", "cut")
        both = members.join(group, members.set_id == group.node)
        members = _grouped(both.select("set_id", "n_shingles", F.xxhash64("component", "cut").alias("component"))).checkpoint()
    links = _verified_links(texts, members, shingle_words, percent)

    # the texts of one document belong together
    several = known.groupBy("doc_id").agg(F.min("set_id").alias("one"), F.max("set_id").alias("two")).filter("one != two")
    same = known.join(several, "doc_id").select(F.col("set_id").alias("src"), F.col("one").alias("dst"))
    found = connected_components(links.union(same)).select(F.col("node").alias("set_id"), "component")
    by_set = known.groupBy("set_id").agg(F.min("doc_id").alias("first")).join(found, "set_id", "left")
    linked = by_set.filter("component is not null")
    first = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    by_set = by_set.join(first, "component", "left").select("set_id", F.coalesce("component_id", "first").alias("component_id"))
    return sets.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with a similarity of at least 85 % over runs of four words."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, percent=85)
