"""Connected components of an edge table.

Large graphs shrink in rounds of star steps, which are DataFrame operations.
What fits into one partition of usual size is connected there in one step: each
further round would cost the driver a dozen jobs for very little data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hourcast.session import checkpoint_dir

MAX_ROUNDS = 100
#: Edges that one task connects, about 32 MB: of numbers, and of strings such as urls.
EDGES_PER_TASK, STRING_EDGES_PER_TASK = 2_000_000, 200_000


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest neighbour of u.

    The minimum is aggregated before the shuffle and joined back.  Nodes are
    never null; the null-safe comparison keeps the join from taking over the
    aggregate's partitioning, so that adaptive execution can split the edges
    of a node with very many of them.
    """
    smallest = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
    return edges.join(smallest, edges.u.eqNullSafe(smallest.node)).drop("node")


def _unsettled(edges: DataFrame) -> int:
    """The number of nodes without a single end: none are left when every edge leads to its component's smallest node."""
    ends = edges.select("u", "v").union(edges.select("v", "v"))
    return ends.groupBy("u").agg((F.min("v") < F.max("v")).alias("several")).agg(F.count_if("several")).head()[0]


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (u, v) with v < u."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (
        _to_smallest(both)
        .filter("v > u")
        .select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        .distinct()
    )
    small = _to_smallest(large)
    linked = small.select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v"))
    own = small.select("u", F.col("m").alias("v"))
    return linked.union(own).filter("u > v").distinct()


def smallest_connected(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the nodes 0, 1, ... the smallest one that the edges (a, b) connect it with."""
    root = np.arange(nodes)
    while True:
        smaller = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (a, b):
            np.minimum.at(root, before[side], smaller)
            np.minimum.at(root, side, smaller)
        root = root[root]
        if (root == before).all():
            return root


def _connected_at_once(edges: DataFrame) -> DataFrame:
    """(node, component) of few edges (u, v), in one task."""
    kind = edges.schema["u"].dataType.simpleString()

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(found) if (found := list(batches)) else None
        if table is None or not table.num_rows:
            return
        u, v = table["u"], table["v"]
        nodes = pc.unique(pa.chunked_array(u.chunks + v.chunks))
        nodes = nodes.take(pc.sort_indices(nodes))
        at = [pc.index_in(side, nodes).to_numpy() for side in (u, v)]
        component = nodes.take(pa.array(smallest_connected(*at, len(nodes))))
        yield from pa.table({"node": nodes, "component": component}).to_batches(max_chunksize=100_000)

    return edges.coalesce(1).mapInArrow(connect, f"node {kind}, component {kind}")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", at_once: bool = True) -> DataFrame:
    """(node, component) for every node of an edge; component is its smallest reachable node.

    ``src`` and ``dst`` are numbers or strings.  Edges with a null end and
    edges from a node to itself link nothing; a node that has no other edge
    is absent.  Alternating star steps need a number of rounds that grows
    with the logarithm of the graph's size.  Every round is checkpointed to
    the shared folder, so a lost executor costs one round at most.  With
    ``at_once`` false, small graphs take these steps too and need no Python
    on the executors.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    now = edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    few = STRING_EDGES_PER_TASK if now.schema["u"].dataType == StringType() else EDGES_PER_TASK
    for _ in range(MAX_ROUNDS):
        if at_once and now.count() <= few:
            return _connected_at_once(now)
        if not _unsettled(now):
            break
        now = _round(now).checkpoint()
    else:
        raise RuntimeError(f"components did not settle within {MAX_ROUNDS} rounds")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select("v", F.col("v").alias("component")).distinct()
    )
