"""Connected components of an edge table by union-find and star contraction.

Every round first runs union-find over the edges of each partition, which
leaves one edge per node and partition, and then links nodes that several
partitions know (a large-star and a small-star step).  Groups are only ever
aggregated and joined, never gathered, and each round is checkpointed, so the
plan stays short and an executor can be lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpoint_root

_EDGE = "a bigint, b bigint"


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    for i in range(0, len(nodes), 100_000):
        part = nodes[i : i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array([root(x) for x in part], pa.int64())],
                                         ["a", "b"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every neighbour above a node at the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(low).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge to another node.

    ``edges`` has two bigint columns; direction, repeats, self-links and nulls
    do not matter.  The component is the smallest node that can be reached;
    nodes that are their own component are left out.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns[:2]
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.isnull(a) | F.isnull(b))
    edges = edges.where(~edges[2] & (F.col("a") > F.col("b"))).select("a", "b").distinct()
    before = None
    while True:
        edges = edges.mapInArrow(_union_find, _EDGE)
        edges = _small_star(_large_star(edges)).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
