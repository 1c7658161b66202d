"""Breadth-first search over a directed edge list (src -> dst).

Each level is one join of the frontier with the edges, a ``groupBy(dst)``
that keeps the smallest parent (``min`` is combined inside each task, so a
vertex followed from everywhere costs one row per task before the shuffle),
and an anti-join of those per-vertex rows against the vertices already
reached.  Edges are deduplicated, hash-partitioned by (``src``, salt) once
and cached, so a level shuffles only the frontier.  A source with more edges
than one partition's share is split over several salts by a hash of ``dst``,
and its frontier row is repeated once per salt, so no task expands much more
than one share of the edges.  Every new level is checkpointed to the
session's checkpoint folder, and every few levels the vertices reached so far
are merged into one such table.  So a plan reads a bounded number of finished
tables however deep the search goes, and survives executor loss.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loglens.operators.ordering import _partitions
from loglens.session import checkpoint_root


# Levels between two merges of the reached vertices: each vertex is rewritten
# once per so many levels, and a plan reads at most one table more than that.
MERGE_EVERY = 8


def _with_level(reached: DataFrame, level: DataFrame, depth: int) -> DataFrame:
    """The reached vertices and a new level, merged into one table at times."""
    reached = reached.unionByName(level)
    return reached.checkpoint() if depth % MERGE_EVERY == 0 else reached


def follower_edges(edges: DataFrame) -> DataFrame:
    """Hops go from follower to followed user; null ids and self-loops dropped."""
    return (
        edges.where(F.col("user_id").isNotNull() & F.col("follower_id").isNotNull())
        .select(F.col("follower_id").alias("src"), F.col("user_id").alias("dst"))
        .where(F.col("src") != F.col("dst"))
    )


def hot_source_rows(edges: DataFrame, partitions: int) -> list[tuple[int, int]]:
    """(src, salts) for every source with more than ``count / partitions``
    edges; ``salts`` is the number of shares it holds, at most ``partitions``.

    Each such source holds more than one share of the edges, so there are
    fewer than ``partitions`` of them and all are among the ``partitions``
    sources with the most edges.  One pass takes that bounded top list and,
    as an observed counter, the edge count.
    """
    obs = Observation("edges")
    top = (
        edges.observe(obs, F.count(F.lit(1)).alias("edges"))
        .groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
        .orderBy(F.desc("degree"), "src").limit(partitions)
        .collect()
    )
    share = max(obs.get["edges"] // partitions, 1)
    return [(r["src"], min(-(-r["degree"] // share), partitions)) for r in top if r["degree"] > share]


def hot_sources(edges: DataFrame, partitions: int) -> DataFrame:
    """The hot sources of ``hot_source_rows`` as a table (src, salts)."""
    return edges.sparkSession.createDataFrame(hot_source_rows(edges, partitions), "src bigint, salts int")


def _prepared(edges: DataFrame, partitions: int | None) -> tuple[DataFrame, DataFrame | None]:
    """The distinct edges partitioned by (src, salt) and cached, and the
    broadcast table of hot sources; with no hot source, partitioned by src
    alone and no table.

    The cache fills during the first level, whose one-vertex frontier is
    broadcast; later levels read it with its partitioning and shuffle only
    the frontier.
    """
    n = _partitions(edges, partitions)
    e = edges.select("src", "dst")
    rows = hot_source_rows(e, n)
    if not rows:
        return e.distinct().repartition(n, "src").persist(StorageLevel.MEMORY_AND_DISK), None
    hot = F.broadcast(e.sparkSession.createDataFrame(rows, "src bigint, salts int"))
    salted = (
        e.distinct()
        .join(hot, "src", "left")
        .select("src", "dst", F.coalesce(F.pmod(F.xxhash64("dst"), F.col("salts")), F.lit(0)).cast("int").alias("salt"))
        .repartition(n, "src", "salt")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    return salted, hot


def _expand(frontier: DataFrame, e: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Frontier rows joined with their out-edges; a hot vertex's row is
    repeated once per salt so each copy meets one bucket of its edges."""
    if hot is None:
        return frontier.join(e, frontier["vertex"] == e["src"]).select(
            *[frontier[c] for c in frontier.columns], e["src"], e["dst"])
    copies = F.sequence(F.lit(0), F.coalesce(hot["salts"], F.lit(1)) - 1)
    f = frontier.join(hot, frontier["vertex"] == hot["src"], "left").select(
        *[frontier[c] for c in frontier.columns], F.explode(copies).alias("salt"))
    return f.join(e, (f["vertex"] == e["src"]) & (f["salt"] == e["salt"])).select(
        *[f[c] for c in frontier.columns], e["src"], e["dst"])


def bfs_levels(
    edges: DataFrame,
    source: int,
    max_depth: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """(vertex, depth, parent) of every vertex reachable from ``source``.

    ``parent`` is the smallest vertex one level up with a hop to the vertex.
    Stops when a level adds no vertex or at ``max_depth``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e, hot = _prepared(edges, partitions)
    try:
        reached = spark.createDataFrame(
            [(int(source), 0, None)], "vertex bigint, depth int, parent bigint"
        )
        frontier = reached.select("vertex")
        depth = 0
        while max_depth is None or depth < max_depth:
            depth += 1
            nxt = (
                _expand(frontier, e, hot)
                .groupBy(F.col("dst").alias("vertex"))
                .agg(F.min("src").alias("parent"))
                .join(reached.select("vertex"), "vertex", "left_anti")
                .select("vertex", F.lit(depth).alias("depth"), "parent")
                .checkpoint()
            )
            if nxt.isEmpty():
                break
            reached = _with_level(reached, nxt, depth)
            frontier = nxt.select("vertex")
        return reached
    finally:
        e.unpersist()


def shortest_path(
    edges: DataFrame,
    source: int,
    target: int,
    max_depth: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The fewest-hop path from source to target whose vertex sequence is
    smallest, as (path 'a,b,c', hops); no row when unreachable.

    Every reached vertex carries its smallest shortest path as an array: the
    smallest path to a vertex extends the smallest path to one of its parents,
    so ``min(array)`` per vertex and level is exact.  Every level, the first
    included, is tested for the target, and the search stops there.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    schema = "path string, hops int"
    if source == target:
        return spark.createDataFrame([(str(source), 0)], schema)
    e, hot = _prepared(edges, partitions)
    try:
        reached = spark.createDataFrame([(int(source),)], "vertex bigint")
        frontier = spark.createDataFrame([(int(source), [int(source)])], "vertex bigint, path array<bigint>")
        depth = 0
        while max_depth is None or depth < max_depth:
            depth += 1
            nxt = (
                _expand(frontier, e, hot)
                .groupBy(F.col("dst").alias("vertex"))
                .agg(F.min(F.concat("path", F.array("dst"))).alias("path"))
                .join(reached, "vertex", "left_anti")
                .checkpoint()
            )
            # Reads the stored level: is it empty, and does it hold the target?
            size, hits = nxt.agg(F.count(F.lit(1)), F.count_if(F.col("vertex") == target)).first()
            if hits:
                return nxt.where(F.col("vertex") == target).select(
                    F.array_join(F.transform("path", lambda v: v.cast("string")), ",").alias("path"),
                    (F.size("path") - 1).cast("int").alias("hops"),
                )
            if size == 0:
                break
            reached = _with_level(reached, nxt.select("vertex"), depth)
            frontier = nxt
        return spark.createDataFrame([], schema)
    finally:
        e.unpersist()
