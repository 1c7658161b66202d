"""Follower-graph search jobs: hops go from a follower to the user it follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import graph as G
from loglens.operators.influence import page_rank
from loglens.operators.suggestions import follow_suggestions as suggest
from loglens.plans import common as C
from loglens.sources.tables import read_delimited


def bfs_levels(spark: SparkSession, folder: str, source: int = 12, max_depth: int | None = None) -> DataFrame:
    return G.bfs_levels(G.follower_edges(C.lines(spark, folder, "follower_edges")), source, max_depth)


def shortest_path(spark: SparkSession, folder: str, source: int = 12, target: int = 34) -> DataFrame:
    return G.shortest_path(G.follower_edges(C.lines(spark, folder, "follower_edges")), source, target)


def user_influence(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every user; following a user passes influence on."""
    return page_rank(G.follower_edges(C.lines(spark, folder, "follower_edges")), damping)


def import_follower_edges(spark: SparkSession, path: str) -> DataFrame:
    """Edges from headerless text files of user_id<TAB>follower_id; an empty field is null."""
    return read_delimited(spark, path, "user_id bigint, follower_id bigint")


# Depth-bounded breadth-first levels, for graphs whose depth stays below 64.
BFS_LEVELS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT follower_id AS src, user_id AS dst FROM follower_edges
  WHERE follower_id IS NOT NULL AND user_id IS NOT NULL AND follower_id <> user_id),
r(vertex, depth) AS (
  SELECT CAST(12 AS BIGINT), 0
  UNION
  SELECT e.dst, r.depth + 1 FROM r JOIN e ON e.src = r.vertex WHERE r.depth < 64),
d AS (SELECT vertex, min(depth) AS depth FROM r GROUP BY vertex)
SELECT d.vertex, CAST(d.depth AS INTEGER) AS depth,
       (SELECT min(p.vertex) FROM d p JOIN e ON e.src = p.vertex
        WHERE e.dst = d.vertex AND p.depth = d.depth - 1) AS parent
FROM d
"""


def follow_suggestions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The users most followed by those that each user follows."""
    return suggest(G.follower_edges(C.lines(spark, folder, "follower_edges")), k)


FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS u, user_id AS v FROM follower_edges WHERE follower_id <> user_id),
p AS (SELECT a.u AS vertex, b.v AS suggestion, count(*) AS via FROM e a JOIN e b ON a.v = b.u WHERE a.u <> b.v GROUP BY ALL)
SELECT vertex, suggestion, via, CAST(row_number() OVER (PARTITION BY vertex ORDER BY via DESC, suggestion) AS INTEGER) AS rank
FROM p ANTI JOIN e ON e.u = vertex AND e.v = suggestion QUALIFY rank <= 10
"""
