"""Exact nearest neighbours by inner product, with columnar branch and bound.

Vectors are dealt into groups by their id, and every group meets all queries.  A
task keeps its group in vertical layout, one array per dimension, and answers one
query at a time: it adds up the products of a block of dimensions for all
candidates, bounds what the remaining dimensions can still add by the length of
both remainders, and goes on with the candidates that may still be among the best.
The groups' best candidates are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.tables import read_table

BLOCK = 16
MOST = 2**63 - 1
LEAST_VECTORS = 4_000
_HITS = "query_id bigint, vec_id bigint, score bigint"


def _scaled(column: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of each component, one row per vector; short vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), sizes[0])
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _remainders(vectors: np.ndarray) -> np.ndarray:
    """Length of what is left of each vector from every block of dimensions on, one row per block."""
    squares = np.square(vectors).T
    starts = range(0, len(squares), BLOCK)
    return np.sqrt([squares[start:].sum(0) for start in starts] + [np.zeros(len(vectors))])


class Candidates:
    """Vectors in vertical layout."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.left = _remainders(vectors)
        self.longest = float(self.left[0].max(initial=0))
        self.columns = np.ascontiguousarray(vectors.T, np.float32 if self.longest < 2**24 else np.float64)

    def best(self, query_id: int, query: np.ndarray, left: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all vectors that may be among the k best and reach ``floor``."""
        reach = float(left[0]) * self.longest
        if reach >= 2**53:  # beyond exact floating-point numbers
            other = self.ids != query_id
            rows = self.columns[:, other].T.tolist()
            scores = [sum(int(x) * int(y) for x, y in zip(query.tolist(), row)) for row in rows]
            return self.ids[other], np.array([min(max(s, -MOST), MOST) for s in scores], np.int64)
        # Products and their sums are whole numbers, so every order of adding gives the same score.
        kind = np.float32 if reach < 2**24 and self.columns.dtype == np.float32 else np.float64
        query = query[: len(self.columns)].astype(kind)
        alive = np.flatnonzero(self.ids != query_id)
        scores = np.zeros(len(alive), kind)
        whole = len(alive) >= len(self.ids) - 1
        for block, start in enumerate(range(0, len(query), BLOCK)):
            part = query[start : start + BLOCK]
            columns = self.columns[start : start + len(part)]
            scores = scores + ((part @ columns)[alive] if whole else part @ columns[:, alive])
            more = self.left[block + 1, alive] * left[block + 1] if block + 1 < len(left) else 0.0
            if len(alive) > k:
                floor = max(floor, np.partition(scores - more, -k)[-k] - 1)
            keep = scores + more + 1 >= floor
            if not keep.all():
                alive, scores, whole = alive[keep], scores[keep], False
        return self.ids[alive], scores


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best: highest score first, then smallest id."""
    if len(ids) > k:
        keep = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(group: list[Candidates], ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    left = _remainders(vectors)
    for i, query_id in enumerate(ids.tolist()):
        best, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for part in group:
            floor = float(scores[-1]) if len(scores) == k else -math.inf
            found, reached = part.best(query_id, vectors[i], left[:, i], k, floor)
            best, scores = _top(np.concatenate([best, found]), np.concatenate([scores, reached.astype(np.int64)]), k)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), query_id)), pa.array(best), pa.array(scores)],
                                         ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, asks: Column, k: int = 10, scale: int = 1024,
                    group_vectors: int = 500_000) -> DataFrame:
    """For each row of ``vectors`` that satisfies ``asks`` the k other rows with the highest score.

    ``vectors`` has columns vec_id and embedding (an array of numbers); others
    are ignored.  A component x counts as the whole number floor(scale * x), the
    score is the inner product, and ties go to the smaller vec_id.  Returns
    query_id, rank (from 1), vec_id and score; all other rows, if fewer than k.

    Rows with a null id, and vectors that are null or hold null or non-finite
    components, take no part.  Of rows that share an id, the one with the
    greatest vector counts.  A shorter vector counts as if it ended in zeros, and a
    score beyond 64 bits as the nearest such number.

    Groups hold about ``group_vectors`` vectors, which bounds a task's memory, and
    the queries are sent once per group.
    """
    sound = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", F.coalesce(asks, F.lit(False)).alias("asks"))
    rows = rows.where("vec_id is not null and embedding is not null").where(sound)
    number = vectors.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    groups = math.ceil(max(number / group_vectors, min(2 * cores, number / LEAST_VECTORS), 1))
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    dealt = rows.select(group.alias("group"), F.lit(False).alias("asking"), "vec_id", "embedding").union(
        rows.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))), F.lit(True), "vec_id", "embedding"))
    one_each = Window.partitionBy("group", "asking", "vec_id").orderBy(F.desc("embedding"))
    dealt = dealt.repartitionById(groups, "group").withColumn("nth", F.row_number().over(one_each)).where("nth = 1").drop("nth")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held = None, []
        for batch in batches:
            # Rows come by group, the vectors of a group before its queries.
            key = batch.column("group").to_numpy() * 2 + batch.column("asking").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                ids = batch.column("vec_id").slice(start, end - start).to_numpy()
                part = _scaled(batch.column("embedding").slice(start, end - start), scale)
                if key[start] // 2 != here:
                    here, held = key[start] // 2, []
                if key[start] % 2:
                    yield from _search(held, ids, part, k)
                else:
                    held.append(Candidates(ids, part))

    hits = dealt.sortWithinPartitions("group", "asking").mapInArrow(run, _HITS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth row of ``embeddings``."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
