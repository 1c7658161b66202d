"""Whom to follow: users that are followed by those a user follows.

There are far more two-step paths than edges, as a user whom many follow joins
all of them with everyone they follow.  So no path becomes a row of a shuffle.
The users are split into blocks, and each block gets the list of every user that
someone in it follows once, however many do.  The paths are then counted block by
block, a bounded number at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATHS = 1 << 22  # counted at a time


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted, non-empty ``values``, and whether each is there."""
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


def _best(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def rank(follows: pa.Table, lists: pa.Table) -> pa.Table:
        found = [np.empty((4, 0), np.int64)]
        if lists.num_rows:
            follows, lists = follows.sort_by("vertex"), lists.sort_by("between").combine_chunks()
            user, between = follows["vertex"].to_numpy(), follows["between"].to_numpy()
            column = lists["followed"].chunk(0)
            offsets = column.offsets.to_numpy()
            names, codes = np.unique(column.values.to_numpy(), return_inverse=True)
            at, there = _find(lists["between"].to_numpy(), between)
            start, length = offsets[at], np.where(there, offsets[at + 1] - offsets[at], 0).astype(np.int64)
            done = np.concatenate([[0], np.cumsum(length)])
            people, first, number = np.unique(user, return_index=True, return_inverse=True)
            # A candidate's key holds the user's number and the candidate's; those followed already and the user drop out.
            known_user, known = np.concatenate([number, np.arange(len(people))]), np.concatenate([between, people])
            at, there = _find(names, known)
            known = np.sort((known_user * len(names) + at)[there])
            bounds = np.append(first, len(user))
            i = 0
            while i < len(people):
                j = max(i + 1, int(np.searchsorted(done[bounds], done[bounds[i]] + PATHS, "right")) - 1)
                keys, via = np.empty(0, np.int64), np.empty(0, np.int64)
                low = bounds[i]
                while low < bounds[j]:  # more than once only for a user with very many paths
                    high = min(bounds[j], max(low + 1, int(np.searchsorted(done, done[low] + PATHS, "right")) - 1))
                    size = length[low:high]
                    place = np.arange(done[high] - done[low]) + np.repeat(start[low:high] - done[low:high] + done[low], size)
                    new, n = np.unique(np.repeat(number[low:high] * len(names), size) + codes[place], return_counts=True)
                    if len(keys):
                        new, where = np.unique(np.concatenate([keys, new]), return_inverse=True)
                        n = np.bincount(where, np.concatenate([via, n]), len(new)).astype(np.int64)
                    keys, via, low = new, n, high
                mine = known[slice(*np.searchsorted(known, [i * len(names), j * len(names)]))]
                if len(keys):
                    at, there = _find(keys, mine)
                    fresh = np.ones(len(keys), bool)
                    fresh[at[there]] = False
                    keys, via = keys[fresh], via[fresh]
                # Of the many candidates with one path, only a user's first k can be among the best.
                once = np.concatenate([[0], np.cumsum(via == 1)])
                before = once[np.searchsorted(keys, np.arange(i, j) * len(names))]
                keep = (via > 1) | (once[1:] - before[keys // len(names) - i] <= k)
                keys, via = keys[keep], via[keep]
                owner = keys // len(names)
                order = np.lexsort((keys, -via, owner))
                place = np.arange(1, len(order) + 1) - np.searchsorted(owner, owner)
                top = place <= k
                keys, via, place = keys[order][top], via[order][top], place[top]
                found.append(np.stack([people[keys // len(names)], names[keys % len(names)], via, place]))
                i = j
        vertex, suggestion, via, place = np.concatenate(found, axis=1)
        return pa.table({"vertex": vertex, "suggestion": suggestion, "via": via, "rank": place.astype(np.int32)})

    return rank


def follow_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users most followed by those that each user follows, ties to the smaller id.

    ``edges`` are (src, dst) pairs without nulls and self-loops; src follows dst,
    and repeated pairs count once.
    """
    blocks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = edges.select(F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst")).distinct()
    follows = edges.select(F.pmod(F.xxhash64("src"), F.lit(blocks)).alias("block"), F.col("src").alias("vertex"), F.col("dst").alias("between"))
    lists = edges.groupBy(F.col("src").alias("between")).agg(F.collect_list("dst").alias("followed"))
    needed = follows.select("block", "between").distinct().join(lists, "between").select(
        F.col("block").alias("to"), F.col("between").alias("between"), F.col("followed").alias("followed"))
    return follows.groupBy("block").cogroup(needed.groupBy("to")).applyInArrow(
        _best(k), "vertex bigint, suggestion bigint, via bigint, rank int")
