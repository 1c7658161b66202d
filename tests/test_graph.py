"""Breadth-first levels and shortest paths against a plain in-memory search."""

from collections import deque
from itertools import product

import pytest

from conftest import SF
from loglens.operators import graph as G
from loglens.plans.common import lines


def brute_levels(edges, source):
    adj = {}
    for s, d in edges:
        if s is not None and d is not None and s != d:
            adj.setdefault(s, set()).add(d)
    depth = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        for v in adj.get(u, ()):
            if v not in depth:
                depth[v] = depth[u] + 1
                q.append(v)
    parent = {v: min((u for u in depth if depth[u] == depth[v] - 1 and v in adj.get(u, ())), default=None)
              for v in depth}
    return {v: (depth[v], parent[v]) for v in depth}


def brute_path(edges, source, target):
    levels = brute_levels(edges, source)
    if target not in levels:
        return None
    adj = {}
    for s, d in edges:
        if s is not None and d is not None and s != d:
            adj.setdefault(s, set()).add(d)
    best = {source: [source]}
    frontier = [source]
    while frontier and target not in best:
        nxt = {}
        for u in frontier:
            for v in adj.get(u, ()):
                if v in best:
                    continue
                cand = best[u] + [v]
                if v not in nxt or cand < nxt[v]:
                    nxt[v] = cand
        best.update(nxt)
        frontier = list(nxt)
    return best[target]


def _edges_df(spark, edges):
    rows = [(d, s) for s, d in edges]
    return G.follower_edges(spark.createDataFrame(rows, "user_id bigint, follower_id bigint"))


SMALL = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 1), (3, 6), (6, 5), (2, 2), (7, 8), (1, 2), (None, 9)]


def test_levels_small_graph_with_cycles(spark):
    got = {r["vertex"]: (r["depth"], r["parent"]) for r in G.bfs_levels(_edges_df(spark, SMALL), 1).collect()}
    assert got == brute_levels(SMALL, 1)


def test_levels_max_depth_and_isolated_source(spark):
    got = G.bfs_levels(_edges_df(spark, SMALL), 1, max_depth=1).collect()
    assert sorted(r["vertex"] for r in got) == [1, 2, 3]
    alone = G.bfs_levels(_edges_df(spark, SMALL), 42).collect()
    assert [tuple(r) for r in alone] == [(42, 0, None)]


@pytest.mark.parametrize("source,target", list(product([1, 3, 7], [4, 5, 8, 1])))
def test_shortest_path_matches_search(spark, source, target):
    got = G.shortest_path(_edges_df(spark, SMALL), source, target).collect()
    want = brute_path(SMALL, source, target)
    if source == target:
        assert [tuple(r) for r in got] == [(str(source), 0)]
    elif want is None:
        assert got == []
    else:
        assert [tuple(r) for r in got] == [(",".join(map(str, want)), len(want) - 1)]


def test_shortest_path_on_follower_table(spark):
    df = lines(spark, SF, "follower_edges")
    edges = [(r["follower_id"], r["user_id"]) for r in df.collect()]
    got = G.shortest_path(G.follower_edges(df), 12, 34).collect()
    want = brute_path(edges, 12, 34)
    assert [tuple(r) for r in got] == ([(",".join(map(str, want)), len(want) - 1)] if want else [])


# A made-up graph where vertex 1 follows most others, so its out-edges are
# more than a partition's share and are split over several salts.
HOT = [(1, v) for v in range(2, 200)] + [(v, v + 200) for v in range(2, 60)] + [(259, 1), (5, 7), (400, 401)]


def test_hot_source_is_split_and_search_matches(spark):
    edges = _edges_df(spark, HOT)
    hot = {r["src"]: r["salts"] for r in G.hot_sources(edges, 4).collect()}
    assert set(hot) == {1} and 2 <= hot[1] <= 4
    got = {r["vertex"]: (r["depth"], r["parent"]) for r in G.bfs_levels(edges, 259, partitions=4).collect()}
    assert got == brute_levels(HOT, 259)
    for target in (57, 201, 401):
        rows = G.shortest_path(edges, 259, target, partitions=4).collect()
        want = brute_path(HOT, 259, target)
        assert (rows[0]["path"] if rows else None) == (",".join(map(str, want)) if want else None)


def test_plan_stays_bounded_on_a_chain(spark):
    chain = [(v, v + 1) for v in range(1, 22)]
    levels = G.bfs_levels(_edges_df(spark, chain), 1, partitions=2)
    assert {r["vertex"]: r["depth"] for r in levels.collect()} == {v: v - 1 for v in range(1, 23)}
    assert levels._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") <= G.MERGE_EVERY
