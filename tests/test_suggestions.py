"""Suggestions against a plain count over a small random graph with a hub."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loglens.operators import suggestions
from loglens.operators.suggestions import follow_suggestions


@pytest.mark.parametrize("paths", [1, 7, 60, 1 << 22])
def test_paths_counted_in_pieces_give_the_same_suggestions(monkeypatch, paths):
    monkeypatch.setattr(suggestions, "PATHS", paths)
    draw = random.Random(5)
    edges = sorted({(draw.randrange(30), draw.randrange(-9, 30)) for _ in range(250)} | {(i, 40) for i in range(29)} | {(40, i) for i in range(30)})
    follows = {u: [b for a, b in edges if a == u and b != u] for u in {a for a, _ in edges}}
    want = []
    for u, seen in sorted(follows.items()):
        via = Counter(c for v in seen for c in follows.get(v, []) if c != u and c not in seen)
        want += [(u, c, n, r) for r, (c, n) in enumerate(sorted(via.items(), key=lambda x: (-x[1], x[0]))[:4], 1)]
    left = pa.table({"vertex": np.repeat(list(follows), [len(f) for f in follows.values()]), "between": np.concatenate(list(follows.values()))})
    right = pa.table({"between": list(follows), "followed": pa.array(list(follows.values()), pa.list_(pa.int64()))})
    found = suggestions._best(4)(left, right)
    assert sorted(zip(*found.to_pydict().values())) == sorted(want)


def test_no_path_is_a_row_of_a_shuffle(spark):
    # 300 users follow one who follows 300 others: 90,000 paths over 600 edges.
    edges = spark.range(300).selectExpr("id src", "1000L dst").union(spark.range(300).selectExpr("1000L", "2000 + id"))
    found = follow_suggestions(edges, k=2)
    assert found.count() == 600
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan


def test_suggestions_match_a_plain_count(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(40), draw.randrange(40)) for _ in range(300)] + [(i, 0) for i in range(1, 40)]
    edges = [(a, b) for a, b in edges if a != b]
    follows = {u: {b for a, b in edges if a == u} for u in range(40)}
    want = set()
    for u, seen in follows.items():
        via = Counter(c for v in seen for c in follows[v] if c != u and c not in seen)
        want |= {(u, c, n, r) for r, (c, n) in enumerate(sorted(via.items(), key=lambda x: (-x[1], x[0]))[:3], 1)}
    found = follow_suggestions(spark.createDataFrame(edges, "src bigint, dst bigint"), k=3)
    assert set(map(tuple, found.collect())) == want
    assert follow_suggestions(found.selectExpr("vertex src", "suggestion dst").limit(0)).count() == 0
