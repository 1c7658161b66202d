"""PageRank against an exact solve of its equations."""

import numpy as np
import pytest

from conftest import ODD, SF
from loglens.operators import influence
from loglens.operators.influence import page_rank
from loglens.plans.graph import import_follower_edges, user_influence


def exact(edges, damping=0.85):
    """Followers, follows and score of each vertex; edges go from follower to followed."""
    edges = {(a, b) for a, b in edges}
    vertices = sorted({v for edge in edges for v in edge})
    place = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    moves = np.zeros((n, n))
    for a, b in edges:
        moves[place[b], place[a]] = 1
    followers, follows = moves.sum(1).astype(int), moves.sum(0).astype(int)
    moves = np.where(follows > 0, moves / np.maximum(follows, 1), 1 / n)
    scores = np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))
    return {v: (int(followers[i]), int(follows[i]), scores[i]) for v, i in place.items()}


def check(found, expected):
    found = {r.vertex: r for r in found.collect()}
    assert found.keys() == expected.keys()
    for v, (followers, follows, score) in expected.items():
        assert (found[v].followers, found[v].follows) == (followers, follows)
        assert found[v].score == pytest.approx(score, rel=1e-3)


@pytest.mark.parametrize("folder", [SF, ODD], ids=["sf0.01", "odd"])
def test_scores_of_the_follower_graph(spark, duck, folder):
    edges = duck[folder].sql("SELECT follower_id, user_id FROM follower_edges WHERE follower_id <> user_id").fetchall()
    check(user_influence(spark, folder), exact(edges))


def test_chains_rings_and_stars(spark):
    chain = [(i, i + 1) for i in range(12)]
    ring = [(30 + i, 30 + (i + 1) % 5) for i in range(5)] + [(30, 32), (40, 41), (41, 40)]
    star = [(i, 50) for i in range(51, 90)] + [(50, 51)]
    edges = chain + ring + star
    check(page_rank(spark.createDataFrame(edges + edges[:2], "src bigint, dst bigint")), exact(edges))
    assert page_rank(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0


def test_edges_load_from_text_without_a_header(spark, tmp_path):
    (tmp_path / "one").write_text("7\t8\n7\t8\n9\t\n")
    (tmp_path / "two").write_text("\t5\n3\t3\n")
    found = import_follower_edges(spark, str(tmp_path))
    assert found.dtypes == [("user_id", "bigint"), ("follower_id", "bigint")]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([(7, 8), (7, 8), (9, None), (None, 5), (3, 3)], key=repr)


def test_scores_do_not_pass_through_the_driver(spark, monkeypatch):
    rounds, expand = [], influence._expand
    monkeypatch.setattr(influence, "_expand", lambda *args: rounds.append(expand(*args)) or rounds[-1])
    ring = spark.range(80).selectExpr("id src", "(id + 1) % 80 dst")
    assert influence.page_rank(ring).count() == 80
    assert rounds and all("Broadcast" not in r._jdf.queryExecution().executedPlan().toString() for r in rounds)
