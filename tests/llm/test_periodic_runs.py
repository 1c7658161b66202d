"""Periodic runs against a search of all periods and places."""

import random

import pytest

from loglens.llm.periodic_runs import collapse_runs


def all_runs(words):
    """Every stretch with smallest period q that holds q four times and six words."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts():
    draw = random.Random(5)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x " * 3000, "ab ab\tab\nab ab ab c", "a b " * 3 + "a"]
    for _ in range(250):
        words = []
        for _ in range(draw.randint(1, 4)):
            some = [draw.choice("abcdefgh" if draw.random() < 0.5 else "ab") for _ in range(draw.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 33, 70]))]
            words += (some * draw.randint(1, 9))[: draw.randint(1, 400)]
            words += [draw.choice("abé") for _ in range(draw.randint(0, 9))]
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    return texts


@pytest.mark.parametrize("together", [True, False])
def test_runs_equal_those_of_an_exhaustive_search(spark, together):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id int, text string, runs array<int>")
    found = {r.doc_id: r for r in collapse_runs(rows.repartition(1 if together else 40)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs, text
        gone = {j for s, n, q in runs for j in range(s + q, s + n)}
        assert found[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert found[i].n_words == len(words)


def test_empty_tables_and_missing_ids(spark):
    rows = spark.createDataFrame([(None, "a " * 9), (1, "b"), (1, "b")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.collapsed) for r in collapse_runs(rows).collect()) == [(0, "a"), (1, "b"), (1, "b")]
    assert collapse_runs(rows.limit(0)).count() == 0
