"""Near-duplicate groups against a comparison of all pairs."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from loglens.llm.superminhash import _sign, near_duplicates, superminhash
from loglens.llm.words import mix


def _sets(text, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _expected(rows, n, percent):
    sets = [_sets(t, n) for _, t in rows]
    group = {d: d for d, _ in rows}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = root(rows[i][0]), root(rows[j][0])
                group[max(x, y)] = min(x, y)
    return sorted((d, len(s), root(d), root(d) == d) for (d, _), s in zip(rows, sets))


@pytest.mark.parametrize("n,percent", [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, n, percent):
    draw = random.Random(n)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(6):  # made-up texts: families of copies with a varying number of changed words
        base = draw.choices(vocabulary, k=120)
        for _ in range(40):
            text = list(base)
            for _ in range(draw.randrange(0, 9)):
                at = draw.randrange(len(text))
                text[at : at + 1] = draw.choice([[], [draw.choice(vocabulary)], ["x", text[at]]])
            rows.append((len(rows) * 3 + 1, " ".join(text)))
    rows += [(2, None), (5, ""), (8, "one TWO"), (11, "One two"), (14, " \n"), (17, "é ü " * 5000), (20, "é ü " * 5000)]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(d, t, "clash", d) for d, t in rows], "doc_id bigint, text string, hub string, one bigint")
    found = near_duplicates(docs.repartition(5), n, percent).collect()
    assert sorted(map(tuple, found)) == _expected(rows, n, percent)


def test_repeated_ids_missing_ids_and_no_rows(spark):
    rows = [(4, "a b c d e f"), (4, "g h i j k l"), (2, "g h i j k l"), (3, "a b c d e f"), (None, "a b c d e f")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (2, 2, True), (3, 2, False), (4, 2, False), (4, 2, False)]
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_signatures_estimate_similarity():
    values = mix(np.arange(1, 3001, dtype=np.uint64))
    sets = np.concatenate([np.sort(values[:2000]), np.sort(values[500:2500])])
    one, two = superminhash(sets, np.array([0, 2000, 4000]), 128)
    assert abs((one == two).mean() - 1500 / 2500) < 0.15


def test_a_process_gives_back_what_a_task_needed():
    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    draw = random.Random(2)  # made-up texts
    texts = [" ".join(str(draw.randrange(10**6)) for _ in range(80)) for _ in range(6000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    before = resident()
    assert sum(signed.num_rows for signed in _sign(5)(iter([batch]))) == len(texts)
    assert resident() - before < 30
