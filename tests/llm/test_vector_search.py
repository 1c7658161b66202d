"""Nearest vectors against all inner products."""

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from loglens.llm.vector_search import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, rank string"


def expected(rows, asks, k):
    sound = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            sound[i] = max(sound.get(i, v), v)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in sound.items()}
    out = []
    for q in filter(asks, whole):
        scores = ((sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        scores = sorted((-min(max(s, 1 - 2**63), 2**63 - 1), i) for s, i in scores)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def made_up_vectors(dimensions):
    draw = random.Random(dimensions)
    some = [[draw.gauss(0, 0.2) for _ in range(dimensions)] for _ in range(40)]
    rows = [(i, [x + draw.gauss(0, 0.05) for x in draw.choice(some)]) for i in range(3000)]
    rows += [(i, some[0]) for i in range(3000, 3400)]  # one very common vector
    rows += [(3500, None), (3600, [None] * dimensions), (3610, [math.nan] * dimensions), (3620, [-math.inf] * dimensions),
             (None, some[0]), (0, some[1]), (0, some[1]), (3700, []), (3710, some[2][:5]), (3720, some[2] + [1.0])]
    return rows


@pytest.mark.parametrize("dimensions", [3, 64])
def test_neighbours_equal_those_of_all_pairs(spark, dimensions):
    rows = [(i, v and [x if x is None else struct.unpack("f", struct.pack("f", x))[0] for x in v]) for i, v in made_up_vectors(dimensions)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(5)
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 50 == 0, 10)


def test_few_rows_and_great_numbers(spark):
    rows = [(0, [1.0, -2.0]), (1, [2.0**120, 3.0]), (2, [2.0**20, 1.0]), (3, [-(2.0**100), 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert sorted(map(tuple, nearest_vectors(table, F.lit(True)).collect())) == expected(rows, lambda i: True, 10)
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors(table, F.lit(False)).count() == 0
