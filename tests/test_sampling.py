"""Laws of the seeded sampling, shuffling and grouping jobs."""

import math
from collections import Counter

from pyspark.sql import functions as F

from loglens.operators import sampling as S


def _ids(spark, values, parts=4):
    return spark.createDataFrame([(v,) for v in values], "id string").repartition(parts)


def test_sample_rows_is_stable_and_near_percent(spark):
    df = spark.range(20000).withColumnRenamed("id", "line_id")
    a = {r[0] for r in S.sample_rows(df.repartition(3), 10, 7).collect()}
    b = {r[0] for r in S.sample_rows(df.repartition(11), 10, 7).collect()}
    c = {r[0] for r in S.sample_rows(df, 10, 8).collect()}
    assert a == b and a != c
    n = 20000
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 2


def test_shuffle_ids_is_a_seeded_permutation(spark):
    values = [f"id{i % 700}" for i in range(3000)] + ["hot"] * 1500
    one = S.shuffle_ids(_ids(spark, values, 3), 5).collect()
    two = S.shuffle_ids(_ids(spark, values[::-1], 9), 5).collect()
    other = S.shuffle_ids(_ids(spark, values, 3), 6).collect()
    assert Counter(r["id"] for r in one) == Counter(values)
    assert sorted(r["pos"] for r in one) == list(range(1, len(values) + 1))
    assert sorted(map(tuple, one)) == sorted(map(tuple, two))
    assert sorted(map(tuple, one)) != sorted(map(tuple, other))
    hot = sorted(r["pos"] for r in one if r["id"] == "hot")
    assert max(b - a for a, b in zip(hot, hot[1:])) > 1


def test_random_groups_laws(spark):
    values = [f"{i:012x}" for i in range(6000)] + ["dup"] * 300
    g1 = S.random_groups(_ids(spark, values, 3), 11, partitions=5).collect()
    g2 = S.random_groups(_ids(spark, values, 8), 11, partitions=3).collect()
    assert sorted(map(tuple, g1)) == sorted(map(tuple, g2))
    assert Counter(x for r in g1 for x in r["ids"].split(",")) == Counter(values)
    sizes = Counter(r["size"] for r in g1)
    assert set(sizes) <= {1, 2, 3, 4, 5}
    assert all(len(r["ids"].split(",")) == r["size"] for r in g1)
    total = sum(sizes.values())
    assert total >= 2000
    for size, share in zip(range(1, 6), [1 / 2, 1 / 4, 1 / 8, 1 / 16, 1 / 16]):
        assert abs(sizes[size] / total - share) <= 0.03


def test_id_entries_strip_and_drop_blank(spark):
    df = spark.createDataFrame([(" a1 ",), ("\tb2",), ("",), ("  ",), ("a1",)], "value string")
    assert sorted(r["id"] for r in S.id_entries(df).collect()) == ["a1", "a1", "b2"]


def test_positions_do_not_depend_on_partitioning(spark):
    from loglens.operators.ordering import with_positions

    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"))
    a = with_positions(df, ["k"], partitions=2).collect()
    b = with_positions(df.repartition(7), ["k"], partitions=13).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(r["pos"] == r["k"] + 1 for r in a)


def test_group_size_counts_ids_that_hold_commas(spark, tmp_path):
    from loglens.plans import sampling

    ids = ["a,b", "c", "d,e,f", "g"] * 5
    spark.createDataFrame(list(enumerate(ids)), "line_id bigint, value string").write.parquet(str(tmp_path / "id_lines.parquet"))
    groups = sampling.random_groups(spark, str(tmp_path), output=str(tmp_path / "groups")).collect()
    assert sum(r["size"] for r in groups) == len(ids)
    assert sum(r["ids"].count(",") + 1 for r in groups) == sum(i.count(",") + 1 for i in ids)
