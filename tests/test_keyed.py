"""Keyed-table laws: last write wins, reruns and merges are idempotent,
ids derived from row position match a direct computation."""

from pyspark.sql import functions as F

from conftest import SF
from helpers import bag
from loglens.operators import keyed as K
from loglens.plans.common import lines
from loglens.session import new_work_dir


def _writes(spark):
    return lines(spark, SF, "video_writes").select(*K.VIDEO_COLUMNS)


def test_upsert_is_idempotent_over_its_own_output(spark):
    w = _writes(spark)
    once = K.upsert_latest(w)
    again = K.upsert_latest(w.unionByName(once))
    assert bag(once.collect()) == bag(again.collect())


def test_merge_in_two_steps_equals_one_pass(spark):
    w = _writes(spark)
    split = 1000
    current = K.upsert_latest(w.where(F.col("write_seq") < split))
    merged = K.merge_writes(current, w.where(F.col("write_seq") >= split))
    twice = K.merge_writes(merged, w.where(F.col("write_seq") >= split))
    full = K.upsert_latest(w)
    assert bag(merged.collect()) == bag(full.collect()) == bag(twice.collect())


def test_stored_table_prunes_by_tag(spark):
    path = new_work_dir(spark, "videos_test")
    K.write_keyed(K.validate_videos(K.upsert_latest(_writes(spark))), path)
    rows = K.key_range_rows(K.read_keyed(spark, path), "music", 10, 5000)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "tag#" in filters and "music" in filters
    assert "PushedFilters: [IsNotNull(user_id), GreaterThanOrEqual(user_id,10)" in plan
    assert K.key_range_scan(K.read_keyed(spark, path), "music", 10, 5).count() == 0


def test_prepare_videos_matches_direct_computation(spark):
    pi = "31415926535897932384626433832795028841971693993751"
    e = "27182818284590452353602874713526624977572470936999"
    assert K._digits_of_pi(50) == pi and K._digits_of_e(50) == e
    w = _writes(spark)
    got = {r["write_seq"]: r for r in K.prepare_videos(w).collect()}
    src = sorted(w.collect(), key=lambda r: r["write_seq"])
    P, E = K._digits_of_pi(797), K._digits_of_e(797)
    for i, r in enumerate(src):
        g = got[r["write_seq"]]
        assert g["video_id"] == i * int(P[i % 797]) and g["user_id"] == i * int(E[i % 797])
        assert g["description"] == (None if r["description"] is None else r["description"].replace("'", ""))
        assert (g["tag"], g["title"], g["added_date"]) == (r["tag"], r["title"], r["added_date"])


def test_key_lookup_one_row_per_present_key(spark):
    from loglens.plans import keyed

    resolved = {(r["tag"], r["user_id"]): (r["title"], r["added_date"]) for r in K.upsert_latest(_writes(spark)).collect()}
    present = sorted(resolved)[:3]
    # Made-up key table: three present keys, one of them twice, and a key no write has.
    keys = spark.createDataFrame(present + [present[0], ("no-such-tag", -1)], "tag string, user_id bigint")
    got = {(r["tag"], r["user_id"]): (r["title"], r["added_date"]) for r in keyed.video_key_lookup(spark, SF, keys).collect()}
    assert keyed.video_key_lookup(spark, SF, keys).count() == 3
    assert got == {k: resolved[k] for k in present}


def test_tags_are_kept_as_written_and_null_keys_fail(spark, tmp_path):
    import pytest

    row = {c: None for c in K.VIDEO_COLUMNS}
    rows = [row | {"tag": t, "user_id": 1, "write_seq": 1} for t in ("007", "8", "")]
    K.write_keyed(spark.createDataFrame(rows, K.VIDEO_SCHEMA), str(tmp_path / "tags"))
    assert sorted(r.tag for r in K.read_keyed(spark, str(tmp_path / "tags")).collect()) == ["", "007", "8"]
    K.write_keyed(spark.createDataFrame([], K.VIDEO_SCHEMA), str(tmp_path / "none"))
    assert K.read_keyed(spark, str(tmp_path / "none")).count() == 0
    with pytest.raises(Exception, match="null key"):
        K.write_keyed(spark.createDataFrame([row], K.VIDEO_SCHEMA), str(tmp_path / "bad"))


def test_range_scan_reads_a_stored_table_without_the_log(spark, tmp_path):
    from loglens.plans import keyed

    stored = str(tmp_path / "videos")
    first = keyed.key_range_scan(spark, SF, stored=stored).collect()
    again = keyed.key_range_scan(spark, str(tmp_path / "no-log"), stored=stored).collect()
    assert first and sorted(first) == sorted(again)


def test_a_merge_writes_only_the_tags_of_its_batch(spark, tmp_path):
    root = str(tmp_path / "videos")

    def writes(*rows):
        blank = {c: None for c in K.VIDEO_COLUMNS}
        return spark.createDataFrame([blank | dict(zip(("tag", "user_id", "write_seq"), r)) for r in rows], K.VIDEO_SCHEMA)

    def seen(rows):
        return sorted((r["tag"], r["user_id"], r["write_seq"]) for r in rows.collect())

    first = K.merge_into(spark, root, writes(("007", 1, 1), ("7", 1, 2), ("", 1, 3), ("a/b", 2, 4)), "videos_seen")
    later = writes(("007", 1, 6), ("007", 2, 7), ("007", 1, 5))
    second = K.merge_into(spark, root, later, "videos_seen")
    expected = [("", 1, 3), ("007", 1, 6), ("007", 2, 7), ("7", 1, 2), ("a/b", 2, 4)]
    assert seen(K.read_version(spark, root, second)) == seen(spark.table("videos_seen")) == expected
    assert dict(spark.table("videos_seen").dtypes)["tag"] == "string"
    assert [p.name for p in (tmp_path / "videos/data" / f"version={second}").glob("place=*")] == ["place=tag%3A007"]
    assert seen(K.read_version(spark, root, first))[1] == ("007", 1, 1)
    third = K.merge_into(spark, root, later, "videos_seen")
    assert seen(K.read_version(spark, root, third)) == expected
    assert seen(K.read_version(spark, root, K.merge_into(spark, root, writes().limit(0)))) == expected
