"""Keyed video-table jobs over the video write log of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import keyed as K
from loglens.plans import common as C
from loglens.session import new_work_dir, path_exists


def _writes(spark: SparkSession, folder: str) -> DataFrame:
    return C.lines(spark, folder, "video_writes").select(*K.VIDEO_COLUMNS)


def resolve_to(spark: SparkSession, writes: DataFrame, path: str) -> DataFrame:
    """Resolve a write log and store it as a keyed table at ``path``."""
    K.write_keyed(K.validate_videos(K.upsert_latest(writes)), path)
    return K.read_keyed(spark, path)


def upsert_latest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The latest write of every (tag, user_id), stored by tag and user_id."""
    return resolve_to(spark, _writes(spark, folder), output or new_work_dir(spark, "videos"))


UPSERT_LATEST_SQL = """
SELECT tag, user_id, added_year, video_id, added_date, description, title, write_seq
FROM (SELECT *, row_number() OVER (PARTITION BY tag, user_id ORDER BY write_seq DESC) AS r FROM video_writes)
WHERE r = 1
"""


def merge_video_writes(spark: SparkSession, folder: str, output: str | None = None,
                       split_seq: int | None = None, table: str = "videos_current") -> DataFrame:
    """Store the writes before ``split_seq`` as a versioned table, then merge
    the later ones into it and move the view ``table`` to the result.

    ``split_seq`` defaults to the median write_seq, estimated in bounded
    memory (any split gives the same merged table).
    """
    writes = _writes(spark, folder)
    if split_seq is None:
        split_seq = int(writes.agg(F.percentile_approx("write_seq", 0.5, 10000)).first()[0])
    root = output or new_work_dir(spark, "videos_versions")
    K.merge_into(spark, root, writes.where(F.col("write_seq") < split_seq), table)
    return K.read_version(spark, root, K.merge_into(spark, root, writes.where(F.col("write_seq") >= split_seq), table))


MERGE_VIDEO_WRITES_SQL = UPSERT_LATEST_SQL


def key_range_scan(spark: SparkSession, folder: str, tag: str = "music", start: int = 10, end: int = 5000,
                   stored: str | None = None) -> DataFrame:
    """Rows of one tag with start <= user_id <= end from the keyed table at ``stored``.

    A table that is there already is read as it is, one tag's folder only.
    Otherwise the write log is resolved and stored there first (by default in
    a fresh folder).
    """
    path = stored or new_work_dir(spark, "videos")
    # Spark writes the marker last, so a table cut off half-way does not count.
    if not path_exists(spark, f"{path}/_SUCCESS"):
        resolve_to(spark, _writes(spark, folder), path)
    return K.key_range_scan(K.read_keyed(spark, path), tag, start, end)


KEY_RANGE_SCAN_SQL = f"""
SELECT *, row_number() OVER (ORDER BY user_id) AS seq FROM ({UPSERT_LATEST_SQL})
WHERE tag = 'music' AND user_id BETWEEN 10 AND 5000
"""


def video_key_lookup(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Title and date of the resolved rows for a caller's table of (tag,
    user_id) keys; absent keys give no row, repeated keys one row."""
    # Only the asked keys' writes, and only the columns returned, are resolved.
    columns = ["title", "added_date"]
    asked = K.key_lookup(_writes(spark, folder), keys, [*columns, "write_seq"])
    return K.upsert_latest(asked).select(*K.VIDEO_KEY, *columns)


def key_history(spark: SparkSession, folder: str) -> DataFrame:
    return K.key_history(_writes(spark, folder))


KEY_HISTORY_SQL = """
SELECT tag, user_id, count(*) AS writes, min(write_seq) AS first_seq, max(write_seq) AS last_seq,
       list(video_id ORDER BY write_seq) AS video_ids,
       coalesce(list(DISTINCT added_year ORDER BY added_year) FILTER (WHERE added_year IS NOT NULL), []) AS years
FROM video_writes GROUP BY tag, user_id
"""


def import_video_writes(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Load headered CSV files of video writes (columns in write-log order)
    into a write-log table at ``output`` (default: a fresh folder below the
    checkpoint root); lines that do not fit the write-log types are skipped."""
    from loglens.sources.tables import import_csv

    return import_csv(spark, path, K.VIDEO_SCHEMA, output or new_work_dir(spark, "video_writes"))


def prepare_videos(spark: SparkSession, folder: str) -> DataFrame:
    return K.prepare_videos(_writes(spark, folder))


def latest_videos_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    writes = _writes(spark, folder).select(*K.VIDEO_KEY, "added_date", "write_seq")
    return K.latest_per_tag(K.upsert_latest(writes), writes)


LATEST_VIDEOS_PER_TAG_SQL = f"""
WITH r AS ({UPSERT_LATEST_SQL}),
l AS (SELECT tag, count(*) AS keys, max(added_date) AS latest_added FROM r GROUP BY tag),
w AS (SELECT tag, count(*) AS writes FROM video_writes GROUP BY tag)
SELECT l.tag, l.keys, l.latest_added, w.writes FROM l JOIN w USING (tag)
"""
