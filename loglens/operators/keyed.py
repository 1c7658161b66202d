"""Keyed tables built from a write log: last write wins per primary key.

The resolved table is stored as Parquet laid out by the partition key
(``tag``) and sorted by the clustering key (``user_id``), so a key-range read
prunes to one tag's folder and skips row groups by ``user_id`` statistics.
Resolution uses ``max_by`` over a struct, which Spark combines inside each
task before the shuffle: a key written a million times costs one row per task.
A table that takes in batches keeps versions: a merge writes only the tags in its
batch, and readers move to the new list of folders once it is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loglens.operators.ordering import with_positions
from loglens.session import folder_names, path_exists

VIDEO_KEY = ["tag", "user_id"]
VIDEO_COLUMNS = ["tag", "user_id", "added_year", "video_id", "added_date", "description", "title", "write_seq"]
VIDEO_SCHEMA = StructType([
    StructField("tag", StringType()),
    StructField("user_id", LongType()),
    StructField("added_year", IntegerType()),
    StructField("video_id", LongType()),
    StructField("added_date", TimestampNTZType()),
    StructField("description", StringType()),
    StructField("title", StringType()),
    StructField("write_seq", LongType()),
])


def upsert_latest(writes: DataFrame, key: list[str] = VIDEO_KEY, version: str = "write_seq") -> DataFrame:
    """One row per key: every column of the write with the largest version.

    Equal versions fall back to comparing the row values, so the result never
    depends on input order.
    """
    cols = [c for c in writes.columns]
    rest = [c for c in cols if c not in key]
    latest = F.max(F.struct(version, *[c for c in rest if c != version]))
    return writes.groupBy(*key).agg(latest.alias("_w")).select(*key, *[F.col("_w")[c].alias(c) for c in rest])


def merge_writes(current: DataFrame, new_writes: DataFrame, key: list[str] = VIDEO_KEY,
                 version: str = "write_seq") -> DataFrame:
    """Incremental upsert: the resolved table merged with new writes."""
    return upsert_latest(current.unionByName(new_writes.select(*current.columns)), key, version)


def validate_videos(df: DataFrame) -> DataFrame:
    """Check the schema of a keyed video table before it is written."""
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    want = {f.name: f.dataType.simpleString() for f in VIDEO_SCHEMA.fields}
    if have != want:
        raise ValueError(f"keyed video table schema mismatch: {have} != {want}")
    return df.select(*VIDEO_COLUMNS)


def _in_key_order(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by (tag, user_id), so a tag holding a
    third of all keys is split over many tasks and files.  A row with a null
    key column fails the job before it is written."""
    missing = F.col("tag").isNull() | F.col("user_id").isNull()
    checked = df.withColumn("tag", F.when(missing, F.raise_error(F.lit("a row has a null key column"))).otherwise(F.col("tag")))
    ranged = (checked.repartitionByRange(partitions, "tag", "user_id") if partitions
              else checked.repartitionByRange("tag", "user_id"))
    return ranged.sortWithinPartitions("tag", "user_id")


def write_keyed(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a resolved table laid out by tag, sorted by user_id in each file."""
    _in_key_order(df, partitions).write.mode("errorifexists").partitionBy("tag").parquet(path)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The stored table.  Tags are read as text; as none is null, a missing folder value is the empty tag."""
    return spark.read.schema(VIDEO_SCHEMA).parquet(path).select(*VIDEO_COLUMNS).fillna("", ["tag"])


# A versioned table lies in two folders.  ``data/version=<name>/place=tag:<tag>``
# holds the rows that a merge wrote, and ``versions/<name>`` lists where each
# tag's rows are as of that merge.  The prefix keeps tags such as 007 text.
_DATA_SCHEMA = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in VIDEO_SCHEMA.fields] + ["version string", "place string"])


def newest_version(spark: SparkSession, root: str) -> str | None:
    """Name of the last completed merge into the table at ``root``."""
    names = folder_names(spark, f"{root}/versions")
    done = [name for name in names if path_exists(spark, f"{root}/versions/{name}/_SUCCESS")]
    return done[-1] if done else None


def read_version(spark: SparkSession, root: str, version: str, tags: DataFrame | None = None) -> DataFrame:
    """The table as of ``version``; with ``tags`` (place) only the rows of those."""
    places = spark.read.parquet(f"{root}/versions/{version}")
    if tags is not None:
        places = places.join(tags, "place", "left_semi")
    rows = spark.read.schema(_DATA_SCHEMA).parquet(f"{root}/data")
    return rows.join(places, ["version", "place"]).select(*VIDEO_COLUMNS)


def merge_into(spark: SparkSession, root: str, writes: DataFrame, view: str | None = None) -> str:
    """Merge writes into the versioned table at ``root`` and return the new version's name.

    Only tags with new writes are read and written; the new version takes all
    others from where they are.  ``view`` is a catalog name that readers use.
    It moves to the new version in one step once that is complete.  Merging
    the same writes again gives the same rows.  One merge runs at a time.
    """
    before = newest_version(spark, root)
    number = int(before.split("-")[0][1:]) + 1 if before else 1
    version = f"v{number:08}-{uuid.uuid4().hex[:8]}"
    place = F.concat(F.lit("tag:"), F.col("tag")).alias("place")
    touched = writes.select(place).distinct()
    rows = writes.select(*VIDEO_COLUMNS)
    if before:
        rows = read_version(spark, root, before, touched).unionByName(rows)
    merged = _in_key_order(validate_videos(upsert_latest(rows)))
    merged.select("*", place).write.partitionBy("place").parquet(f"{root}/data/version={version}")
    written = spark.read.schema("place string").parquet(f"{root}/data/version={version}").distinct()
    places = written.withColumn("version", F.lit(version))
    if before:
        kept = spark.read.parquet(f"{root}/versions/{before}").join(written, "place", "left_anti")
        places = places.unionByName(kept)
    places.write.parquet(f"{root}/versions/{version}")
    if view and not read_version(spark, root, version).isEmpty():
        columns = ", ".join(f"d.{c}" for c in VIDEO_COLUMNS)
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{root}/data` d "
                  f"JOIN parquet.`{root}/versions/{version}` v ON d.version = v.version AND d.place = v.place")
    return version


def key_range_rows(table: DataFrame, tag: str, start: int, end: int) -> DataFrame:
    """Rows of one tag with start <= user_id <= end.

    On the stored table the tag test is a partition filter (one folder is
    listed) and the user_id range is pushed to the Parquet reader.
    """
    return table.where((F.col("tag") == tag) & F.col("user_id").between(start, end))


def key_range_scan(table: DataFrame, tag: str, start: int, end: int) -> DataFrame:
    """Rows of one tag with start <= user_id <= end, numbered by user_id."""
    return with_positions(key_range_rows(table, tag, start, end), ["user_id"], "seq")


def key_lookup(table: DataFrame, keys: DataFrame, columns: list[str], key: list[str] = VIDEO_KEY) -> DataFrame:
    """Chosen columns of the rows whose key is in a table of keys."""
    return table.join(keys.select(*key).distinct(), key, "left_semi").select(*key, *columns)


def key_history(writes: DataFrame, key: list[str] = VIDEO_KEY) -> DataFrame:
    """Every write of a key gathered into one wide record."""
    return writes.groupBy(*key).agg(
        F.count(F.lit(1)).alias("writes"),
        F.min("write_seq").alias("first_seq"),
        F.max("write_seq").alias("last_seq"),
        F.transform(F.sort_array(F.collect_list(F.struct("write_seq", "video_id"))), lambda s: s["video_id"])
        .alias("video_ids"),
        F.sort_array(F.collect_set("added_year")).alias("years"),
    )


def latest_per_tag(resolved: DataFrame, writes: DataFrame) -> DataFrame:
    """Live keys and newest date per tag, with the tag's number of writes."""
    live = resolved.groupBy("tag").agg(F.count(F.lit(1)).alias("keys"), F.max("added_date").alias("latest_added"))
    total = writes.groupBy("tag").agg(F.count(F.lit(1)).alias("writes"))
    return live.join(total, "tag", "left").select(
        "tag", "keys", "latest_added", F.coalesce("writes", F.lit(0)).cast("bigint").alias("writes")
    )


def _digits_of_pi(n: int) -> str:
    """First n decimal digits of pi (3, 1, 4, ...), by Machin's formula."""
    guard = 10
    scale = 10 ** (n + guard)

    def arctan_inv(x: int) -> int:
        total, term, k, sign = 0, scale // x, 1, 1
        x2 = x * x
        while term:
            total += sign * (term // k)
            term //= x2
            k += 2
            sign = -sign
        return total

    pi = 4 * (4 * arctan_inv(5) - arctan_inv(239))
    return str(pi)[:n]


def _digits_of_e(n: int) -> str:
    """First n decimal digits of e (2, 7, 1, ...), from the series sum 1/k!."""
    guard = 10
    scale = 10 ** (n + guard)
    total, term, k = 0, scale, 0
    while term:
        total += term
        k += 1
        term //= k
    return str(total)[:n]


def prepare_videos(writes: DataFrame, digits: int = 797) -> DataFrame:
    """Strip apostrophes from descriptions and derive ids from row position.

    i is the 0-based position in write_seq order; video_id = i * P[i mod n]
    and user_id = i * E[i mod n], with P and E the first n digits of pi and e.
    """
    pi, e = _digits_of_pi(digits), _digits_of_e(digits)
    pos = with_positions(writes, ["write_seq"], "_i", start=0)
    k = F.pmod(F.col("_i"), F.lit(digits)) + 1
    pd_ = F.substr(F.lit(pi), k, F.lit(1)).cast("bigint")
    ed_ = F.substr(F.lit(e), k, F.lit(1)).cast("bigint")
    return pos.select(
        "tag",
        (F.col("_i") * ed_).alias("user_id"),
        "added_year",
        (F.col("_i") * pd_).alias("video_id"),
        "added_date",
        F.replace(F.col("description"), F.lit("'"), F.lit("")).alias("description"),
        "title",
        "write_seq",
    )

