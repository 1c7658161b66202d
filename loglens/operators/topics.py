"""A partitioned message log (topic) stored as Parquet rows of
(partition_id, msg_offset, msg_key, value, ...).

Offsets are consecutive per partition and assigned from a global order, so
a busy partition is numbered by many tasks.  Appends skip lines already in
the log, so a rerun after a failure never writes a line twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.ordering import with_group_positions, with_positions
from loglens.session import path_exists


def end_offsets(messages: DataFrame) -> DataFrame:
    """Next offset and message count of every partition."""
    return messages.groupBy("partition_id").agg(
        (F.max("msg_offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def read_partition(messages: DataFrame, partition: int, start: int | str = "earliest") -> DataFrame:
    """Messages of one partition from ``start`` on, in offset order.

    ``start`` is an offset, 'earliest' (all messages) or 'latest' (none of
    the messages already in the log).
    """
    rows = messages.where(F.col("partition_id") == partition)
    if start == "latest":
        rows = rows.where(F.lit(False))
    elif start != "earliest":
        rows = rows.where(F.col("msg_offset") >= int(start))
    cols = ["msg_offset", "msg_key", "value", "produced_at"]
    return with_positions(rows.select(*cols), ["msg_offset"], "seq")


def key_partition(key, partitions: int):
    """Partition of a message key: equal keys always share a partition."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def to_messages(lines: DataFrame, partitions: int = 6) -> DataFrame:
    """Raw lines as keyed messages: key = text before the first tab."""
    key = F.substring_index(F.col("value"), "\t", 1)
    return lines.select("line_id", key_partition(key, partitions).alias("partition_id"), key.alias("msg_key"), "value")


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The log at ``path``, or None when nothing was written there yet."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


def append_messages(lines: DataFrame, path: str, partitions: int = 6) -> None:
    """Append lines to the message log at ``path``, laid out by partition.

    Lines whose line_id is already in the log are skipped; new offsets
    continue from each partition's end offset, in line_id order.  Each
    partition's files are written in line order.
    """
    spark = lines.sparkSession
    new = to_messages(lines, partitions)
    old = _existing(spark, path)
    if old is not None:
        lo, hi = lines.agg(F.min("line_id"), F.max("line_id")).first()
        if lo is None:
            return
        # Log files hold their lines in line order, so Parquet statistics
        # skip every file outside the new lines' range.
        seen = old.where(F.col("line_id").between(lo, hi)).select("line_id")
        new = new.join(seen, "line_id", "left_anti")
        ends = old.groupBy("partition_id").agg((F.max("msg_offset") + 1).alias("_base"))
    else:
        ends = spark.createDataFrame([], "partition_id int, _base bigint")
    # One row per topic partition: a fixed, small number of groups.
    numbered = with_group_positions(new, ["partition_id"], ["line_id"], "_o", start=0, few_groups=True)
    out = numbered.join(F.broadcast(ends), "partition_id", "left").select(
        "line_id", "partition_id",
        (F.col("_o") + F.coalesce(F.col("_base"), F.lit(0))).alias("msg_offset"),
        "msg_key", "value",
    )
    out.sortWithinPartitions("partition_id", "line_id").write.mode("append").partitionBy("partition_id").parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("line_id", "partition_id", "msg_offset", "msg_key", "value")
