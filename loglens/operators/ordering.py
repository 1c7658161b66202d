"""Global positions in a total order, without moving all rows to one task.

``Window.orderBy(...)`` with no partitioning sends every row to one task.
``with_positions`` instead range-partitions the rows on the order, sorts
each partition, numbers rows inside their partition, and adds the row count
of all earlier partitions.  Only one small row per partition is combined
across tasks (and broadcast back), so this scales with the data.

The order must be total: callers end it with a unique column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_positions(
    df: DataFrame,
    order: list[Column | str],
    name: str = "pos",
    partitions: int | None = None,
    start: int = 1,
    partition_col: str | None = None,
) -> DataFrame:
    """Add ``name``: the row's position in ``order`` (first row = ``start``).

    The range-partitioned, numbered rows are checkpointed once to the
    session's checkpoint folder: partition numbers and in-partition row
    numbers are then fixed values that every later use reads back, even if
    an executor is lost and a task reruns.  With ``partition_col`` the range
    partition number is kept in that column, so callers can run further
    per-partition scans in position order.
    """
    pid = F.spark_partition_id()
    # Without an explicit count, adaptive execution sizes the range
    # partitions by data volume; the checkpoint then fixes their numbers.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    tagged = (
        ranged.withColumn("_pid", pid)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_off") + F.col("_local") + F.lit(start)
    )
    if partition_col:
        out = out.withColumnRenamed("_pid", partition_col)
    return out.drop("_pid", "_local", "_off")


def with_group_positions(
    df: DataFrame,
    groups: list[str],
    order: list[Column | str],
    name: str = "pos",
    partitions: int | None = None,
    start: int = 1,
    few_groups: bool = False,
) -> DataFrame:
    """Position of each row within its group (first row = ``start``).

    Uses one global order over (groups, order), so a group holding a third
    of all rows is still spread over many tasks; the first position of each
    group comes from a pre-aggregated ``min`` per group.  With
    ``few_groups`` (a caller-known bound, such as a fixed number of topic
    partitions) that one-row-per-group table is broadcast, so the rows keep
    their range partitioning and order.
    """
    pos = with_positions(df, [*groups, *order], "_gpos", partitions, start=0)
    firsts = pos.groupBy(*groups).agg(F.min("_gpos").alias("_gfirst"))
    if few_groups:
        firsts = F.broadcast(firsts)
    return (
        pos.join(firsts, groups)
        .withColumn(name, F.col("_gpos") - F.col("_gfirst") + F.lit(start))
        .drop("_gpos", "_gfirst")
    )
