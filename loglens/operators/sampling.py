"""Reproducible sampling, shuffling and random grouping.

Every random decision is a seeded hash of the row's own key (see
``loglens.functions.hashing``), so results depend only on the seed and the
data: never on partitioning, input order or task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.hashing import seeded_coin, seeded_hash, seeded_uniform
from loglens.functions.text import strip_unicode
from loglens.operators.ordering import with_positions

# Occurrences of one id are generated in chunks of this size, so an id that
# repeats a third of all entries is spread over many tasks.
OCCURRENCE_CHUNK = 1 << 16


def sample_rows(df: DataFrame, percent: float, seed: int, key: str = "line_id", salt: str = "sample") -> DataFrame:
    """Keep each row independently with probability percent/100."""
    return df.where(seeded_uniform(seed, salt, key) < F.lit(percent / 100.0))


def id_entries(id_lines: DataFrame, col: str = "value") -> DataFrame:
    """Ids stripped of surrounding white space; empty results dropped."""
    return id_lines.select(strip_unicode(col).alias("id")).where(F.length("id") > 0)


def numbered_entries(ids: DataFrame, partitions: int | None = None) -> DataFrame:
    """(id, occ): the copies of each id numbered 0..c-1.

    Copies are counted with a pre-aggregated ``count`` and regenerated in
    chunks spread over tasks, so repeated ids need no per-id sort.
    """
    counts = ids.groupBy("id").agg(F.count(F.lit(1)).alias("_c"))
    chunks = counts.select(
        "id", "_c", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_c") - 1, F.lit(OCCURRENCE_CHUNK).cast("bigint"))).alias("_s")
    )
    spread = chunks.repartition(partitions, "id", "_s") if partitions else chunks.repartition("id", "_s")
    last = F.least(F.col("_s") + F.lit(OCCURRENCE_CHUNK - 1), F.col("_c") - 1)
    return spread.select("id", F.explode(F.sequence(F.col("_s"), last)).alias("occ"))


def shuffle_ids(ids: DataFrame, seed: int, partitions: int | None = None) -> DataFrame:
    """A seeded random permutation of the ids: (id, pos) with pos 1..n."""
    e = numbered_entries(ids, partitions).withColumn("_h", seeded_hash(seed, "order", "id", "occ"))
    return with_positions(e, ["_h", "id", "occ"], "pos", partitions).select("id", "pos")


def random_groups(ids: DataFrame, seed: int, max_size: int = 5, partitions: int | None = None) -> DataFrame:
    """Comma-joined groups of 1..max_size ids along a seeded random order.

    Walking the order, each entry after the first starts a new group with
    probability 1/2, and must start one when the group is full.  A run is the
    stretch from one coin start to the next; it is cut into groups of
    ``max_size``.  The start of each entry's run is a prefix maximum, computed
    inside each range partition and carried across partitions through a
    one-row-per-partition table.
    """
    e = numbered_entries(ids, partitions).select(
        "id", "occ",
        seeded_hash(seed, "order", "id", "occ").alias("_h"),
        seeded_coin(seed, "coin", "id", "occ").alias("_coin"),
    )
    pos = with_positions(e, ["_h", "id", "occ"], "pos", partitions, partition_col="_part")
    flagged = pos.withColumn("_start", F.when(F.col("_coin") | (F.col("pos") == 1), F.col("pos")))
    upto = Window.partitionBy("_part").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    local_start = flagged.withColumn("_run", F.max("_start").over(upto))
    last_start = flagged.groupBy("_part").agg(F.max("_start").alias("_last"))
    # One row per range partition: a bounded table.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_start.select("_part", F.max("_last").over(before).alias("_carry"))
    runs = local_start.join(F.broadcast(carry), "_part").withColumn("_run", F.coalesce("_run", "_carry"))
    grouped = runs.withColumn("_chunk", F.floor((F.col("pos") - F.col("_run")) / max_size))
    groups = grouped.groupBy("_run", "_chunk").agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("_m"))
    return groups.select(
        F.array_join(F.transform("_m", lambda m: m["id"]), ",").alias("ids"),
        F.size("_m").cast("int").alias("size"),
    )
