"""Subnet enrichment and reports: network address, octets, address numbers.

All functions are built-in expressions from ``loglens.functions.ipv4`` and
return NULL for invalid addresses.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import ipv4
from loglens.session import checkpoint_root


def network_addresses(subnets: DataFrame) -> DataFrame:
    return subnets.select("line_id", "ip", "mask", ipv4.network_address("ip", "mask").alias("network"))


def octet_sums(subnets: DataFrame) -> DataFrame:
    return subnets.select("line_id", "ip", ipv4.octet_sum("ip").alias("octet_sum"))


def first_octets(subnets: DataFrame) -> DataFrame:
    return subnets.select("line_id", "ip", ipv4.first_octet("ip").alias("first_octet"))


def ip_numbers(subnets: DataFrame) -> DataFrame:
    return subnets.select("line_id", "ip", ipv4.ip_number("ip").alias("ip_number"))


def mask_counts(subnets: DataFrame) -> DataFrame:
    return subnets.groupBy("mask").agg(F.count(F.lit(1)).alias("addresses"))


def mask_summary(subnets: DataFrame, mask: str = "255.255.255.128") -> DataFrame:
    """Distinct masks, rows with one mask, and mean rows per mask."""
    agg = subnets.agg(
        F.count_distinct("mask").alias("distinct_masks"),
        F.count_if(F.col("mask") == mask).alias("with_mask"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "distinct_masks", "with_mask",
        F.try_divide(F.col("_rows").cast("double"), F.col("distinct_masks").cast("double")).alias("mean_per_mask"),
    )


def mean_group_size(df: DataFrame, key: str) -> DataFrame:
    """Groups, grouped rows and mean rows per group of ``key``; rows with a
    NULL key form no group.  The per-group counts are combined in each task
    before the shuffle, so a hot key moves one row per task."""
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return sizes.agg(
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.avg("_n").alias("mean_size"),
    )


def subnet_traffic(logs: DataFrame, subnets: DataFrame) -> DataFrame:
    """Requests and distinct addresses per (network, mask).

    The log is reduced to one row per address before the join.
    """
    per_ip = logs.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    nets = network_addresses(subnets).where(F.col("network").isNotNull()).select("ip", "network", "mask")
    return (
        per_ip.join(nets, "ip")
        .groupBy("network", "mask")
        .agg(F.sum("n").cast("bigint").alias("requests"), F.count_distinct("ip").alias("addresses"))
    )


# Masks that are looked up in one join; real tables rarely hold more.
MASKS_AT_ONCE = 64


def _narrowest(addresses: DataFrame, networks: DataFrame, masks: list[int]) -> DataFrame:
    """The narrowest network with one of ``masks`` around each address that lies in one."""
    tried = addresses.select("address", F.explode(F.array(*[F.lit(m).cast("bigint") for m in masks])).alias("mask"))
    tried = tried.withColumn("network", F.col("address").bitwiseAND(F.col("mask")))
    best = F.max(F.struct(F.bit_count("mask"), "mask", "network")).alias("best")
    return tried.join(networks, ["network", "mask"]).groupBy("address").agg(best).select("address", "best.network", "best.mask")


def containing_networks(addresses: DataFrame, networks: DataFrame) -> DataFrame:
    """The narrowest known network around each address: (address, network, mask).

    All are 32-bit numbers, and ``networks`` has columns network and mask.  A
    network holds an address when (address AND mask) = network, so masks may have
    gaps.  The mask with the most one bits wins, then the larger one.  Addresses
    in no network are left out.

    Each mask needs one equality lookup, (address AND mask, mask), so no address
    is compared with every network.  Masks are tried narrowest first, up to 64 in
    one join, and only addresses without a network go on to the next ones.
    """
    networks = networks.select("network", "mask").distinct()
    narrow_first = networks.select("mask").distinct().orderBy(F.desc(F.bit_count("mask")), F.desc("mask"))
    masks = narrow_first.toLocalIterator()
    addresses = addresses.select("address").distinct()
    found = _narrowest(addresses, networks, [r["mask"] for r in islice(masks, MASKS_AT_ONCE)] or [0])
    while more := [r["mask"] for r in islice(masks, MASKS_AT_ONCE)]:
        checkpoint_root(addresses.sparkSession)
        found = found.checkpoint()
        found = found.union(_narrowest(addresses.join(found, "address", "left_anti"), networks, more))
    return found


def requests_by_containing_network(logs: DataFrame, subnets: DataFrame) -> DataFrame:
    """Requests and distinct addresses of each narrowest containing network.

    Valid addresses outside every network form one row with null network and
    mask.  The log is reduced to one row per address first.
    """
    per_ip = logs.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    per_address = (
        per_ip.select(ipv4.ip_number("ip").alias("address"), "n").where(F.col("address").isNotNull())
        .groupBy("address").agg(F.sum("n").alias("n"))
    )
    known = network_addresses(subnets).where(F.col("network").isNotNull())
    known = known.select(ipv4.ip_number("network").alias("network"), ipv4.ip_number("mask").alias("mask"))
    return (
        per_address.join(containing_networks(per_address, known), "address", "left")
        .groupBy("network", "mask")
        .agg(F.sum("n").cast("bigint").alias("requests"), F.count(F.lit(1)).alias("addresses"))
        .select(F.when(F.col("network").isNotNull(), ipv4.dotted("network")).alias("network"),
                F.when(F.col("mask").isNotNull(), ipv4.dotted("mask")).alias("mask"), "requests", "addresses")
    )
