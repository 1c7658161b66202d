"""Subnet enrichment jobs over the subnet file of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import extensions as X
from loglens.operators import network as N
from loglens.plans import common as C
from loglens.plans.sql_parts import LOGS_SQL, SUBNETS_SQL
from loglens.session import new_work_dir

# An address or mask as an array of four octet values, NULL when invalid.
_OCTETS = (
    "CASE WHEN regexp_full_match({x}, '\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}') "
    "AND list_max(list_transform(string_split({x}, '.'), lambda p: CAST(p AS INTEGER))) <= 255 "
    "THEN list_transform(string_split({x}, '.'), lambda p: CAST(p AS INTEGER)) END"
)


def _o(x: str) -> str:
    return _OCTETS.format(x=x)


def network_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return N.network_addresses(C.subnets(spark, folder))


NETWORK_ADDRESSES_SQL = f"""
WITH s AS ({SUBNETS_SQL}), o AS (SELECT line_id, ip, mask, {_o('ip')} AS a, {_o('mask')} AS m FROM s)
SELECT line_id, ip, mask,
  CASE WHEN a IS NOT NULL AND m IS NOT NULL THEN
    concat_ws('.', a[1] & m[1], a[2] & m[2], a[3] & m[3], a[4] & m[4]) END AS network
FROM o
"""


def octet_sums(spark: SparkSession, folder: str) -> DataFrame:
    return N.octet_sums(C.subnets(spark, folder))


OCTET_SUMS_SQL = f"""
WITH s AS ({SUBNETS_SQL}), o AS (SELECT line_id, ip, {_o('ip')} AS a FROM s)
SELECT line_id, ip, CAST(a[1] + a[2] + a[3] + a[4] AS INTEGER) AS octet_sum FROM o
"""


def first_octets(spark: SparkSession, folder: str) -> DataFrame:
    return N.first_octets(C.subnets(spark, folder))


FIRST_OCTETS_SQL = f"""
WITH s AS ({SUBNETS_SQL}), o AS (SELECT line_id, ip, {_o('ip')} AS a FROM s)
SELECT line_id, ip, CAST(a[1] AS INTEGER) AS first_octet FROM o
"""


def ip_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return N.ip_numbers(C.subnets(spark, folder))


IP_NUMBERS_SQL = f"""
WITH s AS ({SUBNETS_SQL}), o AS (SELECT line_id, ip, {_o('ip')} AS a FROM s)
SELECT line_id, ip, CAST(a[1] AS BIGINT) * 16777216 + a[2] * 65536 + a[3] * 256 + a[4] AS ip_number FROM o
"""


def mask_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Entries per mask, counted over the subnets table written by mask."""
    from loglens.plans.ingest import ingest_subnets

    table = ingest_subnets(spark, folder, output or new_work_dir(spark, "subnets"))
    return N.mask_counts(table)


MASK_COUNTS_SQL = f"WITH s AS ({SUBNETS_SQL}) SELECT mask, count(*) AS addresses FROM s GROUP BY mask"


def mask_summary(spark: SparkSession, folder: str) -> DataFrame:
    return N.mask_summary(C.subnets(spark, folder), "255.255.255.128")


MASK_SUMMARY_SQL = f"""
WITH s AS ({SUBNETS_SQL})
SELECT count(DISTINCT mask) AS distinct_masks, CAST(count_if(mask = '255.255.255.128') AS BIGINT) AS with_mask,
       count(*) / count(DISTINCT mask) AS mean_per_mask FROM s
"""


def mean_group_size(spark: SparkSession, folder: str) -> DataFrame:
    """Networks, entries with a valid network, and mean entries per network."""
    return N.mean_group_size(N.network_addresses(C.subnets(spark, folder)), "network")


MEAN_GROUP_SIZE_SQL = f"""
WITH n AS ({NETWORK_ADDRESSES_SQL}),
g AS (SELECT network, count(*) AS k FROM n WHERE network IS NOT NULL GROUP BY network)
SELECT count(*) AS groups, CAST(coalesce(sum(k), 0) AS BIGINT) AS rows, avg(k) AS mean_size FROM g
"""


def subnet_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return N.subnet_traffic(C.logs(spark, folder), C.subnets(spark, folder))


SUBNET_TRAFFIC_SQL = f"""
WITH logs AS ({LOGS_SQL}), n AS ({NETWORK_ADDRESSES_SQL})
SELECT n.network, n.mask, count(*) AS requests, count(DISTINCT l.ip) AS addresses
FROM logs l JOIN n ON l.ip = n.ip WHERE n.network IS NOT NULL GROUP BY n.network, n.mask
"""


def requests_by_containing_network(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per narrowest known network around the logged address."""
    return N.requests_by_containing_network(C.logs(spark, folder), C.subnets(spark, folder))


REQUESTS_BY_CONTAINING_NETWORK_SQL = f"""
WITH logs AS ({LOGS_SQL}), s AS ({SUBNETS_SQL}),
l AS (SELECT {_o('ip')} AS a, count(*) AS n FROM logs GROUP BY ip),
i AS (SELECT (a[1]::BIGINT << 24) + (a[2] << 16) + (a[3] << 8) + a[4] AS address, CAST(sum(n) AS BIGINT) AS n
      FROM l WHERE a IS NOT NULL GROUP BY address),
o AS (SELECT {_o('ip')} AS a, {_o('mask')} AS m FROM s),
k AS (SELECT DISTINCT (a[1]::BIGINT << 24) + (a[2] << 16) + (a[3] << 8) + a[4] AS whole,
             (m[1]::BIGINT << 24) + (m[2] << 16) + (m[3] << 8) + m[4] AS mask
      FROM o WHERE a IS NOT NULL AND m IS NOT NULL),
p AS (SELECT DISTINCT whole & mask AS network, mask FROM k),
b AS (SELECT i.address, n, network, mask,
             row_number() OVER (PARTITION BY i.address ORDER BY bit_count(mask) DESC, mask DESC) AS r
      FROM i LEFT JOIN p ON (i.address & p.mask) = p.network)
SELECT CASE WHEN network IS NOT NULL
         THEN concat_ws('.', network >> 24, (network >> 16) & 255, (network >> 8) & 255, network & 255) END AS network,
       CASE WHEN mask IS NOT NULL
         THEN concat_ws('.', mask >> 24, (mask >> 16) & 255, (mask >> 8) & 255, mask & 255) END AS mask,
       CAST(sum(n) AS BIGINT) AS requests, count(*) AS addresses
FROM b WHERE r = 1 GROUP BY b.network, b.mask
"""


def repeat_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Each address twice, then a separator row, via a SQL table function."""
    return X.apply_table_function(spark, C.subnets(spark, folder), "repeat_address", "line_id", "ip")


REPEAT_ADDRESSES_SQL = f"""
WITH s AS ({SUBNETS_SQL})
SELECT line_id, 0 AS pos, ip AS value FROM s UNION ALL SELECT line_id, 1, ip FROM s
UNION ALL SELECT line_id, 2, '-----' FROM s
"""


def explode_octets(spark: SparkSession, folder: str) -> DataFrame:
    """Four octets and a constant per valid address, via a SQL table function."""
    return X.apply_table_function(spark, C.subnets(spark, folder), "address_octets", "line_id", "ip")


EXPLODE_OCTETS_SQL = f"""
WITH s AS ({SUBNETS_SQL}), o AS (SELECT line_id, {_o('ip')} AS a FROM s WHERE {_o('ip')} IS NOT NULL)
SELECT line_id, 0 AS pos, a[1] AS value FROM o UNION ALL SELECT line_id, 1, a[2] FROM o
UNION ALL SELECT line_id, 2, a[3] FROM o UNION ALL SELECT line_id, 3, a[4] FROM o
UNION ALL SELECT line_id, 4, 2147483647 FROM o
"""


def sql_registered_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Register address functions for the session and query from SQL text."""
    return X.sql_with_functions(
        spark,
        "SELECT line_id, network_address(ip, mask) AS network, octet_sum(ip) AS octet_sum FROM subnets",
        {"subnets": C.subnets(spark, folder)},
    )


SQL_REGISTERED_FUNCTIONS_SQL = f"""
WITH n AS ({NETWORK_ADDRESSES_SQL}), o AS ({OCTET_SUMS_SQL})
SELECT n.line_id, n.network, o.octet_sum FROM n JOIN o ON n.line_id = o.line_id
"""
