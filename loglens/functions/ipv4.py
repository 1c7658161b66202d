"""IPv4 column expressions.

An address is valid when it is four dot-separated fields of one to three
ASCII digits with values up to 255 ('010' reads as 10).  Every function
returns NULL for an invalid address instead of failing, so whole tables can
be enriched in one pass.  All of them are built-in expressions and run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUAD = r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def octets(ip: Column | str) -> Column:
    """array<int> of the four octet values, or NULL when the address is invalid."""
    ip = _c(ip)
    parts = F.transform(F.split(ip, r"\."), lambda p: p.try_cast("int"))
    ok = ip.rlike(_QUAD) & F.forall(parts, lambda v: v <= 255)
    return F.when(ok, parts)


def network_address(ip: Column | str, mask: Column | str) -> Column:
    """Octet-wise AND of address and mask as a dotted string."""
    a, m = octets(ip), octets(mask)
    anded = F.zip_with(a, m, lambda x, y: x.bitwiseAND(y).cast("string"))
    return F.when(a.isNotNull() & m.isNotNull(), F.array_join(anded, "."))


def octet_sum(ip: Column | str) -> Column:
    """Sum of the four octets as int."""
    return F.aggregate(octets(ip), F.lit(0), lambda acc, v: acc + v)


def first_octet(ip: Column | str) -> Column:
    """Value of the first octet as int."""
    return F.get(octets(ip), 0)


def ip_number(ip: Column | str) -> Column:
    """Big-endian unsigned 32-bit number of the address, as bigint."""
    return F.aggregate(octets(ip), F.lit(0).cast("bigint"), lambda acc, v: acc * 256 + v)


def dotted(number: Column | str) -> Column:
    """An address number as four decimal octets joined by dots."""
    n = _c(number)
    return F.concat_ws(".", *[F.shiftright(n, bits).bitwiseAND(255).cast("string") for bits in (24, 16, 8, 0)])
