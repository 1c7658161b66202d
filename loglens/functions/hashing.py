"""Seeded pseudo-random numbers that depend only on a seed, a salt and a key.

Each value is a 64-bit xxHash of (seed, salt, key...), so a row's draw is the
same under any partitioning, input order or executor retry.  Different salts
give independent draws for different decisions on the same key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = 1 << 30


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)


def seeded_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A draw in [0, 1) with 2**-30 resolution."""
    return F.pmod(seeded_hash(seed, salt, *keys), F.lit(_UNITS)) / F.lit(float(_UNITS))


def seeded_coin(seed: int, salt: str, *keys: Column | str, p: float = 0.5) -> Column:
    """True with probability p."""
    return seeded_uniform(seed, salt, *keys) < F.lit(p)
