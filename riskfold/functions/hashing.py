"""Deterministic pseudo-random values and compact hash keys.

Random values come from hashing a row's id rather than from ``rand()``, so they are independent of
input order and partitioning, and stable across task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, struct, xxhash64

_DOUBLE_BITS = 53


def random_sort_key(seed: int, *id_cols: Column | str) -> Column:
    """Return a sort key that orders rows pseudo-randomly. Distinct bigint ids never collide."""
    return xxhash64(lit(seed).cast("long"), *id_cols)


def uniform_draw(seed: int, *id_cols: Column | str) -> Column:
    """Return a uniform random number in [0, 1) that depends only on the seed and the ids."""
    return (
        shiftrightunsigned(random_sort_key(seed, *id_cols), 64 - _DOUBLE_BITS)
        / 2.0**_DOUBLE_BITS
    )


def fingerprint(key: Column) -> Column:
    """Return a 128-bit hash to replace a wide key in shuffles. ``key`` must have no null fields.

    For a trillion distinct keys, the probability of any collision is below one in a billion.
    """
    return struct(
        random_sort_key(1, key).alias("high"), random_sort_key(2, key).alias("low")
    )
