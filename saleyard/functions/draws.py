"""Deterministic pseudo-random numbers computed by hashing a row's key.

Unlike ``rand()``, they are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)


def md5_hash32(key: str) -> Column:
    """Return the first 32 bits of the key string's MD5 digest, easy to reproduce outside Spark."""
    return conv(substring(md5(col(key).cast("string")), 1, 8), 16, 10).cast("bigint")


def seeded_hash(key: str, seed: int) -> Column:
    """Return a 64-bit hash of the key; different seeds give independent values."""
    return xxhash64(lit(seed), key)


def uniform_hash(key: str, seed: int) -> Column:
    """Hash the key to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(seeded_hash(key, seed), 11) / float(2**53)
