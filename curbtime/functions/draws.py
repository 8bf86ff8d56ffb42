"""Deterministic pseudo-random values derived from a hash of the row key.

Unlike ``rand``, they are stable across repartitioning, task retries and the addition of other rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_FRACTION_BITS = 53


def uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1). Different salts or seeds give independent values."""
    hashed = F.xxhash64(F.lit(salt), F.lit(seed).cast("long"), *key_cols)
    return F.shiftrightunsigned(hashed, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)


def exponential(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return an exponentially distributed value with mean 1."""
    return -F.log1p(-uniform(salt, seed, *key_cols))
