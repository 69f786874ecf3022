"""Deterministic, hash-based random values.

Each value is a hash of a seed, a salt and the row key. Unlike ``rand``, it doesn't depend on row
order or partitioning, so task retries and reruns produce the same results. Different salts give
independent values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName

_MANTISSA_BITS = 53


def seeded_hash(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Hash the seed, salt and keys to a uniformly distributed signed 64-bit integer."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def uniform(
    seed: int, salt: str, *keys: ColumnOrName, lo: float = 0.0, hi: float = 1.0
) -> Column:
    """Return a deterministic uniform sample between ``lo`` and ``hi``."""
    bits = F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 64 - _MANTISSA_BITS)
    return bits * ((hi - lo) / 2**_MANTISSA_BITS) + lo
