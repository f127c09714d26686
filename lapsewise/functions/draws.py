"""Deterministic pseudo-random values generated by hashing a row's key columns.

Unlike ``rand()``, they do not depend on partitioning or row order, so they are reproducible across
task retries and clusters. The namespace keeps values generated for different uses independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_bits(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{namespace}/{seed}"), *key_cols)


def random_fraction(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, namespace, *key_cols), 11) / float(
        2**53
    )
