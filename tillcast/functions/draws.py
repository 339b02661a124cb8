"""Deterministic pseudorandom numbers derived from row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_uniform(salt: str, seed: int | Column, *keys: str | Column) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1), independent across salts and seeds.

    Unlike ``rand``, the result is unaffected by partitioning, row order or task retries.
    """
    hashed = F.xxhash64(F.lit(salt), F.lit(seed).cast("long"), *keys)
    return F.shiftrightunsigned(hashed, 11) / float(1 << 53)


def assign_bucket(uniform_value: Column, n_buckets: int | Column) -> Column:
    """Map a value in [0, 1) to one of ``n_buckets`` equal-width buckets."""
    return F.floor(uniform_value * n_buckets).cast("int")
