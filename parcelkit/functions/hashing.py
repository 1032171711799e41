"""Seeded, partition-independent pseudo-random keys.

Membership of splits and samples must depend only on a row's key and a seed, never on file order
or partitioning, so every random choice is a hash of ``(seed, key...)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col_of


def seeded_hash(seed: int, *keys: str | Column) -> Column:
    """64-bit hash of the seed and the key columns (xxHash64)."""
    return F.xxhash64(F.lit(int(seed)), *[col_of(k) for k in keys])


def seeded_uniform(seed: int, *keys: str | Column) -> Column:
    """A number in [0, 1) that is a fixed function of the seed and the keys."""
    h = seeded_hash(seed, *keys)
    # The low 53 bits of the hash make an exactly representable fraction.
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
