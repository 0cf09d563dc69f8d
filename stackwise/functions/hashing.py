"""Repeatable randomness: draws that depend only on a seed and a row's key.

``rand(seed)`` depends on how rows are spread over partitions, so a rerun
after a lost executor, or on a different cluster size, would draw differently.
Hashing (seed, key columns, tag) instead gives every cell the same draw
whatever the partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = 2**53


def hash_uniform(seed: int, keys: list[Column | str], tag: str) -> Column:
    """A uniform draw in (0, 1) from xxhash64 of (seed, keys, tag)."""
    cols = [F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys], F.lit(tag)]
    bits = F.xxhash64(*cols)
    low = F.pmod(bits, F.lit(_MANTISSA))
    return (low.cast("double") + 0.5) / float(_MANTISSA)


def hash_normal(seed: int, keys: list[Column | str], tag: str) -> Column:
    """A standard normal draw via Box-Muller on two hash uniforms."""
    u1 = hash_uniform(seed, keys, f"{tag}#1")
    u2 = hash_uniform(seed, keys, f"{tag}#2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
