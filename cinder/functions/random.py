"""Keyed pseudo-randomness as Spark SQL expressions.

A draw is a pure function of a seed and the key parts of a row, so it does not
depend on partitioning, row order or retries.  The hash is the first 8 hex
digits of ``md5('seed:part1:part2...')`` read as an unsigned 32-bit integer h,
and the uniform value is u = (h + 0.5) / 2^32, which lies strictly inside
(0, 1).  The same text gives the same value in any SQL engine with md5.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def _as_col(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def keyed_text(seed, *parts) -> Column:
    """The hashed text: seed and parts joined by ':'.  Columns are row values; anything else is literal text."""
    cols = [F.lit(str(seed))] + [_as_col(p) for p in parts]
    return F.concat_ws(":", *cols)


def keyed_hash(seed, *parts) -> Column:
    """Unsigned 32-bit hash h in [0, 2^32) of the keyed text, as a bigint."""
    return F.conv(F.substring(F.md5(keyed_text(seed, *parts)), 1, 8), 16, 10).cast("bigint")


def hash_to_uniform(h: Column) -> Column:
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_32)


def keyed_uniform(seed, *parts) -> Column:
    """Uniform draw in (0, 1) determined by the seed and the key parts."""
    return hash_to_uniform(keyed_hash(seed, *parts))


def keyed_normal(seed, *parts) -> Column:
    """Standard normal draw by Box-Muller from two salted keyed uniforms."""
    u1 = keyed_uniform(seed, *parts, "u1")
    u2 = keyed_uniform(seed, *parts, "u2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
