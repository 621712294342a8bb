"""Reproducible random draws from row keys.

A draw is a pure function of ``(seed, key)``: the first 32 bits of
``md5(seed || ':' || key)`` read as an unsigned number over 2**32, a
uniform value in [0, 1).  Unlike ``DataFrame.sample`` or ``randomSplit``
the result does not depend on partitioning or task order, so a rerun or a
retried task draws the same rows, and different seeds draw independently.
Because the draw is an ordinary predicate, filters above it still reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: str, key) -> Column:
    """A uniform [0, 1) value determined by ``seed`` and ``key``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def bernoulli(seed: str, key, fraction) -> Column:
    """True for a row kept by a Bernoulli draw with probability
    ``fraction`` (a number or a Column)."""
    frac = fraction if isinstance(fraction, Column) else F.lit(float(fraction))
    return uniform(seed, key) < frac
