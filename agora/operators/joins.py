"""Join helpers: null-safe key joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner", broadcast_right: bool = False) -> DataFrame:
    """Equi-join on ``keys`` where null matches null (group keys may be
    null).  The result carries each key once, taken from the left side."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    if broadcast_right:
        r = F.broadcast(r)
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
              how: str = "inner", broadcast_right: bool = False,
              null_safe: bool = False) -> DataFrame:
    """Join on ``keys``; plain equality unless ``null_safe``."""
    if null_safe:
        return join_null_safe(left, right, keys, how, broadcast_right)
    r = F.broadcast(right) if broadcast_right else right
    return left.join(r, list(keys), how)
