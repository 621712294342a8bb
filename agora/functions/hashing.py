"""Term hashing into a fixed number of buckets.

The bucket of a term is the 32-bit MurmurHash3 (x86 variant, seed 42) of
its UTF-8 bytes, read as a signed integer, taken modulo the number of
buckets and made non-negative -- the same mapping as Spark ML's
``HashingTF``.  Spark SQL's ``hash`` function mixes trailing bytes
differently, so the standard hash is computed here, in a vectorised
pandas UDF, once for each distinct term of a batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_C1 = 0xCC9E2D51
_C2 = 0x1B873593
_MASK = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _MASK


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86_32 of ``data``, as a signed 32-bit int."""
    h = seed & _MASK
    n = len(data)
    full = n - n % 4
    for i in range(0, full, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = _rotl((k * _C1) & _MASK, 15)
        h ^= (k * _C2) & _MASK
        h = (_rotl(h, 13) * 5 + 0xE6546B64) & _MASK
    tail = data[full:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = _rotl((k * _C1) & _MASK, 15)
        h ^= (k * _C2) & _MASK
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _MASK
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def term_bucket(term: str, num_buckets: int, seed: int = 42) -> int:
    """Non-negative bucket of ``term`` among ``num_buckets``."""
    return murmur3_32(term.encode("utf-8"), seed) % num_buckets


def bucket_of(col, num_buckets: int = 5000) -> Column:
    """Column of the hashed bucket of each term in ``col``."""
    @F.pandas_udf("int")
    def _bucket(terms: pd.Series) -> pd.Series:
        codes, distinct = pd.factorize(terms)
        buckets = np.array([term_bucket(t, num_buckets) for t in distinct], dtype="int32")
        return pd.Series(buckets[codes] if len(codes) else buckets)

    return _bucket(F.col(col) if isinstance(col, str) else col)
