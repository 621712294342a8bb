"""Sampling, shard-weighted corpus assembly and train/test splits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.sampling import bernoulli, uniform


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: str = "sample",
                key: str = "speech_id") -> DataFrame:
    """Bernoulli sample without replacement, reproducible from ``seed``."""
    return df.where(bernoulli(seed, key, fraction))


def sample_by_scope(df: DataFrame, scope_col: str = "shard",
                    fractions: Mapping[int, float] | None = None,
                    default_fraction: float = 0.1, seed: str = "corpus",
                    key: str = "speech_id") -> DataFrame:
    """Keep each row with the probability given for its scope value.

    With the defaults every row of scope 0 is kept and every other scope
    is sampled at 10%: the analysis corpus of the classification and
    clustering jobs, assembled in one scan instead of a union of scans.
    """
    fractions = {0: 1.0} if fractions is None else dict(fractions)
    frac = F.lit(float(default_fraction))
    for value, f in sorted(fractions.items(), reverse=True):
        frac = F.when(F.col(scope_col) == F.lit(value), F.lit(float(f))).otherwise(frac)
    return df.where(bernoulli(seed, key, frac))


def split_label(test_fraction: float = 0.25, seed: str = "split",
                key: str = "speech_id"):
    """A Column with ``'test'`` for rows whose draw falls below
    ``test_fraction`` and ``'train'`` for the rest."""
    return (F.when(uniform(seed, key) < F.lit(float(test_fraction)), F.lit("test"))
            .otherwise(F.lit("train")))


def train_test_split(df: DataFrame, test_fraction: float = 0.25, seed: str = "split",
                     key: str = "speech_id") -> tuple[DataFrame, DataFrame]:
    """Disjoint and complete ``(train, test)``: the test part is the rows
    whose draw falls below ``test_fraction``."""
    is_test = uniform(seed, key) < F.lit(float(test_fraction))
    return df.where(~is_test), df.where(is_test)
