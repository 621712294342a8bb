"""Broadcast a join side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(side: DataFrame, most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``side`` with a broadcast hint if it has at most ``most`` rows, which
    should be short; else unchanged, for Spark to shuffle.  Pass a written or
    checkpointed table, as its rows are counted."""
    return F.broadcast(side) if side.limit(most + 1).count() <= most else side
