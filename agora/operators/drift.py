"""How the share of each term changes from a group's previous period to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.joins import join_null_safe


def term_drift(docs: DataFrame, vocab: DataFrame, group: str, period: str, date: str, terms_col: str = "kept") -> DataFrame:
    """``(group, period, term, previous_period, previous_share, share, change)``.

    Periods follow one another by their first ``date`` in all of ``docs``, ties by
    name.  A group's previous period is its latest earlier one with documents, so
    periods it sat out are skipped; its first has no rows.  Null is a group too.

    Each count is sent to its own period and to the group's next one, where
    both meet in one aggregation.
    """
    totals = docs.groupBy(group, period).agg(F.sum(F.size(terms_col)).alias("total"))
    first = docs.groupBy(period).agg(F.min(date).alias("first"))
    order = Window.partitionBy(group).orderBy("first", period)  # one row a group and period
    steps = totals.join(first, period).select(
        group, period, "total", F.lead(period).over(order).alias("next_period"),
        F.lag(period).over(order).alias("previous_period"), F.lag("total").over(order).alias("previous_total"))
    used = (docs.select(group, period, F.explode(terms_col).alias("term")).join(F.broadcast(vocab.select("term")), "term")
            .groupBy(group, period, "term").agg(F.count("*").alias("n")))
    used = join_null_safe(used, steps.select(group, period, "next_period"), [group, period])
    both = used.select(group, period, "term", "n", F.lit(0).alias("earlier")).union(
        used.where("next_period is not null").select(group, F.col("next_period").alias(period), "term", F.lit(0), "n"))
    counts = both.groupBy(group, period, "term").agg(F.sum("n").alias("n"), F.sum("earlier").alias("earlier"))
    found = join_null_safe(counts, steps.where("previous_period is not null").drop("next_period"), [group, period])
    share, previous = F.col("n") / F.col("total"), F.col("earlier") / F.col("previous_total")
    return found.select(group, period, "term", "previous_period", previous.alias("previous_share"), share.alias("share"),
                        (share - previous).alias("change"))
