"""Top-k with ties, without a global window.

A window without a partition key runs in a single task. Instead the k-th best score is found with a
bounded top-k (each task keeps k rows, one merge), rows scoring at least that much are kept, and
the rank (1 + number of rows scoring strictly more) comes from a histogram of the kept scores, which
has at most k distinct values and is therefore safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, score: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``score`` is among the k greatest, ties at the cut included, with their rank."""
    cut = df.select(score).where(F.col(score).isNotNull()).orderBy(F.desc(score)).limit(k).agg(F.min(score)).first()[0]
    if cut is None:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    kept = df.where(F.col(score) >= cut)
    hist = kept.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(score, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col))
    return kept.join(F.broadcast(ranks), score)
