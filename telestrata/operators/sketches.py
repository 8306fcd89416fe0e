"""Mergeable frequency summaries (Misra-Gries) for heavy-hitter detection in bounded memory.

Each task folds its rows, one Arrow batch at a time, into at most ``k`` counters; the per-task
summaries (at most ``k`` rows each) are merged with one aggregate and reduced again to ``k``
counters. Every estimate undercounts its key by at most ``N / (k + 1)`` for ``N`` rows in total.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from all and drop non-positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def misra_gries(df: DataFrame, key: str, k: int) -> tuple[DataFrame, DataFrame]:
    """(summary with columns key/est, single-row total N) over the non-NULL values of ``key``."""
    key_type = df.schema[key].dataType.simpleString()

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for b in batches:
            vals = b[key].dropna()
            total += len(vals)
            counters = _reduce(counters.add(vals.value_counts(), fill_value=0), k)
        out = pd.DataFrame({key: counters.index, "est": counters.values.astype("int64"), "n": 0})
        yield pd.concat([out, pd.DataFrame({key: [None], "est": [0], "n": [total]})], ignore_index=True)

    parts = df.select(key).mapInPandas(fold, f"{key} {key_type}, est long, n long")
    parts = parts.persist()
    total = parts.agg(F.sum("n").alias("n"))
    merged = parts.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("est").alias("est"))
    cut_rows = merged.select("est").orderBy(F.desc("est")).limit(k + 1).collect()
    cut = cut_rows[-1][0] if len(cut_rows) > k else 0
    summary = merged.select(key, (F.col("est") - F.lit(cut)).alias("est")).where(F.col("est") > 0)
    return summary, total
