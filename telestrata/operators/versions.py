"""Row versions: ranking, newest-per-key selection and validity intervals.

Top-1 per key is written as ``row_number() = 1`` over a key window. Spark plans this with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one row per key and a hot
key does not flood one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_versions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  name: str = "rn") -> DataFrame:
    """Add ``name`` = 1, 2, ... per key in ``order`` (row_number, so ties get distinct numbers)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (typically newest first), whole."""
    return rank_versions(df, keys, order, "__rn").where(F.col("__rn") == 1).drop("__rn")


def first_version_batch(df: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Collapse rows equal in every column but ``batch_col`` to one, keeping the smallest batch.

    The aggregate hashes on all columns, so a key with many versions still spreads across tasks.
    """
    cols = [c for c in df.columns if c != batch_col]
    return df.groupBy(*cols).agg(F.min(batch_col).alias(batch_col)).select(*df.columns)


def validity_intervals(df: DataFrame, keys: Sequence[str], time_col: str, order: Sequence[Column],
                       start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Attach ``[start, end)`` validity per version: ``end`` is the next version's time (NULL if newest)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(start, F.col(time_col)).withColumn(end, F.lead(time_col).over(w))
