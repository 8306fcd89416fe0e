"""Stored tables whose files serve searches on any of several columns.

Sorting a table by one column helps searches on that column alone. Here rows are ordered along a curve that visits all
columns' ranges in turn (a Z-order), so each file holds a small range of every column. The range of each file is kept beside
the data, and a search reads only the files whose range it meets.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telestrata.functions import ts_literal
from telestrata.sources.files import last_commit, replace_table

# Each column is cut into 2^6 ranges of about equally many rows.
RANGE_BITS = 6
MIN_FILES = 64
ROWS_PER_FILE = 4_000_000
RANGES = "_ranges"


def _as_number(df: DataFrame, name: str) -> Column:
    """A column of integers or of zone-less times as bigint, in the same order."""
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01 00:00:00"), F.col(name))
    return F.col(name).cast("bigint")


def _place_on_curve(df: DataFrame, columns: list[str]) -> Column:
    """A row's place on the curve: the bits of its range in each column, taken in turn. NULL lies in the lowest range."""
    shares = [i / 2 ** RANGE_BITS for i in range(1, 2 ** RANGE_BITS)]
    bounds = df.agg(*[F.percentile_approx(_as_number(df, c), shares).alias(c) for c in columns]).first()
    place = F.lit(0)
    for turn, c in enumerate(columns):
        below = [F.when(_as_number(df, c) > bound, 1).otherwise(0) for bound in sorted(set(bounds[c] or []))]
        number = reduce(lambda a, b: a + b, below, F.lit(0))
        for bit in range(RANGE_BITS):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(columns) + turn)
    return place


def write_ordered(df: DataFrame, table_path: str, columns: list[str], files: int | None = None) -> None:
    """Replace the stored table by ``df``, with files that each hold a small range of every one of ``columns``.

    The columns hold integers or zone-less times, and NULL. ``files`` grows with the table if it isn't given. ``read_stored``
    reads the table like any other.
    """
    files = files or max(MIN_FILES, math.ceil(df.count() / ROWS_PER_FILE))

    def keep_ranges(folder: str) -> None:
        stored = df.sparkSession.read.parquet(folder)
        ends = [end(c).alias(f"{name}_{c}") for c in columns for name, end in (("min", F.min), ("max", F.max))]
        stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(*ends).coalesce(1).write.parquet(f"{folder}/{RANGES}")

    placed = df.withColumn("_place", _place_on_curve(df, columns)).repartitionByRange(files, "_place", *columns)
    replace_table(placed.sortWithinPartitions("_place", *columns).drop("_place"), table_path, index=keep_ranges)


def files_between(spark: SparkSession, table_path: str, column: str, low, high) -> list[str]:
    """Paths that may hold rows with ``low <= column <= high``; folders without kept ranges are named whole."""
    live = last_commit(spark, table_path)
    indexed = [part for part in live.parts if part in live.state.get("indexed", [])]
    found = [f"{table_path}/{part}" for part in live.parts if part not in indexed]
    for part in indexed:
        ranges = spark.read.parquet(f"{table_path}/{part}/{RANGES}")
        kind = ranges.schema[f"min_{column}"].dataType
        met = (F.col(f"min_{column}") <= F.lit(str(high)).cast(kind)) & (F.col(f"max_{column}") >= F.lit(str(low)).cast(kind))
        found += [f"{table_path}/{part}/{r[0]}" for r in ranges.where(met).select("file").collect()]
    return found


def read_between(spark: SparkSession, table_path: str, column: str, low, high) -> DataFrame:
    """The stored table's rows with ``low <= column <= high``, from the files that may hold such rows."""
    live, paths = last_commit(spark, table_path), files_between(spark, table_path, column, low, high)
    rows = spark.read.schema(live.columns).parquet(*paths) if paths else spark.createDataFrame([], live.columns)
    kind = live.columns[column].dataType
    return rows.where(F.col(column).between(F.lit(str(low)).cast(kind), F.lit(str(high)).cast(kind)))
