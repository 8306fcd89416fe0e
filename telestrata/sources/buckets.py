"""Stored tables in hash buckets, so that a small change rewrites a small part of a large table.

Rows lie in buckets by the hash of a key column. A merge reads and rewrites only the buckets that hold keys of the
changes; the new commit lists the other buckets' folders as they are. Choose so many buckets that one holds a few
hundred megabytes: a change then costs in proportion to the buckets it touches, not to the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telestrata.sources.files import TableExistsError, _fs, _next_snapshot_name, _publish, last_commit

BUCKET = "_bucket"


def _bucket_of(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def _write(df: DataFrame, table_path: str, key: str, count: int) -> tuple[str, list[str]]:
    """Write ``df`` as a new folder; its name and those of the buckets that have rows."""
    name = _next_snapshot_name(df.sparkSession, table_path)
    (df.withColumn(BUCKET, _bucket_of(key, count)).repartition(count, BUCKET)
     .write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{table_path}/{name}"))
    fs, folder = _fs(df.sparkSession, f"{table_path}/{name}")
    found = (status.getPath().getName() for status in fs.listStatus(folder))
    return name, [f"{name}/{part}" for part in found if part.startswith(f"{BUCKET}=")]


def create_bucketed_table(df: DataFrame, table_path: str, key: str, count: int = 16, state: dict | None = None) -> None:
    """Write a new table in ``count`` buckets by ``key``; ``read_stored`` reads it like any other."""
    if last_commit(df.sparkSession, table_path) is not None:
        raise TableExistsError(f"table already exists at {table_path}")
    name, parts = _write(df, table_path, key, count)
    _publish(df.sparkSession, table_path, name, parts, df.schema, {"buckets": [key, count]} | (state or {}))


def merge_into_buckets(changes: DataFrame, table_path: str, merge: Callable[[DataFrame, DataFrame], DataFrame],
                       state: dict | None = None) -> list[int]:
    """Replace the buckets that have keys of ``changes`` by ``merge(their rows, changes)``; returns their numbers.

    ``merge`` must return rows of the same keys and columns. Readers see the table before or after the whole merge.
    Entries of ``state`` are set together with the data, others stay.
    """
    spark, live = changes.sparkSession, last_commit(changes.sparkSession, table_path)
    key, count = live.state["buckets"]
    touched = sorted(r[0] for r in changes.select(_bucket_of(key, count)).distinct().collect())  # ``count`` at most
    if not touched:
        return touched
    number = lambda part: int(part.rpartition("=")[2])
    old = [f"{table_path}/{part}" for part in live.parts if number(part) in touched]
    rows = spark.read.schema(live.columns).parquet(*old) if old else spark.createDataFrame([], live.columns)
    name, parts = _write(merge(rows, changes), table_path, key, count)
    _publish(spark, table_path, name, [part for part in live.parts if number(part) not in touched] + parts, live.columns, live.state | (state or {}))
    return touched
