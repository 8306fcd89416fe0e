"""Streaming sources and idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telestrata.sources.files import _fs, create_table, current_snapshot, TableExistsError


def stream_parquet(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` stored as ``{root}/{name}.parquet`` (a folder of files, or one file).

    New files dropped into the folder are picked up by later micro-batches.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    # a single file: address it through a one-file pattern under its folder
    return reader.option("basePath", root).parquet(f"{root.rstrip('/')}/{name}.parqu[e]t")


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def append_epoch(df: DataFrame, table_path: str, epoch: int) -> bool:
    """Write one micro-batch's rows as epoch ``epoch`` of a table; a replayed epoch is skipped.

    Returns False when the epoch had already been written (exactly-once output on restart).
    """
    try:
        create_table(df, f"{table_path}/epoch-{epoch:012d}")
        return True
    except TableExistsError:
        return False


def read_epochs(spark: SparkSession, table_path: str, empty: DataFrame) -> DataFrame:
    """All epochs of a table written by :func:`append_epoch`, or ``empty`` if none."""
    fs, p = _fs(spark, table_path)
    if not fs.exists(p):
        return empty
    paths = [current_snapshot(spark, f"{table_path}/{st.getPath().getName()}") for st in fs.listStatus(p)
             if st.getPath().getName().startswith("epoch-")]
    paths = [x for x in paths if x]
    if not paths:
        return empty
    return spark.read.schema(empty.schema).parquet(*paths)


def last_epoch(spark: SparkSession, table_path: str, before: int) -> DataFrame | None:
    """The rows of the latest epoch that is smaller than ``before``, or None."""
    fs, p = _fs(spark, table_path)
    names = sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []
    for name in reversed(names):
        if name.startswith("epoch-") and int(name.split("-")[1]) < before:
            snapshot = current_snapshot(spark, f"{table_path}/{name}")
            if snapshot:
                return spark.read.parquet(snapshot)
    return None
