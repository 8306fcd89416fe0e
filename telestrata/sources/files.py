"""Stored tables with atomic commits, and lossless delimited text.

A stored table is a folder of data folders plus a ``_published`` folder with one file per commit::

    gold/subscriber_details/
        snapshot-000001-<id>/part-*.parquet
        snapshot-000002-<id>/part-*.parquet
        _published/snapshot-000001-<id>
        _published/snapshot-000002-<id>

The greatest commit is the live one. Its file lists the data folders that make up the table, the table's columns,
and a small state that changes together with the data, such as the change batches that it holds. It appears in one
step, after its data has been written completely, so

* create writes commit 1 and fails, touching nothing, when the table already exists;
* replace lists only its own folder; a failure while writing leaves the old table live and readable, and a job may
  replace the table it is reading (the old files stay in place);
* append lists all earlier folders and its own: readers see all of its rows or none, and no file is rewritten. A job
  that records in the state what it has appended can be run again after a stop without adding anything twice.

One job at a time may write to a table. Older folders are kept (they allow reading a table as it was); nothing here
deletes data. File operations go through the Hadoop ``FileSystem`` of the path, so local disks, HDFS and object
stores behave alike.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUBLISHED = "_published"


@dataclass(frozen=True)
class Commit:
    """What a stored table consists of at one time."""
    name: str
    parts: list[str]  # names of data folders, oldest first
    columns: T.StructType | None = None
    state: dict = field(default_factory=dict)


class SchemaChangeError(ValueError):
    """Raised by :func:`append_table` when a column's new type can't take, or give, all values of the old one."""


class TableExistsError(RuntimeError):
    """Raised by :func:`create_table` when the target already holds a table."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _published(spark: SparkSession, table_path: str) -> list[str]:
    fs, p = _fs(spark, f"{table_path}/{PUBLISHED}")
    if not fs.exists(p):
        return []
    names = (st.getPath().getName() for st in fs.listStatus(p))
    return sorted((name for name in names if not name.startswith(".")), key=lambda name: (_number(name), name))


def _number(snapshot_name: str) -> int:
    return int(snapshot_name.split("-")[1])


def _read_commit(spark: SparkSession, table_path: str, name: str) -> Commit:
    fs, p = _fs(spark, f"{table_path}/{PUBLISHED}/{name}")
    stream = fs.open(p)
    try:
        found = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8") or "{}")
    finally:
        stream.close()
    columns = found.get("columns")
    return Commit(name, found.get("parts", [name]), columns and T.StructType.fromJson(columns), found.get("state", {}))


def last_commit(spark: SparkSession, table_path: str) -> Commit | None:
    """The live commit of a stored table, or None if there is no table."""
    names = _published(spark, table_path)
    return _read_commit(spark, table_path, names[-1]) if names else None


def table_state(spark: SparkSession, table_path: str) -> dict:
    """The state that was committed with the table's data; empty if there is no table."""
    live = last_commit(spark, table_path)
    return live.state if live else {}


def current_snapshot(spark: SparkSession, table_path: str) -> str | None:
    """The folder that the last commit wrote, or None if there is no table. It is the whole table unless that was an append."""
    names = _published(spark, table_path)
    return f"{table_path}/{names[-1]}" if names else None


def snapshots(spark: SparkSession, table_path: str) -> list[str]:
    """All published snapshots of a stored table, oldest first."""
    return [f"{table_path}/{n}" for n in _published(spark, table_path)]


def table_history(spark: SparkSession, table_path: str) -> dict[str, Commit]:
    """All commits of a stored table by the folder that each wrote, oldest first."""
    return {f"{table_path}/{name}": _read_commit(spark, table_path, name) for name in _published(spark, table_path)}


def superseded_snapshots(spark: SparkSession, table_path: str, keep: int = 3) -> list[str]:
    """Folders that the newest ``keep`` commits don't use, oldest first; whoever frees their storage decides when."""
    names = _published(spark, table_path)
    kept = names[-keep:] if keep else []
    used = {part.split("/")[0] for name in kept for part in _read_commit(spark, table_path, name).parts}
    return [f"{table_path}/{name}" for name in names if name not in used]


def _next_snapshot_name(spark: SparkSession, table_path: str) -> str:
    names = _published(spark, table_path)
    seq = _number(names[-1]) + 1 if names else 1
    return f"snapshot-{seq:06d}-{uuid.uuid4().hex[:12]}"


def _publish(spark: SparkSession, table_path: str, snapshot_name: str, parts: list[str] | None = None,
             columns: T.StructType | None = None, state: dict | None = None) -> None:
    """Make a commit visible, in one step."""
    found = {"parts": [snapshot_name] if parts is None else parts, "columns": columns and columns.jsonValue(), "state": state or {}}
    fs, draft = _fs(spark, f"{table_path}/{PUBLISHED}/.{snapshot_name}")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(found).encode()))
    stream.close()
    if not fs.rename(draft, _fs(spark, f"{table_path}/{PUBLISHED}/{snapshot_name}")[1]):
        raise OSError(f"could not publish {snapshot_name} of {table_path}")


def read_stored(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table. Rows older than a column have NULL there."""
    live = last_commit(spark, table_path)
    if live is None:
        raise FileNotFoundError(f"no table at {table_path}")
    schema = schema or live.columns
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*(f"{table_path}/{part}" for part in live.parts)) if live.parts else spark.createDataFrame([], schema)


def create_table(df: DataFrame, table_path: str, partition_by: list[str] | None = None, state: dict | None = None) -> str:
    """Write a new table; raise :class:`TableExistsError` if ``table_path`` already holds one."""
    if current_snapshot(df.sparkSession, table_path) is not None:
        raise TableExistsError(f"table already exists at {table_path}")
    return _write_snapshot(df, table_path, partition_by, state=state)


def replace_table(df: DataFrame, table_path: str, partition_by: list[str] | None = None, state: dict | None = None,
                  index: Callable[[str], None] | None = None) -> str:
    """Write ``df`` as the table's new content, then make it live. Safe when ``df`` reads the same table.

    Entries of ``state`` are set together with the data, others stay. ``index`` is called with the new folder before it
    is live and may add subfolders whose names begin with an underscore, which readers of the table pass over.
    """
    return _write_snapshot(df, table_path, partition_by, state=table_state(df.sparkSession, table_path) | (state or {}), index=index)


def _write_snapshot(df: DataFrame, table_path: str, partition_by: list[str] | None, text: bool = False, before: list[str] = (),
                    columns: T.StructType | None = None, state: dict | None = None, index: Callable[[str], None] | None = None) -> str:
    """Write ``df`` to a new folder and publish it. ``index`` may add to the folder before that; the state lists such folders."""
    spark = df.sparkSession
    name = _next_snapshot_name(spark, table_path)
    if text:
        write_delimited(df, f"{table_path}/{name}")
    else:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{table_path}/{name}")
    if index:
        index(f"{table_path}/{name}")
        state = (state or {}) | {"indexed": [part for part in (state or {}).get("indexed", []) if part in before] + [name]}
    _publish(spark, table_path, name, [*before, name], columns or df.schema, state)
    return f"{table_path}/{name}"


def replace_text_table(df: DataFrame, table_path: str) -> str:
    """Like :func:`replace_table`, but the snapshot is lossless delimited text (a landing zone)."""
    return _write_snapshot(df, table_path, None, text=True)


def read_text_table(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """Read the live snapshot of a text table with declared types."""
    live = current_snapshot(spark, table_path)
    if live is None:
        raise FileNotFoundError(f"no table at {table_path}")
    return read_delimited(spark, live, schema)


# Types whose values all fit into a later one of the same row.
WIDER = (("tinyint", "smallint", "int", "bigint"), ("tinyint", "smallint", "int", "double"), ("float", "double"))


def _holds(wide: T.DataType, narrow: T.DataType) -> bool:
    """True if every value of type ``narrow`` is a value of type ``wide``."""
    if isinstance(wide, T.DecimalType) and isinstance(narrow, T.DecimalType):
        return wide.scale >= narrow.scale and wide.precision - wide.scale >= narrow.precision - narrow.scale
    names = narrow.simpleString(), wide.simpleString()
    return names[0] == names[1] or any(set(names) <= set(row) and row.index(names[0]) <= row.index(names[1]) for row in WIDER)


def merged_columns(old: T.StructType, new: T.StructType) -> T.StructType:
    """Columns of a table after rows with columns ``new`` are added: matched by name, each as wide as both need."""
    types = {f.name.lower(): f.dataType for f in new}
    merged = []
    for f in old:
        other = types.pop(f.name.lower(), f.dataType)
        if not _holds(f.dataType, other) and not _holds(other, f.dataType):
            raise SchemaChangeError(f"column {f.name} is {f.dataType.simpleString()}, which can't be merged with {other.simpleString()}")
        merged.append(T.StructField(f.name, f.dataType if _holds(f.dataType, other) else other))
    return T.StructType(merged + [T.StructField(f.name, f.dataType) for f in new if f.name.lower() in types])


def append_table(df: DataFrame, table_path: str, state: dict | None = None, index: Callable[[str], None] | None = None) -> str:
    """Add ``df``'s rows in one step (creating the table if absent), without rewriting any file; returns their folder.

    Columns are matched by name. New ones are added to the table, and a column becomes wider if the new rows need it;
    one that can't take both old and new values raises :class:`SchemaChangeError` and leaves the table as it was.
    Entries of ``state`` are set together with the data, others stay; ``index`` is as in :func:`replace_table`.
    """
    live = last_commit(df.sparkSession, table_path)
    if live is None:
        return _write_snapshot(df, table_path, None, state=state, index=index)
    columns = merged_columns(live.columns or read_stored(df.sparkSession, table_path).schema, df.schema)
    types = {f.name.lower(): f for f in columns}
    fitting = df.select([F.col(f"`{name}`").cast(types[name.lower()].dataType).alias(types[name.lower()].name) for name in df.columns])
    return _write_snapshot(fitting, table_path, None, before=live.parts, columns=columns, state=live.state | (state or {}), index=index)


# Options that make delimited text round-trip every value: NULL is written as \N, empty text is "", spaces are kept, and
# timestamps keep their microseconds. Backslashes and line breaks in texts are written as \s, \n and \r, so that each row is
# one line and several tasks can read one large file.
CSV_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ = {"enforceSchema": "false", "mode": "FAILFAST"}
CSV_ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))


def _replace_texts(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """``df`` with the first text of each pair replaced by the second in all text columns, pair after pair."""
    pairs = list(pairs)
    replaced = lambda name: reduce(lambda text, pair: F.replace(text, F.lit(pair[0]), F.lit(pair[1])), pairs, F.col(f"`{name}`"))
    return df.withColumns({f.name: replaced(f.name) for f in df.schema if isinstance(f.dataType, T.StringType)})


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed, delimited text to a new folder (fails if it exists)."""
    # a line of spaces alone would be skipped on reading
    quote_all = str(len(df.columns) == 1).lower()
    _replace_texts(df, CSV_ESCAPES).write.mode("errorifexists").options(**CSV_COMMON, quoteAll=quote_all).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed, delimited text written by :func:`write_delimited` with declared types."""
    lines = spark.read.schema(schema).options(**CSV_COMMON, **CSV_READ).csv(path)
    return _replace_texts(lines, [(written, text) for text, written in reversed(CSV_ESCAPES)])
