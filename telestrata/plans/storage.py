"""Landing and storage jobs: bronze text snapshots, safe table writes and SQL registration."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestrata.plans.refresh import upsert_addresses
from telestrata.session import fresh_folder
from telestrata.sources.files import (
    TableExistsError, append_table, create_table, last_commit, read_delimited, read_stored,
    read_text_table, replace_table, replace_text_table, superseded_snapshots as older_snapshots, table_history, write_delimited,
)
from telestrata.sources.ordered import write_ordered
from telestrata.tables import SOURCE_TABLES, SPECS, SUBSCRIBER_COLUMNS, SUBSCRIBER_SCHEMA, TableSet


def default_load_id() -> str:
    """A load id of the current UTC minute, like 20260101T0200."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M")


def land_tables(frames: dict[str, DataFrame], bronze_path: str, load_id: str, parallel: int = 4) -> DataFrame:
    """Land each source DataFrame untransformed as text under ``{bronze}/{table}/load_id={id}``.

    Tables are landed by up to ``parallel`` concurrent Spark jobs, so small code lists do not wait
    behind the large tables. Rerunning a load id publishes a new snapshot of that load only; other
    loads are untouched. Returns, per table, the rows and distinct keys read back from the landed
    text with the declared types - a check that landing lost nothing.
    """
    def land(item: tuple[str, DataFrame]) -> DataFrame:
        name, df = item
        spec = SPECS[name]
        path = f"{bronze_path.rstrip('/')}/{name}/load_id={load_id}"
        replace_text_table(df.select(*spec.columns), path)
        back = read_text_table(df.sparkSession, path, spec.schema)
        return (back.agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(spec.key).alias("key_count"))
                .select(F.lit(name).alias("table_name"), "row_count", "key_count"))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(land, frames.items()))
    return reduce(lambda a, b: a.unionByName(b), counts)


def source_to_bronze(spark: SparkSession, root: str, load_id: str | None = None,
                     bronze_path: str | None = None) -> DataFrame:
    """Land a full text snapshot of the eight source tables under one load id."""
    t = TableSet(spark, root)
    bronze = bronze_path or fresh_folder(spark, "bronze")
    return land_tables({n: t.get(n) for n in SOURCE_TABLES}, bronze, load_id or default_load_id())


def csv_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write subscriber as headed delimited text to a fresh folder and read it back typed."""
    target = path or fresh_folder(spark, "csv")
    write_delimited(TableSet(spark, root).subscriber.select(*SUBSCRIBER_COLUMNS), target)
    return read_delimited(spark, target, SUBSCRIBER_SCHEMA)


def parquet_create_once(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Create a complaint table; a second create on the same path must fail and change nothing."""
    target = path or fresh_folder(spark, "table")
    complaint = TableSet(spark, root).complaint
    create_table(complaint, target)
    try:
        create_table(complaint, target)
    except TableExistsError:
        pass
    else:
        raise AssertionError("a second create on an existing table did not fail")
    return read_stored(spark, target)


def parquet_append_batch(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store subscriber, append every change row (without its batch id) and read the table back."""
    t = TableSet(spark, root)
    target = path or fresh_folder(spark, "table")
    create_table(t.subscriber.select(*SUBSCRIBER_COLUMNS), target)
    append_table(t.delta_subscriber.select(*SUBSCRIBER_COLUMNS), target)
    return read_stored(spark, target)


def staged_overwrite(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store subscriber, then replace it with its active rows computed from the stored files."""
    target = path or fresh_folder(spark, "table")
    create_table(TableSet(spark, root).subscriber, target)
    replace_table(read_stored(spark, target).where(F.col("active_flag") == "A"), target)
    return read_stored(spark, target)


def complaint_lookup_table(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Store complaints so that both a subscriber's complaints and those of a day lie in few of the files.

    ``read_between`` in ``sources/ordered.py`` searches the table by ``sid`` or ``sys_cre_date``. A rerun replaces it.
    """
    path = table_path or f"{fresh_folder(spark, 'lake')}/silver/complaint_lookup"
    write_ordered(TableSet(spark, root).complaint, path, ["sid", "sys_cre_date"])
    return read_stored(spark, path)


def superseded_snapshots(spark: SparkSession, root: str, keep: int = 3, path: str | None = None) -> DataFrame:
    """Stored copies of the silver address table that are older than its newest ``keep``.

    The table is stored as given, then replaced once for each address change batch, in order. Nothing is deleted: the
    list tells whoever frees storage what may go.
    """
    t = TableSet(spark, root)
    target = path or f"{fresh_folder(spark, 'lake')}/silver/address"
    replace_table(t.address, target, state={"last_batch": None})
    for batch in sorted(r[0] for r in t.delta_address.select("batch_id").distinct().collect() if r[0] is not None):
        changes = t.delta_address.where(F.col("batch_id") == batch)
        replace_table(upsert_addresses(read_stored(spark, target), changes), target, state={"last_batch": batch})
    states = {path: (number, commit.state["last_batch"]) for number, (path, commit) in enumerate(table_history(spark, target).items(), 1)}
    rows = [(*states[p], spark.read.parquet(p).count(), p) for p in older_snapshots(spark, target, keep)]
    return spark.createDataFrame(rows, "snapshot_no int, last_batch int, row_count long, path string")


def register_table(spark: SparkSession, database: str, name: str, table_path: str,
                   database_location: str | None = None) -> None:
    """Point SQL name ``database.name`` at the live snapshot of a stored table and refresh it.

    Call again after the table is replaced: the name then reads the new snapshot. A database that
    does not exist yet is created at ``database_location`` (default: the session's warehouse).
    """
    parts = last_commit(spark, table_path).parts
    if len(parts) > 1:
        raise ValueError(f"{table_path} has appended parts; a name can only point to a table that was replaced since")
    live = f"{table_path}/{parts[0]}"
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    full = f"{database}.{name}"
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{full} is a managed table; refusing to repoint it")
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{live}'")
        spark.catalog.refreshTable(full)
    else:
        spark.catalog.createTable(full, path=live, source="parquet")


def register_tables(spark: SparkSession, root: str, database: str = "silver",
                    lake_path: str | None = None) -> DataFrame:
    """Store the eight source tables as a silver layer, register each by name and list them."""
    t = TableSet(spark, root)
    lake = (lake_path or fresh_folder(spark, "lake")).rstrip("/")
    listing = []
    for name in SOURCE_TABLES:
        path = f"{lake}/{database}/{name}"
        replace_table(t.get(name), path)
        register_table(spark, database, name, path, f"{lake}/_catalog/{database}.db")
        n_cols = len(spark.catalog.listColumns(f"{database}.{name}"))
        listing.append(spark.sql(f"SELECT count(*) AS row_count FROM {database}.{name}").select(
            F.lit(database).alias("database_name"), F.lit(name).alias("table_name"), "row_count",
            F.lit(n_cols).cast("int").alias("column_count")))
    return reduce(lambda a, b: a.unionByName(b), listing)


# ---------------------------------------------------------------------------------------------
# The same results in plain SQL over the source tables.

SOURCE_TO_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, count(DISTINCT {SPECS[n].key}) AS key_count FROM {n}"
    for n in SOURCE_TABLES)

COMPLAINT_LOOKUP_TABLE_SQL = "SELECT * FROM complaint"

CSV_ROUND_TRIP_SQL = f"SELECT {', '.join(SUBSCRIBER_COLUMNS)} FROM subscriber"

PARQUET_CREATE_ONCE_SQL = "SELECT * FROM complaint"

PARQUET_APPEND_BATCH_SQL = (f"SELECT {', '.join(SUBSCRIBER_COLUMNS)} FROM subscriber UNION ALL "
                            f"SELECT {', '.join(SUBSCRIBER_COLUMNS)} FROM delta_subscriber")

STAGED_OVERWRITE_SQL = "SELECT * FROM subscriber WHERE active_flag = 'A'"

REGISTER_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT 'silver' AS database_name, '{n}' AS table_name, count(*) AS row_count, "
    f"{len(SPECS[n].columns)} AS column_count FROM {n}" for n in SOURCE_TABLES)
