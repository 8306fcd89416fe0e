"""Streaming jobs over subscriber, address and complaint changes.

Every job reads its change table as a stream, keeps its progress (and any aggregation state) in a
checkpoint folder, and writes through ``foreachBatch`` into stored tables. Each micro-batch's write
is idempotent - a top-1 merge, a key replace, or an epoch folder that is written once - so a restart
after a failure replays at most the last micro-batch without double counting. Results do not depend
on arrival order or on how rows are split into micro-batches. By default a job processes what has
arrived and returns its result table; with ``processing_time`` it keeps running in the background
and the returned table is read at call time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestrata.functions import DEFAULT_UPDATE_TS, effective_time, norm_text, open_status, ts_literal
from telestrata.operators.versions import latest_per_key
from telestrata.plans.gold import check_lookups, gold_from_tables, revenue_report_of
from telestrata.plans.history import VERSION_TIEBREAK
from telestrata.plans.refresh import (
    ADDRESS_ORDER, ADDRESS_UPSERT_SQL, COMPACT_LATEST_SQL, address_versions, compact, widen_changes,
)
from telestrata.functions import desc_nulls_last
from telestrata.session import fresh_folder
from telestrata.sources.buckets import create_bucketed_table, merge_into_buckets
from telestrata.sources.files import create_table, current_snapshot, read_stored, replace_table
from telestrata.sources.streams import append_epoch, last_epoch, read_epochs, stream_parquet
from telestrata.tables import SUBSCRIBER_COLUMNS, TableSet


def _run(stream: DataFrame, handler, checkpoint: str, processing_time: str | None = None,
         output_mode: str = "append") -> None:
    """Run a ``foreachBatch`` query from ``checkpoint``.

    By default it processes everything available now and stops; with ``processing_time`` (for
    example ``"1 minute"``) it keeps running in the background (see ``spark.streams.active``).
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer.trigger(processingTime=processing_time).start()
        return
    writer.trigger(availableNow=True).start().awaitTermination()


def _lake(spark: SparkSession, lake_path: str | None) -> str:
    return (lake_path or fresh_folder(spark, "stream-lake")).rstrip("/")


# --------------------------------------------------------------------------- latest subscriber

def _subscriber_order():
    return desc_nulls_last(["_t", "batch_id", *VERSION_TIEBREAK])


def merge_latest_subscribers(state: DataFrame, changes: DataFrame) -> DataFrame:
    """New current state: unchanged rows of ``state`` plus, for subscribers in ``changes``, the top-1
    over their current row and their new change rows (newest time, batch, then columns)."""
    touched = changes.select("sid").distinct()
    rows = (state.join(touched, "sid", "left_semi").select(*SUBSCRIBER_COLUMNS, "batch_id")
            .unionByName(changes.select(*SUBSCRIBER_COLUMNS, "batch_id")))
    winners = latest_per_key(rows.withColumn("_t", effective_time()), ["sid"], _subscriber_order()).drop("_t")
    return state.join(touched, "sid", "left_anti").select(*SUBSCRIBER_COLUMNS, "batch_id").unionByName(winners)


def stream_latest_subscriber(spark: SparkSession, root: str, lake_path: str | None = None,
                             max_files_per_trigger: int | None = None,
                             processing_time: str | None = None, buckets: int = 16) -> DataFrame:
    """Keep a current-state subscriber table up to date from the streamed change rows.

    The table lies in ``buckets`` hash buckets; a micro-batch rewrites those that hold its subscribers.
    """
    lake = _lake(spark, lake_path)
    state_path = f"{lake}/current/subscriber"
    if current_snapshot(spark, state_path) is None:
        create_bucketed_table(TableSet(spark, root).subscriber.select(*SUBSCRIBER_COLUMNS, F.lit(0).alias("batch_id")),
                              state_path, "sid", buckets)

    def upsert(batch: DataFrame, epoch: int) -> None:
        merge_into_buckets(batch, state_path, merge_latest_subscribers)

    _run(stream_parquet(spark, root, "delta_subscriber", max_files_per_trigger), upsert,
         f"{lake}/_checkpoints/latest_subscriber", processing_time)
    return read_stored(spark, state_path).select(*SUBSCRIBER_COLUMNS)


# --------------------------------------------------------------------------- address upsert

def merge_addresses(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Unchanged addresses plus, for changed ones, the winner over their current row and new rows."""
    touched = changes.select("add_id").distinct()
    rows = (state.join(touched, "add_id", "left_semi").select("add_id", "street", "ct_id", "batch_id")
            .unionByName(changes.select("add_id", "street", "ct_id", "batch_id")))
    winners = latest_per_key(rows, ["add_id"], desc_nulls_last(ADDRESS_ORDER))
    return state.join(touched, "add_id", "left_anti").select("add_id", "street", "ct_id", "batch_id").unionByName(winners)


def stream_address_upsert(spark: SparkSession, root: str, lake_path: str | None = None,
                          max_files_per_trigger: int | None = None,
                          processing_time: str | None = None, buckets: int = 16) -> DataFrame:
    """Apply streamed address change rows to the silver address table.

    The table lies in ``buckets`` hash buckets; a micro-batch rewrites those that hold its addresses.
    """
    lake = _lake(spark, lake_path)
    state_path = f"{lake}/silver/address"
    if current_snapshot(spark, state_path) is None:
        create_bucketed_table(TableSet(spark, root).address.select("add_id", "street", "ct_id", F.lit(0).alias("batch_id")),
                              state_path, "add_id", buckets)

    def upsert(batch: DataFrame, epoch: int) -> None:
        merge_into_buckets(batch, state_path, merge_addresses)

    _run(stream_parquet(spark, root, "delta_address", max_files_per_trigger), upsert,
         f"{lake}/_checkpoints/address_upsert", processing_time)
    return read_stored(spark, state_path).select("add_id", "street", "ct_id")


# --------------------------------------------------------------------------- complaint day counts

def stream_complaint_daily_counts(spark: SparkSession, root: str, lake_path: str | None = None,
                                  max_files_per_trigger: int | None = None,
                                  processing_time: str | None = None) -> DataFrame:
    """Complaints and open complaints per day and topic, counted as complaints stream in.

    A streaming aggregation in update mode keeps one state row per (day, topic); no watermark drops
    late rows, and the state stays bounded by days x topics. Each micro-batch replaces the changed
    keys of the stored result.
    """
    lake = _lake(spark, lake_path)
    out_path = f"{lake}/platinum/complaint_daily_counts"
    c = stream_parquet(spark, root, "complaint", max_files_per_trigger).where(F.col("sys_cre_date").isNotNull())
    counts = (c.groupBy(F.col("sys_cre_date").cast("date").alias("day"), norm_text("regarding").alias("regarding"))
              .agg(F.count(F.lit(1)).alias("complaints"), F.count_if(open_status()).alias("open")))

    def upsert(batch: DataFrame, epoch: int) -> None:
        if current_snapshot(spark, out_path) is None:
            create_table(batch, out_path)
            return
        old = read_stored(spark, out_path)
        keep = old.join(batch.select("day", "regarding"),
                        old["day"].eqNullSafe(batch["day"]) & old["regarding"].eqNullSafe(batch["regarding"]),
                        "left_anti")
        replace_table(keep.unionByName(batch), out_path)

    _run(counts, upsert, f"{lake}/_checkpoints/complaint_daily_counts", processing_time, output_mode="update")
    if current_snapshot(spark, out_path) is None:
        return spark.createDataFrame([], "day date, regarding string, complaints bigint, open bigint")
    return read_stored(spark, out_path)


# --------------------------------------------------------------------------- change quarantine

def change_verdicts(changes: DataFrame) -> DataFrame:
    """Verdict and first failing rule of each change row."""
    upd, cre = F.col("sys_upd_date"), F.col("sys_cre_date")
    reason = (F.when(upd.isNull(), "no_update_time")
              .when(upd < ts_literal(DEFAULT_UPDATE_TS), "update_before_1970")
              .when(cre.isNotNull() & (cre > upd), "update_before_create")
              .when(~F.coalesce(F.col("active_flag").isin("A", "I", "S"), F.lit(False)), "bad_flag"))
    return changes.withColumn("reason", reason).withColumn(
        "verdict", F.when(F.col("reason").isNull(), "pass").otherwise("quarantine"))


def stream_change_quarantine(spark: SparkSession, root: str, lake_path: str | None = None,
                             max_files_per_trigger: int | None = None,
                             processing_time: str | None = None) -> DataFrame:
    """Validate streamed change rows: good rows go downstream, bad ones to quarantine with a reason."""
    lake = _lake(spark, lake_path)
    passed, quarantined = f"{lake}/silver/delta_subscriber_passed", f"{lake}/quarantine/delta_subscriber"

    def route(batch: DataFrame, epoch: int) -> None:
        v = change_verdicts(batch).persist()
        append_epoch(v.where(F.col("verdict") == "pass").drop("verdict", "reason"), passed, epoch)
        append_epoch(v.where(F.col("verdict") == "quarantine").drop("verdict"), quarantined, epoch)
        v.unpersist()

    stream = stream_parquet(spark, root, "delta_subscriber", max_files_per_trigger)
    _run(stream, route, f"{lake}/_checkpoints/change_quarantine", processing_time)
    empty = spark.createDataFrame([], stream.schema)
    good = read_epochs(spark, passed, empty).select(
        "sid", "batch_id", "sys_upd_date", F.lit("pass").alias("verdict"), F.lit(None).cast("string").alias("reason"))
    bad = read_epochs(spark, quarantined, empty.withColumn("reason", F.lit(None).cast("string"))).select(
        "sid", "batch_id", "sys_upd_date", F.lit("quarantine").alias("verdict"), "reason")
    return good.unionByName(bad)


# --------------------------------------------------------------------------- revenue report

_ENVELOPE = ("kind string, sid bigint, name string, mob bigint, email string, add_id string, "
             "sys_cre_date timestamp_ntz, sys_upd_date timestamp_ntz, active_flag string, "
             "prepaid_plan_id string, postpaid_plan_id string, street string, ct_id string, batch_id int")


def _envelope(df: DataFrame, kind: str) -> DataFrame:
    cols = []
    for field in _ENVELOPE.split(", "):
        name, dtype = field.split(" ")
        if name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def _report_delta(report: DataFrame, sign: int) -> DataFrame:
    return report.select("Country", (F.col("total_subscriber") * sign).alias("total_subscriber"),
                         (F.col("total_revenue") * sign).alias("total_revenue"))


def stream_revenue_report(spark: SparkSession, root: str, lake_path: str | None = None,
                          max_files_per_trigger: int | None = None,
                          processing_time: str | None = None) -> DataFrame:
    """Maintain the per-country revenue report while subscriber and address changes stream in.

    State kept in the lake: a log of both change streams (one epoch folder per micro-batch, written
    once), the current compacted gold table and the report. Each micro-batch touches only the
    *affected* subscribers - those in the batch plus those with any version at an address the
    batch changes - recomputing each one's newest version from its full history, widened against the
    address version of every row's batch. An address change arriving after the subscriber rows it
    affects is therefore still applied exactly. The report is updated by subtracting the affected
    subscribers' old rows and adding their new ones, so a subscriber that moves country or turns
    inactive leaves its old row; changed report rows are appended to an update log.
    """
    t = TableSet(spark, root)
    check_lookups(t)
    lake = _lake(spark, lake_path)
    log_path, gold_path = f"{lake}/bronze/change_log", f"{lake}/gold/subscriber_details"
    report_path, updates_path = f"{lake}/platinum/revenue_report", f"{lake}/platinum/revenue_report_updates"
    empty_log = spark.createDataFrame([], _ENVELOPE)
    # gold and report change together: a micro-batch starts from the pair that the one before it committed,
    # so one that was stopped half-way starts over from the same state
    commits_path = f"{lake}/_state/revenue_report"

    def commit(gold_snapshot: str, report_snapshot: str, epoch: int) -> None:
        append_epoch(spark.createDataFrame([(gold_snapshot, report_snapshot)], "gold string, report string"), commits_path, epoch)

    if last_epoch(spark, commits_path, 1 << 62) is None:
        first = replace_table(compact(gold_from_tables(t)), gold_path)
        commit(first, replace_table(revenue_report_of(spark.read.parquet(first)), report_path), 0)
    base = t.subscriber.select(*SUBSCRIBER_COLUMNS, F.lit(0).alias("batch_id"))

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        append_epoch(batch, log_path, epoch)
        log = read_epochs(spark, log_path, empty_log)
        history = base.unionByName(log.where(F.col("kind") == "subscriber").select(*SUBSCRIBER_COLUMNS, "batch_id"))
        moved = batch.where(F.col("kind") == "address").select("add_id").distinct()
        affected = (batch.where(F.col("kind") == "subscriber").select("sid")
                    .unionByName(history.join(moved, "add_id", "left_semi").select("sid")).distinct())
        versions = history.join(affected, "sid", "left_semi")
        needed = versions.select("add_id").where(F.col("add_id").isNotNull()).distinct()
        addr_log = log.where(F.col("kind") == "address").select("add_id", "street", "ct_id", "batch_id")
        addr_versions = address_versions(t.address.join(needed, "add_id", "left_semi"),
                                         addr_log.join(needed, "add_id", "left_semi"))
        widened = widen_changes(versions, addr_versions, t.city, t.country, t.plan_prepaid, t.plan_postpaid)
        # used by both the gold rewrite and the report delta; kept for this micro-batch only
        new_rows = compact(widened.drop("batch_id")).persist()
        affected = affected.persist()
        gold, old_report = (spark.read.parquet(path) for path in last_epoch(spark, commits_path, epoch + 1).first())
        old_rows = gold.join(affected.withColumnRenamed("sid", "subscriberid"), "subscriberid", "left_semi")
        report = (old_report.unionByName(_report_delta(revenue_report_of(old_rows), -1))
                  .unionByName(_report_delta(revenue_report_of(new_rows), 1))
                  .groupBy("Country")
                  .agg(F.sum("total_subscriber").cast("bigint").alias("total_subscriber"),
                       F.sum("total_revenue").cast("decimal(20,0)").alias("total_revenue"))
                  .where(F.col("total_subscriber") > 0))
        kept = gold.join(affected.withColumnRenamed("sid", "subscriberid"), "subscriberid", "left_anti")
        new_gold_path = replace_table(kept.unionByName(new_rows), gold_path)
        new_report_path = replace_table(report, report_path)
        new_report = spark.read.parquet(new_report_path)
        changed = new_report.join(old_report, [new_report[c].eqNullSafe(old_report[c]) for c in new_report.columns],
                                  "left_anti")
        removed = old_report.join(new_report, old_report["Country"].eqNullSafe(new_report["Country"]), "left_anti").select(
            "Country", F.lit(0).cast("bigint").alias("total_subscriber"),
            F.lit(0).cast("decimal(20,0)").alias("total_revenue"))
        append_epoch(changed.unionByName(removed).withColumn("epoch", F.lit(epoch)), updates_path, epoch)
        commit(new_gold_path, new_report_path, epoch + 1)
        for df in (new_rows, affected, batch):
            df.unpersist()

    stream = (_envelope(stream_parquet(spark, root, "delta_subscriber", max_files_per_trigger), "subscriber")
              .unionByName(_envelope(stream_parquet(spark, root, "delta_address", max_files_per_trigger), "address")))
    _run(stream, apply, f"{lake}/_checkpoints/revenue_report", processing_time)
    return read_stored(spark, report_path)


# ---------------------------------------------------------------------------------------------
# The final results in plain SQL over the source tables.

STREAM_LATEST_SUBSCRIBER_SQL = """
WITH raw AS (SELECT *, 0 AS batch_id FROM subscriber UNION ALL SELECT * FROM delta_subscriber),
r AS (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY coalesce(sys_upd_date, TIMESTAMP '1970-01-01') DESC,
             batch_id DESC, name DESC NULLS LAST, mob DESC NULLS LAST, email DESC NULLS LAST, add_id DESC NULLS LAST,
             active_flag DESC NULLS LAST, prepaid_plan_id DESC NULLS LAST, postpaid_plan_id DESC NULLS LAST,
             sys_cre_date DESC NULLS LAST) AS rn FROM raw)
SELECT sid, name, mob, email, add_id, sys_cre_date, sys_upd_date, active_flag, prepaid_plan_id, postpaid_plan_id
FROM r WHERE rn = 1
"""

STREAM_COMPLAINT_DAILY_COUNTS_SQL = """
SELECT CAST(sys_cre_date AS DATE) AS day, lower(trim(regarding)) AS regarding, count(*) AS complaints,
       count(*) FILTER (WHERE lower(trim(status)) IN ('open', 'checking')) AS open
FROM complaint WHERE sys_cre_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_CHANGE_QUARANTINE_SQL = """
SELECT sid, batch_id, sys_upd_date,
       CASE WHEN r IS NULL THEN 'pass' ELSE 'quarantine' END AS verdict, r AS reason
FROM (SELECT *, CASE WHEN sys_upd_date IS NULL THEN 'no_update_time'
                     WHEN sys_upd_date < TIMESTAMP '1970-01-01' THEN 'update_before_1970'
                     WHEN sys_cre_date IS NOT NULL AND sys_cre_date > sys_upd_date THEN 'update_before_create'
                     WHEN active_flag IS NULL OR active_flag NOT IN ('A', 'I', 'S') THEN 'bad_flag' END AS r
      FROM delta_subscriber)
"""

STREAM_REVENUE_REPORT_SQL = f"""
WITH g AS ({COMPACT_LATEST_SQL})
SELECT country AS Country, count(*) AS total_subscriber, sum(coalesce(pre_amount, pos_amount, 0)) AS total_revenue
FROM g WHERE active_flag = 'A' GROUP BY country
"""

STREAM_ADDRESS_UPSERT_SQL = ADDRESS_UPSERT_SQL
