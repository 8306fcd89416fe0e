import os
import shutil

import pytest
from pyspark.sql import functions as F

from telestrata.plans.refresh import ADDRESS_UPSERT_SQL
from telestrata.session import fresh_folder
from telestrata.streaming import jobs
from telestrata.streaming.jobs import (
    STREAM_CHANGE_QUARANTINE_SQL as QUARANTINE_SQL, STREAM_COMPLAINT_DAILY_COUNTS_SQL as DAILY_SQL,
    STREAM_LATEST_SUBSCRIBER_SQL as LATEST_SQL, STREAM_REVENUE_REPORT_SQL as STREAM_REVENUE_SQL,
)
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.stream_latest_subscriber, LATEST_SQL),
    (jobs.stream_address_upsert, ADDRESS_UPSERT_SQL),
    (jobs.stream_complaint_daily_counts, DAILY_SQL),
    (jobs.stream_change_quarantine, QUARANTINE_SQL),
    (jobs.stream_revenue_report, STREAM_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_stream_jobs_match_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def _split_copy(spark, src_root, tmp_root, table, parts):
    """Copy the tables to ``tmp_root``, with ``table`` split into one file per batch group."""
    os.makedirs(tmp_root, exist_ok=True)
    for f in os.listdir(src_root):
        if f.endswith(".parquet") and f != f"{table}.parquet":
            shutil.copy(os.path.join(src_root, f), tmp_root)
    df = spark.read.parquet(os.path.join(src_root, f"{table}.parquet"))
    target = os.path.join(tmp_root, f"{table}.parquet")
    for i, cond in enumerate(parts):
        df.where(cond).coalesce(1).write.mode("append").parquet(target)
    return target


def test_micro_batches_and_restart_give_same_result(spark, odd, tmp_path):
    root = str(tmp_path / "root")
    late, early = F.col("batch_id") >= 14, F.col("batch_id") < 14
    _split_copy(spark, odd, root, "delta_subscriber", [late])  # later batches arrive first
    lake = fresh_folder(spark, "test-stream")
    jobs.stream_latest_subscriber(spark, root, lake, max_files_per_trigger=1)
    spark.read.parquet(os.path.join(odd, "delta_subscriber.parquet")).where(early).coalesce(2).write.mode(
        "append").parquet(os.path.join(root, "delta_subscriber.parquet"))
    again = jobs.stream_latest_subscriber(spark, root, lake, max_files_per_trigger=1)
    assert_matches_sql(again, odd, LATEST_SQL)


def test_daily_counts_survive_restart(spark, odd, tmp_path):
    root = str(tmp_path / "root")
    _split_copy(spark, odd, root, "complaint", [F.col("cmp_id") % 3 == 0])
    lake = fresh_folder(spark, "test-stream")
    jobs.stream_complaint_daily_counts(spark, root, lake, max_files_per_trigger=1)
    spark.read.parquet(os.path.join(odd, "complaint.parquet")).where(F.col("cmp_id") % 3 != 0).write.mode(
        "append").parquet(os.path.join(root, "complaint.parquet"))
    again = jobs.stream_complaint_daily_counts(spark, root, lake, max_files_per_trigger=1)
    assert_matches_sql(again, odd, DAILY_SQL)


def test_revenue_stream_with_late_addresses_and_restart(spark, odd, tmp_path):
    root = str(tmp_path / "root")
    # subscriber changes arrive first, in two parts; address changes arrive after all of them
    _split_copy(spark, odd, root, "delta_subscriber", [F.col("batch_id") % 2 == 0, F.col("batch_id") % 2 == 1])
    shutil.copy(os.path.join(odd, "delta_address.parquet"), str(tmp_path / "addr.parquet"))
    os.remove(os.path.join(root, "delta_address.parquet"))
    spark.read.parquet(str(tmp_path / "addr.parquet")).limit(0).write.parquet(os.path.join(root, "delta_address.parquet"))
    lake = fresh_folder(spark, "test-stream")
    jobs.stream_revenue_report(spark, root, lake, max_files_per_trigger=1)
    spark.read.parquet(str(tmp_path / "addr.parquet")).write.mode("append").parquet(
        os.path.join(root, "delta_address.parquet"))
    again = jobs.stream_revenue_report(spark, root, lake, max_files_per_trigger=1)
    assert_matches_sql(again, odd, STREAM_REVENUE_SQL)


def test_background_trigger_keeps_running_until_stopped(spark, odd):
    lake = fresh_folder(spark, "test-stream")
    jobs.stream_address_upsert(spark, odd, lake, processing_time="1 second")
    running = [q for q in spark.streams.active]
    assert running
    for q in running:
        q.processAllAvailable()
        q.stop()
    from telestrata.sources.files import read_stored
    state = read_stored(spark, f"{lake}/silver/address").select("add_id", "street", "ct_id")
    assert_matches_sql(state, odd, ADDRESS_UPSERT_SQL)


@pytest.mark.parametrize("write,number", [("replace_table", 2), ("replace_table", 4), ("append_epoch", 3), ("append_epoch", 4)])
def test_revenue_stream_restarts_after_a_stop_between_writes(spark, odd, monkeypatch, write, number):
    lake, made, do = fresh_folder(spark, "test-stream"), [], getattr(jobs, write)

    def stopped(*args, **kwargs):
        made.append(write)
        if len(made) == number:
            raise RuntimeError("stopped by this test")
        return do(*args, **kwargs)

    monkeypatch.setattr(jobs, write, stopped)
    with pytest.raises(Exception, match="stopped by this test"):
        jobs.stream_revenue_report(spark, odd, lake)
    monkeypatch.undo()
    assert_matches_sql(jobs.stream_revenue_report(spark, odd, lake), odd, STREAM_REVENUE_SQL)
