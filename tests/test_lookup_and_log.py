"""Tables ordered for several searches, logs without repeats, text files read by several tasks, and the nightly run."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from telestrata.plans import ingest, nightly, storage
from telestrata.session import fresh_folder
from telestrata.sources import distinct_log, files, ordered
from telestrata.tables import TableSet
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job,sql", [
    (storage.complaint_lookup_table, storage.COMPLAINT_LOOKUP_TABLE_SQL),
    (ingest.landing_to_change_batches, ingest.LANDING_TO_CHANGE_BATCHES_SQL),
    (nightly.nightly_load_run, nightly.NIGHTLY_LOAD_RUN_SQL),
], ids=["complaint_lookup_table", "landing_to_change_batches", "nightly_load_run"])
def test_jobs_match_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_change_log_holds_every_change_once(spark, sf001, tmp_path):
    path = str(tmp_path / "log")
    for _ in range(2):  # all batches again change nothing
        assert_matches_sql(ingest.change_log_append(spark, sf001, path), sf001, ingest.CHANGE_LOG_APPEND_SQL)
    appends = files.table_state(spark, path)["appends"]
    assert sum(a["added"] for a in appends[len(appends) // 2:]) == 0
    assert sum(a["added"] + a["turned_away"] for a in appends) == 2 * TableSet(spark, sf001).delta_subscriber.count()


def test_log_tells_rows_apart_and_reads_few_folders(spark):
    path = fresh_folder(spark, "test-log")
    schema = "k long, a string, b string, batch int"
    append = lambda rows: distinct_log.append_unseen(spark.createDataFrame(rows, schema), path, ["batch"])
    rows = [(1, None, "x", 1), (1, "x", None, 1), (1, "x", None, 1), (None, None, None, 1), (2, "", "X", 1)]
    assert (append(rows)["added"], append(rows)["turned_away"]) == (4, 5)
    for i in range(5):
        append([(100 + i, "other", None, 2)])
    before = files.read_stored(spark, path).inputFiles()
    last = append([(1, None, "x", 3), (2, "", "x", 3), (2, None, "X", 3)])
    assert last["added"] == 2 and last["turned_away"] == 1 and last["folders_read"] <= 3
    assert set(before) < set(files.read_stored(spark, path).inputFiles())
    files.append_table(spark.createDataFrame([(7, "plain append", None, 4)], schema), path)  # has no filter, so it is read
    assert append([(7, "plain append", None, 5)])["added"] == 0
    assert append([])["added"] == 0


def test_searches_read_few_files_and_find_all(spark, sf01):
    complaint = TableSet(spark, sf01).complaint
    path = fresh_folder(spark, "test-ordered")
    ordered.write_ordered(complaint, path, ["sid", "sys_cre_date"])
    total = len(files.read_stored(spark, path).inputFiles())
    sids = [r[0] for r in complaint.where("sid > 1000000001").groupBy("sid").count().orderBy("sid").limit(2).collect()]
    day = ("2025-03-04 00:00:00", "2025-03-04 23:59:59.999999")
    for column, low, high in [*[("sid", s, s) for s in sids], ("sid", -1, -1), ("sys_cre_date", *day), ("sid", 5, 6)]:
        kind = complaint.schema[column].dataType
        expected = complaint.where(F.col(column).between(F.lit(str(low)).cast(kind), F.lit(str(high)).cast(kind)))
        found = ordered.read_between(spark, path, column, low, high)
        assert Counter(found.collect()) == Counter(expected.collect())
        assert len(ordered.files_between(spark, path, column, low, high)) <= total / 3
    extra = complaint.limit(1).withColumn("sid", F.lit(5).cast("long"))
    files.append_table(extra, path)  # has no kept ranges, so every search reads it
    assert ordered.read_between(spark, path, "sid", 5, 6).count() == 1


def test_ordered_table_may_be_empty_or_without_values(spark):
    for rows in ([], [(None, 1), (None, 2)]):
        path = fresh_folder(spark, "test-ordered")
        ordered.write_ordered(spark.createDataFrame(rows, "a long, b long"), path, ["a", "b"], 4)
        assert files.read_stored(spark, path).count() == len(rows)
        assert ordered.read_between(spark, path, "a", 0, 9).count() == 0


def test_one_text_file_is_read_by_several_tasks(spark):
    # made-up texts with line breaks and with the marks that stand for them
    texts = ["a\nb", "a\r\nb", "\\n", "\\sn", "\\", "", "  ", None, 'say "x"\n,', "\\N"]
    df = spark.range(20_000).select("id", F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % len(texts) + 1).cast("int")).alias("text"))
    path = fresh_folder(spark, "test-text")
    files.write_delimited(df.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        back = files.read_delimited(spark, path, df.schema)
        assert len(back.inputFiles()) == 1 and back.rdd.getNumPartitions() > 5
        assert Counter(back.collect()) == Counter(df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stopped_nightly_run_takes_up_where_it_was(spark, odd, tmp_path, monkeypatch):
    whole = Counter(nightly.nightly_load_run(spark, odd).collect())
    kept, calls = nightly.append_table, []

    def stop_once(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return kept(*args, **kwargs)

    monkeypatch.setattr(nightly, "append_table", stop_once)
    with pytest.raises(RuntimeError, match="stopped"):
        nightly.nightly_load_run(spark, odd, str(tmp_path))
    assert Counter(nightly.nightly_load_run(spark, odd, str(tmp_path)).collect()) == whole
    commits = len(files.snapshots(spark, f"{tmp_path}/gold/subscriber_details"))
    assert Counter(nightly.nightly_load_run(spark, odd, str(tmp_path)).collect()) == whole
    assert len(files.snapshots(spark, f"{tmp_path}/gold/subscriber_details")) == commits
