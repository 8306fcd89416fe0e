import pytest
from pyspark.sql import functions as F

from telestrata.plans import refresh as rf
from telestrata.plans.gold import GOLD_COLUMNS, REVENUE_REPORT_SQL
from telestrata.session import fresh_folder
from tests.oracle import assert_matches_sql, normalise

CASES = [
    (rf.address_upsert, rf.ADDRESS_UPSERT_SQL),
    (rf.latest_address_version, rf.LATEST_ADDRESS_VERSION_SQL),
    (rf.appended_rows, rf.INCREMENTAL_APPEND_SQL),
    (rf.gold_union_versions, rf.GOLD_UNION_VERSIONS_SQL),
    (rf.default_update_date, rf.DEFAULT_UPDATE_DATE_SQL),
    (rf.compacted_gold, rf.COMPACT_LATEST_SQL),
    (rf.address_change_impact, rf.ADDRESS_CHANGE_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_refresh_jobs_match_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_matches_sql(job(spark, root), root, sql)


def test_stateful_jobs_match_one_pass(spark, odd):
    expected = normalise(rf.compacted_gold(spark, odd).collect())
    assert normalise(rf.compact_latest(spark, odd).collect()) == expected
    assert normalise(rf.refresh_subscriber_details(spark, odd).collect()) == expected
    assert rf.compact_latest(spark, odd).columns == GOLD_COLUMNS


def test_batch_by_batch_equals_one_pass_and_resumes(spark, odd):
    expected = normalise(rf.compacted_gold(spark, odd).collect())
    lake = fresh_folder(spark, "test-lake")
    rf.refresh(spark, odd, lake, through=9, batches_per_commit=4)
    got = rf.refresh(spark, odd, lake, batches_per_commit=5)
    assert normalise(got.collect()) == expected
    # a replay applies nothing new and leaves the table as it was
    again = rf.refresh(spark, odd, lake)
    assert normalise(again.collect()) == expected
    applied = rf.Lake(spark, lake).committed()[0]
    assert applied == set(range(1, 27))


def test_compaction_is_idempotent_and_order_free(spark, odd):
    once = rf.compacted_gold(spark, odd)
    twice = rf.compact(once)
    assert normalise(twice.collect()) == normalise(once.collect())
    shuffled = rf.compact(rf.gold_union_versions(spark, odd).repartition(7, F.rand(3)))
    assert normalise(shuffled.collect()) == normalise(rf.compact(rf.gold_union_versions(spark, odd)).collect())


def test_incremental_append_records_batch(spark, sf001):
    lake = fresh_folder(spark, "test-lake")
    rows = rf.incremental_append(spark, sf001, 1, lake)
    assert_matches_sql(rows, sf001, rf.INCREMENTAL_APPEND_SQL)
    l = rf.Lake(spark, lake)
    assert l.committed()[0] == {1}
    base = spark.read.parquet(f"{sf001}/subscriber.parquet").count()
    assert l.read("gold", "subscriber_details").count() == base + rows.count()


def test_hand_made_versions(spark):
    from datetime import datetime
    cols = ", ".join(f"{c} string" if c not in ("subscriberid", "contactnumber", "create_date", "update_date",
                                                 "pre_amount", "pos_amount") else
                     f"{c} {'long' if c in ('subscriberid', 'contactnumber') else 'timestamp_ntz' if 'date' in c else 'decimal(10,0)'}"
                     for c in GOLD_COLUMNS)
    base = [None] * 14

    def row(sid, upd, email=None, flag="A"):
        r = list(base)
        r[0], r[8], r[3], r[9] = sid, upd, email, flag
        return tuple(r)

    rows = [row(1, datetime(2025, 1, 1), "new@x"), row(1, datetime(2024, 1, 1), "old@x"),  # older arrives last
            row(2, datetime(2025, 1, 1), None), row(2, datetime(2024, 1, 1), "kept@x"),
            row(3, None), row(3, datetime(1969, 12, 31, 23, 59, 59)),
            row(4, datetime(2025, 1, 1), flag="A"), row(4, datetime(2025, 1, 1), flag="I")]
    out = {r["subscriberid"]: r for r in rf.compact(spark.createDataFrame(rows, cols)).collect()}
    assert out[1]["emailid"] == "new@x"
    assert out[2]["emailid"] is None
    assert out[3]["update_date"] == datetime(1970, 1, 1)
    assert out[4]["active_flag"] == "I"


def test_address_upsert_stores_and_records(spark, odd):
    lake = fresh_folder(spark, "test-lake")
    first = rf.address_upsert(spark, odd, 10, lake)
    assert_matches_sql(first, odd, rf.ADDRESS_UPSERT_SQL.replace("FROM cand)", "FROM cand WHERE batch_id <= 10)"))
    again = rf.address_upsert(spark, odd, None, lake)
    assert_matches_sql(again, odd, rf.ADDRESS_UPSERT_SQL)
    state = rf.Lake(spark, lake).read("_state", "address_batches").select("last_batch").collect()
    assert sorted(r[0] for r in state) == [10, 26]


def test_incremental_append_of_a_later_batch_applies_earlier_addresses(spark, odd):
    lake = fresh_folder(spark, "test-lake")
    rows = rf.incremental_append(spark, odd, 5, lake)
    expected = rf.INCREMENTAL_APPEND_SQL.replace("batch_id <= 1", "batch_id <= 5").replace(
        "WHERE batch_id = 1", "WHERE batch_id = 5")
    assert_matches_sql(rows, odd, expected)


def test_refresh_after_an_out_of_order_append(spark, odd):
    lake = fresh_folder(spark, "test-lake")
    rf.incremental_append(spark, odd, 5, lake)
    got = rf.refresh(spark, odd, lake)
    assert normalise(got.collect()) == normalise(rf.compacted_gold(spark, odd).collect())


def test_batches_appended_in_any_order_and_only_once(spark, odd):
    lake = fresh_folder(spark, "test-lake")
    rows = [rf.incremental_append(spark, odd, batch, lake) for batch in (20, 10, 10)]
    stored = rf.Lake(spark, lake)
    assert_matches_sql(stored.read("silver", "address"), odd,
                       rf.ADDRESS_UPSERT_SQL.replace("FROM cand)", "FROM cand WHERE batch_id <= 20)"))
    assert_matches_sql(rows[1], odd, rf.INCREMENTAL_APPEND_SQL.replace("batch_id <= 1", "batch_id <= 10").replace(
        "WHERE batch_id = 1", "WHERE batch_id = 10"))
    base = spark.read.parquet(f"{odd}/subscriber.parquet").count()
    assert stored.read("gold", "subscriber_details").count() == base + rows[0].count() + rows[1].count()


def test_refresh_compacts_what_an_append_left(spark, sf001):
    lake = fresh_folder(spark, "test-lake")
    rf.incremental_append(spark, sf001, 1, lake)
    got = rf.refresh(spark, sf001, lake, through=1)  # no batch is pending
    other = rf.refresh(spark, sf001, fresh_folder(spark, "test-lake"), through=1)
    assert normalise(got.collect()) == normalise(other.collect())
    assert got.count() == got.select("subscriberid").distinct().count()
    report = rf.Lake(spark, lake).read("platinum", "revenue_report")
    assert normalise(report.collect()) == normalise(rf.revenue_report_of(got).collect())


@pytest.mark.parametrize("write, number", [("replace_table", 1), ("append_table", 1), ("replace_table", 2), ("replace_table", 3), ("replace_table", 4)])
@pytest.mark.parametrize("before", [True, False])
def test_jobs_can_be_run_again_after_a_stop_between_writes(spark, sf001, monkeypatch, write, number, before):
    lake, made, do = fresh_folder(spark, "test-lake"), [], getattr(rf, write)

    def stopped(*args, **kwargs):
        made.append(write)
        if len(made) == number and before:
            raise RuntimeError("stopped by this test")
        result = do(*args, **kwargs)
        if len(made) == number:
            raise RuntimeError("stopped by this test")
        return result

    def run():
        rf.incremental_append(spark, sf001, 1, lake)
        appended = rf.Lake(spark, lake).read("gold", "subscriber_details").count()
        return appended, normalise(rf.refresh(spark, sf001, lake, through=2).collect())

    monkeypatch.setattr(rf, write, stopped)
    with pytest.raises(RuntimeError, match="stopped by this test"):
        run()
    monkeypatch.undo()
    appended, gold = run()
    base = spark.read.parquet(f"{sf001}/subscriber.parquet").count()
    assert appended <= base + rf.appended_rows(spark, sf001, 1).count()
    assert gold == normalise(rf.refresh(spark, sf001, fresh_folder(spark, "test-lake"), through=2).collect())
    report = rf.Lake(spark, lake).read("platinum", "revenue_report")
    assert normalise(report.collect()) == normalise(rf.revenue_report_of(rf.Lake(spark, lake).read("gold", "subscriber_details")).collect())
