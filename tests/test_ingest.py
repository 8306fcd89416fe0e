import pytest
from pyspark.sql import functions as F

from telestrata.plans import ingest
from tests.oracle import assert_matches_sql

CASES = [
    (ingest.conform_schema, ingest.CONFORM_SCHEMA_SQL),
    (ingest.conform_rejects, ingest.CONFORM_REJECTS_SQL),
    (ingest.bronze_to_silver, ingest.BRONZE_TO_SILVER_SQL),
    (ingest.bronze_latest_load, ingest.BRONZE_LATEST_LOAD_SQL),
    (ingest.snapshot_diff, ingest.SNAPSHOT_DIFF_SQL),
    (ingest.bronze_load_audit, ingest.BRONZE_LOAD_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_jobs_match_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_matches_sql(job(spark, root), root, sql)


def test_kept_plus_rejected_is_input(spark, odd):
    total = spark.read.parquet(f"{odd}/bronze_subscriber.parquet").count()
    assert ingest.conform_schema(spark, odd).count() + ingest.conform_rejects(spark, odd).count() == total


def test_conformance_rules_on_hand_made_text(spark):
    # made-up raw values covering each rule
    rows = [("1", "5", "2025-01-01 10:00:00", "2025-01-01T10:00:00.123456"),
            (" 2", "abc", "2025-13-45 10:00:00", "yesterday"),
            ("+3", "7.5E9", "31/12/2025", ""),
            ("4", "n/a", "2024-02-29 23:59:59.1", "   "),
            ("99999999999999999999", "", None, "2025-02-29 00:00:00")]
    df = spark.createDataFrame(rows, "sid string, mob string, sys_cre_date string, sys_upd_date string")
    out = {r["sid"]: r["_failures"] for r in ingest.with_conformance(df).collect()}
    assert out == {"1": 0, " 2": 3, "+3": 2, "4": 1, "99999999999999999999": 2}


def test_bronze_to_silver_writes_silver_and_quarantine(spark, odd):
    from telestrata.session import fresh_folder
    from telestrata.sources.files import read_stored
    lake = fresh_folder(spark, "test-lake")
    silver = ingest.bronze_to_silver(spark, odd, lake_path=lake)
    assert_matches_sql(silver, odd, ingest.BRONZE_TO_SILVER_SQL)
    bad = read_stored(spark, f"{lake}/quarantine/subscriber")
    latest = spark.read.parquet(f"{odd}/bronze_subscriber.parquet").agg(F.max("load_id")).first()[0]
    assert bad.where(F.col("load_id") != latest).count() == 0
    assert bad.count() == ingest.conform_rejects(spark, odd).where(F.col("load_id") == latest).count()


def test_a_number_followed_by_a_newline_does_not_conform(spark):
    from telestrata.functions.core import conformed_bigint, conformed_timestamp
    row = spark.createDataFrame([("12", "12\n", "2025-01-01 00:00:00\n")], "a string, b string, c string").select(
        conformed_bigint(F.col("a")), conformed_bigint(F.col("b")), conformed_timestamp(F.col("c"))).first()
    assert list(row) == [12, None, None]
