import pytest
from pyspark.sql import functions as F

from telestrata.plans import quality as q
from tests.oracle import assert_matches_sql

CASES = [
    (q.check_constraints, q.CHECK_CONSTRAINTS_SQL),
    (q.cleanse_subscriber, q.CLEANSE_SUBSCRIBER_SQL),
    (q.referential_integrity, q.REFERENTIAL_INTEGRITY_SQL),
    (q.null_profile, q.NULL_PROFILE_SQL),
    (q.length_violations, q.LENGTH_VIOLATIONS_SQL),
    (q.duplicate_contacts, q.DUPLICATE_CONTACTS_SQL),
    (q.city_name_collisions, q.CITY_NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_jobs_match_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_matches_sql(job(spark, root), root, sql)


def test_cleanse_is_idempotent(spark, odd):
    once = q.cleanse_subscriber(spark, odd)
    assert sorted(map(tuple, q.cleanse(once).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_violations_counted_on_hand_made_rows(spark):
    rows = [("CN_1", "A"), ("CN_1", "B"), (None, "C"), ("CN_3", "x" * 46)]
    df = spark.createDataFrame(rows, "cn_id string, cn_name string")
    got = {(r["rule"], r["column_name"]): r["violations"] for r in q.table_violations(df, "country").collect()}
    assert got[("null_key", "cn_id")] == 1
    assert got[("duplicate_key", "cn_id")] == 2
    assert got[("too_long", "cn_name")] == 1


def test_profile_of_empty_table_lists_every_column(spark):
    from telestrata.tables import SPECS
    df = spark.createDataFrame([], SPECS["address"].schema)
    rows = {r["column_name"]: r for r in q.column_profile(df, "address").collect()}
    assert set(rows) == {"add_id", "street", "ct_id"}
    assert all(r["row_count"] == 0 and r["distinct_count"] == 0 and r["max_length"] is None for r in rows.values())
