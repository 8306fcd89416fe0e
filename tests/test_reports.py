import pytest
from pyspark.sql import functions as F

from telestrata.plans import gold, reports as r
from telestrata.session import fresh_folder
from tests.oracle import assert_matches_sql, normalise

CASES = [
    (r.revenue_by_plan, r.REVENUE_BY_PLAN_SQL),
    (r.revenue_by_city, r.REVENUE_BY_CITY_SQL),
    (r.arpu_by_country, r.ARPU_BY_COUNTRY_SQL),
    (r.plan_mix_by_country, r.PLAN_MIX_BY_COUNTRY_SQL),
    (r.dual_plan_subscribers, r.DUAL_PLAN_SUBSCRIBERS_SQL),
    (r.new_subscribers_by_month, r.NEW_SUBSCRIBERS_BY_MONTH_SQL),
    (r.subscriber_tenure_bands, r.SUBSCRIBER_TENURE_BANDS_SQL),
    (r.email_domain_summary, r.EMAIL_DOMAIN_SUMMARY_SQL),
    (r.address_sharing_top, r.ADDRESS_SHARING_TOP_SQL),
    (r.report_reconciliation, r.REPORT_RECONCILIATION_SQL),
    (r.subscriber_profile, r.SUBSCRIBER_PROFILE_SQL),
    (r.revenue_report_sql, gold.REVENUE_REPORT_SQL),
    (r.full_build, gold.REVENUE_REPORT_SQL),
    (r.gold_partitioned_export, gold.SUBSCRIBER_DETAILS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_jobs_match_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_matches_sql(job(spark, root), root, sql)


def test_full_build_rerun_replaces(spark, sf001):
    lake = fresh_folder(spark, "test-lake")
    first = normalise(r.full_build(spark, sf001, lake).collect())
    second = normalise(r.full_build(spark, sf001, lake).collect())
    assert first == second


def test_partitioned_export_prunes(spark, odd):
    df = r.gold_partitioned_export(spark, odd, table_name="export_prune_test")
    some = df.where(F.col("country").isNotNull()).select("country").first()[0]
    one = spark.table("export_prune_test").where(F.col("country") == some)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan
    assert {row["country"] for row in one.collect()} == {some}
