from decimal import Decimal

import pytest
from telestrata.plans import gold
from tests.oracle import assert_matches_sql

CASES = [
    (gold.subscriber_details, gold.SUBSCRIBER_DETAILS_SQL),
    (gold.complaint_details, gold.COMPLAINT_DETAILS_SQL),
    (gold.revenue_report, gold.REVENUE_REPORT_SQL),
    (gold.active_subscribers, gold.ACTIVE_SUBSCRIBERS_SQL),
    (gold.subscriber_geography, gold.SUBSCRIBER_GEOGRAPHY_SQL),
    (gold.subscriber_plans, gold.SUBSCRIBER_PLANS_SQL),
    (gold.effective_plan_amount, gold.EFFECTIVE_PLAN_AMOUNT_SQL),
    (gold.subscriber_preview, gold.SUBSCRIBER_PREVIEW_SQL),
    (gold.subscribers_by_country_flag, gold.SUBSCRIBERS_BY_COUNTRY_FLAG_SQL),
    (gold.staff_details, gold.STAFF_DETAILS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_gold_jobs_match_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_matches_sql(job(spark, root), root, sql)


def test_gold_schema(spark, sf001):
    df = gold.subscriber_details(spark, sf001)
    assert df.columns == gold.GOLD_COLUMNS
    types = dict(df.dtypes)
    assert types["pre_amount"] == "decimal(10,0)" and types["update_date"] == "timestamp_ntz"
    report = gold.revenue_report(spark, sf001)
    assert report.dtypes == [("Country", "string"), ("total_subscriber", "bigint"),
                             ("total_revenue", "decimal(20,0)")]


def test_row_count_preserved(spark, odd):
    from telestrata.tables import TableSet
    assert gold.subscriber_details(spark, odd).count() == TableSet(spark, odd).subscriber.count()


def test_revenue_rule_on_hand_made_rows(spark):
    rows = [
        # sid, flag, pre, pos, country
        (1, "A", 100, 900, "X"), (2, "A", 0, 900, "X"), (3, "A", None, None, "X"),
        (4, "a", 100, None, "X"), (5, None, 100, None, "X"), (6, "A ", 100, None, "X"),
        (7, "A", None, 300, None),
    ]
    rows = [(s, f, None if p is None else Decimal(p), None if q is None else Decimal(q), c)
            for s, f, p, q, c in rows]
    df = spark.createDataFrame(rows, "subscriberid long, active_flag string, pre_amount decimal(10,0), "
                                     "pos_amount decimal(10,0), country string")
    got = {r["Country"]: (r["total_subscriber"], int(r["total_revenue"]))
           for r in gold.revenue_report_of(df).collect()}
    assert got == {"X": (3, 100), None: (1, 300)}


def test_flag_filter_reaches_scan(spark, sf001, tmp_path):
    path = str(tmp_path / "gold")
    gold.subscriber_details(spark, sf001).write.parquet(path)
    plan = gold.revenue_report_of(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(active_flag), EqualTo(active_flag,A)]" in plan


def test_no_python_udf_or_cartesian(spark, sf001):
    for job, _ in CASES:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
