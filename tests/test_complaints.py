import pytest

from telestrata.plans import complaints as c
from tests.oracle import assert_matches_sql

CASES = [
    (c.complaint_status_summary, c.COMPLAINT_STATUS_SUMMARY_SQL),
    (c.complaints_by_country, c.COMPLAINTS_BY_COUNTRY_SQL),
    (c.top_complainers, c.TOP_COMPLAINERS_SQL),
    (c.open_complaint_aging, c.OPEN_COMPLAINT_AGING_SQL),
    (c.complaint_resolution_time, c.COMPLAINT_RESOLUTION_TIME_SQL),
    (c.staff_workload, c.STAFF_WORKLOAD_SQL),
    (c.staff_resolution_performance, c.STAFF_RESOLUTION_PERFORMANCE_SQL),
    (c.complaint_monthly_trend, c.COMPLAINT_MONTHLY_TREND_SQL),
    (c.repeat_complaints, c.REPEAT_COMPLAINTS_SQL),
    (c.complaints_by_plan, c.COMPLAINTS_BY_PLAN_SQL),
    (c.inactive_with_open_complaints, c.INACTIVE_WITH_OPEN_COMPLAINTS_SQL),
    (c.complaint_details_enriched, c.COMPLAINT_DETAILS_ENRICHED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_complaint_jobs_match_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_matches_sql(job(spark, root), root, sql)


def test_repeat_window_is_thirty_days_to_the_microsecond(spark):
    from datetime import datetime, timedelta
    t0 = datetime(2026, 1, 1)
    rows = [(1, 7, "Billing", t0), (2, 7, "billing ", t0 + timedelta(days=30)),
            (3, 7, "BILLING", t0 + timedelta(days=60, microseconds=1)), (4, 8, "Network", t0),
            (5, 8, "network", t0)]
    df = spark.createDataFrame(rows, "cmp_id long, sid long, regarding string, sys_cre_date timestamp_ntz")

    got = {r["cmp_id"]: r["prev_cmp_id"] for r in c.repeats_of(df).collect()}
    assert got == {2: 1, 5: 4}
