"""Month-to-month reports, outage signals and today's places in gold, compared with plain SQL."""

import pytest

from telestrata.plans import growth, refresh
from tests.oracle import assert_matches_sql, normalise

CASES = [
    (growth.signup_cohort_retention, growth.SIGNUP_COHORT_RETENTION_SQL),
    (growth.monthly_revenue_bridge, growth.MONTHLY_REVENUE_BRIDGE_SQL),
    (growth.local_outage_signals, growth.LOCAL_OUTAGE_SIGNALS_SQL),
    (refresh.gold_address_backfill, refresh.GOLD_ADDRESS_BACKFILL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_jobs_match_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_matches_sql(job(spark, root), root, sql)


def test_corrected_gold_needs_no_second_correction(spark, sf001, tmp_path):
    lake = refresh.Lake(spark, str(tmp_path))
    before = {r["subscriberid"]: r for r in refresh.refresh(spark, sf001, lake.path).collect()}
    moved = {r["subscriberid"]: r for r in refresh.gold_address_backfill(spark, sf001, lake.path).collect()}
    gold = lake.read("gold", "subscriber_details")
    places = ("address", "city", "country")
    assert moved and gold.count() == len(before)
    for r in gold.collect():
        old, now = before[r["subscriberid"]], moved.get(r["subscriberid"], before[r["subscriberid"]])
        assert r.asDict() == old.asDict() | {c: now[c] for c in places}
    assert normalise(lake.read("platinum", "revenue_report").collect()) == normalise(refresh.revenue_report_of(gold).collect())
    assert refresh.gold_address_backfill(spark, sf001, lake.path).count() == 0
