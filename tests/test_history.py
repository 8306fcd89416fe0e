import pytest

from telestrata.plans import history as h
from tests.oracle import assert_matches_sql

CASES = [
    (h.complaint_subscriber_state, h.COMPLAINT_SUBSCRIBER_STATE_SQL),
    (h.version_rank, h.VERSION_RANK_SQL),
    (h.subscriber_history_scd2, h.SUBSCRIBER_HISTORY_SCD2_SQL),
    (h.subscriber_as_of, h.SUBSCRIBER_AS_OF_SQL),
    (h.revenue_as_of, h.REVENUE_AS_OF_SQL),
    (h.field_change_audit, h.FIELD_CHANGE_AUDIT_SQL),
    (h.plan_migrations, h.PLAN_MIGRATIONS_SQL),
    (h.churn_events_monthly, h.CHURN_EVENTS_MONTHLY_SQL),
    (h.late_change_rows, h.LATE_CHANGE_ROWS_SQL),
    (h.duplicate_change_rows, h.DUPLICATE_CHANGE_ROWS_SQL),
    (h.monthly_active_subscribers, h.MONTHLY_ACTIVE_SUBSCRIBERS_SQL),
    (h.tied_versions, h.TIED_VERSIONS_SQL),
    (h.change_batch_classification, h.CHANGE_BATCH_CLASSIFICATION_SQL),
    (h.batch_summary, h.BATCH_SUMMARY_SQL),
    (h.subscriber_changes_since, h.SUBSCRIBER_CHANGES_SINCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_history_jobs_match_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_matches_sql(job(spark, root), root, sql)
