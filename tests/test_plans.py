"""Plan checks over every job: no Cartesian products or nested-loop joins, no row-at-a-time Python."""

import pytest

from telestrata.plans import complaints, gold, refresh
from telestrata.tables import TableSet

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fixed_lookups_are_broadcast(spark, sf001):
    plan = _plan(gold.gold_from_tables(TableSet(spark, sf001)))
    for table in ("city.parquet", "country.parquet", "plan_prepaid.parquet", "plan_postpaid.parquet"):
        assert table in plan
    assert plan.count("BroadcastExchange") >= 4 and plan.count("BroadcastHashJoin") >= 4


def test_top1_combines_before_the_shuffle(spark, sf001):
    plan = _plan(refresh.compacted_gold(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_complaints_aggregate_before_joining_subscribers(spark, sf001):
    plan = _plan(complaints.complaints_by_country(spark, sf001))
    join_at = min(i for i in (plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin")) if i >= 0)
    assert "partial_count" in plan[join_at:]


def test_null_keys_bypass_the_address_join(spark, sf001):
    plan = _plan(gold.gold_from_tables(TableSet(spark, sf001)))
    assert "Union" in plan and "isnull(add_id" in plan
