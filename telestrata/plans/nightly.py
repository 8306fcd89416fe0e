"""The nightly run: each new landing goes through typing, gold and compaction to a revenue report of its own.

A load is finished in three steps, each of which can be repeated: its rejected rows are stored under its id, its accepted rows are
merged into gold together with the note that gold has them, and its report is added together with the note that it is
there. After a stop, the next run takes up the first step that is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestrata.plans.gold import GOLD_COLUMNS, SUBSCRIBER_DETAILS_SQL, check_lookups, revenue_report_of, widen_subscribers
from telestrata.plans.ingest import CLEANSED_LANDING_SQL, cleansed_rows, rejected_rows
from telestrata.plans.refresh import Lake, compact, merge_compacted
from telestrata.session import fresh_folder
from telestrata.sources.files import append_table, read_stored, replace_table, table_state
from telestrata.tables import TableSet


def _merge_load(lake: Lake, t: TableSet, load: str, done: list[str]) -> None:
    """Store the load's rejected rows, then merge its accepted ones into gold."""
    bronze = t.bronze_subscriber.where(F.col("load_id") == load)
    good, bad = cleansed_rows(bronze)
    replace_table(rejected_rows(bronze, bad), lake.table("quarantine", f"subscriber/load_id={load}"))
    rows = widen_subscribers(good.where(F.col("sid").isNotNull()), t.address, t.city, t.country, t.plan_prepaid, t.plan_postpaid)
    gold = merge_compacted(lake.read("gold", "subscriber_details"), rows) if done else compact(rows)
    replace_table(gold, lake.table("gold", "subscriber_details"), state={"loads": [*done, load]})


def nightly_load_run(spark: SparkSession, root: str, lake_path: str | None = None) -> DataFrame:
    """Take every load that the lake lacks, in order, to gold and a revenue report; returns the reports of all loads.

    A load that was finished before changes nothing. The quarantine keeps rejected rows as they were landed.
    """
    t = TableSet(spark, root)
    lake = Lake(spark, lake_path or fresh_folder(spark, "lake"))
    gold, report = lake.table("gold", "subscriber_details"), lake.table("platinum", "revenue_by_load")
    check_lookups(t)
    for load in sorted(r[0] for r in t.bronze_subscriber.select("load_id").distinct().collect()):
        merged, reported = table_state(spark, gold).get("loads", []), table_state(spark, report).get("loads", [])
        if load not in merged:
            _merge_load(lake, t, load, merged)
        if load not in reported:  # gold is still as this load left it, as later loads wait for the report
            rows = revenue_report_of(read_stored(spark, gold).select(*GOLD_COLUMNS)).select(F.lit(load).alias("load_id"), "*")
            append_table(rows, report, state={"loads": [*reported, load]})
    return read_stored(spark, report)


# The same reports in plain SQL over the landing table.
_WIDENED = SUBSCRIBER_DETAILS_SQL.replace("s.sid AS", "s.load_id, s.sid AS").replace("FROM subscriber s", "FROM landed s")
_TIES = ", ".join(f"{c} DESC NULLS LAST" for c in GOLD_COLUMNS if c not in ("subscriberid", "update_date"))
NIGHTLY_LOAD_RUN_SQL = f"""
WITH landed AS ({CLEANSED_LANDING_SQL}),
wide AS ({_WIDENED}),
loads AS (SELECT DISTINCT load_id AS load FROM bronze_subscriber),
r AS (SELECT *, row_number() OVER (PARTITION BY load, subscriberid ORDER BY coalesce(update_date, TIMESTAMP '1970-01-01 00:00:00') DESC, {_TIES}) AS n
      FROM wide JOIN loads ON load_id <= load)
SELECT load AS load_id, country AS Country, count(*) AS total_subscriber, sum(coalesce(pre_amount, pos_amount, 0)) AS total_revenue
FROM r WHERE n = 1 AND active_flag = 'A' GROUP BY load, country
"""
