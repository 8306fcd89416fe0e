"""Subscriber version history built from the base table and the change batches.

A *version* is a subscriber row: the base table's rows count as batch 0 and every change row is a
version of its batch. Rows equal in every column but ``batch_id`` are one version, kept at their
smallest batch. Versions of a subscriber are ordered by version time ``t`` (the update time, with
NULL read as 1970-01-01 00:00:00), then batch, then the remaining columns, NULL lowest; the last
is the newest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestrata.functions import (
    ORDER_COLUMNS, asc_nulls_first, desc_nulls_last, effective_time, month_start, norm_text, ts_literal,
    whole_days_between,
)
from telestrata.operators.lookups import attach_plans
from telestrata.operators.asof import join_as_of
from telestrata.operators.sequences import with_neighbours
from telestrata.operators.versions import first_version_batch, latest_per_key
from telestrata.plans.gold import revenue_report_of, widen_subscribers
from telestrata.plans.refresh import upsert_addresses
from telestrata.session import ensure_checkpoint_dir
from telestrata.tables import SUBSCRIBER_COLUMNS, TableSet

# Columns that order versions after time and batch.
VERSION_TIEBREAK = ORDER_COLUMNS + ["sys_cre_date"]
# Columns compared between consecutive versions.
TRACKED = ORDER_COLUMNS


def raw_versions(t: TableSet) -> DataFrame:
    """Base rows as batch 0 plus every change row, repeats kept, with version time ``t``."""
    base = t.subscriber.select(*SUBSCRIBER_COLUMNS, F.lit(0).alias("batch_id"))
    return base.unionByName(t.delta_subscriber.select(*SUBSCRIBER_COLUMNS, "batch_id")).withColumn(
        "t", effective_time())


def versions(t: TableSet) -> DataFrame:
    """Distinct versions (repeats kept once, at their smallest batch), with version time ``t``."""
    base = t.subscriber.select(*SUBSCRIBER_COLUMNS, F.lit(0).alias("batch_id"))
    allv = base.unionByName(t.delta_subscriber.select(*SUBSCRIBER_COLUMNS, "batch_id"))
    return first_version_batch(allv).withColumn("t", effective_time())


VERSION_ORDER = ["t", "batch_id", *VERSION_TIEBREAK]


def version_order() -> list[Column]:
    """Oldest to newest."""
    return asc_nulls_first(VERSION_ORDER)


def newest_first() -> list[Column]:
    return desc_nulls_last(["t", "batch_id", *VERSION_TIEBREAK])


def version_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each subscriber numbered from newest (1) to oldest, repeats kept."""
    v = with_neighbours(raw_versions(TableSet(spark, root)), ["sid"], ["t", "batch_id", *ORDER_COLUMNS])
    rn = (F.col("_size") - F.col("_pos") + 1).cast("int")
    return v.select("sid", "batch_id", "sys_upd_date", "active_flag", rn.alias("rn"))


def complaint_subscriber_state(spark: SparkSession, root: str) -> DataFrame:
    """Every complaint with the flag and plans that its subscriber had at that time; NULL if none was known yet."""
    t = TableSet(spark, root)
    states = versions(t).withColumn("state_from", F.col("t"))
    complaints = t.complaint.select("cmp_id", "sid", F.col("sys_cre_date").alias("created_at"))
    return join_as_of(complaints, states, "sid", "created_at", "t", ["active_flag", "prepaid_plan_id", "postpaid_plan_id", "state_from"],
                      VERSION_ORDER[1:])


def subscriber_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of every version: valid_from = t, valid_to = the next version's t."""
    v = with_neighbours(versions(TableSet(spark, root)), ["sid"], VERSION_ORDER, lead_cols=["t"])
    return v.select(*SUBSCRIBER_COLUMNS, F.col("t").alias("valid_from"), F.col("next_t").alias("valid_to"),
                    F.col("next_t").isNull().alias("is_current"), F.col("_pos").alias("version_no"))


AS_OF = "2026-04-01 00:00:00"


def table_as_of(t: TableSet, as_of: str) -> DataFrame:
    """Per subscriber the newest version with t <= ``as_of`` (subscriber columns)."""
    v = versions(t).where(F.col("t") <= ts_literal(as_of))
    return latest_per_key(v, ["sid"], newest_first()).select(*SUBSCRIBER_COLUMNS)


def subscriber_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The subscriber table as it stood at ``as_of``."""
    return table_as_of(TableSet(spark, root), as_of)


def revenue_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The revenue report over the subscriber table as it stood at ``as_of`` (addresses fully upserted)."""
    t = TableSet(spark, root)
    address = upsert_addresses(t.address, t.delta_address)
    gold = widen_subscribers(table_as_of(t, as_of), address, t.city, t.country, t.plan_prepaid, t.plan_postpaid)
    return revenue_report_of(gold)


def with_previous(v: DataFrame, cols: list[str]) -> DataFrame:
    """Versions with the previous version's ``cols`` (``prev_<c>``) and their position ``_pos``."""
    return with_neighbours(v, ["sid"], VERSION_ORDER, lag_cols=cols)


def field_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """For each version after a subscriber's first, the tracked columns that changed."""
    v = with_previous(versions(TableSet(spark, root)), TRACKED)
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in TRACKED]))
    return v.where(F.col("_pos") > 1).select("sid", F.col("t").alias("version_time"), "batch_id",
                                             changed.alias("changed_columns"))


def _holding(pre: Column, post: Column) -> Column:
    return F.when(pre & post, "both").when(pre, "prepaid").when(post, "postpaid").otherwise("none")


def plan_migrations(spark: SparkSession, root: str) -> DataFrame:
    """Transitions between plan holdings across consecutive versions."""
    t = TableSet(spark, root)
    v = attach_plans(versions(t), t.plan_prepaid, t.plan_postpaid).withColumn(
        "holding", _holding(F.col("has_pre"), F.col("has_post")))
    v = with_previous(v, ["holding"])
    moves = v.where(F.col("prev_holding").isNotNull() & (F.col("prev_holding") != F.col("holding")))
    return (moves.groupBy(F.col("prev_holding").alias("from_holding"), F.col("holding").alias("to_holding"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("sid").alias("subscribers")))


def churn_events_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Deactivations ('A' to anything else) and reactivations per month of the newer version."""
    v = with_previous(versions(TableSet(spark, root)), ["active_flag"]).where(F.col("_pos") > 1)
    now_a = F.coalesce(F.col("active_flag") == "A", F.lit(False))
    was_a = F.coalesce(F.col("prev_active_flag") == "A", F.lit(False))
    events = v.select(month_start("t").alias("month"), (was_a & ~now_a).alias("d"), (~was_a & now_a).alias("r"))
    return (events.where(F.col("d") | F.col("r")).groupBy("month")
            .agg(F.count_if("d").alias("deactivations"), F.count_if("r").alias("reactivations"))
            .withColumn("net", F.col("reactivations") - F.col("deactivations")))


def late_change_rows(spark: SparkSession, root: str) -> DataFrame:
    """Change rows older than the newest version that arrived before them.

    The newest earlier time is a running maximum over per-(subscriber, batch) maxima, so the window
    holds at most one row per batch for any subscriber.
    """
    v = raw_versions(TableSet(spark, root))
    per_batch = v.groupBy("sid", "batch_id").agg(F.max("t").alias("bt"))
    w = Window.partitionBy("sid").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    before = per_batch.select("sid", "batch_id", F.max("bt").over(w).alias("newest_before"))
    d = v.where(F.col("batch_id") > 0).join(before, ["sid", "batch_id"])
    late = d.where(F.col("t") < F.col("newest_before"))
    return late.select("sid", "batch_id", "sys_upd_date", "newest_before",
                       whole_days_between(F.col("newest_before"), F.col("t")).alias("lag_days"))


def duplicate_change_rows(spark: SparkSession, root: str) -> DataFrame:
    """Change rows delivered more than once (equal in every column but the batch)."""
    d = TableSet(spark, root).delta_subscriber
    return (d.groupBy(*SUBSCRIBER_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_set("batch_id")).alias("batches"))
            .where(F.col("copies") >= 2).select("sid", "sys_upd_date", "copies", "batches"))


MONTHS_2026 = ["2026-01-01", "2026-02-01", "2026-03-01", "2026-04-01", "2026-05-01", "2026-06-01"]


def monthly_active_subscribers(spark: SparkSession, root: str, months: list[str] = MONTHS_2026) -> DataFrame:
    """Subscribers active and known at the end of each month, from version validity intervals.

    A version is a subscriber's state at the end of month M when its time is before the next month's
    first instant and the next version's time is not; each version fans out to at most
    ``len(months)`` rows.
    """
    v = with_neighbours(versions(TableSet(spark, root)), ["sid"], VERSION_ORDER, lead_cols=["t"])
    v = v.select("sid", "active_flag", "t", F.col("next_t").alias("t_next"))
    ends = F.array(*[F.struct(F.lit(m).cast("date").alias("month"),
                              F.add_months(F.lit(m).cast("date"), 1).cast("timestamp_ntz").alias("b"))
                     for m in months])
    per_month = v.select("sid", "active_flag", "t", "t_next", F.explode(ends).alias("e")).where(
        (F.col("t") < F.col("e.b")) & (F.col("t_next").isNull() | (F.col("t_next") >= F.col("e.b"))))
    return (per_month.groupBy(F.col("e.month").alias("month"))
            .agg(F.count_if(F.col("active_flag") == "A").alias("active"), F.count(F.lit(1)).alias("known")))


def tied_versions(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers with several distinct versions at one update time, with their distinct flags."""
    t = TableSet(spark, root)
    v = t.subscriber.select(*SUBSCRIBER_COLUMNS).unionByName(t.delta_subscriber.select(*SUBSCRIBER_COLUMNS)).distinct()
    return (v.where(F.col("sys_upd_date").isNotNull()).groupBy("sid", "sys_upd_date")
            .agg(F.count(F.lit(1)).alias("versions"), F.sort_array(F.collect_set("active_flag")).alias("flags"))
            .where(F.col("versions") >= 2))


def change_batch_classification(spark: SparkSession, root: str) -> DataFrame:
    """Each change row against the current subscriber row: insert, noop, stale or update."""
    t = TableSet(spark, root)
    cur = t.subscriber.select(*[F.col(c).alias(f"cur_{c}") for c in SUBSCRIBER_COLUMNS])
    d = t.delta_subscriber.join(cur, F.col("sid") == F.col("cur_sid"), "left")
    same_all = F.lit(True)
    for c in SUBSCRIBER_COLUMNS:
        same_all = same_all & F.col(c).eqNullSafe(F.col(f"cur_{c}"))
    kind = (F.when(F.col("cur_sid").isNull(), "insert").when(same_all, "noop")
            .when(effective_time("sys_upd_date") < effective_time("cur_sys_upd_date"), "stale").otherwise("update"))
    changed = F.when(F.col("cur_sid").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(
        *[F.when(~F.col(c).eqNullSafe(F.col(f"cur_{c}")), F.lit(c)) for c in TRACKED])))
    return d.select("sid", "batch_id", kind.alias("kind"), changed.alias("changed_columns"))


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per change batch: subscriber rows, distinct and new subscribers, repeats, rows without update
    time, address rows and new addresses."""
    t = TableSet(spark, root)
    d = t.delta_subscriber
    known = t.subscriber.select("sid", F.lit(True).alias("_known"))
    subs = (d.select("sid", "batch_id", "sys_upd_date").join(known, "sid", "left").groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("sub_rows"), F.countDistinct("sid").alias("sub_distinct"),
                 F.countDistinct(F.when(F.col("_known").isNull(), F.col("sid"))).alias("sub_new"),
                 F.count_if(F.col("sys_upd_date").isNull()).alias("sub_null_time")))
    distinct_rows = d.distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("_distinct"))
    subs = subs.join(distinct_rows, "batch_id").withColumn("sub_repeats", F.col("sub_rows") - F.col("_distinct"))
    known_addr = t.address.select("add_id", F.lit(True).alias("_known"))
    addrs = (t.delta_address.join(known_addr, "add_id", "left").groupBy("batch_id")
             .agg(F.count(F.lit(1)).alias("addr_rows"),
                  F.countDistinct(F.when(F.col("_known").isNull(), F.col("add_id"))).alias("addr_new")))
    out = subs.join(addrs, "batch_id", "full")
    z = F.lit(0).cast("bigint")
    return out.select("batch_id", *[F.coalesce(c, z).alias(c) for c in
                                    ["sub_rows", "sub_distinct", "sub_new", "sub_repeats", "sub_null_time",
                                     "addr_rows", "addr_new"]])


COMPLAINT_DAYS = 90


def complaints_before(events: DataFrame, complaint: DataFrame, days: int = COMPLAINT_DAYS) -> DataFrame:
    """Count each event's complaints of the ``days`` days up to it, and find the latest of them.

    ``events`` has sid, version_no and deactivated_at. Complaints are numbered per subscriber in time order; an event
    reads off how many lie before the start and the end of its span, so events and complaints are never paired.
    """
    at = F.col("deactivated_at")
    edges = [(0, at - F.expr(f"INTERVAL {days} DAYS")), (2, at)]  # a complaint (1) on either edge lies inside
    marks = events.select("sid", F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), when.alias("at")) for kind, when in edges))).alias("m"),
                          F.col("version_no").cast("long").alias("id")).select("sid", "m.*", "id")
    own = (complaint.where(F.col("sys_cre_date").isNotNull()).join(events.select("sid").distinct(), "sid", "left_semi")
           .select("sid", F.lit(1).alias("kind"), F.col("sys_cre_date").alias("at"), F.col("cmp_id").alias("id"), "regarding"))
    order = ["at", "kind", "id"]
    among_all = with_neighbours(marks.unionByName(own.drop("regarding")), ["sid"], order).where("kind <> 1")
    among_marks = with_neighbours(marks, ["sid"], order).select("sid", "kind", "id", F.col("_pos").alias("_marks"))
    before = (among_all.join(among_marks, ["sid", "kind", "id"]).groupBy("sid", F.col("id").cast("int").alias("version_no"))
              .agg(*(F.max(F.when(F.col("kind") == kind, F.col("_pos") - F.col("_marks"))).alias(name)
                     for kind, name in ((0, "_start"), (2, "_end")))))
    last = with_neighbours(own, ["sid"], order).select("sid", F.col("_pos").alias("_end"), F.col("id").alias("last_cmp_id"),
                                                       norm_text("regarding").alias("last_regarding"))
    some = F.col("_end") > F.col("_start")
    return (events.join(before, ["sid", "version_no"]).join(last, ["sid", "_end"], "left")
            .select("sid", "version_no", "deactivated_at", (F.col("_end") - F.col("_start")).cast("long").alias("complaints"),
                    F.when(some, F.col("last_cmp_id")).alias("last_cmp_id"), F.when(some, F.col("last_regarding")).alias("last_regarding")))


def complaints_before_churn(spark: SparkSession, root: str) -> DataFrame:
    """Every deactivation of a subscriber with the complaints of the 90 days before it."""
    t = TableSet(spark, root)
    ensure_checkpoint_dir(spark)
    v = with_previous(versions(t), ["active_flag"])
    lost = (F.col("prev_active_flag") == "A") & ~F.coalesce(F.col("active_flag") == "A", F.lit(False))
    events = v.where(lost).select("sid", F.col("_pos").alias("version_no"), F.col("t").alias("deactivated_at")).checkpoint()
    return complaints_before(events, t.complaint)


CHANGES_SINCE = "2026-03-01 00:00:00"


def subscriber_changes_since(spark: SparkSession, root: str, since: str = CHANGES_SINCE) -> DataFrame:
    """Subscribers whose current version was updated after ``since``, flagged when new."""
    t = TableSet(spark, root)
    current = latest_per_key(raw_versions(t), ["sid"], newest_first())
    changed = current.where(F.col("sys_upd_date") > ts_literal(since))
    known = t.subscriber.select("sid", F.lit(False).alias("_new"))
    return changed.join(known, "sid", "left").select(
        "sid", "active_flag", "sys_upd_date", F.coalesce("_new", F.lit(True)).alias("is_new"))


# ---------------------------------------------------------------------------------------------
# The same rules in plain SQL over the source tables.

_COLS = ", ".join(SUBSCRIBER_COLUMNS)
_RAW = f"""
raw AS (SELECT {_COLS}, 0 AS batch_id FROM subscriber UNION ALL SELECT {_COLS}, batch_id FROM delta_subscriber)"""
V_SQL = f"""{_RAW},
v AS (SELECT {_COLS}, min(batch_id) AS batch_id, coalesce(sys_upd_date, TIMESTAMP '1970-01-01 00:00:00') AS t
      FROM raw GROUP BY ALL)"""
VERSION_ASC_SQL = ("t ASC NULLS FIRST, batch_id ASC NULLS FIRST, "
        + ", ".join(f"{c} ASC NULLS FIRST" for c in VERSION_TIEBREAK))
_DESC = ("t DESC NULLS LAST, batch_id DESC NULLS LAST, "
         + ", ".join(f"{c} DESC NULLS LAST" for c in VERSION_TIEBREAK))

VERSION_RANK_SQL = f"""
WITH {_RAW}
SELECT sid, batch_id, sys_upd_date, active_flag,
       CAST(row_number() OVER (PARTITION BY sid ORDER BY coalesce(sys_upd_date, TIMESTAMP '1970-01-01 00:00:00') DESC,
            batch_id DESC, {", ".join(f"{c} DESC NULLS LAST" for c in ORDER_COLUMNS)}) AS INT) AS rn
FROM raw
"""

SUBSCRIBER_HISTORY_SCD2_SQL = f"""
WITH {V_SQL}
SELECT {_COLS}, t AS valid_from, lead(t) OVER w AS valid_to, lead(t) OVER w IS NULL AS is_current,
       CAST(row_number() OVER w AS INT) AS version_no
FROM v WINDOW w AS (PARTITION BY sid ORDER BY {VERSION_ASC_SQL})
"""

SUBSCRIBER_AS_OF_SQL = f"""
WITH {V_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY {_DESC}) AS rn FROM v
      WHERE t <= TIMESTAMP '2026-04-01 00:00:00')
SELECT {_COLS} FROM r WHERE rn = 1
"""

REVENUE_AS_OF_SQL = f"""
WITH {V_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY {_DESC}) AS rn FROM v
      WHERE t <= TIMESTAMP '2026-04-01 00:00:00'),
s AS (SELECT {_COLS} FROM r WHERE rn = 1),
cand AS (SELECT add_id, street, ct_id, 0 AS batch_id FROM address
         UNION ALL SELECT add_id, street, ct_id, batch_id FROM delta_address),
ar AS (SELECT *, row_number() OVER (PARTITION BY add_id ORDER BY batch_id DESC, street DESC NULLS LAST,
              ct_id DESC NULLS LAST) AS rn FROM cand),
addr AS (SELECT add_id, street, ct_id FROM ar WHERE rn = 1)
SELECT cn.cn_name AS Country, count(*) AS total_subscriber,
       sum(coalesce(pp.amount, po.amount, 0)) AS total_revenue
FROM s LEFT JOIN addr a ON s.add_id = a.add_id LEFT JOIN city ct ON a.ct_id = ct.ct_id
LEFT JOIN country cn ON ct.cn_id = cn.cn_id
LEFT JOIN plan_prepaid pp ON s.prepaid_plan_id = pp.plan_id
LEFT JOIN plan_postpaid po ON s.postpaid_plan_id = po.plan_id
WHERE s.active_flag = 'A' GROUP BY cn.cn_name
"""

FIELD_CHANGE_AUDIT_SQL = f"""
WITH {V_SQL},
p AS (SELECT *, row_number() OVER w AS pos,
             {", ".join(f"lag({c}) OVER w AS prev_{c}" for c in TRACKED)}
      FROM v WINDOW w AS (PARTITION BY sid ORDER BY {VERSION_ASC_SQL}))
SELECT sid, t AS version_time, batch_id,
       list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in TRACKED)}],
                   lambda x: x IS NOT NULL) AS changed_columns
FROM p WHERE pos > 1
"""

PLAN_MIGRATIONS_SQL = f"""
WITH {V_SQL},
h AS (SELECT v.*, CASE WHEN pp.plan_id IS NOT NULL AND po.plan_id IS NOT NULL THEN 'both'
                       WHEN pp.plan_id IS NOT NULL THEN 'prepaid' WHEN po.plan_id IS NOT NULL THEN 'postpaid'
                       ELSE 'none' END AS holding
      FROM v LEFT JOIN plan_prepaid pp ON v.prepaid_plan_id = pp.plan_id
      LEFT JOIN plan_postpaid po ON v.postpaid_plan_id = po.plan_id),
p AS (SELECT sid, holding, lag(holding) OVER (PARTITION BY sid ORDER BY {VERSION_ASC_SQL}) AS prev FROM h)
SELECT prev AS from_holding, holding AS to_holding, count(*) AS transitions, count(DISTINCT sid) AS subscribers
FROM p WHERE prev IS NOT NULL AND prev <> holding GROUP BY 1, 2
"""

CHURN_EVENTS_MONTHLY_SQL = f"""
WITH {V_SQL},
p AS (SELECT t, coalesce(active_flag = 'A', false) AS now_a,
             coalesce(lag(active_flag) OVER w = 'A', false) AS was_a, row_number() OVER w AS pos
      FROM v WINDOW w AS (PARTITION BY sid ORDER BY {VERSION_ASC_SQL})),
e AS (SELECT CAST(date_trunc('month', t) AS DATE) AS month, was_a AND NOT now_a AS d, now_a AND NOT was_a AS r
      FROM p WHERE pos > 1)
SELECT month, count(*) FILTER (WHERE d) AS deactivations, count(*) FILTER (WHERE r) AS reactivations,
       count(*) FILTER (WHERE r) - count(*) FILTER (WHERE d) AS net
FROM e WHERE d OR r GROUP BY month
"""

LATE_CHANGE_ROWS_SQL = f"""
WITH {_RAW},
r AS (SELECT *, coalesce(sys_upd_date, TIMESTAMP '1970-01-01 00:00:00') AS t FROM raw),
x AS (SELECT d.sid, d.batch_id, d.sys_upd_date, d.t,
             (SELECT max(e.t) FROM r e WHERE e.sid = d.sid AND e.batch_id < d.batch_id) AS newest_before
      FROM r d WHERE d.batch_id > 0)
SELECT sid, batch_id, sys_upd_date, newest_before,
       CAST(floor(epoch_us(newest_before - t) / 86400000000.0) AS BIGINT) AS lag_days
FROM x WHERE t < newest_before
"""

DUPLICATE_CHANGE_ROWS_SQL = f"""
SELECT sid, sys_upd_date, count(*) AS copies, list_sort(list(DISTINCT batch_id)) AS batches
FROM delta_subscriber GROUP BY {_COLS} HAVING count(*) >= 2
"""

MONTHLY_ACTIVE_SUBSCRIBERS_SQL = f"""
WITH {V_SQL},
months AS (SELECT CAST(m AS DATE) AS month FROM unnest(generate_series(DATE '2026-01-01', DATE '2026-06-01',
                                                                     INTERVAL 1 MONTH)) AS g(m)),
r AS (SELECT m.month, v.sid, v.active_flag,
             row_number() OVER (PARTITION BY m.month, v.sid ORDER BY {_DESC.replace("t DESC", "v.t DESC")}) AS rn
      FROM months m JOIN v ON v.t < CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP))
SELECT month, count(*) FILTER (WHERE active_flag = 'A') AS active, count(*) AS known FROM r WHERE rn = 1
GROUP BY month
"""

TIED_VERSIONS_SQL = f"""
WITH v AS (SELECT {_COLS} FROM subscriber UNION SELECT {_COLS} FROM delta_subscriber)
SELECT sid, sys_upd_date, count(*) AS versions,
       coalesce(list_sort(list(DISTINCT active_flag) FILTER (WHERE active_flag IS NOT NULL)), CAST([] AS VARCHAR[])) AS flags
FROM v WHERE sys_upd_date IS NOT NULL GROUP BY sid, sys_upd_date HAVING count(*) >= 2
"""

CHANGE_BATCH_CLASSIFICATION_SQL = f"""
SELECT d.sid, d.batch_id,
       CASE WHEN s.sid IS NULL THEN 'insert'
            WHEN {" AND ".join(f"d.{c} IS NOT DISTINCT FROM s.{c}" for c in SUBSCRIBER_COLUMNS)} THEN 'noop'
            WHEN coalesce(d.sys_upd_date, TIMESTAMP '1970-01-01') < coalesce(s.sys_upd_date, TIMESTAMP '1970-01-01')
                 THEN 'stale'
            ELSE 'update' END AS kind,
       CASE WHEN s.sid IS NULL THEN CAST([] AS VARCHAR[]) ELSE
            list_filter([{", ".join(f"CASE WHEN d.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in TRACKED)}],
                        lambda x: x IS NOT NULL) END AS changed_columns
FROM delta_subscriber d LEFT JOIN subscriber s ON d.sid = s.sid
"""

BATCH_SUMMARY_SQL = """
WITH s AS (SELECT batch_id, count(*) AS sub_rows, count(DISTINCT sid) AS sub_distinct,
                  count(DISTINCT sid) FILTER (WHERE sid NOT IN (SELECT sid FROM subscriber)) AS sub_new,
                  count(*) FILTER (WHERE sys_upd_date IS NULL) AS sub_null_time
           FROM delta_subscriber GROUP BY batch_id),
r AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM delta_subscriber) GROUP BY batch_id),
a AS (SELECT batch_id, count(*) AS addr_rows,
             count(DISTINCT add_id) FILTER (WHERE add_id NOT IN (SELECT add_id FROM address)) AS addr_new
      FROM delta_address GROUP BY batch_id),
b AS (SELECT batch_id FROM s UNION SELECT batch_id FROM a)
SELECT b.batch_id, coalesce(s.sub_rows, 0) AS sub_rows, coalesce(s.sub_distinct, 0) AS sub_distinct,
       coalesce(s.sub_new, 0) AS sub_new, coalesce(s.sub_rows - r.n, 0) AS sub_repeats,
       coalesce(s.sub_null_time, 0) AS sub_null_time, coalesce(a.addr_rows, 0) AS addr_rows,
       coalesce(a.addr_new, 0) AS addr_new
FROM b LEFT JOIN s ON b.batch_id = s.batch_id LEFT JOIN r ON b.batch_id = r.batch_id
LEFT JOIN a ON b.batch_id = a.batch_id
"""

SUBSCRIBER_CHANGES_SINCE_SQL = f"""
WITH {_RAW},
r AS (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY
             coalesce(sys_upd_date, TIMESTAMP '1970-01-01 00:00:00') DESC, batch_id DESC,
             {", ".join(f"{c} DESC NULLS LAST" for c in VERSION_TIEBREAK)}) AS rn FROM raw)
SELECT sid, active_flag, sys_upd_date, sid NOT IN (SELECT sid FROM subscriber) AS is_new
FROM r WHERE rn = 1 AND sys_upd_date > TIMESTAMP '2026-03-01 00:00:00'
"""

COMPLAINT_SUBSCRIBER_STATE_SQL = f"""
WITH {V_SQL},
o AS (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY {VERSION_ASC_SQL}) AS no FROM v),
c AS (SELECT row_number() OVER () AS id, cmp_id, sid, sys_cre_date AS created_at FROM complaint),
held AS (SELECT id, max(no) AS no FROM c JOIN o ON c.sid = o.sid AND o.t <= c.created_at GROUP BY id)
SELECT c.cmp_id, c.sid, c.created_at, o.active_flag, o.prepaid_plan_id, o.postpaid_plan_id, o.t AS state_from
FROM c LEFT JOIN held ON c.id = held.id LEFT JOIN o ON c.sid = o.sid AND held.no = o.no
"""

COMPLAINTS_BEFORE_CHURN_SQL = f"""
WITH {V_SQL},
o AS (SELECT *, CAST(row_number() OVER w AS INT) AS version_no, lag(active_flag) OVER w AS before
      FROM v WINDOW w AS (PARTITION BY sid ORDER BY {VERSION_ASC_SQL}))
SELECT o.sid, version_no, t AS deactivated_at, count(cmp_id) AS complaints,
       arg_max(cmp_id, (c.sys_cre_date, cmp_id)) AS last_cmp_id,
       arg_max(struct_pack(r := lower(trim(regarding))), (c.sys_cre_date, cmp_id)).r AS last_regarding
FROM o LEFT JOIN complaint c ON c.sid = o.sid AND c.sys_cre_date BETWEEN t - INTERVAL 90 DAYS AND t
WHERE before = 'A' AND active_flag IS DISTINCT FROM 'A' GROUP BY o.sid, version_no, t
"""
