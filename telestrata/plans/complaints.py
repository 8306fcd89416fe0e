"""Complaint analytics.

Complaints are the largest table and strongly skewed: one subscriber raises a large share of them.
Jobs that need subscriber attributes therefore aggregate complaints per subscriber first (a partial
aggregate inside every task) and join the much smaller per-subscriber result, instead of shuffling
raw complaint rows to the subscriber's reducer. Topic and status text is compared trimmed and
lower-cased; NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestrata.functions import hours_between, month_start, norm_text, open_status, ts_literal, whole_days_between
from telestrata.operators.lookups import address_geography, attach_plans, bounded_broadcast, left_join_on_key, plan_lookup
from telestrata.operators.quantiles import exact_percentiles
from telestrata.operators.ranking import top_k_with_ties
from telestrata.operators.sequences import with_neighbours
from telestrata.session import ensure_checkpoint_dir
from telestrata.tables import TableSet


def _subscriber_country(t: TableSet) -> DataFrame:
    geo = address_geography(t.address, t.city, t.country).select("add_id", F.col("cn_name").alias("country"))
    return left_join_on_key(t.subscriber.select("sid", "add_id"), geo, "add_id").select("sid", "country")


def complaint_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Complaints and distinct complaining subscribers per normalised topic and status."""
    c = TableSet(spark, root).complaint
    return (c.groupBy(norm_text("regarding").alias("regarding"), norm_text("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("complaints"), F.countDistinct("sid").alias("subscribers")))


def complaints_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Complaints of known subscribers per subscriber country and normalised status."""
    t = TableSet(spark, root)
    per_sid = (t.complaint.where(F.col("sid").isNotNull())
               .groupBy("sid", norm_text("status").alias("status")).agg(F.count(F.lit(1)).alias("n")))
    j = per_sid.join(_subscriber_country(t), "sid")
    return j.groupBy("country", "status").agg(F.sum("n").alias("complaints"), F.count(F.lit(1)).alias("subscribers"))


def top_complainers(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The k known subscribers with most complaints (ties at the cut kept), with their open count."""
    t = TableSet(spark, root)
    per_sid = (t.complaint.where(F.col("sid").isNotNull()).groupBy("sid")
               .agg(F.count(F.lit(1)).alias("complaints"), F.count_if(open_status()).alias("open_complaints")))
    known = per_sid.join(t.subscriber.select("sid", "name"), "sid")
    return top_k_with_ties(known, "complaints", k).select("sid", "name", "complaints", "open_complaints", "rank")


def daily_complaint_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised topic and calendar day, complaints opened, closed and still waiting at the day's end.

    Complaints shrink to one row per topic and day before anything is ordered, so the running total covers days, not
    complaints. Every topic runs from its first opening to the last day on which anything happens.
    """
    ensure_checkpoint_dir(spark)
    c = TableSet(spark, root).complaint
    is_closed = F.coalesce(norm_text("status") == "closed", F.lit(False))
    usable = c.where(F.col("sys_cre_date").isNotNull() & (~is_closed | F.coalesce(F.col("sys_upd_date") >= F.col("sys_cre_date"), F.lit(False))))
    event = lambda day, opened: F.struct(day.cast("date").alias("day"), F.lit(opened).alias("opened"), F.lit(1 - opened).alias("closed"))
    events = F.explode(F.array(event(F.col("sys_cre_date"), 1), event(F.when(is_closed, F.col("sys_upd_date")), 0)))
    sums = [F.sum(x).cast("long").alias(x) for x in ("opened", "closed")]
    daily = (usable.select(norm_text("regarding").alias("regarding"), events.alias("e")).select("regarding", "e.*")
             .where(F.col("day").isNotNull()).groupBy("regarding", "day").agg(*sums).checkpoint())
    last = daily.agg(F.max("day")).first()[0]
    calendar = (daily.groupBy("regarding").agg(F.min("day").alias("first"))
                .select("regarding", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("day"), F.lit(0).alias("opened"), F.lit(0).alias("closed")))
    so_far = Window.partitionBy("regarding").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.unionByName(calendar).groupBy("regarding", "day").agg(*sums)
            .withColumn("backlog", F.sum(F.col("opened") - F.col("closed")).over(so_far)))


AGING_AS_OF = "2026-07-01 00:00:00"


def open_complaint_aging(spark: SparkSession, root: str, as_of: str = AGING_AS_OF) -> DataFrame:
    """Unresolved complaints at ``as_of`` per normalised topic and whole-day age band."""
    c = TableSet(spark, root).complaint
    at = ts_literal(as_of)
    days = whole_days_between(at, F.col("sys_cre_date"))
    band = (F.when(days <= 2, "0-2").when(days <= 7, "3-7").when(days <= 30, "8-30")
            .when(days <= 90, "31-90").otherwise("91+"))
    open_ = c.where(open_status() & (F.col("sys_cre_date") <= at))
    return (open_.groupBy(norm_text("regarding").alias("regarding"), band.alias("band"))
            .agg(F.count(F.lit(1)).alias("complaints"), F.min("sys_cre_date").alias("oldest_cre_date")))


def closed_hours(c: DataFrame, *keep: str) -> DataFrame:
    """Closed complaints (normalised status 'closed', update not before creation) with resolution hours."""
    closed = c.where((norm_text("status") == "closed") & F.col("sys_upd_date").isNotNull()
                     & (F.col("sys_upd_date") >= F.col("sys_cre_date")))
    micros = F.timestamp_diff("MICROSECOND", F.col("sys_cre_date"), F.col("sys_upd_date"))
    return closed.select(norm_text("regarding").alias("regarding"), micros.alias("micros"),
                         hours_between(F.col("sys_upd_date"), F.col("sys_cre_date")).alias("hours"), *keep)


MICROS_PER_HOUR = 3_600_000_000.0


def complaint_resolution_time(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, exact median, exact 90th percentile and maximum resolution hours per topic.

    Percentiles are exact (linear interpolation at p*(n-1)) and found by histogram refinement over
    the integral microsecond durations, so a topic with billions of closed complaints never has to
    be gathered in one task.
    """
    h = closed_hours(TableSet(spark, root).complaint)
    stats = h.groupBy("regarding").agg(F.count(F.lit(1)).alias("closed"), F.avg("hours").alias("mean_hours"),
                                       F.max("hours").alias("max_hours"))
    q = exact_percentiles(h, "regarding", "micros", [0.5, 0.9])
    pq = q.groupBy(F.col("regarding").alias("_r")).agg(
        (F.max(F.when(F.col("p") == 0.5, F.col("value"))) / MICROS_PER_HOUR).alias("median_hours"),
        (F.max(F.when(F.col("p") == 0.9, F.col("value"))) / MICROS_PER_HOUR).alias("p90_hours"))
    return (stats.join(pq, F.col("regarding").eqNullSafe(F.col("_r")))
            .select("regarding", "closed", "mean_hours", "median_hours", "p90_hours", "max_hours"))


def staff_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per agent id found on complaints (NULL a group): handled, open, closed, distinct subscribers."""
    t = TableSet(spark, root)
    status = norm_text("status")
    per_staff = (t.complaint.groupBy("staff_id")
                 .agg(F.count(F.lit(1)).alias("complaints"), F.count_if(status.isin("open", "checking")).alias("open"),
                      F.count_if(status == "closed").alias("closed"), F.countDistinct("sid").alias("distinct_subscribers")))
    staff = bounded_broadcast(t.staff.select("staff_id", "name"))
    return per_staff.join(staff, "staff_id", "left").select(
        "staff_id", "name", "complaints", "open", "closed", "distinct_subscribers")


def staff_resolution_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per agent id on closed complaints (NULL a group): their number, exact median hours, share within a day."""
    t = TableSet(spark, root)
    closed = closed_hours(t.complaint, "staff_id")
    stats = closed.groupBy("staff_id").agg(F.count(F.lit(1)).alias("closed"), F.avg((F.col("hours") <= 24).cast("double")).alias("share_within_day"))
    median = exact_percentiles(closed, "staff_id", "micros", [0.5]).select(
        F.col("staff_id").alias("_s"), (F.col("value") / MICROS_PER_HOUR).alias("median_hours"))
    staff = bounded_broadcast(t.staff.select("staff_id", "name"))
    return (stats.join(median, F.col("staff_id").eqNullSafe(F.col("_s"))).join(staff, "staff_id", "left")
            .select("staff_id", "name", "closed", "median_hours", "share_within_day"))


def complaint_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly complaints per topic, zero-filled between the topic's first and last month, with the
    change against the previous month."""
    c = TableSet(spark, root).complaint.where(F.col("sys_cre_date").isNotNull())
    counts = (c.groupBy(norm_text("regarding").alias("regarding"), month_start("sys_cre_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("n")))
    spans = counts.groupBy("regarding").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = spans.select("regarding", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    m, k = months.alias("m"), counts.alias("k")
    filled = m.join(k, F.col("m.regarding").eqNullSafe(F.col("k.regarding")) & (F.col("m.month") == F.col("k.month")),
                    "left").select("m.regarding", "m.month", F.coalesce("k.n", F.lit(0)).alias("complaints"))
    w = Window.partitionBy("regarding").orderBy("month")
    prev = F.lag("complaints").over(w)
    return filled.select("regarding", "month", "complaints", prev.alias("prev_complaints"),
                         (F.col("complaints") - prev).alias("change"))


REPEAT_WINDOW_SECONDS = 30 * 24 * 3600


def repeat_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Complaints repeating the same subscriber's previous complaint on the topic within 30 days.

    The latest earlier complaint is the previous row of the (subscriber, topic) sequence ordered by
    creation time and id, so one ordered pass finds it without pairing complaints; a subscriber
    with very many complaints is split into ordered pieces that are stitched at their seams.
    """
    return repeats_of(TableSet(spark, root).complaint)


def repeats_of(complaint: DataFrame) -> DataFrame:
    """Repeat complaints among ``complaint`` rows (see :func:`repeat_complaints`)."""
    c = complaint.where(F.col("sid").isNotNull() & F.col("regarding").isNotNull() & F.col("sys_cre_date").isNotNull())
    c = c.select("cmp_id", "sid", norm_text("regarding").alias("regarding"), "sys_cre_date")
    prev = with_neighbours(c, ["sid", "regarding"], ["sys_cre_date", "cmp_id"],
                           lag_cols=["cmp_id", "sys_cre_date"]).withColumnRenamed("prev_sys_cre_date", "prev_cre")
    gap = hours_between(F.col("sys_cre_date"), F.col("prev_cre"))
    return (prev.where(F.col("prev_cmp_id").isNotNull()
                       & (F.timestamp_diff("MICROSECOND", F.col("prev_cre"), F.col("sys_cre_date"))
                          <= REPEAT_WINDOW_SECONDS * 1_000_000))
            .select("cmp_id", "sid", "regarding", "prev_cmp_id", gap.alias("gap_hours")))


def complaints_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per plan of either plan table: holders, their complaints and complaints per 100 holders."""
    t = TableSet(spark, root)
    per_sid = t.complaint.where(F.col("sid").isNotNull()).groupBy("sid").agg(F.count(F.lit(1)).alias("n"))
    pre = plan_lookup(t.plan_prepaid, "pre").select(F.col("pre_plan_key").alias("plan_id"))
    pos = plan_lookup(t.plan_postpaid, "pos").select(F.col("pos_plan_key").alias("plan_id"))
    subs = t.subscriber.select("sid", "prepaid_plan_id", "postpaid_plan_id")
    holders = (subs.join(pre, subs["prepaid_plan_id"] == pre["plan_id"])
               .select("sid", F.lit("prepaid").alias("plan_type"), pre["plan_id"])
               .unionByName(subs.join(pos, subs["postpaid_plan_id"] == pos["plan_id"])
                            .select("sid", F.lit("postpaid").alias("plan_type"), pos["plan_id"])))
    per_plan = (holders.join(per_sid, "sid", "left").groupBy("plan_type", "plan_id")
                .agg(F.count(F.lit(1)).alias("subscribers"), F.coalesce(F.sum("n"), F.lit(0)).alias("complaints")))
    plans = (t.plan_prepaid.select(F.lit("prepaid").alias("plan_type"), "plan_id")
             .unionByName(t.plan_postpaid.select(F.lit("postpaid").alias("plan_type"), "plan_id")))
    out = plans.join(per_plan, ["plan_type", "plan_id"], "left").select(
        "plan_type", "plan_id", F.coalesce("subscribers", F.lit(0)).cast("bigint").alias("subscribers"),
        F.coalesce("complaints", F.lit(0)).cast("bigint").alias("complaints"))
    return out.withColumn("per_100", F.when(F.col("subscribers") > 0,
                                            100.0 * F.col("complaints") / F.col("subscribers")))


def inactive_with_open_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers not exactly 'A' (NULL included) who still have unresolved complaints."""
    t = TableSet(spark, root)
    open_per_sid = (t.complaint.where(open_status() & F.col("sid").isNotNull()).groupBy("sid")
                    .agg(F.count(F.lit(1)).alias("open_complaints"), F.min("sys_cre_date").alias("oldest_open")))
    inactive = t.subscriber.where(~F.coalesce(F.col("active_flag") == "A", F.lit(False))).select("sid", "active_flag")
    return inactive.join(open_per_sid, "sid").select("sid", "active_flag", "open_complaints", "oldest_open")


def complaint_details_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Each complaint of a known subscriber with agent name, the subscriber's country and plans, and normalised text."""
    t = TableSet(spark, root)
    geo = address_geography(t.address, t.city, t.country).select("add_id", F.col("cn_name").alias("country"))
    subs = left_join_on_key(t.subscriber.select("sid", F.col("name").alias("subscriber_name"), "add_id", "prepaid_plan_id", "postpaid_plan_id"),
                            geo, "add_id")
    subs = attach_plans(subs, t.plan_prepaid, t.plan_postpaid).select(
        "sid", "subscriber_name", "country", "prepaid_desc", "postpaid_desc")
    staff = bounded_broadcast(t.staff.select("staff_id", F.col("name").alias("staff_name")))
    j = t.complaint.join(subs, "sid").join(staff, "staff_id", "left")
    status = norm_text("status")
    return j.select("cmp_id", "sid", "subscriber_name", "staff_name", "country",
                    norm_text("regarding").alias("regarding"), status.alias("status"), "sys_cre_date",
                    "sys_upd_date", (status == "closed").alias("resolved"), "prepaid_desc", "postpaid_desc")


# ---------------------------------------------------------------------------------------------
# The same rules in plain SQL over the source tables.

_SUB_COUNTRY = """
sc AS (SELECT s.sid, cn.cn_name AS country FROM subscriber s
       LEFT JOIN address a ON s.add_id = a.add_id LEFT JOIN city ct ON a.ct_id = ct.ct_id
       LEFT JOIN country cn ON ct.cn_id = cn.cn_id)"""

COMPLAINT_STATUS_SUMMARY_SQL = """
SELECT lower(trim(regarding)) AS regarding, lower(trim(status)) AS status, count(*) AS complaints,
       count(DISTINCT sid) AS subscribers
FROM complaint GROUP BY 1, 2
"""

COMPLAINTS_BY_COUNTRY_SQL = f"""
WITH {_SUB_COUNTRY}
SELECT sc.country, lower(trim(c.status)) AS status, count(*) AS complaints, count(DISTINCT c.sid) AS subscribers
FROM complaint c JOIN sc ON c.sid = sc.sid GROUP BY 1, 2
"""

TOP_COMPLAINERS_SQL = """
WITH per AS (SELECT c.sid, any_value(s.name) AS name, count(*) AS complaints,
                    count(*) FILTER (WHERE lower(trim(c.status)) IN ('open', 'checking')) AS open_complaints
             FROM complaint c JOIN subscriber s ON c.sid = s.sid GROUP BY c.sid),
r AS (SELECT *, CAST(rank() OVER (ORDER BY complaints DESC) AS INT) AS rank FROM per)
SELECT sid, name, complaints, open_complaints, rank FROM r WHERE rank <= 50
"""

OPEN_COMPLAINT_AGING_SQL = """
WITH o AS (SELECT *, floor(epoch_us(TIMESTAMP '2026-07-01 00:00:00' - sys_cre_date) / 86400000000.0) AS days
           FROM complaint WHERE lower(trim(status)) IN ('open', 'checking')
                            AND sys_cre_date <= TIMESTAMP '2026-07-01 00:00:00')
SELECT lower(trim(regarding)) AS regarding,
       CASE WHEN days <= 2 THEN '0-2' WHEN days <= 7 THEN '3-7' WHEN days <= 30 THEN '8-30'
            WHEN days <= 90 THEN '31-90' ELSE '91+' END AS band,
       count(*) AS complaints, min(sys_cre_date) AS oldest_cre_date
FROM o GROUP BY 1, 2
"""

COMPLAINT_RESOLUTION_TIME_SQL = """
WITH h AS (SELECT lower(trim(regarding)) AS regarding, epoch_us(sys_upd_date - sys_cre_date) / 3600000000.0 AS hours
           FROM complaint WHERE lower(trim(status)) = 'closed' AND sys_upd_date IS NOT NULL
                            AND sys_upd_date >= sys_cre_date)
SELECT regarding, count(*) AS closed, avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours, max(hours) AS max_hours
FROM h GROUP BY regarding
"""

STAFF_WORKLOAD_SQL = """
SELECT c.staff_id, any_value(s.name) AS name, count(*) AS complaints,
       count(*) FILTER (WHERE lower(trim(c.status)) IN ('open', 'checking')) AS open,
       count(*) FILTER (WHERE lower(trim(c.status)) = 'closed') AS closed,
       count(DISTINCT c.sid) AS distinct_subscribers
FROM complaint c LEFT JOIN staff s ON c.staff_id = s.staff_id GROUP BY c.staff_id
"""

STAFF_RESOLUTION_PERFORMANCE_SQL = """
WITH c AS (SELECT staff_id, date_diff('microsecond', sys_cre_date, sys_upd_date) / 3600000000.0 AS hours FROM complaint
           WHERE lower(trim(status)) = 'closed' AND sys_upd_date >= sys_cre_date)
SELECT c.staff_id, any_value(s.name) AS name, count(*) AS closed, median(c.hours) AS median_hours,
       avg(CASE WHEN c.hours <= 24 THEN 1.0 ELSE 0.0 END) AS share_within_day
FROM c LEFT JOIN staff s ON c.staff_id = s.staff_id GROUP BY c.staff_id
"""

COMPLAINT_MONTHLY_TREND_SQL = """
WITH counts AS (SELECT lower(trim(regarding)) AS regarding, CAST(date_trunc('month', sys_cre_date) AS DATE) AS month,
                       count(*) AS n
                FROM complaint WHERE sys_cre_date IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT regarding, min(month) AS lo, max(month) AS hi FROM counts GROUP BY regarding),
months AS (SELECT regarding, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans),
filled AS (SELECT m.regarding, m.month, coalesce(c.n, 0) AS complaints FROM months m
           LEFT JOIN counts c ON m.regarding IS NOT DISTINCT FROM c.regarding AND m.month = c.month)
SELECT regarding, month, complaints,
       lag(complaints) OVER (PARTITION BY regarding ORDER BY month) AS prev_complaints,
       complaints - lag(complaints) OVER (PARTITION BY regarding ORDER BY month) AS change
FROM filled
"""

REPEAT_COMPLAINTS_SQL = """
WITH c AS (SELECT cmp_id, sid, lower(trim(regarding)) AS regarding, sys_cre_date FROM complaint
           WHERE sid IS NOT NULL AND regarding IS NOT NULL AND sys_cre_date IS NOT NULL),
p AS (SELECT a.cmp_id, a.sid, a.regarding, b.cmp_id AS prev_cmp_id,
             epoch_us(a.sys_cre_date - b.sys_cre_date) / 3600000000.0 AS gap_hours,
             row_number() OVER (PARTITION BY a.cmp_id ORDER BY b.sys_cre_date DESC, b.cmp_id DESC) AS rn
      FROM c a JOIN c b ON a.sid = b.sid AND a.regarding = b.regarding AND b.cmp_id <> a.cmp_id
        AND (b.sys_cre_date < a.sys_cre_date OR (b.sys_cre_date = a.sys_cre_date AND b.cmp_id < a.cmp_id))
        AND a.sys_cre_date - b.sys_cre_date <= INTERVAL 30 DAY)
SELECT cmp_id, sid, regarding, prev_cmp_id, gap_hours FROM p WHERE rn = 1
"""

COMPLAINTS_BY_PLAN_SQL = """
WITH per AS (SELECT sid, count(*) AS n FROM complaint WHERE sid IS NOT NULL GROUP BY sid),
holders AS (SELECT s.sid, 'prepaid' AS plan_type, p.plan_id FROM subscriber s JOIN plan_prepaid p ON s.prepaid_plan_id = p.plan_id
            UNION ALL
            SELECT s.sid, 'postpaid', p.plan_id FROM subscriber s JOIN plan_postpaid p ON s.postpaid_plan_id = p.plan_id),
agg AS (SELECT plan_type, plan_id, count(*) AS subscribers, coalesce(sum(per.n), 0) AS complaints
        FROM holders LEFT JOIN per ON holders.sid = per.sid GROUP BY 1, 2),
plans AS (SELECT 'prepaid' AS plan_type, plan_id FROM plan_prepaid UNION ALL SELECT 'postpaid', plan_id FROM plan_postpaid)
SELECT p.plan_type, p.plan_id, coalesce(a.subscribers, 0) AS subscribers, coalesce(a.complaints, 0) AS complaints,
       CASE WHEN coalesce(a.subscribers, 0) > 0 THEN 100.0 * a.complaints / a.subscribers END AS per_100
FROM plans p LEFT JOIN agg a ON p.plan_type = a.plan_type AND p.plan_id = a.plan_id
"""

INACTIVE_WITH_OPEN_COMPLAINTS_SQL = """
SELECT s.sid, s.active_flag, count(*) AS open_complaints, min(c.sys_cre_date) AS oldest_open
FROM subscriber s JOIN complaint c ON c.sid = s.sid
WHERE (s.active_flag IS NULL OR s.active_flag <> 'A') AND lower(trim(c.status)) IN ('open', 'checking')
GROUP BY s.sid, s.active_flag
"""

COMPLAINT_DETAILS_ENRICHED_SQL = """
SELECT c.cmp_id, c.sid, s.name AS subscriber_name, st.name AS staff_name, cn.cn_name AS country,
       lower(trim(c.regarding)) AS regarding, lower(trim(c.status)) AS status, c.sys_cre_date, c.sys_upd_date,
       lower(trim(c.status)) = 'closed' AS resolved,
       pre.plan_desc AS prepaid_desc, post.plan_desc AS postpaid_desc
FROM complaint c JOIN subscriber s ON c.sid = s.sid
LEFT JOIN staff st ON c.staff_id = st.staff_id
LEFT JOIN address a ON s.add_id = a.add_id LEFT JOIN city ct ON a.ct_id = ct.ct_id
LEFT JOIN country cn ON ct.cn_id = cn.cn_id
LEFT JOIN plan_prepaid pre ON s.prepaid_plan_id = pre.plan_id LEFT JOIN plan_postpaid post ON s.postpaid_plan_id = post.plan_id
"""

DAILY_COMPLAINT_BACKLOG_SQL = """
WITH c AS (SELECT lower(trim(regarding)) AS regarding, CAST(sys_cre_date AS DATE) AS o,
                  CASE WHEN lower(trim(status)) = 'closed' THEN CAST(sys_upd_date AS DATE) END AS d FROM complaint
           WHERE sys_cre_date IS NOT NULL AND (lower(trim(status)) IS DISTINCT FROM 'closed' OR sys_upd_date >= sys_cre_date)),
days AS (SELECT regarding, CAST(unnest(generate_series(min(o), (SELECT greatest(max(o), max(d)) FROM c), INTERVAL 1 DAY)) AS DATE) AS day
         FROM c GROUP BY regarding)
SELECT days.regarding, day, count(*) FILTER (o = day) AS opened, count(*) FILTER (d = day) AS closed,
       count(*) FILTER (o <= day) - count(*) FILTER (d <= day) AS backlog
FROM days JOIN c ON days.regarding IS NOT DISTINCT FROM c.regarding GROUP BY ALL
"""
