"""How the customer base and its revenue change from month to month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestrata.functions import month_start, norm_text
from telestrata.operators.lookups import bounded_broadcast
from telestrata.operators.sequences import with_neighbours
from telestrata.plans.billing import BILLED_MONTHS, MONTHLY_CHARGES_SQL, charges_of, in_months
from telestrata.plans.history import V_SQL, VERSION_ASC_SQL, VERSION_ORDER, versions
from telestrata.tables import TableSet


def signup_cohort_retention(spark: SparkSession, root: str, months: tuple[date, ...] = BILLED_MONTHS) -> DataFrame:
    """How many of the subscribers who signed up in each month are still active at the end of each of ``months``.

    A subscriber's cohort is the month of the earliest creation time among its versions. A cohort has a row for its own
    month and each later one, also if none of its subscribers is active.
    """
    t = TableSet(spark, root)
    signups = (t.subscriber.select("sid", "sys_cre_date").unionByName(t.delta_subscriber.select("sid", "sys_cre_date"))
               .groupBy("sid").agg(month_start(F.min("sys_cre_date")).alias("cohort")).where(F.col("cohort").isNotNull()))
    states = with_neighbours(versions(t), ["sid"], VERSION_ORDER, lead_cols=["t"]).where(F.col("active_flag") == "A")
    active = (in_months(states, months, "t", "next_t").select("sid", "month").join(signups, "sid")
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")))
    cohorts = (signups.groupBy("cohort").agg(F.count(F.lit(1)).alias("subscribers"))
               .withColumn("month", F.explode(F.array(*map(F.lit, months)))).where("month >= cohort"))
    still = F.coalesce("active", F.lit(0))
    return (cohorts.join(active, ["cohort", "month"], "left")
            .select("cohort", "month", "subscribers", still.alias("active"), (still / F.col("subscribers")).alias("retention")))


def monthly_revenue_bridge(spark: SparkSession, root: str, months: tuple[date, ...] = BILLED_MONTHS) -> DataFrame:
    """Each month's change in revenue by its cause: subscribers gained or lost, another plan, or another price.

    Every charge counts in its own month and as the charge before in the next one, so a subscriber's two charges meet in
    one aggregate. The first of ``months`` only serves as the month before the second.
    """
    plan = (F.when(F.col("pre_amount").isNotNull(), F.concat(F.lit("prepaid "), "prepaid_plan_id"))
            .when(F.col("pos_amount").isNotNull(), F.concat(F.lit("postpaid "), "postpaid_plan_id")).otherwise("none"))
    charges = charges_of(TableSet(spark, root), months, keep=("prepaid_plan_id", "postpaid_plan_id")).select(
        "sid", "month", F.struct("charge", plan.alias("plan")).alias("bill"))
    both = charges.select("sid", "month", F.col("bill").alias("new"), F.lit(None).alias("old")).unionByName(
        charges.select("sid", F.add_months("month", 1).alias("month"), F.lit(None).alias("new"), F.col("bill").alias("old")))
    pairs = both.where(F.col("month").isin(*months[1:])).groupBy("sid", "month").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    cause = (F.when(F.col("old").isNull(), "gained").when(F.col("new").isNull(), "lost")
             .when(F.col("new.charge") == F.col("old.charge"), "same").when(F.col("new.plan") == F.col("old.plan"), "price").otherwise("plan"))
    amount = lambda bill: F.coalesce(F.col(f"{bill}.charge"), F.lit(0).cast("decimal(10,0)"))
    return (pairs.groupBy("month", cause.alias("cause"))
            .agg(F.count(F.lit(1)).alias("subscribers"), F.sum(amount("new") - amount("old")).cast("decimal(20,0)").alias("change")))


OUTAGE_SUBSCRIBERS = 5
OUTAGE_TIMES_EXPECTED = 3
DAYS_BEFORE = 28


def local_outage_signals(spark: SparkSession, root: str) -> DataFrame:
    """Cities and days on which far more subscribers complain about a topic than in the 28 days before.

    Complaints shrink to one row per subscriber, topic and day before they meet addresses, so one who complains often
    counts once and costs little.
    """
    t = TableSet(spark, root)
    complaining = (t.complaint.where(F.col("sid").isNotNull() & F.col("regarding").isNotNull() & F.col("sys_cre_date").isNotNull())
                   .select("sid", norm_text("regarding").alias("topic"), F.col("sys_cre_date").cast("date").alias("day")).distinct())
    city = bounded_broadcast(t.city.select("ct_id", F.col("ct_name").alias("city")))
    homes = t.subscriber.select("sid", "add_id").join(t.address.select("add_id", "ct_id"), "add_id").select("sid", "ct_id").distinct()
    daily = complaining.join(homes, "sid").groupBy("ct_id", "topic", "day").agg(F.count(F.lit(1)).alias("subscribers")).join(city, "ct_id")
    before = Window.partitionBy("ct_id", "topic").orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
    expected = F.coalesce(F.sum("subscribers").over(before), F.lit(0)) / F.lit(float(DAYS_BEFORE))
    unusual = (F.col("subscribers") >= OUTAGE_SUBSCRIBERS) & (F.col("subscribers") > OUTAGE_TIMES_EXPECTED * F.col("expected"))
    return daily.withColumn("expected", expected).select("ct_id", "topic", "day", "city", "subscribers", "expected", unusual.alias("outage"))


# ---------------------------------------------------------------------------------------------
# The same results in plain SQL over the source tables.

SIGNUP_COHORT_RETENTION_SQL = f"""
WITH {V_SQL},
months AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (SELECT sid, CAST(date_trunc('month', min(sys_cre_date)) AS DATE) AS cohort FROM v GROUP BY sid HAVING min(sys_cre_date) IS NOT NULL),
r AS (SELECT month, sid, active_flag, row_number() OVER (PARTITION BY month, sid ORDER BY {VERSION_ASC_SQL}) AS n,
             count(*) OVER (PARTITION BY month, sid) AS last
      FROM v JOIN months ON t < month + INTERVAL 1 MONTH)
SELECT cohort, m.month, count(*) AS subscribers, count(*) FILTER (WHERE active_flag = 'A') AS active,
       count(*) FILTER (WHERE active_flag = 'A') / count(*) AS retention
FROM s JOIN months m ON m.month >= cohort LEFT JOIN (SELECT * FROM r WHERE n = last) r ON r.sid = s.sid AND r.month = m.month
GROUP BY cohort, m.month
"""

# The charged plan is looked up again from the version that was billed.
MONTHLY_REVENUE_BRIDGE_SQL = f"""
WITH {V_SQL},
bill AS ({MONTHLY_CHARGES_SQL}),
held AS (SELECT b.*, arg_max(struct_pack(pre := v.prepaid_plan_id, pos := v.postpaid_plan_id),
                row(t, batch_id, coalesce(name, ''), coalesce(mob, -1), coalesce(email, ''), coalesce(v.add_id, ''), coalesce(active_flag, ''),
                    coalesce(prepaid_plan_id, ''), coalesce(postpaid_plan_id, ''), coalesce(sys_cre_date, TIMESTAMP '0001-01-01'))) AS ids
         FROM bill b JOIN v ON v.sid = b.sid AND t < b.month + INTERVAL 1 MONTH GROUP BY ALL),
c AS (SELECT month, sid, charge, CASE WHEN pre_amount IS NOT NULL THEN 'a' || ids.pre WHEN pos_amount IS NOT NULL THEN 'b' || ids.pos ELSE '' END AS plan
      FROM held)
SELECT CAST(coalesce(n.month, o.month + INTERVAL 1 MONTH) AS DATE) AS month,
       CASE WHEN o.sid IS NULL THEN 'gained' WHEN n.sid IS NULL THEN 'lost' WHEN n.charge = o.charge THEN 'same'
            WHEN n.plan = o.plan THEN 'price' ELSE 'plan' END AS cause,
       count(*) AS subscribers, sum(coalesce(n.charge, 0) - coalesce(o.charge, 0)) AS change
FROM c n FULL JOIN c o ON n.sid = o.sid AND n.month = o.month + INTERVAL 1 MONTH
WHERE coalesce(n.month, o.month + INTERVAL 1 MONTH) BETWEEN DATE '2026-02-01' AND DATE '2026-06-01'
GROUP BY ALL
"""

LOCAL_OUTAGE_SIGNALS_SQL = """
WITH c AS (SELECT a.ct_id, lower(trim(regarding, ' ')) AS topic, CAST(c.sys_cre_date AS DATE) AS day, count(DISTINCT c.sid) AS subscribers
           FROM complaint c JOIN subscriber s ON c.sid = s.sid JOIN address a ON s.add_id = a.add_id
           WHERE regarding IS NOT NULL AND c.sys_cre_date IS NOT NULL GROUP BY ALL),
e AS (SELECT c.*, ct_name AS city, (SELECT coalesce(sum(b.subscribers), 0) FROM c b
             WHERE b.ct_id = c.ct_id AND b.topic = c.topic AND b.day BETWEEN c.day - 28 AND c.day - 1) / 28 AS expected
      FROM c JOIN city ON c.ct_id = city.ct_id)
SELECT ct_id, topic, day, city, subscribers, expected, subscribers >= 5 AND subscribers > 3 * expected AS outage FROM e
"""
