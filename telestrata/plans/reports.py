"""Revenue and subscriber-base reports over the gold subscriber table.

All reports use the revenue rule of the platinum report: active means the flag is exactly 'A', and
the charge is the prepaid price if priced, else the postpaid price, else 0. Aggregates combine
partially in each task before their single shuffle, so a dominant country or plan costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telestrata.functions import charge, month_start, norm_text, open_status, ts_literal, whole_days_between
from telestrata.operators.lookups import address_geography, bounded_broadcast, left_join_on_key
from telestrata.operators.ranking import top_k_with_ties
from telestrata.plans.gold import (
    GOLD_COLUMNS, check_lookups, complaint_details_of, gold_from_tables, revenue_report_of,
    widen_subscribers,
)
from telestrata.session import fresh_folder
from telestrata.sources.files import create_table, read_stored, replace_table
from telestrata.tables import TableSet



def is_active() -> Column:
    """The active rule: flag exactly 'A' ('a', 'A ', 'I', 'S' and NULL are not active)."""
    return F.col("active_flag") == "A"


def _gold_with_plans(t: TableSet) -> DataFrame:
    return widen_subscribers(t.subscriber, t.address, t.city, t.country, t.plan_prepaid, t.plan_postpaid,
                             extra=["prepaid_plan_id", "postpaid_plan_id", "has_pre", "has_post"])


def revenue_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Active subscribers and revenue credited to the plan that sets each one's charge."""
    g = _gold_with_plans(TableSet(spark, root)).where(is_active())
    pre, pos = F.col("pre_amount").isNotNull(), F.col("pos_amount").isNotNull()
    credited = g.select(
        F.when(pre, "prepaid").when(pos, "postpaid").otherwise("none").alias("plan_type"),
        F.when(pre, F.col("prepaid_plan_id")).when(pos, F.col("postpaid_plan_id")).alias("plan_id"),
        F.when(pre, F.col("prepaid_desc")).when(pos, F.col("postpaid_desc")).alias("plan_desc"),
        charge().alias("charge"))
    return (credited.groupBy("plan_type", "plan_id")
            .agg(F.first("plan_desc").alias("plan_desc"), F.count(F.lit(1)).alias("subscribers"),
                 F.sum("charge").alias("revenue"))
            .select("plan_type", "plan_id", "plan_desc", "subscribers", "revenue"))


def revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """The revenue report at (country, city name) grain."""
    g = gold_from_tables(TableSet(spark, root)).where(is_active())
    return g.groupBy("country", "city").agg(F.count(F.lit(1)).alias("total_subscriber"),
                                            F.sum(charge()).alias("total_revenue"))


def arpu_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Average list revenue per active subscriber and the share of paying ones, per country."""
    g = gold_from_tables(TableSet(spark, root)).where(is_active()).withColumn("charge", charge())
    return (g.groupBy("country")
            .agg(F.count(F.lit(1)).alias("active_subscribers"), F.sum("charge").alias("_rev"),
                 F.count_if(F.col("charge") > 0).alias("_paying"))
            .select("country", "active_subscribers",
                    (F.col("_rev").cast("double") / F.col("active_subscribers")).alias("arpu"),
                    (F.col("_paying") / F.col("active_subscribers")).cast("double").alias("paying_share")))


def _holding(pre: Column, post: Column) -> Column:
    return (F.when(pre & post, "both").when(pre, "prepaid").when(post, "postpaid").otherwise("none"))


def plan_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers per country by plan holding: prepaid only, postpaid only, both or none."""
    g = _gold_with_plans(TableSet(spark, root))
    return (g.groupBy("country", _holding(F.col("has_pre"), F.col("has_post")).alias("holding"))
            .agg(F.count(F.lit(1)).alias("subscribers"), F.count_if(is_active()).alias("active")))


def dual_plan_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers holding both plans, with the postpaid price the revenue rule leaves uncharged."""
    from telestrata.operators.lookups import attach_plans
    t = TableSet(spark, root)
    df = attach_plans(t.subscriber.select("sid", "active_flag", "prepaid_plan_id", "postpaid_plan_id"),
                      t.plan_prepaid, t.plan_postpaid).where(F.col("has_pre") & F.col("has_post"))
    uncharged = F.when(F.col("pre_amount").isNotNull(), F.col("pos_amount")).otherwise(F.lit(0).cast("decimal(10,0)"))
    return df.select("sid", "active_flag", "prepaid_plan_id", "pre_amount", "postpaid_plan_id", "pos_amount",
                     uncharged.alias("uncharged"))


def _subscriber_country(t: TableSet, cols: list[str]) -> DataFrame:
    geo = address_geography(t.address, t.city, t.country).select("add_id", F.col("cn_name").alias("country"))
    return left_join_on_key(t.subscriber.select("add_id", *cols), geo, "add_id")


def new_subscribers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Sign-ups per calendar month of creation and country, with how many are active now."""
    s = _subscriber_country(TableSet(spark, root), ["sys_cre_date", "active_flag"])
    return (s.groupBy(month_start("sys_cre_date").alias("month"), "country")
            .agg(F.count(F.lit(1)).alias("signups"), F.count_if(is_active()).alias("active_now")))


TENURE_AS_OF = "2026-01-01 00:00:00"


def subscriber_tenure_bands(spark: SparkSession, root: str, as_of: str = TENURE_AS_OF) -> DataFrame:
    """Active subscribers and revenue by whole-day tenure band at ``as_of``."""
    g = gold_from_tables(TableSet(spark, root)).where(is_active())
    days = whole_days_between(ts_literal(as_of), F.col("create_date"))
    band = (F.when(F.col("create_date").isNull(), "unknown").when(days < 0, "<0").when(days < 90, "0-89")
            .when(days < 365, "90-364").when(days < 1095, "365-1094").otherwise("1095+"))
    return g.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("subscribers"),
                                             F.sum(charge()).alias("revenue"))


def email_domain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers per e-mail domain (lower case); domain NULL counts malformed addresses."""
    e = TableSet(spark, root).subscriber.where(F.col("email").isNotNull()).select(norm_text("email").alias("e"))
    ats = F.length("e") - F.length(F.regexp_replace("e", "@", ""))
    ok = (ats == 1) & ~F.col("e").startswith("@") & ~F.col("e").endswith("@")
    domain = F.when(ok, F.substring_index("e", "@", -1))
    return (e.groupBy(domain.alias("domain"))
            .agg(F.count(F.lit(1)).alias("subscribers"), F.countDistinct("e").alias("distinct_emails")))


def address_sharing_top(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k addresses shared by the most subscribers (ties at the cut kept), with street and city."""
    t = TableSet(spark, root)
    counts = (t.subscriber.where(F.col("add_id").isNotNull()).groupBy("add_id")
              .agg(F.count(F.lit(1)).alias("subscribers"), F.count_if(is_active()).alias("active")))
    top = top_k_with_ties(counts, "subscribers", k)
    city = bounded_broadcast(t.city.select("ct_id", "ct_name"))
    addr = t.address.select("add_id", "street", "ct_id").join(city, "ct_id", "left")
    return top.join(addr, "add_id", "left").select("add_id", "street", "ct_name", "subscribers", "active", "rank")


def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Checks that the report adds up to gold and gold to silver, per measure."""
    t = TableSet(spark, root)
    gold = gold_from_tables(t)
    report = revenue_report_of(gold)
    dec = "decimal(20,0)"

    def measures(df: DataFrame, items: list[tuple[str, Column]]) -> DataFrame:
        agg = df.agg(*[e.cast(dec).alias(n) for n, e in items])
        return agg.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("value"))
                                              for n, _ in items])).alias("m")).select("m.*")

    zero = F.lit(0).cast(dec)
    values = (measures(t.subscriber, [("silver_rows", F.count(F.lit(1)))])
              .unionByName(measures(gold, [("gold_rows", F.count(F.lit(1))), ("active_rows", F.count_if(is_active())),
                                           ("gold_revenue", F.coalesce(F.sum(F.when(is_active(), charge())), zero))]))
              .unionByName(measures(report, [("report_subscribers", F.coalesce(F.sum("total_subscriber"), zero)),
                                             ("report_revenue", F.coalesce(F.sum("total_revenue"), zero))])))
    # six rows; one global aggregate lines each measure up with its counterpart
    v = {n: F.max(F.when(F.col("check_name") == n, F.col("value"))) for n in
         ["silver_rows", "gold_rows", "active_rows", "report_subscribers", "gold_revenue", "report_revenue"]}
    none = F.lit(None).cast("boolean")
    checks = [("silver_rows", none), ("gold_rows", v["gold_rows"] == v["silver_rows"]), ("active_rows", none),
              ("report_subscribers", v["report_subscribers"] == v["active_rows"]), ("gold_revenue", none),
              ("report_revenue", v["report_revenue"] == v["gold_revenue"])]
    wide = values.agg(*[v[n].alias(n) for n, _ in checks], *[ok.alias(f"ok_{n}") for n, ok in checks])
    return wide.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("value"),
                                                    F.col(f"ok_{n}").alias("ok")) for n, _ in checks])).alias("c")
                       ).select("c.check_name", "c.value", "c.ok")


def subscriber_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per subscriber for analysts: gold details, charged price, complaint and change activity.

    Complaints and change rows are counted per subscriber before the joins, so a prolific
    complainer adds one row to the join, not millions.
    """
    t = TableSet(spark, root)
    gold = gold_from_tables(t)
    comp = (t.complaint.where(F.col("sid").isNotNull()).groupBy(F.col("sid").alias("subscriberid"))
            .agg(F.count(F.lit(1)).alias("complaints"), F.count_if(open_status()).alias("open_complaints"),
                 F.max("sys_cre_date").alias("last_complaint")))
    changes = (t.delta_subscriber.groupBy(F.col("sid").alias("subscriberid"))
               .agg(F.count(F.lit(1)).alias("change_rows")))
    j = gold.join(comp, "subscriberid", "left").join(changes, "subscriberid", "left")
    zero = F.lit(0).cast("bigint")
    return j.select("subscriberid", "subscribername", "country", "active_flag", charge().alias("charge"),
                    F.coalesce("complaints", zero).alias("complaints"),
                    F.coalesce("open_complaints", zero).alias("open_complaints"), "last_complaint",
                    F.coalesce("change_rows", zero).alias("change_rows"))


REVENUE_REPORT_QUERY = """
SELECT sd.country AS Country, count(sd.subscriberid) AS total_subscriber,
       sum(coalesce(sd.pre_amount, sd.pos_amount, 0)) AS total_revenue
FROM {view} sd
WHERE sd.active_flag = 'A'
GROUP BY sd.country
"""


def revenue_report_sql(spark: SparkSession, root: str, view: str = "gold_subscriber_details") -> DataFrame:
    """The revenue report in Spark SQL over the gold table registered as a named view."""
    gold_from_tables(TableSet(spark, root)).createOrReplaceTempView(view)
    return spark.sql(REVENUE_REPORT_QUERY.format(view=view))


def full_build(spark: SparkSession, root: str, lake_path: str | None = None) -> DataFrame:
    """Build gold subscriber and complaint details and the platinum report into a lake; returns the report.

    Lookup keys are checked first and the build stops on a repeat. Reruns publish new snapshots
    that replace the previous outputs.
    """
    t = TableSet(spark, root)
    lake = (lake_path or fresh_folder(spark, "lake")).rstrip("/")
    check_lookups(t)
    gold_path, complaints_path = f"{lake}/gold/subscriber_details", f"{lake}/gold/complaint_details"
    report_path = f"{lake}/platinum/revenue_report"
    replace_table(gold_from_tables(t), gold_path)
    replace_table(complaint_details_of(t.complaint, t.subscriber), complaints_path)
    replace_table(revenue_report_of(read_stored(spark, gold_path)), report_path)
    return read_stored(spark, report_path)


def gold_partitioned_export(spark: SparkSession, root: str, export_path: str | None = None,
                            table_name: str | None = None) -> DataFrame:
    """Publish gold partitioned by country and register it for SQL readers; returns it read back.

    Readers filtering on one country open only that country's folder. Rows are rebalanced by
    country before writing, so each folder gets few files while adaptive execution still splits a
    country that holds a large share of subscribers over several writers.
    """
    gold = gold_from_tables(TableSet(spark, root))
    path = export_path or fresh_folder(spark, "export")
    # a folder name cannot tell an empty country name from a missing one, so the files do
    marked = gold.withColumn("country_is_blank", F.coalesce(F.col("country") == "", F.lit(False)))
    snapshot = create_table(marked.hint("rebalance", "country"), path, partition_by=["country"])
    schema = marked.schema
    name = table_name or "gold_subscriber_details_by_country"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "country")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")  # an external table: only its catalog entry goes
    spark.sql(f"CREATE TABLE {name} ({columns}, country string) USING parquet "
              f"PARTITIONED BY (country) LOCATION '{snapshot}'")
    spark.catalog.recoverPartitions(name)
    country = F.expr("if(country_is_blank <=> true, '', country)")
    return spark.table(name).withColumn("country", country).select(*GOLD_COLUMNS)


# ---------------------------------------------------------------------------------------------
# The same rules in plain SQL over the source tables.

_GOLD_PLANS = """
gold AS (SELECT s.sid AS subscriberid, s.active_flag, s.email AS emailid, s.sys_cre_date AS create_date,
                a.street AS address, ct.ct_name AS city, cn.cn_name AS country,
                s.prepaid_plan_id, s.postpaid_plan_id, pp.plan_id IS NOT NULL AS has_pre,
                po.plan_id IS NOT NULL AS has_post, pp.plan_desc AS prepaid_desc, pp.amount AS pre_amount,
                po.plan_desc AS postpaid_desc, po.amount AS pos_amount,
                coalesce(pp.amount, po.amount, 0) AS charge
         FROM subscriber s
         LEFT JOIN address a ON s.add_id = a.add_id
         LEFT JOIN city ct ON a.ct_id = ct.ct_id
         LEFT JOIN country cn ON ct.cn_id = cn.cn_id
         LEFT JOIN plan_prepaid pp ON s.prepaid_plan_id = pp.plan_id
         LEFT JOIN plan_postpaid po ON s.postpaid_plan_id = po.plan_id)"""

REVENUE_BY_PLAN_SQL = f"""
WITH {_GOLD_PLANS},
c AS (SELECT CASE WHEN pre_amount IS NOT NULL THEN 'prepaid' WHEN pos_amount IS NOT NULL THEN 'postpaid'
                  ELSE 'none' END AS plan_type,
             CASE WHEN pre_amount IS NOT NULL THEN prepaid_plan_id WHEN pos_amount IS NOT NULL
                  THEN postpaid_plan_id END AS plan_id,
             CASE WHEN pre_amount IS NOT NULL THEN prepaid_desc WHEN pos_amount IS NOT NULL
                  THEN postpaid_desc END AS plan_desc, charge
      FROM gold WHERE active_flag = 'A')
SELECT plan_type, plan_id, any_value(plan_desc) AS plan_desc, count(*) AS subscribers, sum(charge) AS revenue
FROM c GROUP BY plan_type, plan_id
"""

REVENUE_BY_CITY_SQL = f"""
WITH {_GOLD_PLANS}
SELECT country, city, count(*) AS total_subscriber, sum(charge) AS total_revenue
FROM gold WHERE active_flag = 'A' GROUP BY country, city
"""

ARPU_BY_COUNTRY_SQL = f"""
WITH {_GOLD_PLANS}
SELECT country, count(*) AS active_subscribers, CAST(sum(charge) AS DOUBLE) / count(*) AS arpu,
       CAST(count(*) FILTER (WHERE charge > 0) AS DOUBLE) / count(*) AS paying_share
FROM gold WHERE active_flag = 'A' GROUP BY country
"""

PLAN_MIX_BY_COUNTRY_SQL = f"""
WITH {_GOLD_PLANS}
SELECT country, CASE WHEN has_pre AND has_post THEN 'both' WHEN has_pre THEN 'prepaid'
                     WHEN has_post THEN 'postpaid' ELSE 'none' END AS holding,
       count(*) AS subscribers, count(*) FILTER (WHERE active_flag = 'A') AS active
FROM gold GROUP BY 1, 2
"""

DUAL_PLAN_SUBSCRIBERS_SQL = """
SELECT s.sid, s.active_flag, s.prepaid_plan_id, pp.amount AS pre_amount, s.postpaid_plan_id,
       po.amount AS pos_amount, CASE WHEN pp.amount IS NOT NULL THEN po.amount ELSE 0 END AS uncharged
FROM subscriber s
JOIN plan_prepaid pp ON s.prepaid_plan_id = pp.plan_id
JOIN plan_postpaid po ON s.postpaid_plan_id = po.plan_id
"""

NEW_SUBSCRIBERS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', s.sys_cre_date) AS DATE) AS month, cn.cn_name AS country,
       count(*) AS signups, count(*) FILTER (WHERE s.active_flag = 'A') AS active_now
FROM subscriber s
LEFT JOIN address a ON s.add_id = a.add_id
LEFT JOIN city ct ON a.ct_id = ct.ct_id
LEFT JOIN country cn ON ct.cn_id = cn.cn_id
GROUP BY 1, 2
"""

SUBSCRIBER_TENURE_BANDS_SQL = f"""
WITH {_GOLD_PLANS},
d AS (SELECT *, floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - create_date) / 86400000000.0) AS days
      FROM gold WHERE active_flag = 'A')
SELECT CASE WHEN create_date IS NULL THEN 'unknown' WHEN days < 0 THEN '<0' WHEN days < 90 THEN '0-89'
            WHEN days < 365 THEN '90-364' WHEN days < 1095 THEN '365-1094' ELSE '1095+' END AS band,
       count(*) AS subscribers, sum(charge) AS revenue
FROM d GROUP BY 1
"""

EMAIL_DOMAIN_SUMMARY_SQL = """
WITH e AS (SELECT lower(trim(email)) AS e FROM subscriber WHERE email IS NOT NULL),
d AS (SELECT e, CASE WHEN length(e) - length(replace(e, '@', '')) = 1 AND NOT starts_with(e, '@')
                          AND NOT ends_with(e, '@') THEN split_part(e, '@', 2) END AS domain FROM e)
SELECT domain, count(*) AS subscribers, count(DISTINCT e) AS distinct_emails FROM d GROUP BY domain
"""

ADDRESS_SHARING_TOP_SQL = """
WITH c AS (SELECT add_id, count(*) AS subscribers, count(*) FILTER (WHERE active_flag = 'A') AS active
           FROM subscriber WHERE add_id IS NOT NULL GROUP BY add_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY subscribers DESC) AS INT) AS rank FROM c)
SELECT r.add_id, a.street, ct.ct_name, r.subscribers, r.active, r.rank
FROM r LEFT JOIN address a ON r.add_id = a.add_id LEFT JOIN city ct ON a.ct_id = ct.ct_id
WHERE r.rank <= 100
"""

REPORT_RECONCILIATION_SQL = f"""
WITH {_GOLD_PLANS},
report AS (SELECT country, count(*) AS n, sum(charge) AS rev FROM gold WHERE active_flag = 'A' GROUP BY country),
m AS (SELECT (SELECT count(*) FROM subscriber) AS silver_rows, (SELECT count(*) FROM gold) AS gold_rows,
             (SELECT count(*) FROM gold WHERE active_flag = 'A') AS active_rows,
             (SELECT coalesce(sum(n), 0) FROM report) AS report_subscribers,
             (SELECT coalesce(sum(charge), 0) FROM gold WHERE active_flag = 'A') AS gold_revenue,
             (SELECT coalesce(sum(rev), 0) FROM report) AS report_revenue)
SELECT 'silver_rows' AS check_name, CAST(silver_rows AS DECIMAL(20,0)) AS value, CAST(NULL AS BOOLEAN) AS ok FROM m
UNION ALL SELECT 'gold_rows', gold_rows, gold_rows = silver_rows FROM m
UNION ALL SELECT 'active_rows', active_rows, NULL FROM m
UNION ALL SELECT 'report_subscribers', report_subscribers, report_subscribers = active_rows FROM m
UNION ALL SELECT 'gold_revenue', gold_revenue, NULL FROM m
UNION ALL SELECT 'report_revenue', report_revenue, report_revenue = gold_revenue FROM m
"""

SUBSCRIBER_PROFILE_SQL = f"""
WITH {_GOLD_PLANS},
comp AS (SELECT sid, count(*) AS complaints,
                count(*) FILTER (WHERE lower(trim(status)) IN ('open', 'checking')) AS open_complaints,
                max(sys_cre_date) AS last_complaint
         FROM complaint WHERE sid IS NOT NULL GROUP BY sid),
ch AS (SELECT sid, count(*) AS change_rows FROM delta_subscriber GROUP BY sid)
SELECT g.subscriberid, s.name AS subscribername, g.country, g.active_flag, g.charge,
       coalesce(comp.complaints, 0) AS complaints, coalesce(comp.open_complaints, 0) AS open_complaints,
       comp.last_complaint, coalesce(ch.change_rows, 0) AS change_rows
FROM gold g JOIN subscriber s ON g.subscriberid = s.sid
LEFT JOIN comp ON g.subscriberid = comp.sid LEFT JOIN ch ON g.subscriberid = ch.sid
"""
