"""Gold and platinum tables: subscriber details, complaint details and the revenue report.

Subscriber details widen every subscriber with street, city and country (address -> city -> country)
and with both plans, each looked up through its own id column. No subscriber is ever lost: every
join is a left join, and a NULL, 'null' or unknown key leaves the looked-up fields NULL.

The revenue report counts active subscribers (flag exactly 'A') per country name and sums the list
price each one is charged: the prepaid price if the prepaid plan is priced, else the postpaid price,
else 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestrata.functions import charge
from telestrata.operators.lookups import (
    address_geography, assert_unique_keys, attach_plans, bounded_broadcast, left_join_on_key,
)
from telestrata.session import fresh_folder
from telestrata.sources.files import read_stored, replace_table
from telestrata.tables import TableSet

GOLD_COLUMNS = ["subscriberid", "subscribername", "contactnumber", "emailid", "address", "city",
                "country", "create_date", "update_date", "active_flag", "prepaid_desc", "pre_amount",
                "postpaid_desc", "pos_amount"]

REPORT_COLUMNS = ["Country", "total_subscriber", "total_revenue"]


def check_lookups(t: TableSet, address: DataFrame | None = None) -> None:
    """Stop before widening when a lookup table repeats a key (it would multiply subscribers)."""
    assert_unique_keys({
        "address": (address if address is not None else t.address, "add_id"),
        "city": (t.city, "ct_id"),
        "country": (t.country, "cn_id"),
        "plan_prepaid": (t.plan_prepaid, "plan_id"),
        "plan_postpaid": (t.plan_postpaid, "plan_id"),
    })


def widen_subscribers(subscriber: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame,
                      prepaid: DataFrame, postpaid: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Subscriber rows widened to the 14 gold columns (plus ``extra`` subscriber columns kept as is)."""
    geo = address_geography(address, city, country).select("add_id", "street", "ct_name", "cn_name")
    widened = attach_plans(left_join_on_key(subscriber, geo, "add_id"), prepaid, postpaid)
    return widened.select(
        F.col("sid").alias("subscriberid"), F.col("name").alias("subscribername"),
        F.col("mob").alias("contactnumber"), F.col("email").alias("emailid"),
        F.col("street").alias("address"), F.col("ct_name").alias("city"),
        F.col("cn_name").alias("country"), F.col("sys_cre_date").alias("create_date"),
        F.col("sys_upd_date").alias("update_date"), "active_flag", "prepaid_desc", "pre_amount",
        "postpaid_desc", "pos_amount", *(extra or []))


def gold_from_tables(t: TableSet) -> DataFrame:
    return widen_subscribers(t.subscriber, t.address, t.city, t.country, t.plan_prepaid, t.plan_postpaid)


def _publish(df: DataFrame, path: str | None, name: str) -> DataFrame:
    """Replace the stored table at ``path`` (by default in a fresh lake folder) and return it read back."""
    path = path or f"{fresh_folder(df.sparkSession, 'lake')}/{name}"
    replace_table(df, path)
    return read_stored(df.sparkSession, path)


def subscriber_details(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Gold subscriber details: one row per subscriber, any flag, with geography and both plans.

    Lookup keys are checked first; the result replaces the stored gold table at ``table_path``.
    """
    t = TableSet(spark, root)
    check_lookups(t)
    return _publish(gold_from_tables(t), table_path, "gold/subscriber_details")


def complaint_details_of(complaint: DataFrame, subscriber: DataFrame) -> DataFrame:
    """Complaints of known subscribers with the subscriber's name and the complaint's own dates."""
    subs = subscriber.select("sid", F.col("name").alias("subscribername"))
    return (complaint.join(subs, "sid", "inner")
            .select(F.col("sid").alias("subscriberId"), "subscribername",
                    F.col("cmp_id").alias("complaintId"), F.col("regarding").alias("complaintReg"),
                    F.col("descr").alias("description"), F.col("sys_cre_date").alias("com_cre_date"),
                    F.col("sys_upd_date").alias("com_upd_date"), "status"))


def complaint_details(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Gold complaint details; complaints whose subscriber is NULL or unknown are dropped.

    The result replaces the stored gold table at ``table_path``.
    """
    t = TableSet(spark, root)
    return _publish(complaint_details_of(t.complaint, t.subscriber), table_path, "gold/complaint_details")


def revenue_report_of(gold: DataFrame) -> DataFrame:
    """Platinum revenue report over a gold subscriber table.

    The flag test runs before the aggregate (it reaches the scan of a stored gold table); the
    aggregate is partial per task, then one shuffle on the country name.
    """
    return (gold.where(F.col("active_flag") == "A")
            .groupBy(F.col("country").alias("Country"))
            .agg(F.count(F.lit(1)).alias("total_subscriber"),
                 F.sum(charge()).alias("total_revenue")))


def revenue_report(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Active subscribers and plan revenue per country, from the gold table built from ``root``.

    The result replaces the stored platinum table at ``table_path``.
    """
    return _publish(revenue_report_of(gold_from_tables(TableSet(spark, root))), table_path, "platinum/revenue_report")


def active_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows whose flag is exactly 'A'."""
    return gold_from_tables(TableSet(spark, root)).where(F.col("active_flag") == "A")


def subscriber_geography(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber with its address -> city -> country chain and the first level that broke."""
    t = TableSet(spark, root)
    ad = t.address.select("add_id", F.col("street"), F.col("ct_id"), F.lit(True).alias("_ad"))
    ct = bounded_broadcast(t.city.select("ct_id", "ct_name", "cn_id", F.lit(True).alias("_ct")))
    cn = bounded_broadcast(t.country.select("cn_id", "cn_name", F.lit(True).alias("_cn")))
    df = (left_join_on_key(t.subscriber.select("sid", "add_id"), ad, "add_id")
          .join(ct, "ct_id", "left").join(cn, "cn_id", "left"))
    broken = (F.when(F.col("_ad").isNull(), "address")
              .when(F.col("_ct").isNull(), "city")
              .when(F.col("_cn").isNull(), "country"))
    return df.select("sid", "add_id", "street", "ct_id", "ct_name", "cn_id", "cn_name",
                     broken.alias("broken_level"))


def subscriber_plans(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's prepaid and postpaid plan, each matched only against its own plan table."""
    t = TableSet(spark, root)
    df = attach_plans(t.subscriber.select("sid", "prepaid_plan_id", "postpaid_plan_id"),
                      t.plan_prepaid, t.plan_postpaid)
    return df.select("sid", "prepaid_plan_id", "prepaid_desc", "pre_amount", "postpaid_plan_id",
                     "postpaid_desc", "pos_amount")


def effective_plan_amount(spark: SparkSession, root: str) -> DataFrame:
    """The single list price each subscriber is charged, next to both plan prices."""
    t = TableSet(spark, root)
    df = attach_plans(t.subscriber.select("sid", "prepaid_plan_id", "postpaid_plan_id"),
                      t.plan_prepaid, t.plan_postpaid)
    return df.select("sid", "pre_amount", "pos_amount", charge().alias("charge"))


def subscriber_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` gold rows by subscriber id (a top-n: each task keeps n rows, then one merge)."""
    return gold_from_tables(TableSet(spark, root)).orderBy("subscriberid").limit(n)


def subscribers_by_country_flag(spark: SparkSession, root: str) -> DataFrame:
    """Gold subscribers per country and raw flag, with how many have an e-mail."""
    gold = gold_from_tables(TableSet(spark, root))
    return (gold.groupBy("country", "active_flag")
            .agg(F.count(F.lit(1)).alias("subscribers"), F.count("emailid").alias("with_email")))


def staff_details(spark: SparkSession, root: str) -> DataFrame:
    """Customer-care staff widened with geography and plan descriptions, like subscribers."""
    t = TableSet(spark, root)
    geo = address_geography(t.address, t.city, t.country).select("add_id", "street", "ct_name", "cn_name")
    df = attach_plans(t.staff.join(geo, "add_id", "left"), t.plan_prepaid, t.plan_postpaid)
    return df.select("staff_id", "name", F.col("mob").alias("contactnumber"),
                     F.col("email").alias("emailid"), F.col("street").alias("address"),
                     F.col("ct_name").alias("city"), F.col("cn_name").alias("country"),
                     "active_flag", "prepaid_desc", "postpaid_desc")


# ---------------------------------------------------------------------------------------------
# The same rules in plain SQL over the source tables.

SUBSCRIBER_DETAILS_SQL = """
SELECT s.sid AS subscriberid, s.name AS subscribername, s.mob AS contactnumber, s.email AS emailid,
       a.street AS address, ct.ct_name AS city, cn.cn_name AS country,
       s.sys_cre_date AS create_date, s.sys_upd_date AS update_date, s.active_flag,
       pp.plan_desc AS prepaid_desc, pp.amount AS pre_amount,
       po.plan_desc AS postpaid_desc, po.amount AS pos_amount
FROM subscriber s
LEFT JOIN address a ON s.add_id = a.add_id
LEFT JOIN city ct ON a.ct_id = ct.ct_id
LEFT JOIN country cn ON ct.cn_id = cn.cn_id
LEFT JOIN plan_prepaid pp ON s.prepaid_plan_id = pp.plan_id
LEFT JOIN plan_postpaid po ON s.postpaid_plan_id = po.plan_id
"""

COMPLAINT_DETAILS_SQL = """
SELECT c.sid AS subscriberId, s.name AS subscribername, c.cmp_id AS complaintId,
       c.regarding AS complaintReg, c.descr AS description, c.sys_cre_date AS com_cre_date,
       c.sys_upd_date AS com_upd_date, c.status
FROM complaint c JOIN subscriber s ON c.sid = s.sid
"""

REVENUE_REPORT_SQL = f"""
WITH gold AS ({SUBSCRIBER_DETAILS_SQL})
SELECT country AS Country, count(*) AS total_subscriber,
       sum(coalesce(pre_amount, pos_amount, 0)) AS total_revenue
FROM gold WHERE active_flag = 'A' GROUP BY country
"""

ACTIVE_SUBSCRIBERS_SQL = f"SELECT * FROM ({SUBSCRIBER_DETAILS_SQL}) WHERE active_flag = 'A'"

SUBSCRIBER_GEOGRAPHY_SQL = """
SELECT s.sid, s.add_id, a.street, a.ct_id, ct.ct_name, ct.cn_id, cn.cn_name,
       CASE WHEN a.add_id IS NULL THEN 'address' WHEN ct.ct_id IS NULL THEN 'city'
            WHEN cn.cn_id IS NULL THEN 'country' END AS broken_level
FROM subscriber s
LEFT JOIN address a ON s.add_id = a.add_id
LEFT JOIN city ct ON a.ct_id = ct.ct_id
LEFT JOIN country cn ON ct.cn_id = cn.cn_id
"""

SUBSCRIBER_PLANS_SQL = """
SELECT s.sid, s.prepaid_plan_id, pp.plan_desc AS prepaid_desc, pp.amount AS pre_amount,
       s.postpaid_plan_id, po.plan_desc AS postpaid_desc, po.amount AS pos_amount
FROM subscriber s
LEFT JOIN plan_prepaid pp ON s.prepaid_plan_id = pp.plan_id
LEFT JOIN plan_postpaid po ON s.postpaid_plan_id = po.plan_id
"""

EFFECTIVE_PLAN_AMOUNT_SQL = """
SELECT s.sid, pp.amount AS pre_amount, po.amount AS pos_amount,
       coalesce(pp.amount, po.amount, 0) AS charge
FROM subscriber s
LEFT JOIN plan_prepaid pp ON s.prepaid_plan_id = pp.plan_id
LEFT JOIN plan_postpaid po ON s.postpaid_plan_id = po.plan_id
"""

SUBSCRIBER_PREVIEW_SQL = f"SELECT * FROM ({SUBSCRIBER_DETAILS_SQL}) ORDER BY subscriberid LIMIT 20"

SUBSCRIBERS_BY_COUNTRY_FLAG_SQL = f"""
SELECT country, active_flag, count(*) AS subscribers, count(emailid) AS with_email
FROM ({SUBSCRIBER_DETAILS_SQL}) GROUP BY country, active_flag
"""

STAFF_DETAILS_SQL = """
SELECT s.staff_id, s.name, s.mob AS contactnumber, s.email AS emailid, a.street AS address,
       ct.ct_name AS city, cn.cn_name AS country, s.active_flag,
       pp.plan_desc AS prepaid_desc, po.plan_desc AS postpaid_desc
FROM staff s
LEFT JOIN address a ON s.add_id = a.add_id
LEFT JOIN city ct ON a.ct_id = ct.ct_id
LEFT JOIN country cn ON ct.cn_id = cn.cn_id
LEFT JOIN plan_prepaid pp ON s.prepaid_plan_id = pp.plan_id
LEFT JOIN plan_postpaid po ON s.postpaid_plan_id = po.plan_id
"""
