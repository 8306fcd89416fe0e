"""Dated plan prices and the monthly charges that follow from them.

A price notice gives a plan a new price from a point in time on; of several notices for the same plan and time the one
with the greatest id counts. A plan without dated notices keeps the amount of its plan table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telestrata.functions import charge, desc_nulls_last
from telestrata.operators.lookups import bounded_broadcast
from telestrata.operators.sequences import with_neighbours
from telestrata.operators.versions import latest_per_key
from telestrata.plans.history import V_SQL, VERSION_ASC_SQL, VERSION_ORDER, versions
from telestrata.session import ensure_checkpoint_dir, fresh_folder
from telestrata.sources.files import current_snapshot, read_stored, replace_table
from telestrata.tables import TableSet

BILLED_MONTHS = tuple(date(2026, m, 1) for m in range(1, 7))


def price_intervals(t: TableSet) -> DataFrame:
    """(plan_type, plan_id, plan_desc, amount, valid_from, valid_to): every plan's prices, ``valid_to`` exclusive."""
    dated = t.plan_price.where(F.col("plan_id").isNotNull() & F.col("valid_from").isNotNull())
    notices = latest_per_key(dated, ["plan_id", "valid_from"], desc_nulls_last(["price_id"]))
    notices = with_neighbours(notices, ["plan_id"], ["valid_from"], lead_cols=["valid_from"]).select(
        "plan_id", F.col("amount").alias("_price"), "valid_from", F.col("next_valid_from").alias("valid_to"))
    plans = t.plan_prepaid.withColumn("plan_type", F.lit("prepaid")).unionByName(
        t.plan_postpaid.withColumn("plan_type", F.lit("postpaid")))
    return plans.join(notices, "plan_id", "left").select(
        "plan_type", "plan_id", "plan_desc",
        F.when(F.col("valid_from").isNull(), F.col("amount")).otherwise(F.col("_price")).alias("amount"), "valid_from", "valid_to")


def plan_price_history(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Every plan's prices with the time each is valid; the result replaces the stored table at ``table_path``."""
    path = table_path or f"{fresh_folder(spark, 'lake')}/gold/plan_price_history"
    replace_table(price_intervals(TableSet(spark, root)), path)
    return read_stored(spark, path)


def in_months(df: DataFrame, months: tuple[date, ...], start: str, end: str) -> DataFrame:
    """``df`` once for each month at whose end the row is valid; a NULL ``start`` or ``end`` is open."""
    close = lambda month: F.add_months(month, 1).cast("timestamp_ntz")
    valid = lambda month: (F.coalesce(F.col(start) < close(month), F.lit(True)) & F.coalesce(F.col(end) >= close(month), F.lit(True)))
    return df.withColumn("month", F.explode(F.filter(F.array(*map(F.lit, months)), valid)))


def charges_of(t: TableSet, months: tuple[date, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """(month, sid, pre_amount, pos_amount, charge) of subscribers active at each month's end, and the plan ids named in ``keep``."""
    states = with_neighbours(versions(t), ["sid"], VERSION_ORDER, lead_cols=["t"]).where(F.col("active_flag") == "A")
    billed = in_months(states, months, "t", "next_t").select("month", "sid", "prepaid_plan_id", "postpaid_plan_id")
    prices = in_months(price_intervals(t), months, "valid_from", "valid_to")
    for kind, amount in (("prepaid", "pre_amount"), ("postpaid", "pos_amount")):
        own = prices.where(F.col("plan_type") == kind).select("month", F.col("plan_id").alias(f"{kind}_plan_id"), F.col("amount").alias(amount))
        billed = billed.join(bounded_broadcast(own), ["month", f"{kind}_plan_id"], "left")
    return billed.select("month", "sid", "pre_amount", "pos_amount", charge().alias("charge"), *keep)


def monthly_charges(spark: SparkSession, root: str, months: tuple[date, ...] = BILLED_MONTHS,
                    table_path: str | None = None) -> DataFrame:
    """Bill every subscriber active at each month's end, at the plan prices valid then.

    Each month is a stored table of its own below ``table_path``, so billing a month again replaces its charges
    and leaves other months alone. Returns the charges of ``months``.
    """
    ensure_checkpoint_dir(spark)
    path = table_path or f"{fresh_folder(spark, 'lake')}/gold/monthly_charges"
    charges = charges_of(TableSet(spark, root), months).checkpoint()
    for month in months:
        replace_table(charges.where(F.col("month") == F.lit(month)), f"{path}/{month:%Y-%m}")
    return spark.read.parquet(*(current_snapshot(spark, f"{path}/{month:%Y-%m}") for month in months))


# ---------------------------------------------------------------------------------------------
# The same results in plain SQL over the source tables.

PLAN_PRICE_HISTORY_SQL = """
WITH plans AS (SELECT 'prepaid' AS plan_type, * FROM plan_prepaid UNION ALL SELECT 'postpaid', * FROM plan_postpaid),
n AS (SELECT plan_id, valid_from, arg_max(struct_pack(a := amount), price_id).a AS price FROM plan_price
      WHERE valid_from IS NOT NULL GROUP BY ALL)
SELECT plan_type, p.plan_id, plan_desc, CASE WHEN valid_from IS NULL THEN amount ELSE price END AS amount, valid_from,
       lead(valid_from) OVER (PARTITION BY plan_type, p.plan_id ORDER BY valid_from) AS valid_to
FROM plans p LEFT JOIN n ON p.plan_id = n.plan_id
"""


def _price_sql(kind: str) -> str:
    """The price of the version's plan of one kind at the month's end."""
    own = f"FROM plan_price x WHERE x.plan_id = p.plan_id AND x.valid_from"
    return f"""(SELECT CASE WHEN NOT EXISTS (SELECT 1 {own} IS NOT NULL) THEN p.amount
        ELSE (SELECT arg_max(struct_pack(a := x.amount), (x.valid_from, x.price_id)).a {own} < month + INTERVAL 1 MONTH) END
        FROM plan_{kind} p WHERE p.plan_id = {kind}_plan_id)"""


MONTHLY_CHARGES_SQL = f"""
WITH {V_SQL},
months AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
r AS (SELECT *, row_number() OVER (PARTITION BY month, sid ORDER BY {VERSION_ASC_SQL}) AS n, count(*) OVER (PARTITION BY month, sid) AS last
      FROM v JOIN months ON t < month + INTERVAL 1 MONTH),
keys AS (SELECT DISTINCT month, prepaid_plan_id, postpaid_plan_id FROM r WHERE n = last AND active_flag = 'A'),
priced AS (SELECT *, {_price_sql("prepaid")} AS pre_amount, {_price_sql("postpaid")} AS pos_amount FROM keys)
SELECT r.month, sid, pre_amount, pos_amount, coalesce(pre_amount, pos_amount, 0) AS charge
FROM r JOIN priced p ON r.month = p.month AND r.prepaid_plan_id IS NOT DISTINCT FROM p.prepaid_plan_id
     AND r.postpaid_plan_id IS NOT DISTINCT FROM p.postpaid_plan_id
WHERE n = last AND active_flag = 'A'
"""
