"""Lookup joins.

Lookup (dimension) tables fall in two classes. Fixed code lists - countries, cities, plans, staff -
keep their size as the business grows; they are broadcast after their row count has been checked,
so the large side is never shuffled for them. Address-like tables grow with the customer base; they
are joined by a shuffle join, which adaptive execution splits when one key (a shared address, the
NULL key) holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a table that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows; the scan stops after ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows; otherwise leave it to a shuffle join."""
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row (NULL keys included, as their own value)."""
    return df.groupBy(key).count().where(F.col("count") > 1)


def assert_unique_keys(tables: dict[str, tuple[DataFrame, str]]) -> None:
    """Stop when a lookup table repeats a key, which would silently multiply joined rows, or lacks one.

    ``tables`` maps a table name to ``(df, key column)``. Each check is one aggregate per table.
    """
    for name, (df, key) in tables.items():
        wrong = df.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull()).limit(1).collect()
        if wrong:
            fault = "has a row without" if wrong[0][0] is None else "repeats"
            raise ValueError(f"lookup table {name} {fault} key {key}={wrong[0][0]!r}")


def left_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` with NULL-key rows kept out of the shuffle.

    NULL keys never match, yet a shuffle join would still send them all to one reducer; here they
    bypass the join and get NULL lookup columns, so a large share of NULL keys costs nothing.
    """
    extra = [f for f in right.schema.fields if f.name != key]
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.where(F.col(key).isNull()).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra])
    return matched.unionByName(unmatched)


def address_geography(address: DataFrame, city: DataFrame, country: DataFrame,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Address rows with their city and country: add_id, street, ct_id, ct_name, cn_id, cn_name.

    City and country are fixed code lists and are broadcast; a missing or unknown link leaves the
    later levels NULL. Columns named in ``keep`` are carried through from ``address``.
    """
    ct = bounded_broadcast(city.select("ct_id", "ct_name", "cn_id"))
    cn = bounded_broadcast(country.select("cn_id", "cn_name"))
    return (address.select("add_id", "street", "ct_id", *keep)
            .join(ct, "ct_id", "left")
            .join(cn, "cn_id", "left")
            .select("add_id", "street", "ct_id", "ct_name", "cn_id", "cn_name", *keep))


def plan_lookup(plans: DataFrame, prefix: str) -> DataFrame:
    """A plan table renamed for one role: ``{prefix}_plan_key``, ``{prefix}_desc``, ``{prefix}_amount``."""
    return bounded_broadcast(plans.select(
        F.col("plan_id").alias(f"{prefix}_plan_key"),
        F.col("plan_desc").alias(f"{prefix}_desc"),
        F.col("amount").alias(f"{prefix}_amount")))


def attach_plans(df: DataFrame, prepaid: DataFrame, postpaid: DataFrame) -> DataFrame:
    """Left-join each plan table through its own id column.

    Adds ``prepaid_desc``, ``pre_amount``, ``postpaid_desc``, ``pos_amount`` and the booleans
    ``has_pre`` / ``has_post`` (the id matched a plan row).
    """
    pre = plan_lookup(prepaid, "pre")
    pos = plan_lookup(postpaid, "pos")
    return (df
            .join(pre, df["prepaid_plan_id"] == pre["pre_plan_key"], "left")
            .join(pos, df["postpaid_plan_id"] == pos["pos_plan_key"], "left")
            .withColumn("has_pre", F.col("pre_plan_key").isNotNull())
            .withColumn("has_post", F.col("pos_plan_key").isNotNull())
            .withColumnsRenamed({"pre_desc": "prepaid_desc", "pos_desc": "postpaid_desc"})
            .drop("pre_plan_key", "pos_plan_key"))
