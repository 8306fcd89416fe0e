"""Data-quality jobs over the source tables.

Parquet enforces neither keys nor the source database's text limits, and a duplicated lookup key
silently multiplies joined rows. These jobs count such violations so a build can stop before it
publishes wrong numbers; each table is scanned once per job, with all its checks in one aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telestrata.functions import is_no_plan_text, norm_text
from telestrata.tables import SOURCE_TABLES, SPECS, TableSet

CHANGE_TABLES = ["delta_subscriber", "delta_address"]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rows(df: DataFrame, items: list[tuple[str, Column]], label_cols: list[str], label_sep: str = "\u0001") -> DataFrame:
    """Evaluate named aggregate expressions in one pass and return them as rows (labels split)."""
    agg = df.agg(*[e.alias(f"c{i}") for i, (_, e) in enumerate(items)])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(f"c{i}").cast("bigint").alias("v"))
        for i, (label, _) in enumerate(items)])).alias("r"))
    parts = F.split(F.col("r.label"), label_sep)
    return stacked.select(*[parts.getItem(i).alias(c) for i, c in enumerate(label_cols)], F.col("r.v").alias("v"))


def table_violations(df: DataFrame, table: str) -> DataFrame:
    """null_key, duplicate_key and too_long counts of one source table."""
    spec = SPECS[table]
    key = spec.key
    checks = [(f"null_key\u0001{key}", F.count_if(F.col(key).isNull()))]
    checks += [(f"too_long\u0001{c}", F.count_if(F.length(c) > limit)) for c, limit in spec.limits.items()]
    flat = _rows(df, checks, ["rule", "column_name"])
    dups = (df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("v"))
            .select(F.lit("duplicate_key").alias("rule"), F.lit(key).alias("column_name"), "v"))
    return (flat.unionByName(dups)
            .select(F.lit(table).alias("table_name"), "rule", "column_name", F.col("v").alias("violations")))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Key and length violations of every source table, zero counts included."""
    t = TableSet(spark, root)
    return _union_all([table_violations(t.get(name), name) for name in SOURCE_TABLES])


def cleanse(df: DataFrame, plan_cols: tuple[str, ...] = ("prepaid_plan_id", "postpaid_plan_id")) -> DataFrame:
    """Trim spaces of every text column, 'null' (any case) to NULL in plan ids, drop exact duplicates."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.trim(c)
            if f.name in plan_cols:
                c = F.when(F.lower(c) == "null", F.lit(None).cast("string")).otherwise(c)
        out.append(c.alias(f.name))
    return df.select(*out).distinct()


def cleanse_subscriber(spark: SparkSession, root: str) -> DataFrame:
    """The subscriber table standardised: trimmed text, real NULL plans, no exact duplicates."""
    return cleanse(TableSet(spark, root).subscriber)


# (child table, column, parent table, parent key)
LINKS = [
    ("subscriber", "add_id", "address", "add_id"),
    ("address", "ct_id", "city", "ct_id"),
    ("city", "cn_id", "country", "cn_id"),
    ("subscriber", "prepaid_plan_id", "plan_prepaid", "plan_id"),
    ("subscriber", "postpaid_plan_id", "plan_postpaid", "plan_id"),
    ("complaint", "sid", "subscriber", "sid"),
    ("complaint", "staff_id", "staff", "staff_id"),
    ("staff", "add_id", "address", "add_id"),
]


def link_check(child: DataFrame, column: str, parent: DataFrame, parent_key: str, label: str) -> DataFrame:
    """NULL and dangling references of one link, in one aggregate over child rows joined to parent keys."""
    ref = F.col(column)
    is_null = ref.isNull() | (is_no_plan_text(ref) if column.endswith("plan_id") else F.lit(False))
    refs = child.select(ref.alias("ref"), is_null.alias("is_null"))
    keys = parent.select(F.col(parent_key).alias("ref")).distinct().withColumn("_found", F.lit(True))
    dangling = ~F.col("is_null") & F.col("_found").isNull()
    return (refs.join(keys, "ref", "left")
            .agg(F.count_if("is_null").alias("null_refs"), F.count_if(dangling).alias("dangling_refs"),
                 F.countDistinct(F.when(dangling, F.col("ref"))).alias("distinct_dangling"))
            .select(F.lit(label).alias("link"), "null_refs", "dangling_refs", "distinct_dangling"))


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Broken links between tables: NULL references, dangling references and distinct dangling values."""
    t = TableSet(spark, root)
    return _union_all([link_check(t.get(c), col, t.get(p), pk, f"{c}.{col}") for c, col, p, pk in LINKS])


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column of ``df``: rows, NULLs, exact distinct non-NULL values, shortest and longest text.

    Each row is unpivoted into (column, value as text) pairs and aggregated once by column; the
    single distinct count de-duplicates (column, value) pairs in a partial aggregate before its
    shuffle, so no per-column pass over the table is needed.
    """
    pairs = F.array(*[F.struct(F.lit(f.name).alias("c"), F.col(f"`{f.name}`").cast("string").alias("v"),
                               F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"))
                      for f in df.schema.fields])
    long = df.select(F.explode(pairs).alias("x")).select("x.*")
    text_length = F.when(F.col("is_text"), F.length("v"))
    prof = (long.groupBy("c")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("v").isNull()).alias("null_count"),
                 F.countDistinct("v").alias("distinct_count"), F.min(text_length).cast("int").alias("min_length"),
                 F.max(text_length).cast("int").alias("max_length")))
    # every column gets a row, with zero counts when the table is empty
    names = df.sparkSession.createDataFrame([(f.name,) for f in df.schema.fields], "c string")
    zero = F.lit(0).cast("bigint")
    return (F.broadcast(names).join(prof, "c", "left")
            .select(F.lit(table).alias("table_name"), F.col("c").alias("column_name"),
                    F.coalesce("row_count", zero).alias("row_count"), F.coalesce("null_count", zero).alias("null_count"),
                    F.coalesce("distinct_count", zero).alias("distinct_count"), "min_length", "max_length"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of every source and change table."""
    t = TableSet(spark, root)
    return _union_all([column_profile(t.get(n), n) for n in SOURCE_TABLES + CHANGE_TABLES])


SUBSCRIBER_LIMITS = {"name": 45, "email": 45, "add_id": 10, "active_flag": 1, "prepaid_plan_id": 20,
                     "postpaid_plan_id": 20}
ADDRESS_LIMITS = {"add_id": 10, "street": 45, "ct_id": 10}


def _over_limit(df: DataFrame, table: str, key: Column, limits: dict[str, int]) -> DataFrame:
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length"),
                               F.lit(n).alias("max_allowed")) for c, n in limits.items()])
    return (df.select(key.cast("string").alias("row_key"), F.explode(items).alias("v"))
            .where(F.col("v.length") > F.col("v.max_allowed"))
            .select(F.lit(table).alias("table_name"), "row_key", "v.column_name", "v.length", "v.max_allowed"))


def length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber and address values longer than the source column limits."""
    t = TableSet(spark, root)
    return (_over_limit(t.subscriber, "subscriber", F.col("sid"), SUBSCRIBER_LIMITS)
            .unionByName(_over_limit(t.address, "address", F.col("add_id"), ADDRESS_LIMITS)))


def duplicate_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Mobile numbers and e-mails (trimmed, lower-cased) held by two or more subscribers.

    (value, sid) pairs are de-duplicated first, so each group's list holds distinct subscribers only.
    """
    s = TableSet(spark, root).subscriber
    mob = s.select(F.lit("mob").alias("contact_type"), F.col("mob").cast("string").alias("contact_value"), "sid")
    email = s.select(F.lit("email").alias("contact_type"), norm_text("email").alias("contact_value"), "sid")
    pairs = mob.unionByName(email).where(F.col("contact_value").isNotNull() & (F.col("contact_value") != "")).distinct()
    return (pairs.groupBy("contact_type", "contact_value")
            .agg(F.count(F.lit(1)).alias("subscriber_count"), F.sort_array(F.collect_list("sid")).alias("sids"))
            .where(F.col("subscriber_count") >= 2))


def city_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """City names (trimmed, lower-cased) that several city ids share."""
    c = TableSet(spark, root).city.where(F.col("ct_name").isNotNull())
    return (c.groupBy(norm_text("ct_name").alias("city_key"))
            .agg(F.countDistinct("ct_id").alias("city_count"),
                 F.sort_array(F.collect_set("ct_id")).alias("ct_ids"),
                 F.countDistinct("cn_id").alias("country_count"))
            .where(F.col("city_count") >= 2))


# ---------------------------------------------------------------------------------------------
# The same rules in plain SQL over the source tables.

def _check_constraints_sql() -> str:
    parts = []
    for name in SOURCE_TABLES:
        spec = SPECS[name]
        k = spec.key
        parts.append(f"SELECT '{name}' AS table_name, 'null_key' AS rule, '{k}' AS column_name, "
                     f"count(*) FILTER (WHERE {k} IS NULL) AS violations FROM {name}")
        parts.append(f"SELECT '{name}', 'duplicate_key', '{k}', coalesce(sum(n), 0) FROM "
                     f"(SELECT count(*) AS n FROM {name} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)")
        for c, n in spec.limits.items():
            parts.append(f"SELECT '{name}', 'too_long', '{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {name}")
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _check_constraints_sql()

CLEANSE_SUBSCRIBER_SQL = """
SELECT DISTINCT sid, trim(name) AS name, mob, trim(email) AS email, trim(add_id) AS add_id,
       sys_cre_date, sys_upd_date, trim(active_flag) AS active_flag,
       CASE WHEN lower(trim(prepaid_plan_id)) = 'null' THEN NULL ELSE trim(prepaid_plan_id) END AS prepaid_plan_id,
       CASE WHEN lower(trim(postpaid_plan_id)) = 'null' THEN NULL ELSE trim(postpaid_plan_id) END AS postpaid_plan_id
FROM subscriber
"""


def _referential_integrity_sql() -> str:
    parts = []
    for child, col, parent, pk in LINKS:
        null_test = f"{col} IS NULL" + (f" OR lower({col}) = 'null'" if col.endswith("plan_id") else "")
        parts.append(f"""
SELECT '{child}.{col}' AS link, count(*) FILTER (WHERE {null_test}) AS null_refs,
       count(*) FILTER (WHERE NOT ({null_test}) AND {col} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)) AS dangling_refs,
       count(DISTINCT {col}) FILTER (WHERE NOT ({null_test}) AND {col} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)) AS distinct_dangling
FROM {child}""")
    return "\nUNION ALL\n".join(parts)


REFERENTIAL_INTEGRITY_SQL = _referential_integrity_sql()

LENGTH_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'subscriber' AS table_name, CAST(sid AS VARCHAR) AS row_key, '{c}' AS column_name, "
     f"CAST(length({c}) AS INT) AS length, {n} AS max_allowed FROM subscriber WHERE length({c}) > {n}"
     for c, n in SUBSCRIBER_LIMITS.items()]
    + [f"SELECT 'address', add_id, '{c}', CAST(length({c}) AS INT), {n} FROM address WHERE length({c}) > {n}"
       for c, n in ADDRESS_LIMITS.items()])

DUPLICATE_CONTACTS_SQL = """
WITH pairs AS (SELECT DISTINCT 'mob' AS contact_type, CAST(mob AS VARCHAR) AS contact_value, sid FROM subscriber
               WHERE mob IS NOT NULL
               UNION
               SELECT DISTINCT 'email', lower(trim(email)), sid FROM subscriber
               WHERE email IS NOT NULL AND trim(email) <> '')
SELECT contact_type, contact_value, count(*) AS subscriber_count, list_sort(list(sid)) AS sids
FROM pairs GROUP BY contact_type, contact_value HAVING count(*) >= 2
"""

CITY_NAME_COLLISIONS_SQL = """
SELECT lower(trim(ct_name)) AS city_key, count(DISTINCT ct_id) AS city_count,
       list_sort(list(DISTINCT ct_id)) AS ct_ids, count(DISTINCT cn_id) AS country_count
FROM city WHERE ct_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT ct_id) >= 2
"""


def _null_profile_sql(schemas: dict[str, list[tuple[str, bool]]]) -> str:
    parts = []
    for table, cols in schemas.items():
        for c, is_text in cols:
            lo = f"CAST(min(length({c})) AS INT)" if is_text else "CAST(NULL AS INT)"
            hi = f"CAST(max(length({c})) AS INT)" if is_text else "CAST(NULL AS INT)"
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                         f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
                         f"{lo} AS min_length, {hi} AS max_length FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _profile_schemas() -> dict[str, list[tuple[str, bool]]]:
    from telestrata.tables import DELTA_ADDRESS_SCHEMA, DELTA_SUBSCRIBER_SCHEMA
    schemas = {n: SPECS[n].schema for n in SOURCE_TABLES}
    schemas.update({"delta_subscriber": DELTA_SUBSCRIBER_SCHEMA, "delta_address": DELTA_ADDRESS_SCHEMA})
    return {n: [(f.name, isinstance(f.dataType, T.StringType)) for f in s.fields] for n, s in schemas.items()}


NULL_PROFILE_SQL = _null_profile_sql(_profile_schemas())
