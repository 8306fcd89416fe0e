"""Raw landing (bronze) to typed silver: conformance, quarantine, load audit and load comparison.

Bronze rows are subscriber rows rendered as text, one landing per ``load_id``. A value conforms to
its declared type when

* ``sid``, ``mob``: after trimming spaces, an optional sign and digits within the bigint range;
* ``sys_cre_date``, ``sys_upd_date``: 'yyyy-MM-dd HH:mm:ss' with a space or 'T' separator and
  1-6 optional fraction digits, naming a real calendar time;
* empty or all-space text is NULL and always conforms.

Rows with a non-conforming value are set aside with the first failing column, never silently cast
to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestrata.functions import blank_to_null, conformed_bigint, conformed_timestamp, desc_nulls_last
from telestrata.operators.versions import latest_per_key
from telestrata.session import fresh_folder
from telestrata.sources.distinct_log import append_unseen
from telestrata.sources.files import read_stored, replace_table
from telestrata.tables import SUBSCRIBER_COLUMNS, TableSet

TYPED = {"sid": "bigint", "mob": "bigint", "sys_cre_date": "timestamp", "sys_upd_date": "timestamp"}
CHECK_ORDER = ["sid", "mob", "sys_cre_date", "sys_upd_date"]


def _typed_value(col: str) -> Column:
    raw = F.col(col)
    return conformed_bigint(raw) if TYPED[col] == "bigint" else conformed_timestamp(raw)


def _fails(col: str) -> Column:
    """True when the raw text is non-blank and does not conform."""
    return blank_to_null(F.col(col)).isNotNull() & _typed_value(col).isNull()


def with_conformance(bronze: DataFrame) -> DataFrame:
    """Add ``_bad_<col>`` flags for the typed columns and ``_failures`` (their count)."""
    flags = {f"_bad_{c}": _fails(c) for c in CHECK_ORDER}
    out = bronze.withColumns(flags)
    return out.withColumn("_failures", sum((F.col(f).cast("int") for f in flags), F.lit(0)))


def typed_subscriber(df: DataFrame) -> DataFrame:
    """Cast conforming typed columns; text columns are passed through unchanged."""
    return df.select(*[_typed_value(c).alias(c) if c in TYPED else F.col(c) for c in SUBSCRIBER_COLUMNS],
                     *[c for c in df.columns if c == "load_id"])


def rejects_of(bronze: DataFrame) -> DataFrame:
    """Rows with a non-conforming value: raw sid, load_id, first failing column, its text, failures."""
    checked = with_conformance(bronze).where(F.col("_failures") > 0)
    first = F.coalesce(*[F.when(F.col(f"_bad_{c}"), F.lit(c)) for c in CHECK_ORDER])
    value = F.coalesce(*[F.when(F.col(f"_bad_{c}"), F.col(c)) for c in CHECK_ORDER])
    return checked.select("sid", "load_id", first.alias("bad_column"), value.alias("bad_value"),
                          F.col("_failures").alias("failures"))


def conform_schema(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Bronze rows of every load whose values all conform, with declared types and their load_id.

    The rejected rows are stored first (see :func:`conform_rejects`), by default in a fresh folder.
    """
    bronze = TableSet(spark, root).bronze_subscriber
    replace_table(rejects_of(bronze), quarantine_path or fresh_folder(spark, "quarantine"))
    checked = with_conformance(bronze)
    return typed_subscriber(checked.where(F.col("_failures") == 0))


def conform_rejects(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine table of bronze rows that fail the declared types, stored and read back."""
    path = quarantine_path or fresh_folder(spark, "quarantine")
    replace_table(rejects_of(TableSet(spark, root).bronze_subscriber), path)
    return read_stored(spark, path)


def latest_load_id(bronze: DataFrame) -> str:
    """The greatest load id (text order) of a landing."""
    return bronze.agg(F.max("load_id")).first()[0]


def silver_subscriber_rows(bronze: DataFrame, load_id: str) -> tuple[DataFrame, DataFrame]:
    """(silver rows, quarantined rows) of one load.

    Every value is trimmed of spaces and blank text becomes NULL; rows with a non-conforming value
    go to quarantine; the text 'null' (any case) in plan ids becomes NULL; exact duplicates are
    output once.
    """
    good, bad = cleansed_rows(bronze.where(F.col("load_id") == load_id))
    return good.drop("load_id").distinct(), bad


def cleansed_rows(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, raw rejected rows) of all loads in ``bronze``, both with their load id; repeats kept."""
    cleaned = bronze.select(*[blank_to_null(F.trim(F.col(c))).alias(c) for c in SUBSCRIBER_COLUMNS], "load_id")
    checked = with_conformance(cleaned)
    plan_cols = ["prepaid_plan_id", "postpaid_plan_id"]
    good = typed_subscriber(checked.where(F.col("_failures") == 0)).withColumns(
        {c: F.when(F.lower(F.col(c)) == "null", F.lit(None).cast("string")).otherwise(F.col(c)) for c in plan_cols})
    return good, checked.where(F.col("_failures") > 0).select(*SUBSCRIBER_COLUMNS, "load_id")


def rejected_rows(bronze: DataFrame, bad: DataFrame) -> DataFrame:
    """``bad`` rows of :func:`cleansed_rows`, and all rows without a subscriber id."""
    nameless = bronze.where(blank_to_null(F.trim("sid")).isNull()).select(*SUBSCRIBER_COLUMNS, "load_id")
    return bad.where(F.col("sid").isNotNull()).unionByName(nameless)


def changes_between_loads(good: DataFrame, loads: DataFrame) -> DataFrame:
    """Typed subscriber rows that a load has and the subscriber's state in the newest earlier load lacks.

    ``loads`` numbers the load ids from 0, the base; the number is the ``batch_id`` of the changes. A row is known if
    it was last seen in the same load as its subscriber, so states are compared without lists of rows.
    """
    rows = good.join(F.broadcast(loads), "load_id").select(*SUBSCRIBER_COLUMNS, "batch_id").distinct()
    earlier = lambda keys: F.lag("batch_id").over(Window.partitionBy(*keys).orderBy("batch_id"))
    held = rows.select("sid", "batch_id").distinct().withColumn("_held", earlier(["sid"]))
    seen = rows.withColumn("_seen", earlier(SUBSCRIBER_COLUMNS))
    return (seen.where("batch_id > 0").join(held, ["sid", "batch_id"]).where(F.col("_held").isNull() | ~F.col("_held").eqNullSafe(F.col("_seen")))
            .select(*SUBSCRIBER_COLUMNS, "batch_id"))


def landing_to_change_batches(spark: SparkSession, root: str, lake_path: str | None = None) -> DataFrame:
    """Typed change batches from successive landings: the second load gives batch 1, the third batch 2, and so on.

    Stores ``silver/delta_subscriber`` and, for rows that do not conform or lack a sid, ``quarantine/subscriber``.
    """
    bronze = TableSet(spark, root).bronze_subscriber
    # one row per landing, so this ordered list stays short however large the landings are
    ids = sorted(r[0] for r in bronze.select("load_id").distinct().collect() if r[0] is not None)
    loads = spark.createDataFrame(list(zip(ids, range(len(ids)), strict=True)), "load_id string, batch_id int")
    good, bad = cleansed_rows(bronze)
    lake = (lake_path or fresh_folder(spark, "lake")).rstrip("/")
    replace_table(rejected_rows(bronze, bad), f"{lake}/quarantine/subscriber")
    replace_table(changes_between_loads(good.where(F.col("sid").isNotNull()), loads), f"{lake}/silver/delta_subscriber")
    return read_stored(spark, f"{lake}/silver/delta_subscriber")


def change_log_append(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """One permanent log of subscriber changes: every change once, with the first batch that brought it.

    The batches of the change table are appended in order, each without rewriting the log. A batch that comes again, whole
    or with further rows, adds only what the log lacks. ``table_state`` of the log tells for each append how many rows it
    added and turned away.
    """
    changes = TableSet(spark, root).delta_subscriber.select(*SUBSCRIBER_COLUMNS, "batch_id")
    path = log_path or f"{fresh_folder(spark, 'lake')}/silver/subscriber_change_log"
    for batch in sorted(r[0] for r in changes.select("batch_id").distinct().collect()):
        append_unseen(changes.where(F.col("batch_id") == batch), path, besides=["batch_id"], label=str(batch))
    return read_stored(spark, path)


def bronze_to_silver(spark: SparkSession, root: str, load_id: str | None = None,
                     lake_path: str | None = None) -> DataFrame:
    """Typed, cleansed silver subscriber rows of load ``load_id`` (default: the newest load).

    Writes ``silver/subscriber`` (typed columnar files) and ``quarantine/subscriber`` (rejected raw
    rows with their load id) into the lake - a fresh one under the shared folder by default - and
    returns the stored silver table. Only rows of the chosen load are read.
    """
    bronze = TableSet(spark, root).bronze_subscriber
    good, bad = silver_subscriber_rows(bronze, load_id or latest_load_id(bronze))
    lake = (lake_path or fresh_folder(spark, "lake")).rstrip("/")
    replace_table(bad, f"{lake}/quarantine/subscriber")
    replace_table(good, f"{lake}/silver/subscriber")
    return read_stored(spark, f"{lake}/silver/subscriber")


def bronze_latest_load(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's raw row from the newest load holding it (identity = trimmed sid text)."""
    b = TableSet(spark, root).bronze_subscriber.withColumn("_id", F.trim("sid"))
    order = desc_nulls_last(["load_id", "name", "email", "mob", "add_id", "sys_upd_date", "sys_cre_date",
                             "active_flag", "prepaid_plan_id", "postpaid_plan_id", "sid"])
    latest = latest_per_key(b, ["_id"], order)
    return latest.select(F.col("_id").alias("sid"), *[c for c in SUBSCRIBER_COLUMNS if c != "sid"], "load_id")


def snapshot_diff(spark: SparkSession, root: str, older: str | None = None,
                  newer: str | None = None) -> DataFrame:
    """Classify each subscriber as added, removed, changed or unchanged between two loads.

    A subscriber's content in a load is its set of distinct raw rows; two contents differ when
    either holds a row the other lacks, found with null-safe set differences (no per-key lists).
    """
    bronze = TableSet(spark, root).bronze_subscriber
    if older is None or newer is None:
        loads = [r[0] for r in bronze.select("load_id").distinct().orderBy(F.desc("load_id")).limit(2).collect()]
        newer, older = newer or loads[0], older or loads[-1]
    b = bronze.withColumn("_id", F.trim("sid"))
    content = ["_id", *SUBSCRIBER_COLUMNS]
    a_rows = b.where(F.col("load_id") == older).select(*content)
    b_rows = b.where(F.col("load_id") == newer).select(*content)
    differing = a_rows.subtract(b_rows).select("_id").union(b_rows.subtract(a_rows).select("_id")).distinct()
    counts = (b.where(F.col("load_id").isin(older, newer)).groupBy("_id")
              .agg(F.count_if(F.col("load_id") == older).alias("rows_a"),
                   F.count_if(F.col("load_id") == newer).alias("rows_b")))
    j = counts.join(differing.withColumn("_diff", F.lit(True)), "_id", "left")
    change = (F.when(F.col("rows_a") == 0, "added").when(F.col("rows_b") == 0, "removed")
              .when(F.col("_diff"), "changed").otherwise("unchanged"))
    return j.select(F.col("_id").alias("sid"), change.alias("change"), "rows_a", "rows_b")


def bronze_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per load: rows, distinct subscribers, exact repeats and rows failing the declared types."""
    bronze = TableSet(spark, root).bronze_subscriber
    checked = with_conformance(bronze)
    per_load = checked.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.trim("sid")).alias("distinct_sids"),
        F.count_if(F.col("_failures") > 0).alias("rejected_rows"),
        F.count_if(F.col("_bad_mob")).alias("bad_mob"),
        F.count_if(F.col("_bad_sys_cre_date") | F.col("_bad_sys_upd_date")).alias("bad_dates"))
    distinct_rows = bronze.distinct().groupBy("load_id").agg(F.count(F.lit(1)).alias("_distinct"))
    return (per_load.join(distinct_rows, "load_id")
            .select("load_id", "rows", "distinct_sids",
                    (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                    "rejected_rows", "bad_mob", "bad_dates"))


# ---------------------------------------------------------------------------------------------
# The same rules in plain SQL over the landing table.

def _bad_bigint(c: str) -> str:
    return (f"(trim({c}) <> '' AND NOT coalesce(regexp_matches(trim({c}), '^[+-]?[0-9]+$') "
            f"AND TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL, false))")


def _bad_ts(c: str) -> str:
    return (f"(trim({c}) <> '' AND NOT coalesce(regexp_matches(trim({c}), "
            f"'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?$') "
            f"AND TRY_CAST(replace(trim({c}), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false))")


def _typed_bigint(c: str) -> str:
    return f"CASE WHEN trim({c}) = '' THEN NULL ELSE TRY_CAST(trim({c}) AS BIGINT) END"


def _typed_ts(c: str) -> str:
    return f"CASE WHEN trim({c}) = '' THEN NULL ELSE TRY_CAST(replace(trim({c}), 'T', ' ') AS TIMESTAMP) END"


_FLAGS = f"""
flags AS (SELECT *, coalesce({_bad_bigint('sid')}, false) AS b_sid, coalesce({_bad_bigint('mob')}, false) AS b_mob,
                 coalesce({_bad_ts('sys_cre_date')}, false) AS b_cre, coalesce({_bad_ts('sys_upd_date')}, false) AS b_upd
          FROM bronze_subscriber)"""

CONFORM_SCHEMA_SQL = f"""
WITH {_FLAGS}
SELECT {_typed_bigint('sid')} AS sid, name, {_typed_bigint('mob')} AS mob, email, add_id,
       {_typed_ts('sys_cre_date')} AS sys_cre_date, {_typed_ts('sys_upd_date')} AS sys_upd_date,
       active_flag, prepaid_plan_id, postpaid_plan_id, load_id
FROM flags WHERE NOT (b_sid OR b_mob OR b_cre OR b_upd)
"""

CONFORM_REJECTS_SQL = f"""
WITH {_FLAGS}
SELECT sid, load_id,
       CASE WHEN b_sid THEN 'sid' WHEN b_mob THEN 'mob' WHEN b_cre THEN 'sys_cre_date' ELSE 'sys_upd_date' END AS bad_column,
       CASE WHEN b_sid THEN sid WHEN b_mob THEN mob WHEN b_cre THEN sys_cre_date ELSE sys_upd_date END AS bad_value,
       CAST(b_sid AS INT) + CAST(b_mob AS INT) + CAST(b_cre AS INT) + CAST(b_upd AS INT) AS failures
FROM flags WHERE b_sid OR b_mob OR b_cre OR b_upd
"""

BRONZE_TO_SILVER_SQL = f"""
WITH latest AS (SELECT max(load_id) AS l FROM bronze_subscriber),
t AS (SELECT {", ".join(f"nullif(trim({c}), '') AS {c}" for c in SUBSCRIBER_COLUMNS)}
      FROM bronze_subscriber WHERE load_id = (SELECT l FROM latest)),
flags AS (SELECT *, coalesce({_bad_bigint('sid')}, false) AS b_sid, coalesce({_bad_bigint('mob')}, false) AS b_mob,
                 coalesce({_bad_ts('sys_cre_date')}, false) AS b_cre, coalesce({_bad_ts('sys_upd_date')}, false) AS b_upd
          FROM t)
SELECT DISTINCT TRY_CAST(sid AS BIGINT) AS sid, name, TRY_CAST(mob AS BIGINT) AS mob, email, add_id,
       TRY_CAST(replace(sys_cre_date, 'T', ' ') AS TIMESTAMP) AS sys_cre_date,
       TRY_CAST(replace(sys_upd_date, 'T', ' ') AS TIMESTAMP) AS sys_upd_date, active_flag,
       CASE WHEN lower(prepaid_plan_id) = 'null' THEN NULL ELSE prepaid_plan_id END AS prepaid_plan_id,
       CASE WHEN lower(postpaid_plan_id) = 'null' THEN NULL ELSE postpaid_plan_id END AS postpaid_plan_id
FROM flags WHERE NOT (b_sid OR b_mob OR b_cre OR b_upd)
"""

BRONZE_LATEST_LOAD_SQL = """
WITH r AS (SELECT *, trim(sid) AS id, row_number() OVER (PARTITION BY trim(sid) ORDER BY load_id DESC,
                  name DESC NULLS LAST, email DESC NULLS LAST, mob DESC NULLS LAST, add_id DESC NULLS LAST,
                  sys_upd_date DESC NULLS LAST, sys_cre_date DESC NULLS LAST, active_flag DESC NULLS LAST,
                  prepaid_plan_id DESC NULLS LAST, postpaid_plan_id DESC NULLS LAST, sid DESC) AS rn
           FROM bronze_subscriber)
SELECT id AS sid, name, mob, email, add_id, sys_cre_date, sys_upd_date, active_flag, prepaid_plan_id,
       postpaid_plan_id, load_id FROM r WHERE rn = 1
"""

SNAPSHOT_DIFF_SQL = f"""
WITH loads AS (SELECT DISTINCT load_id FROM bronze_subscriber ORDER BY load_id DESC LIMIT 2),
la AS (SELECT min(load_id) AS a, max(load_id) AS b FROM loads),
rows_ AS (SELECT trim(sid) AS id, * FROM bronze_subscriber),
ra AS (SELECT DISTINCT id, {", ".join(SUBSCRIBER_COLUMNS)} FROM rows_ WHERE load_id = (SELECT a FROM la)),
rb AS (SELECT DISTINCT id, {", ".join(SUBSCRIBER_COLUMNS)} FROM rows_ WHERE load_id = (SELECT b FROM la)),
diff AS (SELECT id FROM (SELECT * FROM ra EXCEPT SELECT * FROM rb)
         UNION SELECT id FROM (SELECT * FROM rb EXCEPT SELECT * FROM ra)),
counts AS (SELECT id, count(*) FILTER (WHERE load_id = (SELECT a FROM la)) AS rows_a,
                  count(*) FILTER (WHERE load_id = (SELECT b FROM la)) AS rows_b
           FROM rows_ WHERE load_id IN (SELECT load_id FROM loads) GROUP BY id)
SELECT id AS sid, CASE WHEN rows_a = 0 THEN 'added' WHEN rows_b = 0 THEN 'removed'
                       WHEN id IN (SELECT id FROM diff) THEN 'changed' ELSE 'unchanged' END AS change,
       rows_a, rows_b
FROM counts
"""

BRONZE_LOAD_AUDIT_SQL = f"""
WITH {_FLAGS},
d AS (SELECT load_id, count(*) AS n FROM (SELECT DISTINCT * FROM bronze_subscriber) GROUP BY load_id)
SELECT f.load_id, count(*) AS rows, count(DISTINCT trim(sid)) AS distinct_sids,
       count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (WHERE b_sid OR b_mob OR b_cre OR b_upd) AS rejected_rows,
       count(*) FILTER (WHERE b_mob) AS bad_mob, count(*) FILTER (WHERE b_cre OR b_upd) AS bad_dates
FROM flags f JOIN d ON f.load_id = d.load_id GROUP BY f.load_id
"""

CLEANSED_LANDING_SQL = f"""
SELECT {", ".join(
    f"{_typed_bigint(c)} AS {c}" if TYPED.get(c) == "bigint" else f"TRY_CAST(replace(trim({c}), 'T', ' ') AS TIMESTAMP) AS {c}" if c in TYPED
    else f"CASE WHEN lower(trim({c})) = 'null' THEN NULL ELSE nullif(trim({c}), '') END AS {c}" if c.endswith("plan_id")
    else f"nullif(trim({c}), '') AS {c}" for c in SUBSCRIBER_COLUMNS)}, load_id
FROM bronze_subscriber
WHERE trim(sid) <> '' AND NOT coalesce({" OR ".join(_bad_bigint(c) if TYPED[c] == "bigint" else _bad_ts(c) for c in TYPED)}, false)
"""

LANDING_TO_CHANGE_BATCHES_SQL = f"""
WITH loads AS (SELECT load_id, CAST(row_number() OVER (ORDER BY load_id) - 1 AS INT) AS batch_id FROM (SELECT DISTINCT load_id FROM bronze_subscriber)),
s AS (SELECT DISTINCT c.* EXCLUDE (load_id), batch_id FROM ({CLEANSED_LANDING_SQL}) c JOIN loads USING (load_id)),
h AS (SELECT *, (SELECT max(e.batch_id) FROM s e WHERE e.sid = s.sid AND e.batch_id < s.batch_id) AS held FROM s)
SELECT * EXCLUDE (held) FROM h WHERE batch_id > 0 AND NOT EXISTS (SELECT 1 FROM s e WHERE e.batch_id = h.held AND e.sid = h.sid AND {
    " AND ".join(f"e.{c} IS NOT DISTINCT FROM h.{c}" for c in SUBSCRIBER_COLUMNS if c != "sid")})
"""

CHANGE_LOG_APPEND_SQL = f"SELECT {', '.join(SUBSCRIBER_COLUMNS)}, min(batch_id) AS batch_id FROM delta_subscriber GROUP BY ALL"
