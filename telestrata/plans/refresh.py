"""Keeping gold current: address upserts, appended subscriber versions and compaction.

Change batches arrive as whole rows (``delta_subscriber``, ``delta_address``) tagged with an
arrival ``batch_id``. A refresh

1. upserts each batch's addresses into silver (greatest batch wins per address; within one batch
   the greatest street, then ct_id, NULL lowest),
2. widens the batch's subscriber rows against the address state *after that batch* and appends
   them to gold as new versions,
3. compacts gold to the newest version per subscriber: a missing update time is read - and
   written - as 1970-01-01 00:00:00; ties go to the greater remaining columns in gold order, NULL
   lowest, so the survivor never depends on row order or partitioning.

Because compaction keeps a maximum under a total order, applying batches one at a time and applying
many at once give the same table. :func:`refresh` therefore applies all pending batches in one pass
by default: every change row is widened against the address version valid for its batch through an
interval join (each row matches exactly one version of its address), then one compaction runs.
Applied batches are recorded in the lake, so a stopped refresh resumes at the next batch and a
replayed batch changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestrata.functions import DEFAULT_UPDATE_TS, desc_nulls_last, null_safe_differs, ts_literal
from telestrata.operators.lookups import address_geography, attach_plans, bounded_broadcast, left_join_on_key
from telestrata.operators.versions import latest_per_key
from telestrata.plans.gold import (
    GOLD_COLUMNS, check_lookups, gold_from_tables, revenue_report_of, widen_subscribers,
)
from telestrata.session import ensure_checkpoint_dir, fresh_folder
from telestrata.sources.files import (
    append_table, create_table, current_snapshot, last_commit, read_stored, replace_table, table_state,
)
from telestrata.tables import TableSet

ADDRESS_ORDER = ["batch_id", "street", "ct_id"]


def address_candidates(address: DataFrame, delta_address: DataFrame,
                       last_batch: int | None = None, first_batch: int | None = None) -> DataFrame:
    """The stored addresses as batch 0 plus change rows of batches ``first_batch..last_batch``."""
    d = delta_address.select("add_id", "street", "ct_id", "batch_id")
    if last_batch is not None:
        d = d.where(F.col("batch_id") <= last_batch)
    if first_batch is not None:
        d = d.where(F.col("batch_id") >= first_batch)
    base = address.select("add_id", "street", "ct_id", F.lit(0).alias("batch_id"))
    return base.unionByName(d)


def upsert_addresses(address: DataFrame, delta_address: DataFrame, last_batch: int | None = None,
                     first_batch: int | None = None) -> DataFrame:
    """Address table with the change batches applied: one row per add_id, none deleted."""
    cands = address_candidates(address, delta_address, last_batch, first_batch)
    return latest_per_key(cands, ["add_id"], desc_nulls_last(ADDRESS_ORDER)).select("add_id", "street", "ct_id")


def address_versions(address: DataFrame, delta_address: DataFrame, last_batch: int | None = None,
                     first_batch: int | None = None) -> DataFrame:
    """One row per (add_id, batch) state change with its validity ``[valid_from, valid_to)`` in batches.

    Per address there are at most as many versions as batches, so the window below holds a bounded
    number of rows per key even for a heavily shared address.
    """
    # one shuffle on add_id serves both the per-batch top-1 and the interval window below
    cands = address_candidates(address, delta_address, last_batch, first_batch).repartition("add_id")
    per_batch = latest_per_key(cands, ["add_id", "batch_id"], desc_nulls_last(["street", "ct_id"]))
    w = Window.partitionBy("add_id").orderBy("batch_id")
    return per_batch.select("add_id", "street", "ct_id", F.col("batch_id").alias("valid_from"),
                            F.lead("batch_id").over(w).alias("valid_to"))


def widen_changes(changes: DataFrame, versions: DataFrame, city: DataFrame, country: DataFrame,
                  prepaid: DataFrame, postpaid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Widen change rows (with ``batch_id``) against the address version valid in their batch.

    The join is an equi-join on add_id with a range condition on the batch; every change row meets
    at most one version, so the join never fans out. Output: the 14 gold columns, ``batch_id`` and those in ``keep``.
    """
    geo = address_geography(versions, city, country, keep=("valid_from", "valid_to")).select(
        F.col("add_id").alias("_add_id"), "street", "ct_name", "cn_name", "valid_from", "valid_to")
    cond = ((changes["add_id"] == geo["_add_id"]) & (geo["valid_from"] <= changes["batch_id"])
            & (geo["valid_to"].isNull() | (changes["batch_id"] < geo["valid_to"])))
    # change rows without an address skip the shuffle join (see left_join_on_key)
    keyed = changes.where(F.col("add_id").isNotNull())
    joined = keyed.join(geo, cond, "left").unionByName(
        changes.where(F.col("add_id").isNull()).select(
            "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in geo.schema.fields]))
    widened = attach_plans(joined, prepaid, postpaid)
    return widened.select(
        F.col("sid").alias("subscriberid"), F.col("name").alias("subscribername"),
        F.col("mob").alias("contactnumber"), F.col("email").alias("emailid"),
        F.col("street").alias("address"), F.col("ct_name").alias("city"),
        F.col("cn_name").alias("country"), F.col("sys_cre_date").alias("create_date"),
        F.col("sys_upd_date").alias("update_date"), "active_flag", "prepaid_desc", "pre_amount",
        "postpaid_desc", "pos_amount", "batch_id", *keep)


def compact(gold: DataFrame, ties: tuple[str, ...] = ()) -> DataFrame:
    """Newest version per subscriber, whole; a NULL update time becomes (and is output as) 1970-01-01.

    Versions equal in all gold columns are told apart by the further columns ``ties``, which are kept.
    """
    filled = gold.select(*[F.coalesce(F.col(c), ts_literal(DEFAULT_UPDATE_TS)).alias(c)
                           if c == "update_date" else F.col(c) for c in GOLD_COLUMNS], *ties)
    order: list[Column] = desc_nulls_last(["update_date"] + [c for c in GOLD_COLUMNS
                                                              if c not in ("subscriberid", "update_date")] + [*ties])
    return latest_per_key(filled, ["subscriberid"], order)


# Largest number of touched subscribers whose ids are broadcast to filter gold without a shuffle.
TOUCHED_BROADCAST_ROWS = 2_000_000


def merge_compacted(gold: DataFrame, appends: DataFrame, touched_ids: DataFrame | None = None) -> DataFrame:
    """Compaction of ``gold`` plus ``appends`` when ``gold`` is already compacted.

    Only subscribers with new versions are re-ranked; the other rows pass through a (broadcast,
    when the touched set is small enough) anti-join, so gold is scanned and rewritten but not sorted.
    ``touched_ids`` (column ``subscriberid``) may name the subscribers of ``appends`` more cheaply
    than ``appends`` itself, e.g. straight from the raw change rows.
    """
    ids = touched_ids if touched_ids is not None else appends.select("subscriberid")
    touched = bounded_broadcast(ids.distinct(), TOUCHED_BROADCAST_ROWS)
    kept = gold.join(touched, "subscriberid", "left_anti")
    reranked = compact(gold.join(touched, "subscriberid", "left_semi").unionByName(appends))
    return kept.select(*GOLD_COLUMNS).unionByName(reranked)


def _versioned_appends(t: TableSet, address: DataFrame, first_batch: int | None = None,
                       last_batch: int | None = None) -> DataFrame:
    changes = t.delta_subscriber
    if first_batch is not None:
        changes = changes.where(F.col("batch_id") >= first_batch)
    if last_batch is not None:
        changes = changes.where(F.col("batch_id") <= last_batch)
    versions = address_versions(address, t.delta_address, last_batch, first_batch)
    return widen_changes(changes, versions, t.city, t.country, t.plan_prepaid, t.plan_postpaid)


# ---------------------------------------------------------------------------------------------
# Jobs over the input tables


def address_upsert(spark: SparkSession, root: str, last_batch: int | None = None,
                   lake_path: str | None = None) -> DataFrame:
    """Silver address table with change batches up to ``last_batch`` (default: all) applied.

    The result replaces ``silver/address`` in the lake, by default a fresh one (a staged snapshot, so a
    failure leaves the previous table readable), the last applied batch is recorded in
    ``_state/address_batches``, and the stored table is returned.
    """
    t = TableSet(spark, root)
    upserted = upsert_addresses(t.address, t.delta_address, last_batch)
    lake = Lake(spark, lake_path or fresh_folder(spark, "lake"))
    replace_table(upserted, lake.table("silver", "address"))
    applied = last_batch if last_batch is not None else t.delta_address.agg(F.max("batch_id")).first()[0]
    append_table(spark.createDataFrame([(applied,)], "last_batch int").withColumn("applied_at", F.localtimestamp()),
                 lake.table("_state", "address_batches"))
    return lake.read("silver", "address")


def latest_address_version(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each address in the change batches alone, with its number of change rows."""
    d = TableSet(spark, root).delta_address
    counts = d.groupBy("add_id").agg(F.count(F.lit(1)).alias("versions"))
    latest = latest_per_key(d, ["add_id"], desc_nulls_last(ADDRESS_ORDER))
    return latest.join(counts, "add_id").select("add_id", "street", "ct_id", "batch_id", "versions")


def appended_rows(spark: SparkSession, root: str, batch: int = 1) -> DataFrame:
    """Rows batch ``batch`` appends to gold, widened against addresses with batches <= ``batch``."""
    t = TableSet(spark, root)
    address = upsert_addresses(t.address, t.delta_address, batch)
    changes = t.delta_subscriber.where(F.col("batch_id") == batch).drop("batch_id")
    return widen_subscribers(changes, address, t.city, t.country, t.plan_prepaid, t.plan_postpaid)


def gold_union_versions(spark: SparkSession, root: str) -> DataFrame:
    """Gold between append and compaction: base rows plus every change row, widened against the
    stored addresses (no change batch applied), duplicates kept."""
    t = TableSet(spark, root)
    base = gold_from_tables(t)
    appended = widen_subscribers(t.delta_subscriber.drop("batch_id"), t.address, t.city, t.country,
                                 t.plan_prepaid, t.plan_postpaid)
    return base.unionByName(appended)


def default_update_date(spark: SparkSession, root: str) -> DataFrame:
    """Change rows with a missing update time replaced by 1970-01-01 00:00:00, flagged."""
    d = TableSet(spark, root).delta_subscriber
    return d.select("sid", "batch_id",
                    F.coalesce("sys_upd_date", ts_literal(DEFAULT_UPDATE_TS)).alias("update_date"),
                    F.col("sys_upd_date").isNull().alias("was_null"))


def compacted_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold after appending every batch (each widened against the addresses as of its batch) and
    compacting, computed in one pass."""
    t = TableSet(spark, root)
    appends = _versioned_appends(t, t.address).drop("batch_id")
    return compact(gold_from_tables(t).unionByName(appends))


def address_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per change batch: addresses it changes, those whose city or country name moves as a result,
    and how many subscribers of the base table live at the moved addresses.

    Address states per batch come from the same versions as the refresh (greatest batch wins, then
    greatest street and ct_id); subscribers are counted per address before the join.
    """
    t = TableSet(spark, root)
    versions = address_versions(t.address, t.delta_address)
    geo = address_geography(versions, t.city, t.country, keep=("valid_from",))
    w = Window.partitionBy("add_id").orderBy("valid_from")
    steps = geo.select("add_id", F.col("valid_from").alias("batch_id"), "ct_name", "cn_name",
                       F.lag("ct_name").over(w).alias("prev_ct"), F.lag("cn_name").over(w).alias("prev_cn"),
                       F.lag("valid_from").over(w).alias("prev_batch")).where(F.col("batch_id") > 0)
    moved = ~(F.col("ct_name").eqNullSafe(F.col("prev_ct")) & F.col("cn_name").eqNullSafe(F.col("prev_cn")))
    per_address = t.subscriber.where(F.col("add_id").isNotNull()).groupBy("add_id").agg(
        F.count(F.lit(1)).alias("_subs"))
    j = steps.join(per_address, "add_id", "left")
    return (j.groupBy(F.col("batch_id").cast("int").alias("batch_id"))
            .agg(F.count(F.lit(1)).alias("changed_addresses"), F.count_if(moved).alias("moved_addresses"),
                 F.coalesce(F.sum(F.when(moved, F.col("_subs"))), F.lit(0)).cast("bigint").alias("moved_subscribers")))


# ---------------------------------------------------------------------------------------------
# Stateful jobs over a lake folder


class Lake:
    """Folder layout of one lakehouse: silver/, gold/, platinum/ and _state/ stored tables.

    What gold holds is committed together with its rows: the state of the gold table names the change batches that
    it has (``batches``) and whether it has one row per subscriber (``compacted``). A job that stops before this commit
    is simply run again. The state of the revenue report names the gold data that it was built from.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table(self, layer: str, name: str) -> str:
        return f"{self.path}/{layer}/{name}"

    def read(self, layer: str, name: str) -> DataFrame:
        return read_stored(self.spark, self.table(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return current_snapshot(self.spark, self.table(layer, name)) is not None

    def committed(self) -> tuple[set[int], bool]:
        """The batches that gold holds, and whether it is compacted (one row per subscriber)."""
        state = table_state(self.spark, self.table("gold", "subscriber_details"))
        return set(state.get("batches", [])), state.get("compacted", False)


def _ensure_base(lake: Lake, t: TableSet) -> None:
    """Seed silver address and gold subscriber_details from the input tables if the lake is empty."""
    if not lake.exists("silver", "address"):
        create_table(t.address.select("add_id", "street", "ct_id"), lake.table("silver", "address"))
    if not lake.exists("gold", "subscriber_details"):
        check_lookups(t)
        create_table(gold_from_tables(t), lake.table("gold", "subscriber_details"))


def _pending_batches(t: TableSet, applied: set[int], through: int | None) -> list[int]:
    ids = (t.delta_subscriber.select("batch_id").union(t.delta_address.select("batch_id"))
           .distinct().collect())
    return sorted(b for (b,) in ids if b is not None and b not in applied
                  and (through is None or b <= through))


def refresh(spark: SparkSession, root: str, lake_path: str, through: int | None = None,
            batches_per_commit: int | None = None) -> DataFrame:
    """Apply pending change batches (up to ``through``) to the lake, compact gold, rebuild the report.

    ``batches_per_commit`` bounds how many batches one commit covers (default: all pending, in one
    pass). Each commit writes silver address, then gold together with the batches it holds, so a stop
    at any point resumes at the first missing batch and replays change nothing. Versions that
    :func:`incremental_append` left are compacted even if no batch is pending. Returns the stored gold table.
    """
    t = TableSet(spark, root)
    lake = Lake(spark, lake_path)
    _ensure_base(lake, t)
    gold_path, report_path = lake.table("gold", "subscriber_details"), lake.table("platinum", "revenue_report")
    applied, compacted = lake.committed()
    pending = _pending_batches(t, applied, through)
    step = batches_per_commit or max(len(pending), 1)
    for i in range(0, len(pending), step):
        group = pending[i:i + step]
        gold = read_stored(spark, gold_path)
        # address states come from the input tables, so each change row meets the state after its
        # own batch whatever order batches were applied in; silver address is rewritten from them
        appends = (_versioned_appends(t, t.address, None, group[-1])
                   .where(F.col("batch_id").isin(group)).drop("batch_id"))
        applied.update(group)
        if compacted:
            ids = t.delta_subscriber.where(F.col("batch_id").isin(group)).select(F.col("sid").alias("subscriberid"))
            new_gold = merge_compacted(gold, appends, ids)
        else:
            new_gold = compact(gold.unionByName(appends))
        replace_table(upsert_addresses(t.address, t.delta_address, max(applied)), lake.table("silver", "address"))
        replace_table(new_gold, gold_path, state={"batches": sorted(applied), "compacted": True})
        compacted = True
    if not compacted:
        replace_table(compact(read_stored(spark, gold_path)), gold_path, state={"compacted": True})
    gold, built_from = read_stored(spark, gold_path), last_commit(spark, gold_path).name
    if table_state(spark, report_path).get("gold") != built_from:
        replace_table(revenue_report_of(gold), report_path, state={"gold": built_from})
    return gold


def refresh_subscriber_details(spark: SparkSession, root: str, lake_path: str | None = None) -> DataFrame:
    """Refresh a lake (a fresh one under the shared folder by default) through every batch."""
    return refresh(spark, root, lake_path or fresh_folder(spark, "lake"))


def incremental_append(spark: SparkSession, root: str, batch: int = 1, lake_path: str | None = None) -> DataFrame:
    """Append change batch ``batch`` to the lake's gold table; returns the rows appended.

    Silver address is upserted with the batch first; the rows and the note that gold has them are then committed as one. Batches may come in
    any order: silver holds every address batch up to the latest one applied, the rows are widened with
    those up to their own, and a batch that was applied before is not appended again.
    """
    t = TableSet(spark, root)
    lake = Lake(spark, lake_path or fresh_folder(spark, "lake"))
    _ensure_base(lake, t)
    applied = lake.committed()[0]
    rows = appended_rows(spark, root, batch)
    if batch in applied:
        return rows
    replace_table(upsert_addresses(t.address, t.delta_address, max([batch, *applied])), lake.table("silver", "address"))
    append_table(rows, lake.table("gold", "subscriber_details"), state={"batches": sorted([batch, *applied]), "compacted": False})
    return rows


def compact_stored_gold(spark: SparkSession, lake_path: str) -> DataFrame:
    """Compact the lake's gold table in place through a staged snapshot; returns the new table."""
    lake = Lake(spark, lake_path)
    replace_table(compact(lake.read("gold", "subscriber_details")), lake.table("gold", "subscriber_details"), state={"compacted": True})
    return lake.read("gold", "subscriber_details")


def compact_latest(spark: SparkSession, root: str, lake_path: str | None = None) -> DataFrame:
    """Store gold with every batch appended (repeats kept), then compact it through a staged copy."""
    t = TableSet(spark, root)
    lake = Lake(spark, lake_path or fresh_folder(spark, "lake"))
    _ensure_base(lake, t)
    appends = _versioned_appends(t, t.address).drop("batch_id")
    append_table(appends, lake.table("gold", "subscriber_details"), state={"compacted": False})
    return compact_stored_gold(spark, lake.path)


PLACE = {"address": "street", "city": "ct_name", "country": "cn_name"}


def moved_subscribers(t: TableSet, gold: DataFrame) -> DataFrame:
    """Rows of a fully refreshed ``gold`` whose place isn't the current one of their address: both places, old and new."""
    states = address_versions(t.address, t.delta_address)
    rows = t.subscriber.withColumn("batch_id", F.lit(0)).unionByName(t.delta_subscriber)
    widened = widen_changes(rows, states, t.city, t.country, t.plan_prepaid, t.plan_postpaid, keep=("add_id",))
    lives_at = compact(widened, ties=("add_id",)).select("subscriberid", "add_id")
    now = address_geography(states.where(F.col("valid_to").isNull()), t.city, t.country).select("add_id", *PLACE.values())
    both = (gold.select("subscriberid", *[F.col(c).alias(f"old_{c}") for c in PLACE])
            .join(left_join_on_key(lives_at, now, "add_id").withColumnsRenamed({v: k for k, v in PLACE.items()}), "subscriberid"))
    differs = reduce(lambda a, b: a | b, [null_safe_differs(F.col(f"old_{c}"), F.col(c)) for c in PLACE])
    return both.where(differs).select("subscriberid", *[f"old_{c}" for c in PLACE], *PLACE)


def gold_address_backfill(spark: SparkSession, root: str, lake_path: str | None = None) -> DataFrame:
    """Carry address changes into gold for subscribers who didn't change themselves; returns each correction.

    A refresh widens a subscriber with the address as it was in the subscriber's own batch. This job first applies all
    pending batches, then rewrites gold with today's places and rebuilds the report. A second run has nothing to correct.
    """
    ensure_checkpoint_dir(spark)
    lake = Lake(spark, lake_path or fresh_folder(spark, "lake"))
    gold = refresh(spark, root, lake.path)
    moved = moved_subscribers(TableSet(spark, root), gold).checkpoint()
    if moved.isEmpty():
        return moved
    changed = gold.join(moved.select("subscriberid", F.struct(*PLACE).alias("_now")), "subscriberid", "left")
    places = {c: F.when(F.col("_now").isNotNull(), F.col(f"_now.{c}")).otherwise(F.col(c)) for c in PLACE}
    replace_table(changed.withColumns(places).select(*GOLD_COLUMNS), lake.table("gold", "subscriber_details"))
    refresh(spark, root, lake.path)
    return moved


# ---------------------------------------------------------------------------------------------
# The same rules in plain SQL over the source tables.

def _gold_select(subs: str, addr: str) -> str:
    return f"""
SELECT s.sid AS subscriberid, s.name AS subscribername, s.mob AS contactnumber, s.email AS emailid,
       a.street AS address, ct.ct_name AS city, cn.cn_name AS country,
       s.sys_cre_date AS create_date, s.sys_upd_date AS update_date, s.active_flag,
       pp.plan_desc AS prepaid_desc, pp.amount AS pre_amount,
       po.plan_desc AS postpaid_desc, po.amount AS pos_amount
FROM {subs} s
LEFT JOIN {addr} a ON s.add_id = a.add_id
LEFT JOIN city ct ON a.ct_id = ct.ct_id
LEFT JOIN country cn ON ct.cn_id = cn.cn_id
LEFT JOIN plan_prepaid pp ON s.prepaid_plan_id = pp.plan_id
LEFT JOIN plan_postpaid po ON s.postpaid_plan_id = po.plan_id"""


_ADDRESS_CANDIDATES = """
cand AS (SELECT add_id, street, ct_id, 0 AS batch_id FROM address
         UNION ALL SELECT add_id, street, ct_id, batch_id FROM delta_address)"""

ADDRESS_UPSERT_SQL = f"""
WITH {_ADDRESS_CANDIDATES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY add_id ORDER BY batch_id DESC,
                  street DESC NULLS LAST, ct_id DESC NULLS LAST) AS rn FROM cand)
SELECT add_id, street, ct_id FROM ranked WHERE rn = 1
"""

LATEST_ADDRESS_VERSION_SQL = """
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY add_id ORDER BY batch_id DESC,
                       street DESC NULLS LAST, ct_id DESC NULLS LAST) AS rn,
                       count(*) OVER (PARTITION BY add_id) AS versions FROM delta_address)
SELECT add_id, street, ct_id, batch_id, versions FROM ranked WHERE rn = 1
"""

INCREMENTAL_APPEND_SQL = f"""
WITH {_ADDRESS_CANDIDATES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY add_id ORDER BY batch_id DESC,
                  street DESC NULLS LAST, ct_id DESC NULLS LAST) AS rn FROM cand WHERE batch_id <= 1),
addr AS (SELECT add_id, street, ct_id FROM ranked WHERE rn = 1),
changes AS (SELECT * FROM delta_subscriber WHERE batch_id = 1)
{_gold_select("changes", "addr")}
"""

GOLD_UNION_VERSIONS_SQL = f"""
{_gold_select("subscriber", "address")}
UNION ALL
{_gold_select("delta_subscriber", "address")}
"""

DEFAULT_UPDATE_DATE_SQL = """
SELECT sid, batch_id, coalesce(sys_upd_date, TIMESTAMP '1970-01-01 00:00:00') AS update_date,
       sys_upd_date IS NULL AS was_null
FROM delta_subscriber
"""

COMPACT_LATEST_SQL = f"""
WITH {_ADDRESS_CANDIDATES},
changes AS (SELECT row_number() OVER () AS rid, * FROM delta_subscriber),
as_of_batch AS (SELECT c.rid, a.street, a.ct_id, row_number() OVER (PARTITION BY c.rid ORDER BY a.batch_id DESC,
                a.street DESC NULLS LAST, a.ct_id DESC NULLS LAST) AS rn
         FROM changes c JOIN cand a ON c.add_id = a.add_id AND a.batch_id <= c.batch_id),
addr_asof AS (SELECT c.rid AS add_id, x.street, x.ct_id FROM changes c
              JOIN as_of_batch x ON c.rid = x.rid AND x.rn = 1),
changes_k AS (SELECT c.* EXCLUDE (add_id, rid), c.rid AS add_id FROM changes c),
widened AS ({_gold_select("subscriber", "address")}
            UNION ALL
            {_gold_select("changes_k", "addr_asof")}),
filled AS (SELECT * REPLACE (coalesce(update_date, TIMESTAMP '1970-01-01 00:00:00') AS update_date)
           FROM widened),
ranked AS (SELECT *, row_number() OVER (PARTITION BY subscriberid ORDER BY update_date DESC NULLS LAST,
                  subscribername DESC NULLS LAST, contactnumber DESC NULLS LAST, emailid DESC NULLS LAST,
                  address DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST,
                  create_date DESC NULLS LAST, active_flag DESC NULLS LAST, prepaid_desc DESC NULLS LAST,
                  pre_amount DESC NULLS LAST, postpaid_desc DESC NULLS LAST, pos_amount DESC NULLS LAST) AS rn
           FROM filled)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

GOLD_ADDRESS_BACKFILL_SQL = f"""
WITH gold AS ({COMPACT_LATEST_SQL}),
{_ADDRESS_CANDIDATES},
newest AS (SELECT add_id, arg_max(struct_pack(street, ct_id), (batch_id, coalesce(street, ''), coalesce(ct_id, ''))) AS a FROM cand GROUP BY add_id),
place AS (SELECT add_id, a.street AS address, ct_name AS city, cn_name AS country
          FROM newest LEFT JOIN city ON a.ct_id = city.ct_id LEFT JOIN country ON city.cn_id = country.cn_id),
v AS (SELECT sid, add_id, name, mob, email, active_flag, sys_cre_date, coalesce(sys_upd_date, TIMESTAMP '1970-01-01 00:00:00') AS t,
             batch_id, prepaid_plan_id, postpaid_plan_id FROM delta_subscriber
      UNION ALL SELECT sid, add_id, name, mob, email, active_flag, sys_cre_date, coalesce(sys_upd_date, TIMESTAMP '1970-01-01 00:00:00'),
             0, prepaid_plan_id, postpaid_plan_id FROM subscriber),
-- the versions that a gold row may come from: equal in everything that gold shows, their place as of their batch
origin AS (SELECT g.subscriberid, max(v.add_id) AS add_id
           FROM gold g JOIN v ON v.sid = g.subscriberid AND v.t = g.update_date AND v.name IS NOT DISTINCT FROM g.subscribername
                AND v.mob IS NOT DISTINCT FROM g.contactnumber AND v.email IS NOT DISTINCT FROM g.emailid
                AND v.active_flag IS NOT DISTINCT FROM g.active_flag AND v.sys_cre_date IS NOT DISTINCT FROM g.create_date
           LEFT JOIN plan_prepaid pp ON pp.plan_id = v.prepaid_plan_id LEFT JOIN plan_postpaid po ON po.plan_id = v.postpaid_plan_id
           LEFT JOIN LATERAL (SELECT street, ct_id FROM cand c WHERE c.add_id = v.add_id AND c.batch_id <= v.batch_id
                              ORDER BY c.batch_id DESC, street DESC NULLS LAST, ct_id DESC NULLS LAST LIMIT 1) a ON true
           LEFT JOIN city ON a.ct_id = city.ct_id LEFT JOIN country ON city.cn_id = country.cn_id
           WHERE a.street IS NOT DISTINCT FROM g.address AND ct_name IS NOT DISTINCT FROM g.city AND cn_name IS NOT DISTINCT FROM g.country
             AND pp.plan_desc IS NOT DISTINCT FROM g.prepaid_desc AND po.plan_desc IS NOT DISTINCT FROM g.postpaid_desc
           GROUP BY g.subscriberid)
SELECT g.subscriberid, g.address AS old_address, g.city AS old_city, g.country AS old_country, p.address, p.city, p.country
FROM gold g JOIN origin o ON g.subscriberid = o.subscriberid LEFT JOIN place p ON o.add_id = p.add_id
WHERE (g.address, g.city, g.country) IS DISTINCT FROM (p.address, p.city, p.country)
"""

ADDRESS_CHANGE_IMPACT_SQL = f"""
WITH {_ADDRESS_CANDIDATES},
per_batch AS (SELECT *, row_number() OVER (PARTITION BY add_id, batch_id ORDER BY street DESC NULLS LAST,
                     ct_id DESC NULLS LAST) AS rn FROM cand),
v AS (SELECT p.add_id, p.batch_id, ct.ct_name, cn.cn_name FROM per_batch p
      LEFT JOIN city ct ON p.ct_id = ct.ct_id LEFT JOIN country cn ON ct.cn_id = cn.cn_id WHERE rn = 1),
steps AS (SELECT *, lag(ct_name) OVER w AS prev_ct, lag(cn_name) OVER w AS prev_cn
          FROM v WINDOW w AS (PARTITION BY add_id ORDER BY batch_id)),
subs AS (SELECT add_id, count(*) AS n FROM subscriber WHERE add_id IS NOT NULL GROUP BY add_id),
m AS (SELECT s.batch_id, NOT (s.ct_name IS NOT DISTINCT FROM s.prev_ct AND s.cn_name IS NOT DISTINCT FROM s.prev_cn)
             AS moved, subs.n
      FROM steps s LEFT JOIN subs ON s.add_id = subs.add_id WHERE s.batch_id > 0)
SELECT CAST(batch_id AS INT) AS batch_id, count(*) AS changed_addresses, count(*) FILTER (WHERE moved) AS moved_addresses,
       CAST(coalesce(sum(n) FILTER (WHERE moved), 0) AS BIGINT) AS moved_subscribers
FROM m GROUP BY batch_id
"""
