"""Split a corpus into shards that all carry the same mixture of sources.

Rows of each source are put in a seeded random order; a row's fractional rank is its place in that
order divided by the source's size. Sorting the whole corpus by fractional rank interleaves the
sources in proportion, so any equal cut of that order holds every source's share to within a row or
two. Each source's ranks are shifted by a phase of its own, which keeps many small sources from
meeting at the same fraction.

No rank is taken by sorting a whole source (one may hold a third of all rows) or the whole corpus:
rows are first counted in many equal cells of the hash or fraction range, the counts give each cell
its starting rank, and rows are ordered within their cell only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telestrata.session import ensure_checkpoint_dir

ROWS_PER_CELL = 100_000


def _unit(hashed: Column) -> Column:
    """A 64-bit hash as a double in [0, 1)."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def _cells(df: DataFrame, rows: int) -> int:
    """Cells to deal rows over: several per shuffle task, and of a bounded expected size."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(4 * tasks, rows // ROWS_PER_CELL)


def interleave_shards(docs: DataFrame, shards: int, seed: int = 17, key: str = "doc_id",
                      source: str = "source", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus one and ``text_crc32`` its unsigned CRC-32; a NULL text
    counts as empty. Shard sizes in rows differ by one at most, and slots count from 0 in a shard.
    Rows with a NULL source form a source of their own; repeated rows each get a slot; an empty
    table gives no rows. Other columns are ignored.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    ensure_checkpoint_dir(docs.sparkSession)
    total = docs.count()
    cells = _cells(docs, total)
    rows = docs.select(
        F.col(key).alias("_key"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"),
        F.xxhash64(F.lit(seed), source).alias("_source"),  # NULL hashes to a value of its own
        F.xxhash64(F.lit(seed), key).alias("_order"),
    ).withColumn("_cell", F.floor(_unit(F.col("_order")) * cells))

    # a source's rank = rows in its earlier cells + place within the cell
    by_source = Window.partitionBy("_source")
    starts = (docs.select(F.xxhash64(F.lit(seed), source).alias("_source"),
                          F.floor(_unit(F.xxhash64(F.lit(seed), key)) * cells).alias("_cell"))
              .groupBy("_source", "_cell").agg(F.count("*").alias("_n"))
              .select("_source", "_cell", F.sum("_n").over(by_source).alias("_of"),
                      (F.sum("_n").over(by_source.orderBy("_cell")) - F.col("_n")).alias("_before")))
    in_cell = Window.partitionBy("_source", "_cell").orderBy("_order", "_key", "text_crc32", "size")
    phase = _unit(F.xxhash64(F.lit(seed + 1), "_source"))
    placed = (rows.withColumn("_place", F.row_number().over(in_cell)).join(starts, ["_source", "_cell"])
              .withColumn("_fraction", (F.col("_before") + F.col("_place") - phase) / F.col("_of"))
              .select("_key", "size", "text_crc32", "_source", "_fraction",
                      F.floor(F.col("_fraction") * cells).alias("_cell"))
              .checkpoint())

    # the same step over the whole corpus: one row per cell is all that a single task sees
    whole = Window.orderBy("_cell")
    starts = (placed.groupBy("_cell").agg(F.count("*").alias("_n"))
              .select("_cell", (F.sum("_n").over(whole) - F.col("_n")).alias("_before")))
    in_cell = Window.partitionBy("_cell").orderBy("_fraction", "_source", "_key", "text_crc32", "size")
    at = F.col("_before") + F.row_number().over(in_cell) - 1
    shard = F.expr(f"_at * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.join(starts, "_cell").withColumn("_at", at).withColumn("shard", shard)
            .select(F.col("_key").alias(key), "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                    (F.col("_at") - first).alias("slot")))
