"""Stored logs that hold every row once, however often it is delivered.

Each append writes its new rows to a folder of their own and leaves all earlier files as they are. A Bloom filter of these
rows lies beside them: 64-bit words, of which each row sets a few bits in one. A later append looks its rows up in the
filters, which take about two bytes a row, and then reads only the folders that may hold one of them. The filter never
misses a row that is there; what it finds is compared in full, so no new row is taken for a repeat.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telestrata.session import ensure_checkpoint_dir
from telestrata.sources.files import append_table, last_commit

FILTER = "_filter"
ROWS_PER_WORD = 4
BITS_PER_ROW = 5


def _word(row_hash: Column, words: Column) -> Column:
    return F.pmod(row_hash, words)


def _bits(row_hash: Column) -> Column:
    """The bits that a row sets in its word."""
    mixed = F.xxhash64(row_hash)
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(mixed, 6 * i).bitwiseAND(63).cast("int"))
    return reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(BITS_PER_ROW)))


def _write_filter(hashes: DataFrame, words: int, folder: str) -> None:
    word = _word(F.col("_hash"), F.lit(words)).alias("word")
    (hashes.groupBy(word).agg(F.bit_or(_bits(F.col("_hash"))).alias("bits"))
     .select(F.lit(folder.rpartition("/")[2]).alias("part"), F.lit(words).cast("bigint").alias("words"), "word", "bits")
     .write.parquet(f"{folder}/{FILTER}"))


def _folders_to_read(hashes: DataFrame, table_path: str) -> list[str]:
    """The log's folders that may hold a row with one of the hashes."""
    live = last_commit(hashes.sparkSession, table_path)
    if live is None:
        return []
    filtered = [part for part in live.parts if part in live.state.get("indexed", [])]
    if not filtered:
        return live.parts
    filters = hashes.sparkSession.read.parquet(*(f"{table_path}/{part}/{FILTER}" for part in filtered))
    asked = (hashes.withColumn("words", F.explode(F.array(*[F.lit(n).cast("bigint") for n in live.state["filter_words"]])))
             .select("words", _word(F.col("_hash"), F.col("words")).alias("word"), _bits(F.col("_hash")).alias("asked")))
    hits = filters.join(asked, ["words", "word"]).where(F.col("bits").bitwiseAND(F.col("asked")) == F.col("asked"))
    found = {r[0] for r in hits.select("part").distinct().collect()}  # one for each append at most
    return [part for part in live.parts if part in found or part not in filtered]


def append_unseen(rows: DataFrame, table_path: str, besides: list[str] = (), label: str | None = None) -> dict:
    """Append the rows that the log doesn't hold yet; of rows that are equal in all columns but ``besides``, one stays.

    NULL equals NULL. All of an append becomes visible in one step, so running it again, also after a stop, adds nothing
    twice. Returns, and keeps in the log's state under ``appends``, the number of rows added and turned away.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    compared = [c for c in rows.columns if c not in besides]
    given = rows.dropDuplicates(compared).withColumn("_hash", F.xxhash64(*compared)).checkpoint()
    folders = _folders_to_read(given.select("_hash"), table_path)
    unseen = given
    if folders:
        live = last_commit(spark, table_path)
        held = (spark.read.schema(live.columns).parquet(*(f"{table_path}/{part}" for part in folders))
                .select(F.xxhash64(*compared).alias("_hash"), *[F.col(c).alias(f"_held_{c}") for c in compared]))
        same = [given["_hash"] == held["_hash"], *[F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in compared]]
        unseen = given.join(held, same, "left_anti").checkpoint()
    added = unseen.count()
    state = last_commit(spark, table_path).state if last_commit(spark, table_path) else {}
    report = {"label": label, "added": added, "turned_away": rows.count() - added, "folders_read": len(folders)}
    # sizes are powers of two, so that a log of many appends has few
    words = 2 ** math.ceil(math.log2(max(1, added / ROWS_PER_WORD)))
    append_table(unseen.drop("_hash"), table_path, index=lambda folder: _write_filter(unseen.select("_hash"), words, folder),
                 state={"filter_words": sorted({words, *state.get("filter_words", [])}), "appends": [*state.get("appends", []), report]})
    return report
