"""Exact percentiles of integer values per group, in bounded memory per task.

An exact percentile needs the values at two ranks of each group. Rather than gathering a group's
values in one place, the value range of every wanted rank is narrowed by histogram passes: each
pass counts the group's values in ``buckets`` equal-width buckets of the current range (a grouped
count, combined inside each task), and keeps the bucket holding the rank. Ranges shrink by a factor
of ``buckets`` per pass, so a 64-bit range needs at most a handful of passes, and no task ever holds
more than one counter per bucket and rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telestrata.operators.lookups import bounded_broadcast
from telestrata.session import ensure_checkpoint_dir

BUCKETS = 4096


def _rank_targets(sizes: DataFrame, probs: list[float]) -> DataFrame:
    pos = F.explode(F.array(*[F.struct(F.lit(p).alias("p"), (F.lit(p) * (F.col("_n") - 1)).alias("pos"))
                              for p in probs])).alias("q")
    q = sizes.select("_g", "_n", "_lo", "_hi", pos).select("_g", "_n", "_lo", "_hi", "q.p", "q.pos")
    return q


def exact_percentiles(df: DataFrame, group: str, value: str, probs: list[float],
                      buckets: int = BUCKETS) -> DataFrame:
    """(group, p, percentile) with linear interpolation between the order statistics at p*(n-1).

    ``value`` must be an integral column; NULL values are ignored.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    data = df.select(F.col(group).alias("_g"), F.col(value).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    sizes = data.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    wanted = _rank_targets(sizes, probs)
    ranks = (wanted.select("_g", "_lo", "_hi", F.floor("pos").cast("long").alias("_k"))
             .unionByName(wanted.select("_g", "_lo", "_hi", F.ceil("pos").cast("long").alias("_k")))
             .distinct().withColumn("_below", F.lit(0).cast("long")).checkpoint())
    while True:
        open_ = ranks.where(F.col("_lo") < F.col("_hi"))
        if open_.limit(1).count() == 0:
            break
        width = F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.lit(buckets)).cast("long")
        t = bounded_broadcast(open_.select(F.col("_g").alias("_tg"), "_k", "_lo", "_hi", "_below",
                                           width.alias("_w")))
        hits = (data.join(t, F.col("_g").eqNullSafe(F.col("_tg")))
                .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
                .select("_g", "_k", "_lo", "_hi", "_below", "_w",
                        F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("long").alias("_b")))
        counts = hits.groupBy("_g", "_k", "_lo", "_hi", "_below", "_w", "_b").agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy("_g", "_k").orderBy("_b")
        cum = counts.withColumn("_after", F.col("_below") + F.sum("_c").over(w)).withColumn(
            "_before", F.col("_after") - F.col("_c"))
        chosen = cum.where((F.col("_before") <= F.col("_k")) & (F.col("_k") < F.col("_after"))).select(
            "_g", "_k", (F.col("_lo") + F.col("_b") * F.col("_w")).alias("_lo"),
            F.least(F.col("_hi"), F.col("_lo") + (F.col("_b") + 1) * F.col("_w") - 1).alias("_hi"),
            F.col("_before").alias("_below"))
        done = ranks.where(F.col("_lo") >= F.col("_hi"))
        ranks = done.unionByName(chosen).checkpoint()
    found = ranks.select("_g", "_k", F.col("_lo").alias("_x"))
    lo = found.select(F.col("_g").alias("_gl"), F.col("_k").alias("_kl"), F.col("_x").alias("_xl"))
    hi = found.select(F.col("_g").alias("_gh"), F.col("_k").alias("_kh"), F.col("_x").alias("_xh"))
    res = (wanted.join(lo, F.col("_g").eqNullSafe(F.col("_gl")) & (F.floor("pos") == F.col("_kl")))
           .join(hi, F.col("_g").eqNullSafe(F.col("_gh")) & (F.ceil("pos") == F.col("_kh"))))
    frac = F.col("pos") - F.floor("pos")
    return res.select(F.col("_g").alias(group), "p",
                      (F.col("_xl").cast("double") + frac * (F.col("_xh") - F.col("_xl")).cast("double")).alias("value"))
