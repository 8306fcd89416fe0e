"""Mix sources to target weights: decide how often the mix takes each document, without sorting any.

Every document has a fixed pseudo-random place on a line. A source that is to give 1.3 times its size gives each
document once and those below a threshold once more. The threshold is read off a histogram: sizes are summed by
source and bucket of places, the bucket in which the budget ends is cut into finer ones, and so on until one
document is left there. Thresholds are nested: a larger budget keeps what a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telestrata.operators.lookups import bounded_broadcast
from telestrata.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]++"
PLACE_BITS = 60
BUCKET_BITS = 12  # of a place, told apart by one histogram


def source_targets(sizes: DataFrame, most_repeats: int) -> DataFrame:
    """``sizes`` (source, weight, source_size) with ``target``: the words that each source gives.

    Together the sources give as many words as they hold, in proportion to their weights. None gives more than
    ``most_repeats`` times its size; what it can't give is shared by the others.
    """
    cap = F.col("source_size") * most_repeats
    # the one rising level at which the sources below their caps use up what the capped ones leave; a task sees a
    # row for each source here
    order = Window.orderBy(F.when(F.col("weight") > 0, cap / F.col("weight")).asc_nulls_last(), "source")
    whole = Window.partitionBy()
    capped = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(open_weight > 0, (F.sum("source_size").over(whole) - capped) / open_weight)
    return (sizes.withColumn("_level", level)
            .withColumn("target", F.coalesce(F.least(cap.cast("double"), F.max("_level").over(whole) * F.col("weight")), F.lit(0.0)))
            .drop("_level"))


def _thresholds(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, limit): documents at places below ``limit`` together come closest to the source's budget."""
    edges = budgets.where("budget > 0").select("source", "budget", F.lit(0).cast("long").alias("below"), F.lit(0).cast("long").alias("prefix"),
                                               F.lit(None).cast("long").alias("limit")).checkpoint()
    for left in range(PLACE_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        unsettled = edges.where("limit is null")
        if unsettled.limit(1).count() == 0:
            break
        at = bounded_broadcast(unsettled.select(F.col("source").alias("_source"), "budget", "below", "prefix"))
        inside = sized.join(at, F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("place", left + BUCKET_BITS) == F.col("prefix")))
        buckets = (inside.groupBy("source", "budget", "below", F.shiftright("place", left).alias("bucket"))
                   .agg(F.sum("size").alias("n"), F.min("place").alias("first"), F.max("place").alias("last")))
        before = F.col("below") + F.sum("n").over(Window.partitionBy("source").orderBy("bucket")) - F.col("n")
        # one place is left: its document is taken if that comes closer to the budget
        closer = F.col("first") + F.when(2 * (F.col("budget") - F.col("before")) >= F.col("n"), 1).otherwise(0)
        found = (buckets.withColumn("before", before).where((F.col("before") < F.col("budget")) & (F.col("budget") <= F.col("before") + F.col("n")))
                 .select("source", "budget", F.col("before").alias("below"), F.col("bucket").alias("prefix"),
                         F.when(F.col("first") == F.col("last"), closer).alias("limit")))
        edges = edges.where("limit is not null").unionByName(found).checkpoint()
    return edges.select("source", "limit")


def mix_sources(docs: DataFrame, weights: DataFrame, most_repeats: int = 3, seed: int = 23, key: str = "doc_id",
                source: str = "source", text: str = "text") -> DataFrame:
    """(key, size, source_size, target, taken) for every row of ``docs``.

    ``weights`` holds (source, weight), one row for each source, NULL included. ``size`` counts the text's words,
    ``taken`` those that the mix takes: whole documents, up to ``most_repeats`` times. ``target`` is what the
    document's source is to give (see ``source_targets``); the sum of ``taken`` differs from it by half a document at
    most. The choice depends on seed, key and text alone, so reruns agree and equal rows fare alike. A NULL text has no
    words, a source without a weight gives nothing, an empty table gives no rows. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 64 - PLACE_BITS)
    sized = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), place.alias("place"),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    weighed = weights.select(F.col(source).alias("_source"), F.col("weight").cast("double").alias("weight"))
    sizes = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
             .join(weighed, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(0.0, ["weight"]))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (source_targets(sizes, most_repeats).withColumn("copies", copies)
               .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size")).checkpoint())
    limits = _thresholds(sized, targets).withColumnRenamed("source", "_source")
    plan = bounded_broadcast(targets.join(limits, F.col("source").eqNullSafe(F.col("_source")), "left")
                             .select(F.col("source").alias("_source"), "source_size", "target", "copies", F.coalesce("limit", F.lit(0)).alias("limit")))
    times = F.col("copies") + F.when(F.col("place") < F.col("limit"), 1).otherwise(0)
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select(F.col("key").alias(key), "size", "source_size", "target", (F.col("size") * times).cast("long").alias("taken")))
