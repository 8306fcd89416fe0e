"""Approximate answers for very large complaint volumes, and repeatable samples.

Each estimate states its error bound, which holds for groups of every size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestrata.functions import month_start, norm_text
from telestrata.operators.lookups import address_geography, bounded_broadcast, left_join_on_key
from telestrata.operators.sketches import misra_gries
from telestrata.plans.complaints import closed_hours
from telestrata.tables import TableSet

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_distinct_complainers(spark: SparkSession, root: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct complaining subscribers per topic and month (HyperLogLog++ sketches).

    Sketches merge across tasks, so memory per group stays fixed however many complaints it holds.
    """
    c = TableSet(spark, root).complaint.where(F.col("sid").isNotNull() & F.col("sys_cre_date").isNotNull())
    return (c.groupBy(norm_text("regarding").alias("regarding"), month_start("sys_cre_date").alias("month"))
            .agg(F.approx_count_distinct("sid", rsd).cast("double").alias("approx_subscribers")))


# Durations are counted in buckets whose ends differ by this factor, so an answer is off by half of it at most.
BUCKET_GROWTH = 1.01


def approx_resolution_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th-percentile resolution hours per topic, within 1 %.

    One grouped count over logarithmic buckets, combined inside each task; ranks are then found among a topic's
    buckets, whose number does not grow with its complaints.
    """
    width = math.log(BUCKET_GROWTH)
    # complaints closed at once have a bucket of their own, below all others
    bucket = F.when(F.col("hours") > 0, F.floor(F.log("hours") / width)).otherwise(-(1 << 31))
    counts = (closed_hours(TableSet(spark, root).complaint).groupBy("regarding", bucket.alias("_b"))
              .agg(F.count(F.lit(1)).alias("_n")))
    topic = Window.partitionBy("regarding")
    ranked = counts.select("regarding", "_n", F.sum("_n").over(topic).alias("closed"),
                           F.sum("_n").over(topic.orderBy("_b")).alias("_to"),
                           F.when(F.col("_b") > -(1 << 31), F.exp((F.col("_b") + 0.5) * width)).otherwise(0.0).alias("_hours"))

    def at(p: float) -> Column:
        """The hours at rank p * (n - 1), between those of the two whole ranks around it."""
        rank = F.lit(p) * (F.col("closed") - 1)
        whole = lambda r: F.max(F.when((r < F.col("_to")) & (r >= F.col("_to") - F.col("_n")), F.col("_hours")))
        share = F.max(rank - F.floor(rank))
        return whole(F.floor(rank)) * (1 - share) + whole(F.ceil(rank)) * share

    return ranked.groupBy("regarding", "closed").agg(at(0.5).alias("approx_median_hours"), at(0.9).alias("approx_p90_hours"))


HEAVY_SHARE = 0.001


def approx_heavy_complainers(spark: SparkSession, root: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Subscribers raising at least ``share`` of all complaints (NULL sids excluded), in one pass.

    A Misra-Gries summary with ceil(2 / share) counters undercounts by at most share*N/2, so every
    subscriber above share*N is reported and none below share*N/2.
    """
    c = TableSet(spark, root).complaint
    k = math.ceil(2 / share)
    summary, total = misra_gries(c, "sid", k)
    n = total.first()[0] or 0
    return summary.where(F.col("est") >= F.lit(share * n / 2)).select(
        "sid", F.col("est").cast("double").alias("est_complaints"))


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260101


def stratified_subscriber_sample(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                                 seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable Bernoulli sample of active subscribers, drawn independently in every country.

    Inclusion is decided by a hash of (seed, sid), so the same seed gives the same sample whatever
    the partitioning or row order.
    """
    t = TableSet(spark, root)
    geo = address_geography(t.address, t.city, t.country).select("add_id", F.col("cn_name").alias("country"))
    pop = left_join_on_key(t.subscriber.where(F.col("active_flag") == "A").select("sid", "add_id"), geo, "add_id")
    u = F.pmod(F.xxhash64(F.lit(seed), "sid"), F.lit(2 ** 53)).cast("double") / F.lit(float(2 ** 53))
    return pop.where(u < F.lit(fraction)).select("sid", "country")


# ---------------------------------------------------------------------------------------------
# Exact answers in plain SQL, which the estimates must approach within their stated error.

EXACT_DISTINCT_COMPLAINERS_SQL = """
SELECT lower(trim(regarding)) AS regarding, CAST(date_trunc('month', sys_cre_date) AS DATE) AS month,
       CAST(count(DISTINCT sid) AS DOUBLE) AS approx_subscribers
FROM complaint WHERE sid IS NOT NULL AND sys_cre_date IS NOT NULL GROUP BY 1, 2
"""

EXACT_RESOLUTION_QUANTILES_SQL = """
WITH h AS (SELECT lower(trim(regarding)) AS regarding, epoch_us(sys_upd_date - sys_cre_date) / 3600000000.0 AS hours
           FROM complaint WHERE lower(trim(status)) = 'closed' AND sys_upd_date IS NOT NULL
                            AND sys_upd_date >= sys_cre_date)
SELECT regarding, count(*) AS closed, quantile_cont(hours, 0.5) AS approx_median_hours,
       quantile_cont(hours, 0.9) AS approx_p90_hours
FROM h GROUP BY regarding
"""

EXACT_COMPLAINT_COUNTS_SQL = "SELECT sid, count(*) AS n FROM complaint WHERE sid IS NOT NULL GROUP BY sid"
