import math

import pytest
from pyspark.sql import functions as F

from telestrata.plans import estimates as est
from tests.oracle import duck_rows


def test_distinct_estimates_within_five_percent(spark, sf01):
    _, exact = duck_rows(sf01, est.EXACT_DISTINCT_COMPLAINERS_SQL)
    got = {(r[0], r[1]): r[2] for r in est.approx_distinct_complainers(spark, sf01).collect()}
    assert len(got) == len(exact)
    for topic, month, n in exact:
        assert abs(got[(topic, month)] - n) <= 0.05 * n


def test_quantile_estimates_within_five_percent(spark, sf001, sf01):
    for root in (sf001, sf01):  # small groups and large ones
        _, exact = duck_rows(root, est.EXACT_RESOLUTION_QUANTILES_SQL)
        got = {r[0]: r for r in est.approx_resolution_quantiles(spark, root).collect()}
        assert len(got) == len(exact)
        for topic, closed, med, p90 in exact:
            assert got[topic][1] == closed
            assert got[topic][2] == pytest.approx(med, rel=0.011) and got[topic][3] == pytest.approx(p90, rel=0.011)


def test_heavy_hitters_meet_bounds(spark, sf01):
    _, counts = duck_rows(sf01, est.EXACT_COMPLAINT_COUNTS_SQL)
    n = sum(c for _, c in counts)
    s = est.HEAVY_SHARE
    got = {r[0]: r[1] for r in est.approx_heavy_complainers(spark, sf01).collect()}
    truth = dict(counts)
    for sid, c in truth.items():
        if c > s * n:
            assert sid in got
    for sid, e in got.items():
        assert truth[sid] >= s * n / 2
        assert abs(truth[sid] - e) <= s * n / 2


def test_heavy_hitters_on_hand_made_skew(spark):
    rows = [(1,)] * 500 + [(2,)] * 120 + [(i,) for i in range(100, 1100)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "sid long").repartition(5)
    from telestrata.operators.sketches import misra_gries
    summary, total = misra_gries(df, "sid", 10)
    est_ = {r[0]: r[1] for r in summary.collect()}
    assert total.first()[0] == 1620
    assert 500 - 1620 / 11 <= est_[1] <= 500


def test_sample_is_repeatable_and_within_bounds(spark, sf01):
    a = est.stratified_subscriber_sample(spark, sf01)
    b = est.stratified_subscriber_sample(spark, sf01)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("sid").distinct().count() == a.count()
    pop = (spark.read.parquet(f"{sf01}/subscriber.parquet").where(F.col("active_flag") == "A"))
    assert a.join(pop, "sid", "left_anti").count() == 0
    bigger = est.stratified_subscriber_sample(spark, sf01, fraction=0.3).groupBy("country").count()
    full = est.stratified_subscriber_sample(spark, sf01, fraction=1.0).groupBy("country").count()
    sizes = {r[0]: r[1] for r in full.collect()}
    assert sum(sizes.values()) == pop.count()
    for country, k in bigger.collect():
        n, f = sizes[country], 0.3
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
