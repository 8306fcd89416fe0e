import numpy as np
from pyspark.sql import functions as F

from telestrata.operators.quantiles import exact_percentiles


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("a", int(v)) for v in rng.integers(0, 10 ** 12, 5000)]
    rows += [("b", int(v)) for v in [5, 5, 5, 7]] + [("c", 42)] + [(None, int(v)) for v in rng.integers(-50, 50, 33)]
    rows += [("d", None)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(7)
    got = {(r["g"], r["p"]): r["value"] for r in exact_percentiles(df, "g", "v", [0.5, 0.9], buckets=16).collect()}
    for g in ("a", "b", "c", None):
        vals = np.array([v for k, v in rows if k == g and v is not None], dtype=np.float64)
        for p in (0.5, 0.9):
            assert abs(got[(g, p)] - np.quantile(vals, p)) <= 1e-6 * max(1.0, abs(np.quantile(vals, p)))
    assert ("d", 0.5) not in got
