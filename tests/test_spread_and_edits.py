"""Joins on hot keys and texts that are nearly equal."""

import pytest
from pyspark.sql import functions as F
from telestrata.operators.graph import connected_components
from telestrata.operators.spread import join_spread


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_a_plain_one(spark, how):
    large = spark.createDataFrame([(1, i) for i in range(500)] + [(2, 7), (3, 8), (None, 1), (None, 2)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")], "k long, w string")
    got = join_spread(large, small, ["k"], how, max_group_rows=100)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, large.join(small, "k", how).collect()))
    with pytest.raises(ValueError):
        join_spread(large, small, ["k"], "full")


def test_hot_key_is_worked_on_by_several_tasks(spark):
    large = spark.range(20_000).select(F.lit(1).alias("k"), "id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_spread(large, spark.createDataFrame([(1, "a")], "k int, w string"), ["k"], max_group_rows=500)
        tasks = [r[1] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(tasks) == 20_000 and max(tasks) < 10_000


def test_components_are_the_same_when_spread(spark):
    edges = spark.createDataFrame([(i, "hot") for i in range(60)] + [(60, "x"), (61, "x"), (61, "y"), (62, "y"), (70, "z")], "n long, c string")
    plain = sorted(connected_components(edges, "n", "c").collect())
    assert sorted(connected_components(edges, "n", "c", max_group_rows=10).collect()) == plain
