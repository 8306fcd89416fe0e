"""Joins on keys of which some hold a large share of the rows.

A shuffle join sends all rows of a key to one task. Here the rows of each key are counted first. Those of a key with more
than ``max_group_rows`` are dealt over several tasks, and each of these tasks gets a copy of the key's rows of the other side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_GROUP_ROWS = 1_000_000
# Rows without a key match nothing and may lie anywhere.
TASKS_WITHOUT_KEY = 1000


def join_spread(large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner", max_group_rows: int | None = None) -> DataFrame:
    """``large.join(small, keys, how)`` for an inner or left join, with the rows of hot keys of ``large`` spread over tasks.

    ``large`` is read twice, once for its keys alone. A row's task follows from its values, so a task that is run again
    deals its rows in the same way; exact repeats of a row stay together.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join can't be spread")
    limit = max_group_rows or MAX_GROUP_ROWS
    sizes = large.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > limit)
    # one row at most for every ``limit`` rows of ``large``
    hot = F.broadcast(sizes.select(*keys, F.ceil(F.col("_rows") / limit).cast("int").alias("_tasks")))
    dealt = lambda tasks: F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in large.columns]), tasks).cast("int")
    no_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    rows = (large.join(hot, keys, "left")
            .withColumn("_task", F.when(no_key, dealt(F.lit(TASKS_WITHOUT_KEY))).otherwise(dealt(F.coalesce("_tasks", F.lit(1))))).drop("_tasks"))
    copies = (small.join(hot, keys, "left")
              .withColumn("_task", F.explode(F.sequence(F.lit(0), F.coalesce("_tasks", F.lit(1)) - 1))).drop("_tasks"))
    return rows.join(copies, [*keys, "_task"], how).drop("_task")
