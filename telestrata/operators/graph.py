"""Connected components of a bipartite graph by alternating minimum-label propagation.

Nodes of the left side (e.g. subscribers) start labelled with their own id. Each round gives every
right-side node (e.g. a contact value) the smallest label among its neighbours, then every left node
the smallest label among its right neighbours and itself, then the label of its label (pointer
jumping, so long chains converge in logarithmically many rounds). The steps are grouped minimums
and joins, which
combine partially inside each task, so a right node with a huge neighbourhood costs one partial
aggregate rather than a quadratic set of pairs. Rounds repeat until no label changes; each round's
labels are checkpointed to the shared checkpoint folder, cutting the lineage so a lost executor
recomputes one round at most.

With ``max_group_rows``, members of a large component and neighbours of a busy right node are spread over tasks; it costs
two counts each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telestrata.operators.spread import join_spread
from telestrata.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, left: str, right: str, max_group_rows: int | None = None) -> DataFrame:
    """(``left``, component) for every left node with an edge; component = smallest left id in it."""
    def join(large: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
        return large.join(small, key, how) if max_group_rows is None else join_spread(large, small, [key], how, max_group_rows)

    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select(left, right).distinct().checkpoint()
    labels = edges.select(left).distinct().withColumn("component", F.col(left)).checkpoint()
    while True:
        right_labels = (edges.join(labels, left).groupBy(right).agg(F.min("component").alias("component")))
        proposed = (join(edges, right_labels, right).groupBy(left).agg(F.min("component").alias("proposed")))
        hooked = (labels.join(proposed, left, "left")
                  .select(left, F.col("component").alias("_old"),
                          F.least("component", F.coalesce("proposed", "component")).alias("component")))
        # shortcut: a node takes its label's label too (labels are node ids of the same component),
        # which halves label chains each round instead of moving one hop
        parents = hooked.select(F.col(left).alias("component"), F.col("component").alias("_grand"))
        updated = (join(hooked, parents, "component", "left")
                   .select(left, F.least("component", F.coalesce("_grand", "component")).alias("component"), "_old")
                   ).checkpoint()
        changed = updated.where(F.col("component") < F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            return labels
