"""Connected components of a graph held as an edge table.

Labels start as each vertex's own id and repeatedly take the smallest label of
a neighbour until nothing changes.  After each step every vertex also takes
its label's own label (pointer jumping), so a long chain collapses in a number
of rounds that grows with the logarithm of its length.  Each round is a few
joins and an aggregate, and its result is checkpointed so lineage stays short
however many rounds run.
Vertices are identified by (group, id) so separate graphs share one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, group: str = "g", src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """(group, vertex, component) where component is the smallest vertex id reachable."""
    e = edges.select(F.col(group).alias("g"), F.col(src).alias("a"), F.col(dst).alias("b")) \
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = e.unionByName(e.select("g", F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    labels = both.select("g", F.col("a").alias("v")).distinct().withColumn("c", F.col("v"))
    labels = labels.checkpoint()
    while True:
        pushed = both.join(labels.withColumnRenamed("v", "a"), ["g", "a"]) \
            .select("g", F.col("b").alias("v"), "c")
        updated = labels.unionByName(pushed).groupBy("g", "v").agg(F.min("c").alias("c"))
        hop = updated.select("g", F.col("v").alias("c"), F.col("c").alias("_cc"))
        updated = (updated.join(hop, ["g", "c"], "left")
                   .select("g", "v", F.least("c", F.coalesce("_cc", "c")).alias("c")))
        updated = updated.checkpoint()
        changed = updated.join(labels.withColumnRenamed("c", "_old"), ["g", "v"]) \
            .where(F.col("c") != F.col("_old")).limit(1).count()
        labels = updated
        if changed == 0:
            return labels.select(F.col("g").alias(group), F.col("v").alias("vertex"),
                                 F.col("c").alias("component"))
