"""Connected components of a graph given as an edge table.

Every node carries the smallest node id seen so far.  A round takes the minimum
over the neighbours and then jumps to the label's own label, so labels travel
in doubling steps.  Each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node."""
    both = saved(edges.select("a", "b").unionAll(edges.select(F.col("b"), F.col("a"))).where("a <> b").distinct(), "edges")
    labels = saved(both.groupBy("a").agg(F.min("b").alias("least"))
                   .select(F.col("a").alias("node"), F.least("a", "least").alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy("a").agg(F.min("component").alias("least")))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "least").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        step = saved(lower.join(jump, "via").select(
            "node", F.least("via", "further").alias("component"), (F.least("via", "further") < F.col("old")).alias("moved")),
            "labels")
        labels = step.select("node", "component")
        if step.where("moved").isEmpty():
            return labels
