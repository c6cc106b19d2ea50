"""PageRank over a weighted directed graph held as an edge DataFrame.

Each iteration is one join of the normalised edges with the current ranks
and one aggregation by target node.  The iterated ranks are checkpointed
to the session's shared checkpoint folder every iteration, which keeps the
plan from growing and lets a lost executor recompute only the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w",
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300) -> DataFrame:
    """Stationary ranks ``(node, rank)`` summing to 1.

    rank(v) = (1 - d)/N + d * (sum over edges u->v of rank(u) * w(u,v) / W(u)
    + sum over nodes u without out-edges of rank(u) / N).  Dangling mass and
    teleportation are added together as ``(1 - S) / N`` where S is the mass
    passed along edges, so each iteration needs one scalar.  Iterates until
    the L1 change is below ``tol``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    nodes = (e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node")))
             .distinct().checkpoint())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, rank double")
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_weight"))
    p = (e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
         .checkpoint())
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    for _ in range(max_iter):
        contrib = (p.join(ranks.withColumnRenamed("node", "src"), "src")
                   .groupBy("dst").agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        passed = (ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
                  .select("node", F.col("rank").alias("old"),
                          (F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rp"))
                  .checkpoint())
        s = passed.agg(F.sum("rp")).first()[0] or 0.0
        new = passed.select("node", "old", (F.col("rp") + F.lit((1.0 - s) / n)).alias("rank"))
        change = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.select("node", "rank")
        if change is None or change < tol:
            return ranks
    raise RuntimeError(f"ranks still change by {change} after {max_iter} iterations")
