"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.session import checkpoint_root


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of an edge, the component named by its smallest
    node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest node next to them, until only stars are left.  The rounds grow with the
    logarithm of the number of nodes, and no task needs the edges of a whole component.
    """
    checkpoint_root(edges.sparkSession)
    stars = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
             .where("node > to").distinct().checkpoint())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), "node").alias("least"))
        larger = (both.where("to > node").join(least, "node")
                  .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        low = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(low, "node").where("to > least").select(
            F.col("to").alias("node"), F.col("least").alias("to"))
        stars = (smaller.unionByName(low.withColumnRenamed("least", "to"))
                 .where("node > to").distinct().checkpoint())
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))
                        ).first()
        if now == before:
            roots = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            return stars.withColumnRenamed("to", "component").unionByName(roots)
        before = now
