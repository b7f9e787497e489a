"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.tables import checkpoint_root


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node, root`` for every node of the undirected ``links(a, b)``; root = smallest node.

    Each round points all neighbours of a node at the smallest one, first for larger
    neighbours, then for smaller ones, so paths shrink geometrically and the link count never
    grows. Rounds end when the links no longer change; each is checkpointed to the shared
    folder, so a lost executor costs at most one round. Self-links and nulls are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    seen = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        edges = (small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v")))
                 .distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            roots = edges.select(F.col("v").alias("node")).distinct()
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .union(roots.select("node", F.col("node").alias("root"))))
        seen = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
