"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jerarca.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the component's least node.

    Rounds alternate between two steps. The first links every greater neighbour
    of a node to the least of its neighbours, the second does so for the smaller
    ones. Each keeps what is connected, and together they turn every component
    into a star around its least node. A link from a node to itself counts for nothing.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())

    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        edges = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (edges.join(least, "node").where("root <> least")
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        edges = saved(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
        before, now = now, state(edges)
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)
