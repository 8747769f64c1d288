"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.arrow import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach.

    Returns node, component. Each round links a node's neighbours to the smallest
    of them, which at least halves long chains, until every node links straight to
    its label. The links of each round are written out, so lineage stays short
    and a lost executor costs one round at most.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                F.least("a", "b").alias("to")).distinct(), "links")
    while True:
        # Larger neighbours of each node move to its smallest neighbour ...
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = (both.where("to > node").join(least, "node")
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        # ... and then each node and its smaller neighbours to the smallest of those.
        smallest = large.groupBy("node").agg(F.min("to").alias("least"))
        after = stored(large.join(smallest, "node")
                       .select(F.col("to").alias("node"), F.col("least").alias("to"))
                       .where("node <> to").union(smallest).distinct(), "links")
        settled = (after.count() == edges.count()
                   and after.join(edges, ["node", "to"], "left_anti").isEmpty())
        edges = after
        if settled:
            roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component"))
            return edges.select("node", F.col("to").alias("component")).union(roots).distinct()
