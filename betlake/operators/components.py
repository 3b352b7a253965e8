"""Connected components of a bipartite node-attribute graph, by min-label exchange with label jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, node: str = "node", attr: str = "attr") -> DataFrame:
    """Label every node that shares an attribute with another node by the smallest node of its
    component (nodes are linked when they share an attribute, directly or transitively).

    Each round sends the smallest label of every attribute's nodes to all of them, then lets every
    label jump to its own label's label, so the rounds grow with the logarithm of the longest chain.
    A hot attribute is combined map-side; ``checkpoint()`` cuts the lineage every round. Rounds stop
    when no label changes.

    Returns (node, label) for nodes in components of two or more nodes.
    """
    l = links.select(F.col(node).alias("n"), F.col(attr).alias("a")).where(
        F.col("n").isNotNull() & F.col("a").isNotNull()).distinct()
    shared = l.groupBy("a").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("a")
    edges = l.join(shared, "a").checkpoint()
    labels = edges.groupBy("n").agg(F.min("n").alias("lab"))
    while True:
        by_attr = edges.join(labels, "n").groupBy("a").agg(F.min("lab").alias("alab"))
        best = edges.join(by_attr, "a").groupBy("n").agg(F.min("alab").alias("best"))
        jump = best.select(F.col("n").alias("best"), F.col("best").alias("far"))
        new = (best.join(jump, "best").join(labels, "n")
               .select("n", F.col("far").alias("lab"), (F.col("far") < F.col("lab")).alias("chg")).checkpoint())
        labels = new.drop("chg")
        if new.where("chg").isEmpty():
            return labels.select(F.col("n").alias(node), F.col("lab").alias("label"))
