"""Connected components of a large, sparse graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import checkpoint_root


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b: nodes move below the smallest node around them."""
    # Each node's larger neighbours are linked to the smallest node around it.
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
    up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    # Then the node and its smaller neighbours are, which shortens chains by half or more.
    least = up.groupBy("a").agg(F.min("b").alias("least"))
    return (up.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Nodes with a null end, self links and repeated links add nothing.  The number of rounds grows
    with the logarithm of the longest chain of links; each round's pairs are checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
        links = _toward_smallest(links).checkpoint()
