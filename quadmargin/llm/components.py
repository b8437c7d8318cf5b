"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadmargin.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (``node``, ``component``) for every node of ``edges`` (``a``, ``b``: longs); a component is its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node around it, until
    the edges form stars.  The number of rounds grows with the logarithm of the longest path.  Only minima are
    gathered, so a node with very many neighbours is never collected.
    """
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = checkpointed(larger.where("a <> b").distinct(), "edges")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = checkpointed(smaller.where("a <> b").distinct(), "edges")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = found
