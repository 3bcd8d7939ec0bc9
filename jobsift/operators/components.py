"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.sources.layers import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the least node it is connected to.

    Returns node, component; nodes without an edge aren't listed. Every round hangs each
    node's larger neighbours, then its smaller ones, on the least of them, until every node
    points at its component. The number of rounds grows with the logarithm of the longest
    chain. Only two numbers a round come to the driver.
    """
    tree = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct()
    before = None
    while True:
        both = tree.unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        hung = (both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
                .distinct())
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        tree = (hung.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        tree = stored(tree, "components")
        now = tuple(tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 1_000_003)).first())
        if now == before:
            roots = tree.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
            return tree.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        before = now
