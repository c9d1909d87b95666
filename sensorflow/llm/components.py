"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.session import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``links`` (``a``, ``b``) but the least of each component.

    ``component`` is the least node that can be reached.  Each round links every node's
    neighbours to the least of them, first those above the node and then those below it,
    until all links are stars around the least node; that takes a number of rounds that
    grows as the logarithm of the longest path.  Only minima are gathered by node.
    """
    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        edges = written(edges, "components")
        sums = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(sums) == before or not sums[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = tuple(sums)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        above = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(least, "u")
        edges = below.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").unionByName(least.select("u", F.col("m").alias("v"))).distinct()
