"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The component of every node that has an edge: columns node and component (its smallest node).

    ``edges`` has long columns a and b. Each turn links every node's larger
    neighbours to its smallest neighbour, then its smaller neighbours to the
    smallest of them (alternating large and small stars), until the edges no
    longer change and every component is a star. The number of turns grows with
    the logarithm of the longest chain. Each turn is saved with ``save``; only a
    count and a checksum reach the driver.
    """
    stars = save(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                stars.select("v", "v").distinct()
            )
        seen = state
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = save(large)
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = save(small.union(lowest.select("u", F.col("low").alias("v"))).distinct())
