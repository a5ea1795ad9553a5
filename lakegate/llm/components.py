"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of the long columns a and b.

    Alternates two steps until nothing changes: every node hands its greater
    neighbours to its least neighbour, then every node hands all its lesser
    neighbours to the least of them.  Both keep components whole and shrink them to
    stars in a number of rounds that grows with the logarithm of their size.  Each
    step is a minimum per node, combined before the shuffle, and a join, so no
    task gathers a node's neighbours.
    """
    stars = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = saved(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = saved(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            nodes = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return nodes.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
