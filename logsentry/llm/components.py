"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.llm.work import stored


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root``: for each node ``b`` of ``links(a, b)`` but the roots, its component's least node.

    Large-star and small-star steps in turn (Kiveris et al., 2014): each hangs a node's
    neighbours on the least node it knows of, until every component is one star.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    links = stored(links, "links")
    before = _checksum(links)
    while True:
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = ways.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").where("a < b").distinct()
        # Each node's smaller neighbours, and the node itself, go to the least of them.
        down = large.groupBy("b").agg(F.min("a").alias("least"))
        small = large.join(down, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        links = stored(small.where("a < b").distinct(), "links")
        after = _checksum(links)
        if after == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = after
