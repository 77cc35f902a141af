"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordia.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``root``.

    ``links`` has ``a`` and ``b``.  Each round hangs a node's neighbours under
    the smallest of them, first the larger neighbours, then the smaller ones,
    until every component is a star.  Chains shrink fast, so a few rounds do.
    The smallest neighbour is found by a grouped minimum before anything is
    joined, so a node with very many links stays cheap.
    """
    links = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b").filter("a < b").distinct()
        least = larger.groupBy("b").agg(F.min("a").alias("m"))
        smaller = larger.join(least, "b").select(F.explode(F.array(F.struct("m", F.col("a").alias("b")), F.struct("m", "b"))).alias("x"))
        new = saved(smaller.select(F.col("x.m").alias("a"), F.col("x.b").alias("b")).filter("a < b").distinct(), "links")
        if new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty():
            break
        links = new
    roots = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.union(links.select("a", "a").distinct())
