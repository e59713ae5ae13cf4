"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each node of the links
    ``(a, b)`` that is not itself the smallest.

    Links are rewired until every component is a star around its smallest node: first each
    node's larger neighbours, then its smaller ones move to its smallest neighbour (large-star
    and small-star). This takes few steps, whatever the length of a chain. A node with very
    many neighbours only ever meets them in joins, which Spark can split.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.where("a <> b").select(high, low).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        large = (both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), "to")
                 .union(links.join(smallest, "a").select("a", "to")).where("a <> to").distinct())
        smallest = large.groupBy("a").agg(F.min("to").alias("least"))
        links = stored(large.join(smallest, "a").where("to <> least")
                       .select(F.col("to").alias("a"), F.col("least").alias("b"))
                       .union(smallest.select("a", "least")).distinct(), "links")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
