"""Connected components of a large graph, without bringing links together in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.columns import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a long, b long) that has a link to another.

    ``component`` is the smallest node reachable.  Each round hangs every node's
    neighbours on its smallest neighbour, first the larger ones, then the
    smaller ones, until all links lead straight to the smallest node.  That
    takes a number of rounds that grows with the logarithm of the longest path.
    Minima are combined before the shuffle, and saved before they are joined: so
    the joins have shuffles of their own, in which Spark can split nodes with very
    many links.  Loops and repeated links do no harm; links with a
    null end are left out.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("v", "u"))
        lowest = saved(both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low")))
        larger = saved(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = saved(larger.groupBy("u").agg(F.min("v").alias("low")))
        smaller = larger.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = saved(smaller.union(lowest).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links: their number and a sum of hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
