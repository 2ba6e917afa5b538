"""Connected components of a graph given as a table of links.

Links are rewired towards the smallest neighbour until every node hangs on its component's smallest
node (alternating large and small stars). Each step is a grouped minimum, added up within tasks
first, and a join, so a node with very many links is never gathered in one place. Every step is
written to the shared scratch folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.session import materialize


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links each node's neighbours (those above it, or those below it and itself) to its smallest one."""
    if both_ways:
        links = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
    joined = links.join(least, "a")
    if both_ways:
        return joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
    moved = joined.filter(F.col("b") > F.col("_least")).select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.unionByName(least.select("a", F.col("_least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for nodes that are not their own root.

    ``links`` has two columns ``a`` and ``b`` of the same orderable type; their order, repeats and links
    of a node with itself don't matter.
    """
    links = links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = lambda t: t.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
    links = materialize(links, "links")
    before = state(links)
    while before[0]:
        links = materialize(_stars(_stars(links, True), False), "links")
        now = state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
