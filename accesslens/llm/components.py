"""Connected components of a link table, by alternating star contractions.

Every link is held as (``node``, ``peer``) with peer < node.  A large-star
step points each node's larger neighbours at its smallest neighbour, a
small-star step does so for the smaller ones; when a pair of steps changes
nothing, every node points at the smallest node of its component.  Minima
are aggregated before the shuffle and joined back from a written table, so a
node with very many links is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.storage import stored


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "peer") % (1 << 31))).first()
    return row[0], row[1]


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    both = links.unionByName(links.select(F.col("peer").alias("node"), F.col("node").alias("peer"))) if larger else links
    least = stored(both.groupBy("node").agg(F.min("peer").alias("least"))
                   .select("node", F.least("node", "least").alias("least")), "component-minima")
    joined = both.join(least, "node")
    if larger:
        pairs = joined.filter(F.col("peer") > F.col("node")).select(F.col("peer").alias("node"), F.col("least").alias("peer"))
    else:
        pairs = joined.filter(F.col("peer") != F.col("least")).select(
            F.col("peer").alias("node"), F.col("least").alias("peer")).unionByName(
            least.select("node", F.col("least").alias("peer")))
    return stored(pairs.filter("node != peer").distinct(), "component-links")


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links``, columns ``a`` and ``b`` of LONGs.

    ``component`` is the smallest node reachable.  Repeated links and links
    of a node to itself are allowed; those with a null are ignored, and a
    node without a link to another one is not in the result.
    """
    links = stored(links.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("peer")).distinct(), "component-links")
    before = _summary(links)
    while before[0]:
        links = _contract(_contract(links, larger=True), larger=False)
        after = _summary(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("peer").alias("component")).unionByName(
        links.select(F.col("peer").alias("node"), F.col("peer").alias("component")).distinct())
