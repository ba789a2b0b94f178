"""Connected components of link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked vertex with the smallest vertex of its component: (``id``, ``component``).

    ``links`` has long columns ``src`` and ``dst``; direction is ignored.
    Alternates two steps until no link changes: every vertex hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Each component
    ends as a star around its smallest vertex, after a number of rounds that
    grows with the logarithm of its size. Minima are combined before each
    shuffle and every round is checkpointed, so no vertex gathers its links in
    one task and a lost executor repeats one round.
    """
    edges = (links.select(F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("u")).filter("u != v").distinct().checkpoint())
    total = _digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        low = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        # Larger neighbours of each vertex now point to its smallest one.
        large = (edges.select(F.col("u").alias("w"), "v").join(low.withColumnRenamed("v", "w"), "w").select("v", F.col("m").alias("u"))
                 .unionByName(low.select("v", F.col("m").alias("u")))).filter("u != v").distinct().checkpoint()
        # Smaller neighbours, and the vertex itself, now point to its smallest one.
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
                 .unionByName(least.select("v", F.col("m").alias("u")))).filter("u != v").distinct().checkpoint()
        edges, before, total = small, total, _digest(small)
        if total == before:
            return edges.select(F.col("v").alias("id"), F.col("u").alias("component")).unionByName(
                edges.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct())


def _digest(edges: DataFrame) -> tuple:
    """Number of links and a checksum that does not depend on their order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
