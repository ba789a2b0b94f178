"""Graph operators over edge frames: connected components and bounded reachability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (direction
    is ignored). Each round every vertex takes the smallest label among itself
    and its neighbours, then jumps to its label's label, which roughly halves
    long chains per round. Rounds run until no label changes; each round's
    labels are checkpointed to the shared checkpoint folder, so lineage stays
    one round deep and a lost executor recomputes one round only. Per round the
    work is two joins and one grouped minimum, combined map-side, so a vertex
    with many edges does not gather them in one task.
    """
    e = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull()
                                          & (F.col("src") != F.col("dst")))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = both.checkpoint()
    ids = vertices.select("id").unionByName(both.select(F.col("src").alias("id"))).distinct()
    labels = ids.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        neighbour_min = (both.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("nl")), "dst")
                         .groupBy("src").agg(F.min("nl").alias("nl")))
        spread = (labels.join(neighbour_min.withColumnRenamed("src", "id"), "id", "left")
                  .select("id", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jumped = (spread.alias("a").join(spread.alias("b"), F.col("a.label") == F.col("b.id"), "left")
                  .select(F.col("a.id").alias("id"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.alias("n").join(labels.alias("o"), "id")
                   .filter(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def hops_from(memberships: DataFrame, member: str, group_cols: list[str], start: Column | str,
              max_hops: int) -> DataFrame:
    """Members reachable from ``start`` by chains of shared groups, with the link count.

    ``memberships`` lists (member, group) rows; two members are linked when they
    share a group. Breadth-first: each hop takes the frontier's distinct groups
    and then the members of those groups not seen before, so no hop forms pairs
    of members. Returns (member, hops) for hops 1 to ``max_hops``, excluding the
    start member. Every hop is checkpointed, so that each reads the memberships once more and no earlier hop again.
    """
    m = memberships.select(member, *group_cols).distinct()
    start_col = start if isinstance(start, Column) else F.lit(start)
    visited = m.filter(F.col(member) == start_col).select(member).distinct().withColumn("hops", F.lit(0))
    frontier = visited.select(member)
    for hop in range(1, max_hops + 1):
        groups = m.join(frontier, member, "left_semi").select(*group_cols).distinct()
        reached = m.join(groups, group_cols, "left_semi").select(member).distinct()
        new = reached.join(visited.select(member), member, "left_anti")
        visited = visited.unionByName(new.withColumn("hops", F.lit(hop))).checkpoint()
        frontier = visited.filter(F.col("hops") == hop).select(member)
    return visited.filter(F.col("hops") > 0).withColumn("hops", F.col("hops").cast("int"))
