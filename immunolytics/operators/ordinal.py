"""Dense 0-based positions in a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_positions(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Add ``name``: 0 to n - 1 in the order of ``order``, without gaps.

    The frame is range-partitioned and sorted once, then cut from its lineage
    with a reliable checkpoint so that every later read sees the same
    partitions. Each row's position is its partition's offset (a running sum of
    the per-partition counts, one row per partition) plus its index within the
    partition. Nothing is gathered in one task.
    """
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    counts = sorted_df.groupBy("_part").agg(F.count("*").alias("_n"),
                                            F.min("_mid").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # one row per partition: a bounded side, so it is broadcast.
    joined = sorted_df.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    return joined.select((F.col("_offset") + F.col("_mid") - F.col("_first")).alias(name), *df.columns)
