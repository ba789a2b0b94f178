"""Exact-size stratified sampling without ranking whole strata in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int, bits: int = 20) -> DataFrame:
    """Exactly max(1, round-half-up(fraction x n)) rows of each stratum of n rows.

    Each row gets a seeded 64-bit hash of all its columns; a stratum keeps its
    k rows with the smallest hashes, so every row is equally likely and the same
    seed over the same rows picks the same rows. The k-th smallest hash is found
    from counts per (stratum, top ``bits`` of the hash), which are combined
    map-side; only the rows of one boundary bucket per stratum are ranked
    (about n / 2**bits rows), so a stratum holding a large share of the data is
    never sorted in one task. Rows must be distinct.
    """
    cols = df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    keyed = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - bits))
    per_bucket = keyed.groupBy(stratum, "_b").agg(F.count("*").alias("_n"))
    w = Window.partitionBy(stratum).orderBy("_b")
    cum = (per_bucket
           .withColumn("_after", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
           .withColumn("_before", F.col("_after") - F.col("_n"))
           .withColumn("_total", F.sum("_n").over(Window.partitionBy(stratum))))
    k = F.greatest(F.lit(1), F.round(F.lit(fraction).cast("decimal(20,10)") * F.col("_total"), 0).cast("long"))
    cut = (cum.withColumn("_k", k).filter((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_after")))
           .select(stratum, F.col("_b").alias("_cut"), (F.col("_k") - F.col("_before")).alias("_need")))
    marked = keyed.join(cut, stratum)
    whole = marked.filter(F.col("_b") < F.col("_cut"))
    edge = marked.filter(F.col("_b") == F.col("_cut"))
    rank = F.row_number().over(Window.partitionBy(stratum, "_b").orderBy("_h", *cols))
    edge = edge.withColumn("_r", rank).filter(F.col("_r") <= F.col("_need")).drop("_r")
    return whole.unionByName(edge).select(*cols)
