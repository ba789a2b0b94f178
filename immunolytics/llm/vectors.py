"""Embedding vectors: which rows take part, matrices of them, and joins in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunolytics.llm.common import broadcast_if_small

# Rows of either side that meet in one task of a block join.
BLOCK_ROWS = 2048


def usable(vector: Column) -> Column:
    """True for vectors that are not null, hold only finite components and are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of a double-precision matrix."""
    return np.stack(vectors.to_numpy()).astype(np.float64)


def block_join(left: DataFrame, right: DataFrame, key: str, compare: Callable, schema: str) -> DataFrame:
    """Bring together all rows of ``left`` and ``right`` that share ``key``, in blocks of about ``BLOCK_ROWS`` rows of each side.

    ``compare`` takes the two blocks as pandas frames and returns rows of
    ``schema``. A key with many rows is cut into a grid of blocks, so no task
    holds more than one block of each side however often a key occurs.
    """
    def cut(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    grid = broadcast_if_small(cut(left, "_rows").join(cut(right, "_columns"), key).checkpoint())

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(grid, key).withColumn("_own", F.pmod(F.xxhash64(*side.columns[:2]), F.col(own)).cast("int"))
                .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("_rows", "_columns"))

    a = dealt(left, "_rows", "_columns").withColumnsRenamed({"_own": "_row", "_other": "_column"})
    b = dealt(right, "_columns", "_rows").withColumnsRenamed({"_own": "_column", "_other": "_row"})
    b = b.toDF(*b.columns)  # new column identities, for a table that is joined with itself
    blocks = [key, "_row", "_column"]
    return a.groupBy(*blocks).cogroup(b.groupBy(*blocks)).applyInPandas(compare, schema)
