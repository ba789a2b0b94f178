"""Latest row per key by an ordering column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """The row with the highest ``order`` for each key, as (keys, order, columns).

    Written as one aggregate over a struct led by ``order`` rather than a ranking
    window: the maximum is combined map-side, so a key that holds a large share
    of the rows never lands whole in one task.
    """
    picked = F.max(F.struct(F.col(order), *[F.col(c) for c in columns])).alias("_latest")
    return (df.groupBy(*keys).agg(picked)
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in (order, *columns)]))
