"""Running totals over a small ordered frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows with ``order`` up to this row's.

    The window has no partition, so callers aggregate first: it is meant for one
    row per date, whose count is bounded by the calendar, not by the data.
    """
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))
