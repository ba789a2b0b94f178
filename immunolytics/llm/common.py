"""Shared helpers of the corpus operators: reading tables, size-checked broadcasts, blocks of raw text bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolytics.session import ensure_checkpoint_dir

# Rows up to which a frame of a few numbers per row is sent to every executor.
BROADCAST_ROWS = 50_000
# Text bytes that one numpy pass works on; a longer single text is a block of its own.
BLOCK_BYTES = 1 << 19


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def broadcast_if_small(frame: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the frame was counted at ``limit`` rows or fewer; otherwise leave the join to Spark."""
    return F.broadcast(frame) if frame.limit(limit + 1).count() <= limit else frame


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, followed by as many underscores as it takes to differ from every column of the frame."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, UTF-8 bytes, row offsets) blocks of about ``limit`` bytes; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end
