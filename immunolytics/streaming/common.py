"""Sources, sinks and run helpers shared by the streaming jobs.

Output is exactly-once. Jobs use ``foreachBatch`` and either write each
micro-batch as its own load partition (a replayed batch carries the same id and
replaces only its own partition, and lookups of stored rows leave that partition
out), or merge it into the parts of a stored table that it touches (`merge_rows`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from immunolytics.schema import RAW_SCHEMAS
from immunolytics.sources.sinks import read_table_or_empty, write_load


def table_stream(spark: SparkSession, folder: str, table: str, files: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one raw table as they land in ``folder``.

    The table is the file ``<table>.parquet`` or a folder of that name that
    holds part files; ``files`` is a glob on the names of files that lie in
    ``folder`` itself instead. Each new file is read once, with the declared raw schema.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files:
        return reader.option("pathGlobFilter", files).parquet(folder)
    # A stream takes a single file only by a pattern.
    return reader.parquet(f"{folder}/{table}.parque[t]")


def event_time(col: str) -> F.Column:
    """An event-time column for watermarks, from a wall-clock ``timestamp_ntz`` column."""
    return F.col(col).cast("timestamp")


def wall_clock(col) -> F.Column:
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("timestamp_ntz")


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a query over everything available now, then stop; state and progress stay in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_loads(process: Callable[[DataFrame, str], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands each micro-batch to ``process`` with a stable load id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        process(batch, f"batch-{batch_id:012d}")
    return handle


def stored_except(spark: SparkSession, table: str, schema: str, load_id: str) -> DataFrame:
    """Rows stored in ``table`` by loads other than ``load_id``."""
    return read_table_or_empty(spark, table, schema).filter(F.col("_load") != load_id)


def published(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All loads of a ``foreachBatch``-written table, without the load column."""
    return read_table_or_empty(spark, table, schema).drop("_load")


def _finished(spark: SparkSession, location: str) -> bool:
    """Whether the last write to ``location`` was committed."""
    try:
        spark.read.text(f"{location}/_SUCCESS")
        return True
    except Exception as err:  # a missing path is reported as an analysis error
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


def merge_rows(rows: DataFrame, table: str, schema: str, part: str, load_id: str, combine: Callable[[DataFrame], DataFrame],
               touched: DataFrame | None = None) -> None:
    """Combine ``rows`` with the stored rows of the same parts, and store the result in place of those parts.

    ``part`` is the SQL expression of a row's folder (a month, or a bucket of a key), so a
    micro-batch reads and rewrites only what it touches; the number of parts must
    not grow with the rows. ``combine`` reduces old and new rows together and must
    give the same when rows are merged again. The result first goes to
    ``<table>_pending``: a batch that stopped while its parts were being replaced
    finds it there when it runs again, so no stored row is lost. Where the parts hold
    no rows yet there are none to lose, and the result is stored at once.

    ``touched`` is a frame whose parts include those of ``rows``; give it where ``rows``
    are costly to compute, as they are then computed only once.
    """
    spark, pending = rows.sparkSession, f"{table}_pending"
    full = f"{schema}, _part string"

    def ready() -> DataFrame:
        return read_table_or_empty(spark, pending, f"{full}, _load string").filter(F.col("_load") == load_id).drop("_load")

    def merged(frame: DataFrame) -> DataFrame:
        return combine(frame).withColumn("_part", F.expr(part).cast("string"))

    if _finished(spark, pending) and not ready().isEmpty():
        result = ready()
    else:
        parts = [r[0] for r in (rows if touched is None else touched).select(F.expr(part).cast("string")).distinct().collect()]
        stored = read_table_or_empty(spark, table, full).filter(F.col("_part").isin(parts)).drop("_part")
        if stored.isEmpty():
            result = merged(rows)
        else:
            merged(stored.unionByName(rows, allowMissingColumns=True)).withColumn("_load", F.lit(load_id)).write.mode("overwrite").parquet(pending)
            result = ready()
    (result.hint("rebalance", "_part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_part").parquet(table))


def merged_rows(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of a table kept by `merge_rows`, with their part as ``_part``."""
    return read_table_or_empty(spark, table, f"{schema}, _part string")


__all__ = ["batch_loads", "event_time", "merge_rows", "merged_rows", "published", "run_to_end", "stored_except", "table_stream", "wall_clock", "write_load"]
