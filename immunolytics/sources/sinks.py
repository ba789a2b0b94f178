"""Storing results as tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``location``, replacing what the job stored there, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return df.sparkSession.read.parquet(location)


def publish_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Write ``df`` at the new ``location``, make it the content of the catalog table ``name``, and return that table.

    The table is external: replacing its rows points it to the new files and leaves the earlier ones alone.
    """
    df.write.mode("errorifexists").parquet(location)
    point_table(df.sparkSession, name, location)
    return df.sparkSession.read.parquet(location)


def point_table(spark, name: str, location: str) -> None:
    """Make the Parquet files at ``location`` the content of the catalog table ``name``."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet")


def read_table_or_empty(spark, location: str, schema: str):
    """The Parquet table at ``location``, or an empty frame of ``schema`` when nothing is stored yet."""
    try:
        return spark.read.schema(schema).parquet(location)
    except Exception as err:  # a missing path is reported as an analysis error
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_load(df: DataFrame, location: str, load_id: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``location`` as load ``load_id`` in one commit.

    The rows land in the partition ``_load=<load_id>``; with dynamic partition
    overwrite, running the same load again after a stop replaces only that
    load's partition, so no row is appended twice.
    """
    (df.withColumn("_load", F.lit(load_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("_load", *(partition_by or [])).parquet(location))


def create_tables(spark, locations: dict[str, str], schemas: dict, database: str | None = None) -> list[str]:
    """Create a catalog table over each stored folder unless it exists; return the table names.

    The tables are external Parquet tables: dropping one leaves its files.
    """
    created = []
    for name, location in locations.items():
        full = f"{database}.{name}" if database else name
        if not spark.catalog.tableExists(full):
            spark.catalog.createTable(full, path=location, source="parquet", schema=schemas[name])
        created.append(full)
    return created
