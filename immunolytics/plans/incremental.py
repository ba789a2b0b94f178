"""Incremental loads and stored layouts: appends that never repeat rows, month folders, numbering, merges.

Appends are written as one load partition per increment (see
`immunolytics.sources.sinks.write_load`), so each increment is one commit and a
rerun of the same increment replaces only its own partition.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolytics.operators import dense_positions, latest_per_key
from immunolytics.plans.quality import split_diagnoses
from immunolytics.registry import Registry
from immunolytics.sources.sinks import read_table_or_empty, write_load

DEFAULT_CUTOFF = dt.datetime(2022, 1, 1)
DOSE_SCHEMA = "date date, station string, ssno string, _load string"
DIAGNOSIS_SCHEMA = "ssno string, symptom string, date date, _load string"


def _stored_except(spark, table: str, schema: str, load_id: str) -> DataFrame:
    return read_table_or_empty(spark, table, schema).filter(F.col("_load") != load_id)


def append_doses(incoming: DataFrame, table: str, load_id: str) -> DataFrame:
    """Append incoming (date, station, ssno) rows whose (date, ssno) is not stored yet; return the rejects.

    When new rows disagree on the station for one (date, ssno), all of them are
    rejected. Rejected rows are stored beside the table as the same load.
    """
    spark = incoming.sparkSession
    stored = _stored_except(spark, table, DOSE_SCHEMA, load_id).select("date", "ssno")
    new = incoming.select("date", "station", "ssno").distinct().join(stored, ["date", "ssno"], "left_anti")
    conflicts = (new.groupBy("date", "ssno").agg(F.countDistinct("station").alias("_k"))
                 .filter(F.col("_k") > 1).select("date", "ssno"))
    write_load(new.join(conflicts, ["date", "ssno"], "left_anti").select("date", "station", "ssno"), table, load_id)
    rejected = new.join(conflicts, ["date", "ssno"], "left_semi").select("date", "station", "ssno")
    write_load(rejected, f"{table}_rejected", load_id)
    return (read_table_or_empty(spark, f"{table}_rejected", DOSE_SCHEMA)
            .filter(F.col("_load") == load_id).drop("_load"))


def append_new_doses(reg: Registry, table: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Store doses recorded before ``cutoff``, then append those recorded at or after it.

    Returns the stored table after the append.
    """
    v = reg["vaccinated"]
    first = v.filter(F.col("entered_at") < F.lit(cutoff)).select("date", "station", "ssno").distinct()
    write_load(first, table, "initial")
    append_doses(v.filter(F.col("entered_at") >= F.lit(cutoff)), table, f"from-{cutoff:%Y%m%dT%H%M%S}")
    return reg.spark.read.parquet(table).drop("_load")


APPEND_NEW_DOSES_SQL = """
WITH s AS (SELECT DISTINCT date, station, ssno FROM vaccinated WHERE entered_at < TIMESTAMP '2022-01-01 00:00:00'),
     i AS (SELECT DISTINCT date, station, ssno FROM vaccinated WHERE entered_at >= TIMESTAMP '2022-01-01 00:00:00'),
     n AS (SELECT * FROM i WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.date = i.date AND s.ssno = i.ssno)),
     ok AS (SELECT date, ssno FROM n GROUP BY date, ssno HAVING count(DISTINCT station) = 1)
SELECT * FROM s UNION ALL SELECT n.* FROM n JOIN ok ON ok.date = n.date AND ok.ssno = n.ssno
"""


def append_diagnoses(incoming_raw: DataFrame, table: str, load_id: str) -> DataFrame:
    """Clean raw diagnosis rows and append each new (ssno, symptom, date) once; return the quarantined rows.

    Rows with unusable dates are quarantined with their original text.
    """
    spark = incoming_raw.sparkSession
    kept, rejected = split_diagnoses(incoming_raw)
    stored = _stored_except(spark, table, DIAGNOSIS_SCHEMA, load_id).select("ssno", "symptom", "date")
    new = kept.select("ssno", "symptom", "date").distinct().join(stored, ["ssno", "symptom", "date"], "left_anti")
    write_load(new, table, load_id)
    write_load(rejected, f"{table}_quarantine", load_id)
    schema = "ssno string, symptom string, date string, entered_at timestamp_ntz, _load string"
    return read_table_or_empty(spark, f"{table}_quarantine", schema).filter(F.col("_load") == load_id).drop("_load")


def append_new_diagnoses(reg: Registry, table: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Store cleaned diagnoses recorded before ``cutoff``, then append the cleaned later ones not yet stored."""
    d = reg["diagnosis"]
    append_diagnoses(d.filter(F.col("entered_at") < F.lit(cutoff)), table, "initial")
    append_diagnoses(d.filter(F.col("entered_at") >= F.lit(cutoff)), table, f"from-{cutoff:%Y%m%dT%H%M%S}")
    return reg.spark.read.parquet(table).drop("_load")


_CLEAN = r"""SELECT DISTINCT ssno, symptom, date FROM (
  SELECT ssno, symptom, entered_at,
         CAST(try_strptime(regexp_extract(date, '^(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) AS date
  FROM diagnosis) WHERE date IS NOT NULL"""

APPEND_NEW_DIAGNOSES_SQL = f"""
WITH s AS ({_CLEAN} AND entered_at < TIMESTAMP '2022-01-01 00:00:00'),
     i AS ({_CLEAN} AND entered_at >= TIMESTAMP '2022-01-01 00:00:00')
SELECT * FROM s UNION ALL (SELECT * FROM i EXCEPT SELECT * FROM s)
"""


def store_doses_by_month(reg: Registry, table: str) -> DataFrame:
    """Store distinct doses in one folder per dose month, replacing only the months written.

    Rows meet by month before the write, large months over several tasks, so a
    month is stored in few files. Returns one row per stored month: doses and
    distinct people.
    """
    doses = reg.doses().withColumn("month", F.trunc("date", "month")).hint("rebalance", "month")
    (doses.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(table))
    stored = reg.spark.read.parquet(table).withColumn("month", F.col("month").cast("date"))
    return stored.groupBy("month").agg(F.count("*").alias("doses"), F.countDistinct("ssno").alias("people"))


STORE_DOSES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS doses, count(DISTINCT ssno) AS people
FROM (SELECT DISTINCT date, station, ssno FROM vaccinated) GROUP BY 1
"""


# Folders of the patient-bucketed dose-day table where the caller names no number.
DOSE_DAY_BUCKETS = 64


def dose_day_buckets(reg: Registry, rows: int = 10_000_000) -> int:
    """The number of folders that leaves about ``rows`` dose records, some hundred MB, in each."""
    return max(1, -(-reg["vaccinated"].count() // rows))


def patient_bucket(ssno, buckets: int) -> Column:
    """The folder of a patient in a patient-bucketed table: a hash of ssno modulo ``buckets``."""
    return F.pmod(F.xxhash64(ssno), F.lit(buckets))


def store_dose_days(reg: Registry, table: str, buckets: int = DOSE_DAY_BUCKETS) -> None:
    """Store the distinct (ssno, date) dose days in ``buckets`` folders by patient, sorted by ssno in each.

    A lookup of some patients' dose days then reads only their folders and,
    within those, only row groups whose ssno range can hold them. Days are made
    distinct before they are bucketed, so a patient code holding many records
    adds at most one row per day; a large folder is written by several tasks.
    Rewriting replaces the folders written and keeps the others.
    """
    days = (reg["vaccinated"].select("ssno", "date").distinct()
            .withColumn("bucket", patient_bucket("ssno", buckets)))
    (days.hint("rebalance", "bucket").sortWithinPartitions("bucket", "ssno", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table))


def dose_days_of(patients: DataFrame, table: str, buckets: int = DOSE_DAY_BUCKETS) -> DataFrame:
    """Distinct (ssno, date) dose days of ``patients`` (a frame with ssno) from a table of `store_dose_days`.

    The buckets of the patients (at most ``buckets`` numbers) are collected
    and become a partition filter, so only their folders are listed and read.
    """
    spark = patients.sparkSession
    wanted = [r[0] for r in patients.select(patient_bucket("ssno", buckets)).distinct().collect()]
    days = spark.read.schema("ssno string, date date, bucket int").parquet(table)
    return (days.filter(F.col("bucket").isin(wanted)).select("ssno", "date")
            .join(patients.select("ssno").distinct(), "ssno", "left_semi"))


def number_dose_records(reg: Registry) -> DataFrame:
    """Every dose record, repeats included, with a dense 0-based position in recording order."""
    return dense_positions(reg["vaccinated"].select("date", "station", "ssno", "entered_at"),
                           ["entered_at", "date", "station", "ssno"])


NUMBER_DOSE_RECORDS_SQL = """
SELECT row_number() OVER (ORDER BY entered_at, date, station, ssno) - 1 AS position, date, station, ssno, entered_at
FROM vaccinated
"""


def merge_moves(stored: DataFrame, moves: DataFrame) -> DataFrame:
    """Batch locations after merging ``moves``: per batchid the entry with the highest logid wins.

    The merge is a grouped maximum, so merging the same moves again, or the
    increments in another order, gives the same table.
    """
    incoming = (moves.filter(F.col("batchid").isNotNull())
                .select("batchid", "logid", F.col("arrival").alias("location"), F.col("datearr").alias("since")))
    merged = latest_per_key(stored.unionByName(incoming), ["batchid"], "logid", ["location", "since"])
    return merged.select("batchid", "location", "since", "logid")


LOCATION_SCHEMA = "batchid string, location string, since date, logid bigint"


def merge_batch_locations(reg: Registry, table: str) -> DataFrame:
    """Merge the moves of the transport log into the stored locations and return the merged table.

    The newest version under ``table`` is the stored table; a call with later
    moves continues from it, and a call with the same moves leaves its rows as
    they are. Each merge writes a new version folder, which readers see only
    once it is complete.
    """
    spark = reg.spark
    merged = merge_moves(stored_batch_locations(spark, table), reg["transportlog"])
    location = f"{table}/version={time.time_ns()}"
    merged.write.mode("errorifexists").parquet(location)
    return spark.read.schema(LOCATION_SCHEMA).parquet(location)


def stored_batch_locations(spark: SparkSession, table: str) -> DataFrame:
    """The newest version written by `merge_batch_locations`, or no rows when there is none."""
    versions = read_table_or_empty(spark, table, f"{LOCATION_SCHEMA}, version bigint")
    newest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == F.lit(newest)).drop("version")


MERGE_BATCH_LOCATIONS_SQL = """
SELECT batchid, arg_max_null(arrival, logid) AS location, arg_max_null(datearr, logid) AS since, max(logid) AS logid
FROM transportlog WHERE batchid IS NOT NULL GROUP BY batchid
"""
