"""Streaming jobs over dose records (``vaccinated``) as they are recorded."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.registry import Registry
from immunolytics.sources.sinks import read_table_or_empty
from immunolytics.streaming.common import (batch_loads, event_time, merge_rows, merged_rows, published, run_to_end, wall_clock,
                                           write_load)

DOSE_SCHEMA = "date date, ssno string, station string, entered_at timestamp_ntz"
COUNT_SCHEMA = "station string, date date, doses bigint"
STATE_SCHEMA = ("ssno string, doses bigint, first_date date, last_date date, last_station string, updated_at timestamp_ntz, "
                "days array<struct<date: date, station: string>>")
# Folders that the state of all patients is spread over; fixed for the life of a table.
STATE_BUCKETS = 64
# Doses are stored by month of the dose, so a micro-batch rewrites only the months that it holds doses of.
MONTH = "coalesce(date_format(date, 'yyyy-MM'), 'undated')"


def _store_batches(records: DataFrame, out: str, name: str, reduce_batch: Callable[[DataFrame], DataFrame]) -> None:
    """Store what ``reduce_batch`` makes of every micro-batch as a load of its own, replaced when replayed.

    Batches are stored without regard to each other and combined on read, so
    results do not depend on the order in which files arrive or on how many runs read them.
    """
    _run_batches(records, out, lambda batch, load_id: write_load(reduce_batch(batch), f"{out}/{name}", load_id))


def _run_batches(records: DataFrame, out: str, process: Callable[[DataFrame, str], None]) -> None:
    """Hand every micro-batch to ``process``, read once for all tables that it feeds."""
    def once(batch: DataFrame, load_id: str) -> None:
        batch.persist()
        try:
            process(batch, load_id)
        finally:
            batch.unpersist()

    run_to_end(records.writeStream.foreachBatch(batch_loads(once)), f"{out}/_checkpoint")


def _first_recorded(doses: DataFrame) -> DataFrame:
    """One row per dose (date, ssno): its earliest record, then the smallest station."""
    return (doses.groupBy("date", "ssno").agg(F.min(F.struct("entered_at", "station")).alias("m"))
            .select("date", "ssno", "m.station", "m.entered_at"))


def dedup_doses(records: DataFrame, out: str) -> DataFrame:
    """Each dose (date, ssno) once, as first recorded, however often, late or out of order its records arrive.

    The doses are kept in ``<out>/doses`` by month; every micro-batch is merged
    into the months it touches, so the table never holds a dose twice.
    """
    _run_batches(records, out, lambda batch, load_id: merge_rows(
        batch.select("date", "ssno", "station", "entered_at"), f"{out}/doses", DOSE_SCHEMA, MONTH, load_id, _first_recorded))
    return merged_rows(records.sparkSession, f"{out}/doses", DOSE_SCHEMA).drop("_part")


def _last_closed(progress: DataFrame) -> dt.date | None:
    """The last dose day that recording time has closed: days close at midnight at the start of date + 8 days."""
    latest = progress.agg(F.max("entered_at")).first()[0]
    return latest.date() - dt.timedelta(8) if latest else None


def daily_station_doses(records: DataFrame, out: str, complete: bool = True) -> DataFrame:
    """Doses per (station, dose day), counting records entered before midnight at the start of date + 8 days.

    A day's counts are written to ``<out>/counts`` when recording time passes its
    close. They change later only when records that were entered in time arrive
    after it, out of order. Records entered too late, and only those, go to
    ``<out>/late``. Returns the written counts and, with ``complete``, the counts
    so far of days that are still open.
    """
    spark = records.sparkSession
    closes = F.date_add("date", 8).cast("timestamp_ntz")
    dose_schema = "date date, ssno string, station string"

    def counted(doses: DataFrame) -> DataFrame:
        return doses.groupBy("station", "date").agg(F.count("*").alias("doses"))

    def progress() -> DataFrame:
        return read_table_or_empty(spark, f"{out}/progress", "entered_at timestamp_ntz, _load string")

    def process(batch: DataFrame, load_id: str) -> None:
        write_load(batch.filter(F.col("entered_at") >= closes), f"{out}/late", load_id)
        on_time = batch.filter(F.col("entered_at") < closes).select("date", "ssno", "station")
        merge_rows(on_time, f"{out}/doses", dose_schema, MONTH, load_id, DataFrame.distinct)
        write_load(batch.agg(F.max("entered_at").alias("entered_at")), f"{out}/progress", load_id)
        closed = _last_closed(progress())
        if closed is None:
            return
        before = _last_closed(progress().filter(F.col("_load") != load_id))
        # Days that close with this batch, and closed ones that it adds doses to; both are bounded by the calendar.
        days = [r[0] for r in on_time.select("date").distinct().collect()]
        due = merged_rows(spark, f"{out}/doses", dose_schema).filter(F.col("date") <= closed)
        if before:
            months = sorted({day.isoformat()[:7] for day in days})
            due = (due.filter((F.col("_part") >= before.isoformat()[:7]) | F.col("_part").isin(months))
                   .filter((F.col("date") > before) | F.col("date").isin(days)))
        merge_rows(counted(due), f"{out}/counts", COUNT_SCHEMA, MONTH, load_id,
                   lambda counts: counts.groupBy("station", "date").agg(F.max("doses").alias("doses")))

    _run_batches(records, out, process)
    counts = merged_rows(spark, f"{out}/counts", COUNT_SCHEMA).drop("_part")
    if not complete:
        return counts
    doses, closed = merged_rows(spark, f"{out}/doses", dose_schema), _last_closed(progress())
    return counts.unionByName(counted(doses.filter(F.col("date") > closed) if closed else doses))


def hourly_recording(records: DataFrame, out: str) -> DataFrame:
    """Records entered and distinct patients per clock hour of entered_at.

    Micro-batches store their row counts per (hour, ssno), which add up; the
    number of ssno groups of an hour is its number of patients.
    """
    hour = F.date_trunc("hour", "entered_at").cast("timestamp_ntz")
    _store_batches(records, out, "hours", lambda batch: batch.filter("entered_at is not null").groupBy(hour.alias("hour"), "ssno")
                   .agg(F.count("*").alias("n")))
    stored = published(records.sparkSession, f"{out}/hours", "hour timestamp_ntz, ssno string, n long, _load string")
    return (stored.groupBy("hour", "ssno").agg(F.sum("n").alias("n")).groupBy("hour")
            .agg(F.sum("n").alias("rows"), F.count("*").alias("patients"))
            .select(F.col("hour").alias("window_start"), (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "rows", "patients"))


def station_activity_sessions(records: DataFrame, out: str, gap_minutes: int = 30) -> DataFrame:
    """Bursts of recording per station: runs of records with no pause of ``gap_minutes`` or more.

    Micro-batches store their own bursts; on read, bursts of a station that lie
    less than the gap apart are joined. Spark's session windows merge a record
    that falls exactly at the gap's end, so the gap given to Spark is one
    microsecond short, and added back to the reported end.
    """
    gap = f"{gap_minutes * 60 * 1_000_000 - 1} microseconds"

    def bursts(batch: DataFrame) -> DataFrame:
        return (batch.withColumn("_t", event_time("entered_at")).groupBy(F.session_window("_t", gap), "station").agg(F.count("*").alias("n"))
                .select("station", wall_clock("session_window.start").alias("session_start"),
                        wall_clock(F.col("session_window.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"), "n"))

    _store_batches(records, out, "bursts", bursts)
    stored = published(records.sparkSession, f"{out}/bursts",
                       "station string, session_start timestamp_ntz, session_end timestamp_ntz, n long, _load string")
    in_order = Window.partitionBy("station").orderBy("session_start", "session_end")
    earlier = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (stored.withColumn("_new", F.coalesce((F.col("session_start") >= earlier).cast("int"), F.lit(1)))
            .withColumn("_burst", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("station", "_burst").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                              F.sum("n").alias("n")).drop("_burst"))


def _patient_states(states: DataFrame) -> DataFrame:
    """One state per ssno out of several, from their dose days, each with its smallest station."""
    days = (states.select("ssno", "updated_at", F.inline("days")).groupBy("ssno", "date")
            .agg(F.min("station").alias("station"), F.max("updated_at").alias("updated_at")))
    return days.groupBy("ssno").agg(
        F.count("date").alias("doses"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.max_by("station", "date").alias("last_station"), F.max("updated_at").alias("updated_at"),
        F.sort_array(F.collect_list(F.struct("date", "station"))).alias("days"))


def patient_dose_state(records: DataFrame, out: str) -> DataFrame:
    """Per ssno: dose days, first and last day, the last day's smallest station and the latest entry.

    The states are kept in ``<out>/states``, one row per ssno in buckets of ssno;
    every micro-batch updates the states of its patients and rewrites their
    buckets. A state carries its dose days, so records may arrive in any order.
    """
    def process(batch: DataFrame, load_id: str) -> None:
        new = batch.select("ssno", F.col("entered_at").alias("updated_at"), F.array(F.struct("date", "station")).alias("days"))
        merge_rows(new, f"{out}/states", STATE_SCHEMA, f"pmod(hash(ssno), {STATE_BUCKETS})", load_id, _patient_states)

    _run_batches(records, out, process)
    return merged_rows(records.sparkSession, f"{out}/states", STATE_SCHEMA).drop("days", "_part")


def dose_type_enrichment(records: DataFrame, reg: Registry, out: str) -> DataFrame:
    """Doses with the batch and vaccine type of their session, kept in ``<out>/enriched``; doses without a session in ``<out>/unmatched``.

    Each dose (date, station, ssno) is stored once, or once per type variant, with the
    earliest entered_at of all its records, in whichever order they arrive.
    """
    sessions = reg.session_types()
    keys, typed = ["date", "station", "ssno"], ["date", "station", "ssno", "batchid", "type"]

    def earliest(columns: list[str]) -> Callable[[DataFrame], DataFrame]:
        return lambda doses: doses.groupBy(*columns).agg(F.min("entered_at").alias("entered_at"))

    def process(batch: DataFrame, load_id: str) -> None:
        doses = batch.select(*keys, "entered_at")
        merge_rows(doses.join(sessions, ["date", "station"]), f"{out}/enriched", f"{DOSE_SCHEMA}, batchid string, type string", MONTH,
                   load_id, earliest(typed), touched=doses)
        merge_rows(doses.join(sessions, ["date", "station"], "left_anti"), f"{out}/unmatched", DOSE_SCHEMA, MONTH, load_id, earliest(keys),
                   touched=doses)

    _run_batches(records, out, process)
    return (merged_rows(records.sparkSession, f"{out}/enriched", f"{DOSE_SCHEMA}, batchid string, type string")
            .select("ssno", "date", "station", "batchid", "type", "entered_at"))


# DuckDB statements of what each stream has stored once its input is consumed.
STREAM_DOSE_DEDUP_SQL = """
SELECT date, ssno, station, entered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY date, ssno ORDER BY entered_at, station) AS r FROM vaccinated) WHERE r = 1
"""

STREAM_DAILY_STATION_DOSES_SQL = """
SELECT station, date, count(*) AS doses FROM (
  SELECT DISTINCT date, station, ssno FROM vaccinated WHERE entered_at < CAST(date + 8 AS TIMESTAMP))
GROUP BY station, date
"""

STREAM_HOURLY_RECORDING_SQL = """
SELECT date_trunc('hour', entered_at) AS window_start, date_trunc('hour', entered_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows, count(DISTINCT ssno) AS patients
FROM vaccinated GROUP BY 1, 2
"""

STREAM_STATION_ACTIVITY_SESSIONS_SQL = """
WITH g AS (SELECT station, entered_at,
                  CASE WHEN lag(entered_at) OVER (PARTITION BY station ORDER BY entered_at) IS NULL
                         OR entered_at - lag(entered_at) OVER (PARTITION BY station ORDER BY entered_at)
                            >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
           FROM vaccinated),
     b AS (SELECT station, entered_at,
                  sum(starts) OVER (PARTITION BY station ORDER BY entered_at
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM g)
SELECT station, min(entered_at) AS session_start, max(entered_at) + INTERVAL 30 MINUTE AS session_end, count(*) AS n
FROM b GROUP BY station, burst
"""

STREAM_PATIENT_DOSE_STATE_SQL = """
WITH d AS (SELECT ssno, date, min(station) AS station FROM vaccinated GROUP BY ssno, date),
     l AS (SELECT ssno, max(date) AS last_date, count(*) AS doses, min(date) AS first_date FROM d GROUP BY ssno)
SELECT l.ssno, l.doses, l.first_date, l.last_date, d.station AS last_station,
       (SELECT max(entered_at) FROM vaccinated v WHERE v.ssno = l.ssno) AS updated_at
FROM l JOIN d ON d.ssno = l.ssno AND d.date = l.last_date
"""

STREAM_DOSE_TYPE_ENRICHMENT_SQL = """
SELECT d.ssno, d.date, d.station, s.batchid, b.type, d.entered_at
FROM (SELECT date, station, ssno, min(entered_at) AS entered_at FROM vaccinated GROUP BY 1, 2, 3) d
JOIN (SELECT DISTINCT date, station, batchid FROM vaccination) s ON d.date = s.date AND d.station = s.station
JOIN (SELECT DISTINCT batchid, type FROM batch) b ON b.batchid = s.batchid
"""
