"""Streams fed in several files and two runs, as after a stop, against DuckDB statements of the final result."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from immunolytics.plans.incremental import dose_days_of, store_dose_days
from immunolytics.registry import Registry
from immunolytics.streaming import diagnoses as sd
from immunolytics.streaming import doses as sv
from immunolytics.streaming.common import merge_rows, table_stream
from tests.conftest import assert_same_rows, duckdb_rows, rows_of

PARTS = 4


def _split(source: str, table: str, folder: str) -> list[str]:
    """Write the table as PARTS files in recording order; return their paths (not yet in ``folder``)."""
    data = pq.read_table(f"{source}/{table}.parquet")
    data = data.take(pc.sort_indices(data, [("entered_at", "ascending")]))
    size = -(-data.num_rows // PARTS)
    os.makedirs(f"{folder}/staged", exist_ok=True)
    paths = []
    for k in range(PARTS):
        path = f"{folder}/staged/{table}-{k}.parquet"
        pq.write_table(data.slice(k * size, size), path)
        paths.append(path)
    return paths


def _land(paths, folder):
    os.makedirs(f"{folder}/in", exist_ok=True)
    for p in paths:
        os.replace(p, f"{folder}/in/{os.path.basename(p)}")


def _twice(spark, source, table, tmp_path, run, newest_first=False):
    """Run the stream over the first half of the files, then again after the rest land."""
    folder = str(tmp_path)
    paths = _split(source, table, folder)[::-1 if newest_first else 1]
    _land(paths[: PARTS // 2], folder)
    stream = lambda: table_stream(spark, f"{folder}/in", table, files=f"{table}-*.parquet", max_files_per_trigger=1)
    run(stream(), folder, last=False)
    _land(paths[PARTS // 2:], folder)
    return run(stream(), folder, last=True)


def test_stream_reads_a_folder_of_part_files(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/vaccinated.parquet").repartition(3).write.parquet(f"{tmp_path}/vaccinated.parquet")
    got = sv.dedup_doses(table_stream(spark, str(tmp_path), "vaccinated"), f"{tmp_path}/out")
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(duckdb_rows(odd, sv.STREAM_DOSE_DEDUP_SQL))


@pytest.mark.parametrize("newest_first", [False, True])
@pytest.mark.parametrize("name", ["dedup", "daily", "sessions", "hourly", "state", "enrich"])
def test_dose_streams_survive_restart(spark, odd, tmp_path, name, newest_first):
    reg = Registry.open(spark, odd)
    runs = {
        "dedup": (lambda s, f, last: sv.dedup_doses(s, f"{f}/out"), sv.STREAM_DOSE_DEDUP_SQL),
        "daily": (lambda s, f, last: sv.daily_station_doses(s, f"{f}/out"),
                  sv.STREAM_DAILY_STATION_DOSES_SQL),
        "sessions": (lambda s, f, last: sv.station_activity_sessions(s, f"{f}/out"),
                     sv.STREAM_STATION_ACTIVITY_SESSIONS_SQL),
        "hourly": (lambda s, f, last: sv.hourly_recording(s, f"{f}/out"),
                   sv.STREAM_HOURLY_RECORDING_SQL),
        "state": (lambda s, f, last: sv.patient_dose_state(s, f"{f}/out"), sv.STREAM_PATIENT_DOSE_STATE_SQL),
        "enrich": (lambda s, f, last: sv.dose_type_enrichment(s, reg, f"{f}/out"), sv.STREAM_DOSE_TYPE_ENRICHMENT_SQL),
    }
    run, sql = runs[name]
    got = _twice(spark, odd, "vaccinated", tmp_path, run, newest_first)
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(duckdb_rows(odd, sql))


def _alerts_with_dose_days(spark, reg, records, folder):
    """The alert stream looking up dose days in a patient-bucketed table (3 buckets, so several patients share one)."""
    if not os.path.exists(f"{folder}/dose-days"):
        store_dose_days(reg, f"{folder}/dose-days", buckets=3)
    return sd.critical_alerts(records, reg, f"{folder}/out", dose_days=f"{folder}/dose-days", dose_day_buckets=3)


@pytest.mark.parametrize(("name", "newest_first"), [("alerts", False), ("alerts", True), ("alerts_bucketed", False),
                                                   ("quarantine", False), ("weekly", True)])
def test_diagnosis_streams_survive_restart(spark, odd, tmp_path, name, newest_first):
    reg = Registry.open(spark, odd)
    runs = {
        "alerts": (lambda s, f, last: sd.critical_alerts(s, reg, f"{f}/out"), sd.STREAM_CRITICAL_ALERTS_SQL),
        "alerts_bucketed": (lambda s, f, last: _alerts_with_dose_days(spark, reg, s, f), sd.STREAM_CRITICAL_ALERTS_SQL),
        "quarantine": (lambda s, f, last: sd.diagnosis_quarantine(s, reg, f"{f}/out"),
                       sd.STREAM_DIAGNOSIS_QUARANTINE_SQL),
        "weekly": (lambda s, f, last: sd.weekly_symptom_counts(s, f"{f}/out"), sd.STREAM_WEEKLY_SYMPTOM_COUNTS_SQL),
    }
    run, sql = runs[name]
    got = _twice(spark, odd, "diagnosis", tmp_path, run, newest_first)
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(duckdb_rows(odd, sql))


def test_dose_day_lookup_reads_only_the_patients_buckets(spark, odd, tmp_path):
    reg = Registry.open(spark, odd)
    table = f"{tmp_path}/dose-days"
    store_dose_days(reg, table, buckets=8)
    stored = spark.read.parquet(table)
    expected = reg["vaccinated"].select("ssno", "date").distinct()
    assert rows_of(tuple(r) for r in stored.select("ssno", "date").collect()) == \
        rows_of(tuple(r) for r in expected.collect())
    patients = reg["vaccinated"].select("ssno").distinct().orderBy("ssno").limit(2)
    got = dose_days_of(patients, table, buckets=8)
    want = expected.join(patients, "ssno", "left_semi")
    assert rows_of(tuple(r) for r in got.collect()) == rows_of(tuple(r) for r in want.collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "bucket#" in line)
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ (IN|=) ", scan), scan


def _stored(spark, path):
    return spark.read.parquet(str(path)).drop("_part", "_load")


@pytest.mark.parametrize("newest_first", [False, True])
def test_stored_tables_hold_every_row_once(spark, odd, tmp_path, newest_first):
    reg = Registry.open(spark, odd)
    _twice(spark, odd, "vaccinated", tmp_path / "a", lambda s, f, last: sv.dedup_doses(s, f"{f}/out"), newest_first)
    assert_same_rows(_stored(spark, tmp_path / "a/out/doses").select("date", "ssno", "station", "entered_at"), odd, sv.STREAM_DOSE_DEDUP_SQL)
    _twice(spark, odd, "vaccinated", tmp_path / "b", lambda s, f, last: sv.patient_dose_state(s, f"{f}/out"), newest_first)
    assert_same_rows(_stored(spark, tmp_path / "b/out/states").drop("days"), odd, sv.STREAM_PATIENT_DOSE_STATE_SQL)
    _twice(spark, odd, "vaccinated", tmp_path / "c", lambda s, f, last: sv.dose_type_enrichment(s, reg, f"{f}/out"), newest_first)
    assert_same_rows(_stored(spark, tmp_path / "c/out/unmatched").select("date", "station", "ssno", "entered_at"), odd, """
        SELECT date, station, ssno, min(entered_at) FROM vaccinated v WHERE NOT EXISTS (
          SELECT 1 FROM vaccination s JOIN batch b ON b.batchid = s.batchid WHERE s.date = v.date AND s.station = v.station)
        GROUP BY date, station, ssno""")


def test_day_counts_are_written_when_the_day_closes(spark, tmp_path):
    day = lambda d: dt.date(2022, 1, d)
    at = lambda d, hour=9: dt.datetime(2022, 1, d, hour)
    batches = [[(day(3), "p1", "A", at(3)), (day(3), "p1", "A", at(3)), (day(4), "p2", "A", at(5))],
               [(day(3), "p2", "A", at(10, 23)), (day(5), "p3", "B", at(11, 0))],  # the 3rd closes at midnight before the 11th
               [(day(3), "p4", "A", at(11)), (day(12), "p5", "B", at(12))]]  # p4 was entered too late; the 4th closes
    written = []
    for k, rows in enumerate(batches):
        (spark.createDataFrame(rows, "date date, ssno string, station string, entered_at timestamp_ntz").coalesce(1)
         .write.mode("append").parquet(f"{tmp_path}/vaccinated.parquet"))
        counts = sv.daily_station_doses(table_stream(spark, str(tmp_path), "vaccinated"), f"{tmp_path}/out", complete=False)
        written.append({(r.station, r.date.day): r.doses for r in counts.collect()})
    assert written == [{}, {("A", 3): 2}, {("A", 3): 2, ("A", 4): 1}]
    assert [r.ssno for r in _stored(spark, tmp_path / "out/late").collect()] == ["p4"]


def test_merge_that_stopped_half_way_loses_no_stored_row(spark, tmp_path):
    table, schema = f"{tmp_path}/t", "k int, v int"
    merge = lambda rows, load: merge_rows(spark.createDataFrame(rows, schema), table, schema, "k % 2", load,
                                          lambda df: df.groupBy("k").agg(F.min("v").alias("v")))
    merge([(1, 5), (2, 5), (3, 5)], "first")
    merge([(1, 4), (5, 9)], "second")
    # The stop: the old folder of odd keys is gone, the new one is not in place yet.
    shutil.rmtree(f"{table}/_part=1")
    merge([(1, 4), (5, 9)], "second")
    assert sorted(tuple(r) for r in _stored(spark, table).collect()) == [(1, 4), (2, 5), (3, 5), (5, 9)]


def test_merge_into_new_parts_computes_and_writes_rows_once(spark, tmp_path):
    table, schema, computed = f"{tmp_path}/t", "k int, v int", spark.sparkContext.accumulator(0)

    def costly(rows):
        def count(row):
            computed.add(1)
            return row
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(count), schema)

    def merge(rows, load):
        merge_rows(costly(rows), table, schema, "k % 2", load, lambda df: df.groupBy("k").agg(F.min("v").alias("v")),
                   touched=spark.createDataFrame(rows, schema))
    merge([(1, 5), (2, 5), (3, 5)], "first")
    assert computed.value == 3
    assert not os.path.exists(f"{table}_pending")
    merge([(1, 4), (5, 9)], "second")
    assert sorted(tuple(r) for r in _stored(spark, table).collect()) == [(1, 4), (2, 5), (3, 5), (5, 9)]
