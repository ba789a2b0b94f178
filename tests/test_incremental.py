"""Appends that never repeat rows, month folders, and merges that ignore order and repeats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from immunolytics import jobs
from immunolytics.plans import incremental
from immunolytics.registry import Registry

CUTOFF = dt.datetime(2022, 1, 1)


def test_append_doses_idempotent(spark, odd, tmp_path):
    reg = Registry.open(spark, odd)
    table = str(tmp_path / "doses")
    first = incremental.append_new_doses(reg, table, CUTOFF)
    before = sorted(map(tuple, first.collect()))
    incoming = reg["vaccinated"].filter(F.col("entered_at") >= F.lit(CUTOFF))
    incremental.append_doses(incoming, table, "from-20220101T000000")  # the same load again, as after a stop
    incremental.append_doses(incoming, table, "again")  # the same rows as a new load
    after = sorted(map(tuple, spark.read.parquet(table).drop("_load").collect()))
    assert before == after
    assert len(after) == len(set(after))


def test_append_diagnoses_idempotent(spark, odd, tmp_path):
    reg = Registry.open(spark, odd)
    table = str(tmp_path / "diagnosis")
    before = sorted(map(tuple, incremental.append_new_diagnoses(reg, table, CUTOFF).collect()))
    incremental.append_diagnoses(reg["diagnosis"].filter(F.col("entered_at") >= F.lit(CUTOFF)), table, "again")
    assert sorted(map(tuple, spark.read.parquet(table).drop("_load").collect())) == before
    assert len(before) == len(set(before))


def test_store_by_month_twice(spark, odd, tmp_path):
    reg = Registry.open(spark, odd)
    table = str(tmp_path / "months")
    once = sorted(map(tuple, incremental.store_doses_by_month(reg, table).collect()))
    twice = sorted(map(tuple, incremental.store_doses_by_month(reg, table).collect()))
    assert once == twice
    assert sum(r[1] for r in once) == reg.doses().count()


def test_merge_order_and_repeats(spark, odd):
    log = Registry.open(spark, odd)["transportlog"]
    empty = spark.createDataFrame([], incremental.LOCATION_SCHEMA)
    a, b = log.filter(F.col("logid") % 2 == 0), log.filter(F.col("logid") % 2 == 1)
    forward = incremental.merge_moves(incremental.merge_moves(empty, a), b)
    backward = incremental.merge_moves(incremental.merge_moves(incremental.merge_moves(empty, b), a), a)
    assert sorted(map(tuple, forward.collect())) == sorted(map(tuple, backward.collect()))


def test_merge_continues_from_the_stored_table(spark, odd, tmp_path):
    log = Registry.open(spark, odd)["transportlog"]
    whole = sorted(map(tuple, incremental.merge_batch_locations(Registry(spark, {"transportlog": log}), f"{tmp_path}/whole").collect()))
    for rows in (log.filter("logid % 2 = 1"), log.filter("logid % 2 = 0"), log.filter("logid % 2 = 1")):
        merged = incremental.merge_batch_locations(Registry(spark, {"transportlog": rows}), f"{tmp_path}/parts")
    assert sorted(map(tuple, merged.collect())) == whole
    assert sorted(map(tuple, incremental.stored_batch_locations(spark, f"{tmp_path}/parts").collect())) == whole


@pytest.mark.parametrize("job", [jobs.append_new_doses, jobs.append_new_diagnoses, jobs.store_doses_by_month, jobs.merge_batch_locations,
                                 jobs.stream_dose_dedup, jobs.stream_critical_alerts])
def test_a_job_continues_in_the_folder_of_an_earlier_run(spark, odd, tmp_path, job):
    once = sorted(map(str, job(spark, odd, target=f"{tmp_path}/run").collect()))
    assert once and sorted(map(str, job(spark, odd, target=f"{tmp_path}/run").collect())) == once
