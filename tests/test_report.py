"""The report run: every report stored once, a rerun resumes, a rebuild supersedes without deleting."""

from __future__ import annotations

import glob
import os
import re

import pyarrow.parquet as pq
import pytest

from immunolytics.plans import report
from immunolytics.plans.report import programme_report_run
from immunolytics.registry import Registry
from immunolytics.schema import TABLES
from tests.fixture import registry


def test_rerun_builds_only_missing_and_rebuild_supersedes(spark, tmp_path):
    reg = registry(spark)
    target = str(tmp_path / "reports")
    first = {r.report: r.rows for r in report.programme_report_run(reg, target).collect()}
    assert len(first) == len(report.REPORTS)
    assert first["patient_status"] == 6 and first["coverage_by_age_group"] == 3 and first["doses_by_type"] == 2
    assert spark.table("patientstatus").count() == 6
    assert all(spark.table(name).count() == rows for name, rows in first.items())
    assert spark.table("load_violations").columns == ["tbl", "rule", "col", "n"]
    versions = sorted(glob.glob(f"{target}/*/v-*"))
    report.programme_report_run(reg, target)
    assert sorted(glob.glob(f"{target}/*/v-*")) == versions
    again = {r.report: r.rows for r in report.programme_report_run(reg, target, rebuild=True).collect()}
    assert again == first
    assert len(glob.glob(f"{target}/*/v-*")) == 2 * len(versions)
    latest = report.finished_reports(spark, target)
    assert all(loc not in versions for loc in [v.replace("file:", "") for v in latest.values()])


def test_a_missing_column_stops_the_run_before_any_report(spark, odd, tmp_path):
    for table in TABLES:
        if table != "patient":
            os.symlink(f"{odd}/{table}.parquet", f"{tmp_path}/{table}.parquet")
    pq.write_table(pq.read_table(f"{odd}/patient.parquet").drop_columns(["gender"]), f"{tmp_path}/patient.parquet")
    with pytest.raises(ValueError, match="patient.gender"):
        programme_report_run(Registry.open(spark, str(tmp_path)), f"{tmp_path}/reports")
    assert not os.path.exists(f"{tmp_path}/reports")


def test_reports_per_patient_read_the_cached_frames_without_a_shuffle(spark):
    reg, cached = registry(spark).cached_by_patient()
    try:
        for frame in cached:
            frame.count()
        for name in ("patient_status", "patient_symptoms", "patient_dose_pairs", "patient_dose_counts"):
            result = report.REPORTS[name](reg)
            result.collect()
            plan = result._jdf.queryExecution().executedPlan().toString()
            assert "InMemoryRelation" in plan and not re.search(r"hashpartitioning\(ssno.*ENSURE_REQUIREMENTS", plan), name
            assert sorted(map(repr, result.collect())) == sorted(map(repr, report.REPORTS[name](registry(spark)).collect()))
    finally:
        for frame in cached:
            frame.unpersist()


def test_reports_read_first_doses_and_session_types_from_the_cached_frames(spark, odd):
    plain = Registry.open(spark, odd)
    reg, cached = plain.cached_by_patient()
    try:
        for name in ("cumulative_first_doses", "doses_by_type"):
            result = report.REPORTS[name](reg)
            assert not re.search(r"(?<!InMemory)Relation \[", result._jdf.queryExecution().withCachedData().toString()), name
            assert sorted(map(repr, result.collect())) == sorted(map(repr, report.REPORTS[name](plain).collect()))
    finally:
        for frame in cached:
            frame.unpersist()
