"""Constraint checks with injected violations, and the all-or-nothing load."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from immunolytics.plans import quality
from immunolytics.registry import Registry
from immunolytics.schema import TABLES
from tests.fixture import hand_tables, registry

D = dt.date.fromisoformat


def _violated(spark):
    t = hand_tables()
    t["patient"] = t["patient"] + [("P1", "ELI", D("2012-05-29"), "F"), ("P7", "Kim", D("1999-01-01"), None)]
    t["vaccstation"] = t["vaccstation"] + [("A station name that is too long!", "9 Long Rd ESPOO", "555-01")]
    t["vaccinationshift"] = t["vaccinationshift"] + [("North", "Saturday", "E2"), ("Nowhere", "Friday", "E9")]
    t["employee"] = t["employee"] + [("E5", None, D("1980-01-01"), "555-15", "nurse", None, "North")]
    t["batch"] = t["batch"] + [("B6", 5, "V01", "M1", D("2021-01-01"), D("2022-01-01"), None)]
    return registry(spark, t)


def test_each_injected_violation_reported_once(spark):
    reg = _violated(spark)
    pk = {(r.tbl, r.key_value): r.n for r in quality.check_primary_keys(reg).collect()}
    assert pk == {("patient", "P1"): 2, ("vaccinationshift", None): 0} or pk == {("patient", "P1"): 2}
    assert [tuple(r) for r in quality.check_unique_phone(reg).collect()] == [("555-01", 2)]
    fk = {(r.tbl, r.col, r.value): r.n for r in quality.check_foreign_keys(reg).collect()}
    assert fk == {("vaccinationshift", "station", "Nowhere"): 1, ("vaccinationshift", "worker", "E9"): 1}
    assert [tuple(r) for r in quality.check_not_null(reg).collect()] == [("employee", "name", 1)]
    dom = {(r.tbl, r.col, r.value): r.n for r in quality.check_domains(reg).collect()}
    assert dom == {("vaccinationshift", "weekday", "Saturday"): 1}
    ln = {(r.tbl, r.col): (r.n, r.max_len) for r in quality.check_lengths(reg).collect()}
    assert ln == {("vaccstation", "name"): (1, 32)}


def test_null_gender_and_station_pass(spark):
    reg = _violated(spark)
    assert not [r for r in quality.check_domains(reg).collect() if r.tbl == "patient"]
    assert not [r for r in quality.check_foreign_keys(reg).collect() if r.tbl == "batch"]


def test_load_writes_nothing_when_violated(spark, tmp_path):
    target = str(tmp_path / f"load-{uuid.uuid4().hex[:6]}")
    summary = {(r.tbl, r.rule, r.col): r.n for r in quality.load_registry(_violated(spark), target).collect()}
    assert summary[("patient", "primary_key", "ssno")] == 1
    assert summary[("vaccstation", "unique", "phone")] == 2
    assert summary[("vaccinationshift", "domain", "weekday")] == 1
    assert not (tmp_path / target / "_published").exists()


def test_load_publishes_all_tables_when_clean(spark, tmp_path):
    target = str(tmp_path / "clean")
    assert quality.load_registry(registry(spark), target).count() == 0
    stored = quality.published_tables(spark, target)
    assert sorted(stored) == sorted(hand_tables())
    assert stored["diagnosis"].count() == 6
    assert {r.id: r.criticaltemp for r in stored["vaccine"].collect()}["V01"] == "-25:-15"
    # A rerun publishes a new attempt and leaves the earlier one as it was.
    assert quality.load_registry(registry(spark), target).count() == 0
    assert quality.published_tables(spark, target)["patient"].count() == 6


def test_null_and_length_checks_of_one_report_share_a_pass_per_table(spark, odd):
    reg = Registry.open(spark, odd)
    tables, _ = quality.conform({t: reg[t] for t in TABLES})
    both = quality.not_null_detail(tables).unionByName(quality.length_detail(tables), allowMissingColumns=True)
    merged = re.findall(r"AS mergedValue#(\d+)", both._jdf.queryExecution().optimizedPlan().toString())
    assert len(merged) == 2 * len(TABLES) and len(set(merged)) == len(TABLES)


def test_null_and_length_checks_of_an_empty_table_find_nothing(spark):
    reg = registry(spark, {**hand_tables(), "diagnosis": [], "patient": []})
    assert quality.check_not_null(reg).collect() == quality.check_lengths(reg).collect() == []
