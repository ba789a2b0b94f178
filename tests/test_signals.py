"""Suspect batches with the people to recall, and symptom counts kept up to date."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from immunolytics.plans import signals
from immunolytics.plans.safety import followed_within, post_dose_symptom_counts
from immunolytics.plans.signals import recall_suspect_batches, refresh_symptom_counts
from immunolytics.registry import Registry
from immunolytics.sources.sinks import write_load
from tests.fixture import hand_tables, registry

D, T = dt.date.fromisoformat, dt.datetime.fromisoformat


def test_batches_equal_plain_counts(spark, sf001, tmp_path):
    reg = Registry.open(spark, sf001)
    found = recall_suspect_batches(reg, str(tmp_path / "recall"), level=0.2).collect()
    critical = {r.name for r in reg["symptom"].collect() if r.criticality == 1}
    ill = {}
    for r in reg.diagnoses().collect():
        if r.symptom in critical:
            ill.setdefault(r.ssno, []).append(r.date)
    batches, types = {}, {}
    doses = reg.typed_doses().collect()
    for ssno, date, batchid, kind in {(r.ssno, r.date, r.batchid, r.type) for r in doses}:
        case = any(1 <= (d - date).days <= 14 for d in ill.get(ssno, ()))
        for counts, key in ((batches, (batchid, kind)), (types, kind)):
            n, cases = counts.get(key, (0, 0))
            counts[key] = (n + 1, cases + case)
    assert {(r.batchid, r.type): (r.doses, r.cases) for r in found} == {k: v for k, v in batches.items() if v[1]}
    for r in found:
        mean = r.doses * types[r.type][1] / types[r.type][0]
        p = 1 - sum(math.exp(-mean) * mean ** i / math.factorial(i) for i in range(r.cases))
        assert (r.expected, r.p) == (pytest.approx(mean), pytest.approx(p, abs=2e-6))
        assert r.suspect == (p < 0.2)
    suspect = {r.batchid for r in found if r.suspect}
    assert suspect
    recalled = spark.read.parquet(str(tmp_path / "recall")).collect()
    assert {(r.ssno, r.date, r.station) for r in recalled} == {(r.ssno, r.date, r.station) for r in doses if r.batchid in suspect}


def test_doses_without_a_code_count_and_a_dose_at_two_stations_counts_once(spark, tmp_path):
    t = hand_tables()
    t["vaccination"] += [(D("2021-05-12"), "South", "B3"), (D("2021-05-12"), "East", "B5"), (D("2021-05-12"), "East", "B3")]
    t["batch"] += [("B5", 5, None, "M1", D("2021-01-01"), D("2022-01-01"), None)]
    entered = T("2021-05-12 09:00:00")
    t["vaccinated"] += [(D("2021-05-12"), "South", "P4", entered), (D("2021-05-12"), "North", None, entered),
                        (D("2021-05-12"), "South", None, entered), (D("2021-05-12"), "East", "P6", entered)]
    t["diagnosis"] += [(None, "shock", "2021-05-13", entered), ("P6", None, "2021-05-13", entered)]
    found = recall_suspect_batches(registry(spark, t), str(tmp_path / "recall"), level=1.0).collect()
    # B3 went to P4 (twice on one day), P5, P6 and someone without a code; B1 to P2, P3 and P4; B2 to P3 and P4.
    assert {(r.batchid, r.type): (r.doses, r.cases, round(r.expected, 6)) for r in found} == {
        ("B1", "V01"): (3, 1, round(3 * 2 / 7, 6)), ("B2", "V02"): (2, 1, 1.0), ("B3", "V01"): (4, 1, round(4 * 2 / 7, 6))}
    recalled = {tuple(r) for r in spark.read.parquet(str(tmp_path / "recall")).select("batchid", "station", "ssno").collect()}
    assert {r for r in recalled if r[0] == "B3"} == {("B3", "North", "P4"), ("B3", "South", "P4"), ("B3", "North", "P5"),
                                                     ("B3", "North", None), ("B3", "South", None), ("B3", "East", "P6")}


def test_looking_up_dose_days_adds_no_filter_to_them(spark, odd):
    reg = Registry.open(spark, odd)
    doses = reg.typed_doses().filter("ssno IS NOT NULL").select("ssno", "date", "type").distinct()
    plan = followed_within(doses, reg.diagnoses(), 14, carry=["type"])._jdf.queryExecution().optimizedPlan().toString()
    assert "isnotnull(unix_date" not in plan and plan.count("Generate explode") == 1


def test_refresh_reads_on_only_the_doses_of_people_with_a_diagnosis(spark, tmp_path, monkeypatch):
    t = hand_tables()
    late = T("2022-02-01 09:00:00")
    t["vaccinated"] += [(D("2021-05-10"), "North", "P2", late), (D("2021-05-10"), "North", None, late),
                        (D("2021-05-10"), "North", "P6", late), (D("2021-05-10"), "North", "P1", late)]
    t["diagnosis"] += [("P2", "rash", "2021-06-01", late), (None, "rash", "2021-06-01", late), ("P4", "fever", "2021-05-11", late)]
    loads = []
    monkeypatch.setattr(signals, "write_load", lambda df, *args: (loads.append(df), write_load(df, *args)))
    reg = registry(spark, t)
    found = refresh_symptom_counts(reg, str(tmp_path / "counts")).collect()
    assert {(r.type, r.symptom, r["count"]) for r in found} == {tuple(r) for r in post_dose_symptom_counts(reg).collect()}
    assert all("Join LeftSemi" in df._jdf.queryExecution().optimizedPlan().toString() for df in loads)
