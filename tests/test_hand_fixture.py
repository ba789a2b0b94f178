"""Analyses over the hand-sized registry, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from immunolytics.plans import coverage, logistics, quality, safety, staffing, tracing
from tests.fixture import hand_tables, registry

D = dt.date.fromisoformat


@pytest.fixture(scope="module")
def reg(spark):
    return registry(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_dates_keep_six_rows(reg):
    kept, rejected = quality.split_diagnoses(reg["diagnosis"])
    assert kept.count() == 6
    assert sorted(r.date for r in rejected.collect()) == ["2021-02-29", "44237"]


def test_staff_on_duty(reg):
    assert rows(staffing.staff_on_duty(reg), "ssno") == [("E1",)]


def test_staff_available(reg):
    assert rows(staffing.staff_available(reg), "name") == [("Ada",)]
    assert rows(staffing.staff_available(reg, weekday="Wednesday", role="doctor"), "name") == [("Bo",)]


def test_batch_locations_and_misplaced(reg):
    assert rows(logistics.batch_locations(reg), "batchid", "station", "arrival") == [
        ("B1", "North", "North"), ("B2", "South", "East"), ("B3", "North", "North"), ("B4", "East", None)]
    assert rows(logistics.misplaced_batches(reg), "batchid", "phone") == [("B2", "555-02")]


def test_null_batch_in_log_hides_nothing(spark):
    tables = hand_tables()
    tables["transportlog"] = tables["transportlog"] + [(4, None, "East", "North", D("2021-05-09"), D("2021-05-08"))]
    located = rows(logistics.batch_locations(registry(spark, tables)), "batchid", "arrival")
    assert ("B4", None) in located


def test_critical_symptom_batches(reg):
    assert safety.critical_symptom_batches(reg).count() == 5
    assert sorted(r.ssno for r in safety.critical_symptom_batches(reg, diagnosed_after="2021-05-10").collect()) == \
        ["P4", "P4", "P4"]


def test_patient_status(reg):
    assert rows(coverage.patient_status(reg), "ssno", "vaccinationstatus") == [
        ("P1", 0), ("P2", 0), ("P3", 1), ("P4", 2), ("P5", 0), ("P6", 0)]


def test_stock(reg):
    assert rows(logistics.stock_by_station_type(reg), "station", "type", "sum") == [
        ("East", "V03", 5), ("North", "V01", 20), ("South", "V02", 20)]
    assert rows(logistics.stock_by_station(reg), "station", "total_number") == [("East", 5), ("North", 20), ("South", 20)]


def test_post_dose_symptom_counts(reg):
    assert rows(safety.post_dose_symptom_counts(reg), "type", "symptom", "count") == [
        ("V01", "fever", 2), ("V01", "shock", 2), ("V02", "fever", 1), ("V02", "shock", 1)]


def test_patient_symptoms_and_gender(reg):
    assert safety.patient_symptoms(reg).count() == 6
    assert safety.symptoms_by_gender(reg, "F").count() == 3
    assert safety.symptoms_by_gender(reg, "M").count() == 3


def test_patient_dose_pairs(reg):
    # Each dose's last row: a dose with no later one pairs with NULLs, so three doses give three pairs
    # and one lone row.
    got = rows(coverage.patient_dose_pairs(reg), "patientssno", "date1", "date2")
    assert len(got) == 8
    assert ("P2", D("2021-05-10"), None) in got and ("P5", D("2021-05-12"), None) in got
    assert sum(1 for r in got if r[0] == "P4") == 4 and sum(1 for r in got if r[0] == "P3") == 2


def test_patient_dose_pairs_keep_a_dose_without_patient_code(spark):
    # Made-up rows: a dose recorded without a patient code at a typed session is one lone row.
    tables = hand_tables()
    tables["vaccinated"] = tables["vaccinated"] + [(D("2021-05-10"), "North", None, dt.datetime(2021, 5, 10, 9))]
    got = [(r.patientssno, r.date1, r.date2) for r in coverage.patient_dose_pairs(registry(spark, tables)).collect()]
    assert got.count((None, D("2021-05-10"), None)) == 1
    assert len(got) == 9


def test_top_symptoms(reg):
    assert rows(safety.top_symptoms_by_gender(reg), "gender", "rank", "symptom", "count") == [
        ("F", 1, "fever", 1), ("F", 2, "rash", 1), ("F", 3, "shock", 1), ("M", 1, "fever", 2), ("M", 2, "shock", 1)]


def test_age_groups_and_dose_counts(reg):
    assert rows(coverage.patient_age_groups(reg), "ssno", "age", "agegroup") == [
        ("P1", 9, "0-9"), ("P2", 10, "10-19"), ("P3", 22, "20-39"), ("P4", 52, "40-59"), ("P5", 60, "60+"),
        ("P6", 31, "20-39")]
    assert rows(coverage.patient_dose_counts(reg), "ssno", "status") == [
        ("P1", 0), ("P2", 1), ("P3", 2), ("P4", 3), ("P5", 1), ("P6", 0)]


def test_leap_day_birthday(reg):
    ages = {r.ssno: r.age for r in coverage.patient_age_groups(reg, as_of="2021-02-28").collect()}
    assert ages["P3"] == 20
    ages = {r.ssno: r.age for r in coverage.patient_age_groups(reg, as_of="2021-03-01").collect()}
    assert ages["P3"] == 21


def test_coverage_by_age_group(reg):
    got = {r.status: [r[b] for b in ("0-9", "10-19", "20-39", "40-59", "60+")]
           for r in coverage.coverage_by_age_group(reg).collect()}
    assert got == {0: [100.0, 0.0, 50.0, 0.0, 0.0], 1: [0.0, 100.0, 0.0, 0.0, 100.0], 2: [0.0, 0.0, 50.0, 0.0, 0.0]}


def test_empty_band_is_null(spark):
    tables = hand_tables()
    tables["patient"] = [p for p in tables["patient"] if p[0] != "P1"]
    got = {r.status: r["0-9"] for r in coverage.coverage_by_age_group(registry(spark, tables)).collect()}
    assert got == {0: None, 1: None, 2: None}


def test_doses_by_type_and_rates(reg):
    assert rows(safety.doses_by_type(reg), "type", "count") == [("V01", 5), ("V02", 2)]
    rates = {r.name: (r.V01, r.V02, r.V03) for r in safety.symptom_rates(reg).collect()}
    assert rates["fever"] == pytest.approx((0.4, 0.5, None)) or rates["fever"][:2] == pytest.approx((0.4, 0.5))
    assert rates["fever"][2] is None and rates["rash"] == (0.0, 0.0, None)
    labels = {r.name: (r.V01, r.V02, r.V03) for r in safety.symptom_frequency_labels(reg).collect()}
    assert labels["fever"] == ("very common", "very common", None)
    assert labels["cough"] == ("-", "-", None)


def test_frequency_bins(spark):
    from immunolytics.functions import frequency_label
    df = spark.createDataFrame([(0.0,), (0.05,), (0.051,), (0.1,), (0.101,), (None,)], "x double")
    assert [r[0] for r in df.select(frequency_label("x")).collect()] == [
        "-", "rare", "common", "common", "very common", None]


def test_utilization_and_reserve(reg):
    assert rows(logistics.session_utilization(reg), "date", "ratio") == [
        (D("2021-05-10"), 0.3), (D("2021-05-11"), 0.1), (D("2021-05-12"), 0.2)]
    got = sorted(round(r.reserved, 6) for r in logistics.reserve_estimate(reg).collect())
    assert got == [10.333333, 20.0, 30.333333]


def test_zero_amount_and_unattended_sessions(spark):
    tables = hand_tables()
    tables["batch"] = tables["batch"] + [("B5", 0, "V01", "M1", D("2021-01-01"), D("2022-01-01"), "East")]
    tables["vaccination"] = tables["vaccination"] + [(D("2021-05-13"), "East", "B5"), (D("2021-05-14"), "East", "B4")]
    tables["vaccinated"] = tables["vaccinated"] + [(D("2021-05-13"), "East", "P6", dt.datetime(2021, 5, 13, 9))]
    reg = registry(spark, tables)
    util = {r.batchid: r.ratio for r in logistics.session_utilization(reg).collect()}
    assert util["B5"] is None and "B4" not in util
    assert sorted(round(r.reserved, 6) for r in logistics.reserve_estimate(reg).collect()) == [10.333333, 20.0, 30.333333]


def test_cumulative_doses(reg):
    assert [r.total for r in coverage.cumulative_doses(reg).orderBy("date").collect()] == [3, 5, 7]
    assert [r.total for r in coverage.cumulative_first_doses(reg).orderBy("date").collect()] == [3, 4]


def test_contacts(reg):
    assert tracing.patient_contacts(reg, "E1").count() == 7
    assert rows(tracing.patient_contacts(reg, "E1", strict=True), "ssno") == [("P2",), ("P3",), ("P4",)]
    assert rows(tracing.staff_contacts(reg, "E1"), "ssno") == [("E1",), ("E3",)]
    assert tracing.staff_contacts(reg, "E1", strict=True).count() == 0
    assert tracing.contact_trace(reg, "E1").count() == 9
    assert tracing.contact_trace(reg, "E1", strict=True).count() == 3


def test_dose_without_session(spark):
    tables = hand_tables()
    tables["vaccinated"] = tables["vaccinated"] + [(D("2021-05-13"), "South", "P6", dt.datetime(2021, 5, 13, 9))]
    reg = registry(spark, tables)
    assert {r.ssno: r.status for r in coverage.patient_dose_counts(reg).collect()}["P6"] == 1
    assert safety.doses_by_type(reg).groupBy().sum("count").first()[0] == 7
    assert [r.total for r in coverage.cumulative_doses(reg).orderBy("date").collect()][-1] == 8
