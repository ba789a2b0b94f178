"""Physical plan checks: no pair-forming joins, filters and projections reach the scans, no Python in the hot path."""

from __future__ import annotations

import pytest

from immunolytics import jobs
from immunolytics.plans import coverage

LAZY = ["staff_on_duty", "staff_available", "staff_vaccination_status", "doses_per_shift_worker",
        "unstaffed_sessions", "latest_move_per_batch", "batch_locations", "misplaced_batches", "batch_move_history",
        "transport_date_anomalies", "stock_by_station_type", "stock_by_station", "session_utilization",
        "reserve_estimate", "overdrawn_batches", "expired_batch_doses", "station_stock_balance", "dose_vaccine_types",
        "doses_by_type", "critical_symptom_batches", "post_dose_symptom_counts", "symptoms_by_gender",
        "top_symptoms_by_gender", "symptom_rates", "symptom_frequency_labels", "post_dose_window_rates",
        "symptom_onset_days", "symptom_pair_support", "patient_age_groups", "patient_dose_counts",
        "coverage_by_age_group", "cumulative_doses", "cumulative_first_doses", "dose_intervals",
        "mixed_schedule_patients", "completed_schedules", "second_dose_uptake_by_cohort", "daily_programme_summary",
        "doses_by_city", "station_daily_throughput", "patient_contacts", "staff_contacts", "contact_trace",
        "check_primary_keys", "check_unique_phone", "check_foreign_keys", "check_not_null", "check_domains",
        "check_lengths", "conform_vaccine_types", "late_dose_records", "approx_people_by_station",
        "approx_dose_gap_quantiles", "approx_station_median_age", "busiest_stations", "sample_dose_audit",
        "station_dose_forecast", "reserve_by_station_model", "doses_without_session", "unattended_sessions"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_pair_forming_join_and_no_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
               "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan, op


def test_date_filter_reaches_the_session_scan(spark, sf001):
    plan = _plan(jobs.staff_on_duty(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,2021-05-10)" in plan


def test_range_filter_reaches_the_dose_scan(spark, sf001):
    plan = _plan(jobs.patient_contacts(spark, sf001))
    assert "GreaterThanOrEqual(date,2021-05-05)" in plan and "LessThanOrEqual(date,2021-05-15)" in plan


def test_unused_columns_are_not_read(spark, sf001):
    plan = _plan(jobs.dose_vaccine_types(spark, sf001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "vaccinated" in line]
    assert scans and all("entered_at" not in line for line in scans)
    batch = [line for line in plan.splitlines() if "ReadSchema" in line and "batch.parquet" in line]
    assert batch and all("manufdate" not in line and "amount" not in line for line in batch)


def test_mixed_schedules_pair_the_types_of_the_two_earliest_days(spark):
    class Typed:
        """Stands in for a registry with typed doses only."""
        @staticmethod
        def typed_doses():
            rows = [("a", "2021-01-01", "V1"), ("a", "2021-02-01", "V2"), ("a", "2021-02-01", "V1"), ("a", "2021-03-01", "V3"),
                    ("b", "2021-01-01", "V1"), ("b", "2021-01-01", "V2"), ("c", "2021-01-01", "V1"), ("c", "2021-02-01", None),
                    (None, "2021-01-01", "V1"), (None, "2021-02-01", "V2")]
            return spark.createDataFrame(rows, "ssno string, date string, type string")

    assert [tuple(r) for r in coverage.mixed_schedule_patients(Typed).collect()] == [("a", "2021-01-01", "V1", "2021-02-01", "V2")]
