"""Job entry points: each runs one analysis over a folder of raw registry tables.

Every function takes a `SparkSession` and the folder holding
``<table>.parquet`` for the twelve registry tables, and returns the lazy
result with the analysis' default parameters. Jobs that store results write
them under a fresh folder in the shared checkpoint location and return the
stored table. Loads, streams and the report run take an optional ``target``:
given the folder of an earlier run, they continue it.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from immunolytics.plans import (approximate, coverage, deliveries, incremental, invitations, logistics, models, people,
                                 quality, report, safety, signals, staffing, stock, tracing)
from immunolytics.registry import Registry
from immunolytics.session import ensure_checkpoint_dir, new_run_dir
from immunolytics.sources import workbook
from immunolytics.sources.sinks import publish_table, replace_table
from immunolytics.streaming import diagnoses as sdiag
from immunolytics.streaming import doses as sdoses
from immunolytics.streaming.common import table_stream


def _reg(spark: SparkSession, data_dir: str) -> Registry:
    ensure_checkpoint_dir(spark)
    return Registry.open(spark, data_dir)


def _run_dir(spark: SparkSession, purpose: str, target: str | None) -> str:
    """The folder of an earlier run to continue, or a fresh one."""
    return target or new_run_dir(spark, purpose)


# Staffing
def staff_on_duty(spark: SparkSession, data_dir: str) -> DataFrame:
    return staffing.staff_on_duty(_reg(spark, data_dir))


def staff_available(spark: SparkSession, data_dir: str) -> DataFrame:
    return staffing.staff_available(_reg(spark, data_dir))


def staff_vaccination_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return staffing.staff_vaccination_status(_reg(spark, data_dir))


def doses_per_shift_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    return staffing.doses_per_shift_worker(_reg(spark, data_dir))


def unstaffed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staffing.unstaffed_sessions(_reg(spark, data_dir))


def staff_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staffing.staff_open_sessions(_reg(spark, data_dir))


# Logistics
def latest_move_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.latest_move_per_batch(_reg(spark, data_dir))


def batch_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.batch_locations(_reg(spark, data_dir))


def misplaced_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.misplaced_batches(_reg(spark, data_dir))


def batch_move_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.batch_move_history(_reg(spark, data_dir))


def transport_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.transport_date_anomalies(_reg(spark, data_dir))


def stock_by_station_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.stock_by_station_type(_reg(spark, data_dir))


def stock_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.stock_by_station(_reg(spark, data_dir))


def session_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.session_utilization(_reg(spark, data_dir))


def reserve_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.reserve_estimate(_reg(spark, data_dir))


def overdrawn_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.overdrawn_batches(_reg(spark, data_dir))


def expired_batch_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.expired_batch_doses(_reg(spark, data_dir))


def station_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.station_stock_balance(_reg(spark, data_dir))


def doses_without_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.doses_without_session(_reg(spark, data_dir))


def unattended_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.unattended_sessions(_reg(spark, data_dir))


def session_batch_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.session_batch_presence(_reg(spark, data_dir))


def stock_expiry_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.stock_expiry_forecast(_reg(spark, data_dir))


# Safety
def dose_vaccine_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.dose_vaccine_types(_reg(spark, data_dir))


def doses_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.doses_by_type(_reg(spark, data_dir))


def critical_symptom_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.critical_symptom_batches(_reg(spark, data_dir))


def post_dose_symptom_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.post_dose_symptom_counts(_reg(spark, data_dir))


def patient_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the result as table ``patientsymptoms``, replacing it, and returns the stored table."""
    result = safety.patient_symptoms(_reg(spark, data_dir))
    return publish_table(result, "patientsymptoms", f"{new_run_dir(spark, 'patient-symptoms')}/patientsymptoms")


def symptoms_by_gender(spark: SparkSession, data_dir: str, gender: str = "F") -> DataFrame:
    return safety.symptoms_by_gender(_reg(spark, data_dir), gender)


def top_symptoms_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.top_symptoms_by_gender(_reg(spark, data_dir))


def symptom_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.symptom_rates(_reg(spark, data_dir))


def symptom_frequency_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.symptom_frequency_labels(_reg(spark, data_dir))


def post_dose_window_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.post_dose_window_rates(_reg(spark, data_dir))


def symptom_onset_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.symptom_onset_days(_reg(spark, data_dir))


def symptom_pair_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.symptom_pair_support(_reg(spark, data_dir))


def before_after_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.before_after_risk(_reg(spark, data_dir))


def recall_suspect_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the people dosed from suspect batches to a recall table; returns the judged batches."""
    return signals.recall_suspect_batches(_reg(spark, data_dir), f"{new_run_dir(spark, 'recall')}/recall")


def refresh_symptom_counts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return signals.refresh_symptom_counts(_reg(spark, data_dir), f"{_run_dir(spark, 'symptom-counts', target)}/counts")


# People
def merge_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rows of people in conflict to a review table; returns one record per person."""
    return people.merge_patient_records(_reg(spark, data_dir), f"{new_run_dir(spark, 'merge-patients')}/review")


def protected_people_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.protected_people_by_day(_reg(spark, data_dir))


def repair_person_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes corrected doses and diagnoses and the rows left for review; returns the codes in question."""
    return people.repair_person_codes(_reg(spark, data_dir), new_run_dir(spark, "repair-codes"))


# Coverage
def patient_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the result as the view ``patientstatus`` and returns it."""
    result = coverage.patient_status(_reg(spark, data_dir))
    result.createOrReplaceTempView("patientstatus")
    return spark.table("patientstatus")


def patient_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.patient_age_groups(_reg(spark, data_dir))


def patient_dose_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.patient_dose_counts(_reg(spark, data_dir))


def coverage_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_by_age_group(_reg(spark, data_dir))


def cumulative_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.cumulative_doses(_reg(spark, data_dir))


def cumulative_first_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.cumulative_first_doses(_reg(spark, data_dir))


def dose_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.dose_intervals(_reg(spark, data_dir))


def mixed_schedule_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.mixed_schedule_patients(_reg(spark, data_dir))


def schedule_next_doses(spark: SparkSession, data_dir: str, as_of=invitations.DEFAULT_INVITE_FROM) -> DataFrame:
    return invitations.schedule_next_doses(_reg(spark, data_dir), as_of)


def completed_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.completed_schedules(_reg(spark, data_dir))


def second_dose_uptake_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.second_dose_uptake_by_cohort(_reg(spark, data_dir))


def daily_programme_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.daily_programme_summary(_reg(spark, data_dir))


def doses_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.doses_by_city(_reg(spark, data_dir))


def station_daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.station_daily_throughput(_reg(spark, data_dir))


def patient_dose_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the result as table ``patientvaccineinfo``, replacing it, and returns the stored table."""
    result = coverage.patient_dose_pairs(_reg(spark, data_dir))
    return publish_table(result, "patientvaccineinfo", f"{new_run_dir(spark, 'patient-dose-pairs')}/patientvaccineinfo")


# Tracing: the trace jobs start from the smallest worker code with a shift.
def patient_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _reg(spark, data_dir)
    return tracing.patient_contacts(reg, tracing.first_worker(reg))


def staff_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _reg(spark, data_dir)
    return tracing.staff_contacts(reg, tracing.first_worker(reg))


def contact_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _reg(spark, data_dir)
    return tracing.contact_trace(reg, tracing.first_worker(reg))


def contact_trace_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _reg(spark, data_dir)
    return tracing.contact_trace_hops(reg, tracing.first_worker(reg))


def trace_exposure_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = _reg(spark, data_dir)
    return tracing.trace_exposure_chains(reg, tracing.first_worker(reg))


def staff_contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.staff_contact_components(_reg(spark, data_dir))


def station_transport_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.station_transport_clusters(_reg(spark, data_dir))


# Quality
def clean_diagnosis_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes unusable rows to a reject table and kept rows as the typed diagnosis table; returns the kept rows."""
    reg = _reg(spark, data_dir)
    kept, rejected = quality.split_diagnoses(reg["diagnosis"])
    run = new_run_dir(spark, "clean-diagnosis-dates")
    rejected.write.parquet(f"{run}/diagnosis_rejected")
    return replace_table(kept.select("ssno", "symptom", "date").distinct(), f"{run}/diagnosis")


def conform_vaccine_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conform_vaccine_types(_reg(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_primary_keys(_reg(spark, data_dir))


def check_unique_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_phone(_reg(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_reg(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_reg(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_domains(_reg(spark, data_dir))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_lengths(_reg(spark, data_dir))


def load_registry(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Validates and, when clean, publishes the typed tables under a fresh folder; returns the violations."""
    return quality.load_registry(_reg(spark, data_dir), _run_dir(spark, "load-registry", target))


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the workbooks that stations sent in (table ``workbook``: file, content), as a typed record of its raw table.

    Values of the wrong type are listed in ``rejected`` so that the sender can correct them.
    """
    ensure_checkpoint_dir(spark)
    files = spark.read.parquet(f"{data_dir}/workbook.parquet").withColumnRenamed("file", "path")
    return workbook.workbook_rows(workbook.raw_tables(files))


# Incremental loads and stored layouts
def extend_registry(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return deliveries.extend_registry(_reg(spark, data_dir), _run_dir(spark, "registry", target))


def append_new_doses(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return incremental.append_new_doses(_reg(spark, data_dir), f"{_run_dir(spark, 'append-doses', target)}/vaccinated")


def append_new_diagnoses(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return incremental.append_new_diagnoses(_reg(spark, data_dir),
                                            f"{_run_dir(spark, 'append-diagnoses', target)}/diagnosis")


def store_doses_by_month(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return incremental.store_doses_by_month(_reg(spark, data_dir),
                                            f"{_run_dir(spark, 'doses-by-month', target)}/vaccinated")


def number_dose_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the numbered records and returns the stored table."""
    result = incremental.number_dose_records(_reg(spark, data_dir))
    return replace_table(result, f"{new_run_dir(spark, 'number-doses')}/vaccinated_numbered")


def merge_batch_locations(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return incremental.merge_batch_locations(_reg(spark, data_dir),
                                             f"{_run_dir(spark, 'batch-locations', target)}/batch_location")


# Approximate and sampled answers
def approx_people_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_people_by_station(_reg(spark, data_dir))


def approx_dose_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_dose_gap_quantiles(_reg(spark, data_dir))


def approx_station_median_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_station_median_age(_reg(spark, data_dir))


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.busiest_stations(_reg(spark, data_dir))


def sample_dose_audit(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return approximate.sample_dose_audit(_reg(spark, data_dir), seed)


def late_dose_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_dose_records(_reg(spark, data_dir))


# Streaming: each job streams the raw table files from the folder into its
# run folder, runs until the available records are consumed, and returns what
# the stream stored.
def stream_dose_dedup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    _reg(spark, data_dir)
    return sdoses.dedup_doses(table_stream(spark, data_dir, "vaccinated"), _run_dir(spark, "dose-dedup", target))


def stream_daily_station_doses(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    _reg(spark, data_dir)
    return sdoses.daily_station_doses(table_stream(spark, data_dir, "vaccinated"), _run_dir(spark, "daily-station-doses", target))


def stream_hourly_recording(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    _reg(spark, data_dir)
    return sdoses.hourly_recording(table_stream(spark, data_dir, "vaccinated"), _run_dir(spark, "hourly-recording", target))


def stream_station_activity_sessions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    _reg(spark, data_dir)
    return sdoses.station_activity_sessions(table_stream(spark, data_dir, "vaccinated"), _run_dir(spark, "activity-sessions", target))


def stream_patient_dose_state(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    _reg(spark, data_dir)
    return sdoses.patient_dose_state(table_stream(spark, data_dir, "vaccinated"), _run_dir(spark, "dose-state", target))


def stream_dose_type_enrichment(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    reg = _reg(spark, data_dir)
    return sdoses.dose_type_enrichment(table_stream(spark, data_dir, "vaccinated"), reg,
                                       _run_dir(spark, "dose-enrichment", target))


def stream_critical_alerts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    reg = _reg(spark, data_dir)
    out = _run_dir(spark, "alerts", target)
    buckets = incremental.dose_day_buckets(reg)
    incremental.store_dose_days(reg, f"{out}/dose-days", buckets)
    return sdiag.critical_alerts(table_stream(spark, data_dir, "diagnosis"), reg, f"{out}/stream",
                                 dose_days=f"{out}/dose-days", dose_day_buckets=buckets)


def stream_diagnosis_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    reg = _reg(spark, data_dir)
    return sdiag.diagnosis_quarantine(table_stream(spark, data_dir, "diagnosis"), reg,
                                      _run_dir(spark, "diagnosis-quarantine", target))


def stream_weekly_symptom_counts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    _reg(spark, data_dir)
    return sdiag.weekly_symptom_counts(table_stream(spark, data_dir, "diagnosis"),
                                       _run_dir(spark, "weekly-symptoms", target))


# Learned estimates
def post_dose_symptom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the fitted model and held-out metrics beside the scores; returns the stored scores."""
    run = new_run_dir(spark, "symptom-model")
    scores = models.post_dose_symptom_model(_reg(spark, data_dir), f"{run}/model", f"{run}/metrics")
    return replace_table(scores, f"{run}/scores")


def station_dose_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.station_dose_forecast(_reg(spark, data_dir))


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.station_profile_clusters(_reg(spark, data_dir))


def reserve_by_station_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.reserve_by_station_model(_reg(spark, data_dir))


def programme_report_run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return report.programme_report_run(_reg(spark, data_dir), _run_dir(spark, "programme-reports", target))
