"""The programme report run: validate the load, build every report, store each, count rows."""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolytics.plans import coverage, logistics, safety, staffing
from immunolytics.plans.quality import load_registry
from immunolytics.registry import Registry
from immunolytics.schema import RAW_SCHEMAS, TABLES
from immunolytics.sources.sinks import point_table

# The reports of one run, with their default parameters, in run order.
REPORTS: dict[str, Callable[[Registry], DataFrame]] = {
    "staff_on_duty": staffing.staff_on_duty,
    "staff_available": staffing.staff_available,
    "batch_locations": logistics.batch_locations,
    "misplaced_batches": logistics.misplaced_batches,
    "critical_symptom_batches": safety.critical_symptom_batches,
    "patient_status": coverage.patient_status,
    "stock_by_station_type": logistics.stock_by_station_type,
    "stock_by_station": logistics.stock_by_station,
    "post_dose_symptom_counts": safety.post_dose_symptom_counts,
    "patient_symptoms": safety.patient_symptoms,
    "patient_dose_pairs": coverage.patient_dose_pairs,
    "top_symptoms_by_gender": safety.top_symptoms_by_gender,
    "patient_age_groups": coverage.patient_age_groups,
    "patient_dose_counts": coverage.patient_dose_counts,
    "coverage_by_age_group": coverage.coverage_by_age_group,
    "doses_by_type": safety.doses_by_type,
    "symptom_rates": safety.symptom_rates,
    "symptom_frequency_labels": safety.symptom_frequency_labels,
    "session_utilization": logistics.session_utilization,
    "reserve_estimate": logistics.reserve_estimate,
    "cumulative_doses": coverage.cumulative_doses,
    "cumulative_first_doses": coverage.cumulative_first_doses,
}


def schema_problems(reg: Registry) -> list[str]:
    """Tables whose columns or types do not match the declared raw schemas (the load's read check)."""
    problems = []
    for t in TABLES:
        actual = {f.name: f.dataType for f in reg.stored_schema(t).fields}
        for field in RAW_SCHEMAS[t].fields:
            if actual.get(field.name) != field.dataType:
                problems.append(f"{t}.{field.name}")
    return problems


def finished_reports(spark, target: str) -> dict[str, str]:
    """Report name to the location of its newest finished version under ``target``.

    Each finished report leaves one small marker row under ``target/_done``;
    the newest marker of a report wins. Versions without a marker (a write cut
    short by a stop) are never read.
    """
    try:
        markers = spark.read.schema("report string, location string, written_at string").json(f"{target}/_done/*")
        rows = markers.collect()  # bounded: one row per finished report version
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return {}
        raise
    newest: dict[str, tuple[str, str]] = {}
    for r in rows:
        if r.report not in newest or r.written_at > newest[r.report][0]:
            newest[r.report] = (r.written_at, r.location)
    return {name: loc for name, (_, loc) in newest.items()}


def programme_report_run(reg: Registry, target: str, rebuild: bool = False) -> DataFrame:
    """Build and store every report under ``target``; return (report, rows) per report.

    The run stops before any report when a raw table does not have its declared
    columns and types. Each report is written to a new version folder and then
    marked finished; a rerun after a stop builds only the reports without a
    finished version, and ``rebuild`` writes new versions of all of them, which
    replace the earlier ones for every reader. Nothing is deleted.
    The catalog table named like a report holds its newest version, and
    ``load_violations`` the violation summary of loading the registry, which
    stops nothing. ``patient_status`` is also published as the view
    ``patientstatus``. Row counts are read back from the stored versions in one job.
    """
    spark = reg.spark
    problems = schema_problems(reg)
    if problems:
        raise ValueError(f"raw tables do not match their declared schemas: {', '.join(problems)}")
    done = {} if rebuild else finished_reports(spark, target)
    stamp = f"{datetime.datetime.now(datetime.timezone.utc):%Y%m%dT%H%M%S%f}"
    shared: list[DataFrame] = []
    tables = reg

    def stored(name: str, build: Callable[[Registry], DataFrame]) -> DataFrame:
        location = done.get(name)
        if location is None:
            location = f"{target}/{name}/v-{stamp}-{uuid.uuid4().hex[:6]}"
            build(tables).write.mode("errorifexists").parquet(location)
            marker = [(name, location, stamp)]
            (spark.createDataFrame(marker, "report string, location string, written_at string").coalesce(1)
             .write.mode("errorifexists").json(f"{target}/_done/{name}-{location.rsplit('/', 1)[1]}"))
        point_table(spark, name, location)
        return spark.read.parquet(location)

    counts = []
    try:
        stored("load_violations", lambda _: load_registry(reg, f"{target}/registry"))
        if any(name not in done for name in REPORTS):
            # Most reports read the same frames, and three the symptom counts; keep them for the length of the run.
            tables, shared = reg.cached_by_patient()
            shared.append(safety.post_dose_symptom_counts(tables).persist())
        for name, build in REPORTS.items():
            rows = stored(name, build)
            if name == "patient_status":
                rows.createOrReplaceTempView("patientstatus")
            counts.append(rows.select(F.lit(name).alias("report"), F.lit(1).alias("_one")))
    finally:
        for frame in shared:
            frame.unpersist()
    return reduce(DataFrame.unionByName, counts).groupBy("report").agg(F.count("_one").alias("rows")) \
        .unionByName(spark.createDataFrame([(n, 0) for n in REPORTS], "report string, rows long")) \
        .groupBy("report").agg(F.sum("rows").alias("rows"))


def _report_sql() -> str:
    from immunolytics.plans import coverage as c, logistics as lg, safety as sf, staffing as st
    parts = []
    for name in REPORTS:
        sql = None
        for module in (c, lg, sf, st):
            sql = getattr(module, f"{name.upper()}_SQL", None) or sql
        if name == "patient_symptoms":
            sql = sf.PATIENT_SYMPTOMS_SQL
        if sql is None:  # the coverage table always has one row per status 0, 1 and 2
            parts.append(f"SELECT '{name}' AS report, CAST(3 AS BIGINT) AS rows")
        else:
            parts.append(f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


PROGRAMME_REPORT_RUN_SQL = _report_sql()
