"""Streaming jobs over diagnosis records as they are recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolytics.functions import parse_date
from immunolytics.operators import latest_before
from immunolytics.plans.incremental import DOSE_DAY_BUCKETS, dose_days_of
from immunolytics.registry import Registry
from immunolytics.streaming.common import batch_loads, published, run_to_end, stored_except, write_load

KEYS = ["ssno", "symptom", "date"]


def _months(df: DataFrame) -> list:
    return [r[0] for r in df.select(F.trunc("date", "month")).distinct().collect()]


def _new_keys(spark, batch_keys: DataFrame, table: str, schema: str, load_id: str) -> DataFrame:
    """Diagnosis keys of this micro-batch not stored by earlier loads, with their month."""
    stored = (stored_except(spark, table, schema, load_id).filter(F.col("month").isin(_months(batch_keys)))
              .select(*KEYS))
    return batch_keys.join(stored, KEYS, "left_anti").withColumn("month", F.trunc("date", "month"))


def critical_alerts(records: DataFrame, reg: Registry, out: str, dose_days: str | None = None,
                    dose_day_buckets: int = DOSE_DAY_BUCKETS) -> DataFrame:
    """Alert once on each new critical diagnosis, with the patient's latest dose day on or before it.

    Only usable dates and exact critical symptom names alert. Each alert key
    (ssno, symptom, date) is stored once, in the batch that first brings it; an
    earlier record that arrives later corrects the alert's entered_at on read. The latest dose day is an as-of lookup over the
    dose days of this batch's patients only. With ``dose_days`` (a table of
    `immunolytics.plans.incremental.store_dose_days` with ``dose_day_buckets``
    folders) a micro-batch reads only its patients' folders; without it, the
    dose table is scanned and semi-joined to them before anything is
    de-duplicated.
    """
    spark = records.sparkSession
    table = f"{out}/alerts"
    schema = "ssno string, symptom string, date date, entered_at timestamp_ntz, last_dose_date date, " \
             "_load string, month date"
    critical = reg.critical_symptoms().withColumnRenamed("name", "symptom")

    def process(batch: DataFrame, load_id: str) -> None:
        usable = batch.withColumn("date", parse_date("date")).filter(F.col("date").isNotNull())
        first = (usable.join(critical, "symptom", "left_semi").groupBy(*KEYS)
                 .agg(F.min("entered_at").alias("entered_at")).persist())
        write_load(first, f"{out}/recorded", load_id)
        new = _new_keys(spark, first, table, schema, load_id)
        if dose_days is None:
            days = (reg["vaccinated"].join(new.select("ssno").distinct(), "ssno", "left_semi")
                    .select("date", "ssno").distinct())
        else:
            days = dose_days_of(new, dose_days, dose_day_buckets)
        alerts = latest_before(days, new, ["ssno"], "date", "last_dose_date", inclusive=True)
        write_load(alerts.select("ssno", "symptom", "date", "entered_at", "last_dose_date", "month"),
                   table, load_id, ["month"])
        first.unpersist()

    run_to_end(records.writeStream.foreachBatch(batch_loads(process)), f"{out}/_checkpoint")
    recorded = published(spark, f"{out}/recorded", "ssno string, symptom string, date date, entered_at timestamp_ntz, _load string")
    earliest = recorded.groupBy(*KEYS).agg(F.min("entered_at").alias("entered_at"))
    alerts = published(spark, table, schema).drop("month", "entered_at").alias("a")
    same = [F.col(f"a.{k}").eqNullSafe(earliest[k]) for k in KEYS]
    return alerts.join(earliest, same).select(*[F.col(f"a.{k}") for k in KEYS], "entered_at", "last_dose_date")


def diagnosis_quarantine(records: DataFrame, reg: Registry, out: str) -> DataFrame:
    """Route each record with a problem to quarantine with its reason; store the usable ones once.

    Reasons, first match wins: 'bad_date', 'unknown_symptom' (no exact symptom
    name), 'unknown_patient' (no patient ssno). Returns the quarantine table;
    the cleaned diagnoses are in ``<out>/diagnosis``.
    """
    spark = records.sparkSession
    quarantine_t, clean_t = f"{out}/quarantine", f"{out}/diagnosis"
    q_schema = "ssno string, symptom string, date string, entered_at timestamp_ntz, reason string, _load string"
    c_schema = "ssno string, symptom string, date date, _load string, month date"
    symptoms = reg["symptom"].select(F.col("name").alias("symptom")).distinct().withColumn("_known_symptom", F.lit(1))

    def process(batch: DataFrame, load_id: str) -> None:
        # Only the patients of this batch are made distinct.
        patients = (reg["patient"].select("ssno").join(batch.select("ssno").distinct(), "ssno", "left_semi").distinct()
                    .withColumn("_known_patient", F.lit(1)))
        checked = (batch.withColumn("_date", parse_date("date"))
                   .join(symptoms, "symptom", "left").join(patients, "ssno", "left")
                   .withColumn("reason", F.when(F.col("_date").isNull(), "bad_date")
                               .when(F.col("_known_symptom").isNull(), "unknown_symptom")
                               .when(F.col("_known_patient").isNull(), "unknown_patient"))
                   .persist())
        write_load(checked.filter(F.col("reason").isNotNull())
                   .select("ssno", "symptom", "date", "entered_at", "reason"), quarantine_t, load_id)
        kept = checked.filter(F.col("reason").isNull()).select("ssno", "symptom", F.col("_date").alias("date")).distinct()
        write_load(_new_keys(spark, kept, clean_t, c_schema, load_id), clean_t, load_id, ["month"])
        checked.unpersist()

    run_to_end(records.writeStream.foreachBatch(batch_loads(process)), f"{out}/_checkpoint")
    return published(spark, quarantine_t, q_schema)


def weekly_symptom_counts(records: DataFrame, out: str) -> DataFrame:
    """Diagnoses per symptom over sliding seven-day windows of diagnosis date, advancing daily.

    Each new distinct diagnosis adds 1 to the seven windows ending on its date
    through six days later. Micro-batches store these increments as loads, and
    the counts are their sums, so a diagnosis recorded however late still counts
    and nothing is held in streaming state. Returns (window_end, symptom, n).
    """
    spark = records.sparkSession
    keys_t, deltas_t = f"{out}/diagnosis", f"{out}/increments"
    k_schema = "ssno string, symptom string, date date, _load string, month date"
    d_schema = "window_end date, symptom string, n long, _load string"

    def process(batch: DataFrame, load_id: str) -> None:
        diag = (batch.withColumn("date", parse_date("date")).filter(F.col("date").isNotNull())
                .select(*KEYS).distinct().persist())
        new = _new_keys(spark, diag, keys_t, k_schema, load_id).persist()
        write_load(new, keys_t, load_id, ["month"])
        increments = (new.select("symptom", F.explode(F.sequence("date", F.date_add("date", 6))).alias("window_end"))
                      .groupBy("window_end", "symptom").agg(F.count("*").alias("n")))
        write_load(increments, deltas_t, load_id)
        new.unpersist()
        diag.unpersist()

    run_to_end(records.writeStream.foreachBatch(batch_loads(process)), f"{out}/_checkpoint")
    return (spark.read.schema(d_schema).parquet(deltas_t).groupBy("window_end", "symptom")
            .agg(F.sum("n").alias("n")))


_PARSED = r"""(SELECT ssno, symptom, date AS raw_date, entered_at,
          CAST(try_strptime(regexp_extract(date, '^(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) AS date
   FROM diagnosis)"""

# DuckDB statements of what each stream has stored once its input is consumed.
STREAM_CRITICAL_ALERTS_SQL = f"""
WITH a AS (SELECT ssno, symptom, date, min(entered_at) AS entered_at FROM {_PARSED}
           WHERE date IS NOT NULL AND symptom IN (SELECT name FROM symptom WHERE criticality = 1)
           GROUP BY ssno, symptom, date)
SELECT a.ssno, a.symptom, a.date, a.entered_at,
       (SELECT max(v.date) FROM vaccinated v WHERE v.ssno = a.ssno AND v.date <= a.date) AS last_dose_date
FROM a
"""

STREAM_DIAGNOSIS_QUARANTINE_SQL = f"""
SELECT ssno, symptom, raw_date AS date, entered_at,
       CASE WHEN date IS NULL THEN 'bad_date'
            WHEN symptom NOT IN (SELECT name FROM symptom) THEN 'unknown_symptom'
            WHEN ssno NOT IN (SELECT ssno FROM patient WHERE ssno IS NOT NULL) THEN 'unknown_patient' END AS reason
FROM {_PARSED}
WHERE date IS NULL OR symptom NOT IN (SELECT name FROM symptom)
   OR ssno NOT IN (SELECT ssno FROM patient WHERE ssno IS NOT NULL)
"""

STREAM_WEEKLY_SYMPTOM_COUNTS_SQL = f"""
WITH g AS (SELECT DISTINCT ssno, symptom, date FROM {_PARSED} WHERE date IS NOT NULL)
SELECT CAST(g.date + CAST(k AS INTEGER) AS DATE) AS window_end, symptom, count(*) AS n
FROM g, range(0, 7) t(k) GROUP BY 1, 2
"""
