"""Vaccine safety: doses by type, diagnoses after doses, symptom rates and signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.functions import frequency_label
from immunolytics.functions.dates import as_column
from immunolytics.operators import latest_before, prior_totals
from immunolytics.registry import Registry

# DuckDB statements of the shared frames, used by the SQL statements below.
TYPED_DOSES_SQL = """
SELECT d.ssno, d.date, d.station, s.batchid, b.type
FROM (SELECT DISTINCT date, station, ssno FROM vaccinated) d
JOIN (SELECT DISTINCT date, station, batchid FROM vaccination) s ON d.date = s.date AND d.station = s.station
JOIN (SELECT DISTINCT batchid, type FROM batch) b ON b.batchid = s.batchid
"""

CLEAN_DIAGNOSES_SQL = r"""
SELECT DISTINCT ssno, symptom, date FROM (
  SELECT ssno, symptom,
         CAST(try_strptime(regexp_extract(date, '^(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) AS date
  FROM diagnosis) WHERE date IS NOT NULL
"""

PATIENT_SYMPTOMS_SQL = f"""
SELECT g.ssno, p.gender, p.dob, g.symptom, g.date
FROM ({CLEAN_DIAGNOSES_SQL}) g JOIN (SELECT DISTINCT ssno, gender, dob FROM patient) p ON p.ssno = g.ssno
"""


def dose_vaccine_types(reg: Registry) -> DataFrame:
    """Each distinct dose with the batch and vaccine type of its session, one row per variant."""
    return reg.typed_doses()


DOSE_VACCINE_TYPES_SQL = TYPED_DOSES_SQL


def doses_by_type(reg: Registry) -> DataFrame:
    """Typed doses per vaccine type, summed from per-session dose counts."""
    return (reg.session_dose_counts().join(reg.session_types(), ["date", "station"])
            .groupBy("type").agg(F.sum("n").alias("count")))


DOSES_BY_TYPE_SQL = f"SELECT type, count(*) AS count FROM ({TYPED_DOSES_SQL}) GROUP BY type"


def critical_symptom_batches(reg: Registry, diagnosed_after=None) -> DataFrame:
    """Each critical diagnosis of a known patient paired with each typed dose of that patient.

    ``date`` is the dose date. With ``diagnosed_after``, only diagnoses dated
    strictly later count. The pairs are the result, so duplicates stay.
    """
    critical = reg.critical_symptoms().withColumnRenamed("name", "symptom")
    diag = (reg.diagnoses().join(critical, "symptom", "left_semi")
            .join(reg["patient"].select("ssno"), "ssno", "left_semi"))
    if diagnosed_after is not None:
        diag = diag.filter(F.col("date") > as_column(diagnosed_after))
    return (diag.select("ssno", "symptom").join(reg.typed_doses(), "ssno")
            .select("ssno", "symptom", "date", "station", "batchid", "type"))


CRITICAL_SYMPTOM_BATCHES_SQL = f"""
SELECT g.ssno, g.symptom, t.date, t.station, t.batchid, t.type
FROM ({CLEAN_DIAGNOSES_SQL}) g JOIN ({TYPED_DOSES_SQL}) t ON t.ssno = g.ssno
WHERE g.symptom IN (SELECT name FROM symptom WHERE criticality = 1)
  AND g.ssno IN (SELECT ssno FROM patient)
"""


def later_diagnosis_counts(typed_doses: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Pairs of (typed dose, strictly later diagnosis of the same patient) per type and symptom.

    The pairs are counted, not formed: each diagnosis reads the running number of
    the patient's earlier doses of each type, so a patient with many doses and
    diagnoses costs a sort of their rows rather than their product.
    """
    # Doses without a patient code never meet a diagnosis; dropping them up front also gives both uses
    # of the typed doses the same plan, so the planner shuffles the distinct doses once and reuses it.
    per_day = (typed_doses.filter(F.col("ssno").isNotNull())
               .groupBy("ssno", "type", "date").agg(F.count("*").alias("w")))
    probes = diagnoses.join(per_day.select("ssno", "type").distinct(), "ssno")
    counted = prior_totals(per_day, probes, ["ssno", "type"], "date", "w", "pairs")
    return (counted.groupBy("type", "symptom").agg(F.sum("pairs").cast("long").alias("count"))
            .filter(F.col("count") > 0))


def post_dose_symptom_counts(reg: Registry) -> DataFrame:
    """Typed doses with a later diagnosis of the same patient, counted per type and symptom.

    A diagnosis after three doses counts three times.
    """
    return later_diagnosis_counts(reg.typed_doses(), reg.diagnoses())


POST_DOSE_SYMPTOM_COUNTS_SQL = f"""
SELECT t.type, g.symptom, count(*) AS count
FROM ({TYPED_DOSES_SQL}) t JOIN ({CLEAN_DIAGNOSES_SQL}) g ON g.ssno = t.ssno AND g.date > t.date
GROUP BY t.type, g.symptom
"""


def patient_symptoms(reg: Registry) -> DataFrame:
    """Usable distinct diagnoses with the gender and birth date of each matching patient variant."""
    patients = reg["patient"].select("ssno", "gender", "dob").distinct()
    return reg.diagnoses().join(patients, "ssno").select("ssno", "gender", "dob", "symptom", "date")


def symptoms_by_gender(reg: Registry, gender: str) -> DataFrame:
    """Patient symptom rows of one gender, compared exactly ('f' is not 'F')."""
    return patient_symptoms(reg).filter(F.col("gender") == gender)


SYMPTOMS_BY_GENDER_SQL = f"SELECT * FROM ({PATIENT_SYMPTOMS_SQL}) WHERE gender = 'F'"


def top_symptoms_by_gender(reg: Registry, k: int = 3) -> DataFrame:
    """The k most diagnosed symptoms for 'M' and for 'F', ties broken by symptom name.

    Counts diagnoses, not people. The ranking window runs over one row per
    (gender, symptom), so its size is bounded by the symptom list.
    """
    counts = (patient_symptoms(reg).filter(F.col("gender").isin("M", "F"))
              .groupBy("gender", "symptom").agg(F.count("*").alias("count")))
    rank = F.row_number().over(Window.partitionBy("gender").orderBy(F.desc("count"), F.asc("symptom")))
    return (counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
            .select("gender", "rank", "symptom", "count"))


TOP_SYMPTOMS_BY_GENDER_SQL = f"""
SELECT gender, CAST(r AS INTEGER) AS rank, symptom, count FROM (
  SELECT gender, symptom, count(*) AS count,
         row_number() OVER (PARTITION BY gender ORDER BY count(*) DESC, symptom) AS r
  FROM ({PATIENT_SYMPTOMS_SQL}) WHERE gender IN ('M', 'F') GROUP BY gender, symptom) WHERE r <= 3
"""

DEFAULT_TYPES = ("V01", "V02", "V03")


def symptom_rates(reg: Registry, types: Sequence[str] = DEFAULT_TYPES) -> DataFrame:
    """For every symptom row, later diagnoses per dose of each chosen type, one column per type.

    0 when the pair was never observed; NULL when the type has no doses. A rate
    can exceed 1. The dose count per type is one scalar subquery holding a map
    from type to count (one entry per vaccine type), computed once.
    """
    types = list(types)
    counts = post_dose_symptom_counts(reg).filter(F.col("type").isin(types))
    wide = counts.groupBy("symptom").pivot("type", types).agg(F.first("count"))
    doses = (doses_by_type(reg).filter(F.col("type").isin(types))
             .select(F.map_from_entries(F.collect_list(F.struct("type", "count")))).scalar())
    joined = reg["symptom"].select("name", "criticality").join(
        wide.withColumnRenamed("symptom", "name"), "name", "left")
    cols = [F.when(doses[t].isNotNull(), F.coalesce(F.col(f"`{t}`"), F.lit(0)) / doses[t]).alias(t) for t in types]
    return joined.select("name", "criticality", *cols)


SYMPTOM_RATES_SQL = f"""
WITH c AS ({POST_DOSE_SYMPTOM_COUNTS_SQL}), d AS ({DOSES_BY_TYPE_SQL})
SELECT s.name, s.criticality,
  (SELECT coalesce((SELECT count FROM c WHERE c.type = 'V01' AND c.symptom = s.name), 0) / d.count FROM d WHERE d.type = 'V01') AS V01,
  (SELECT coalesce((SELECT count FROM c WHERE c.type = 'V02' AND c.symptom = s.name), 0) / d.count FROM d WHERE d.type = 'V02') AS V02,
  (SELECT coalesce((SELECT count FROM c WHERE c.type = 'V03' AND c.symptom = s.name), 0) / d.count FROM d WHERE d.type = 'V03') AS V03
FROM symptom s
"""


def symptom_frequency_labels(reg: Registry, types: Sequence[str] = DEFAULT_TYPES) -> DataFrame:
    """Symptom rates turned into '-', 'rare', 'common' and 'very common' labels."""
    rates = symptom_rates(reg, types)
    return rates.select("name", "criticality", *[frequency_label(F.col(f"`{t}`")).alias(t) for t in types])


def _label_sql(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} = 0 THEN '-' WHEN {col} <= 0.05 THEN 'rare' "
            f"WHEN {col} <= 0.1 THEN 'common' ELSE 'very common' END AS {col}")


SYMPTOM_FREQUENCY_LABELS_SQL = (f"SELECT name, criticality, {_label_sql('V01')}, {_label_sql('V02')}, "
                                f"{_label_sql('V03')} FROM ({SYMPTOM_RATES_SQL})")


def followed_within(dose_days: DataFrame, diagnoses: DataFrame, days: int, carry: Sequence[str] = ()) -> DataFrame:
    """Distinct (ssno, date, *carry, symptom): dose days followed by that symptom 1 to ``days`` days later.

    ``carry`` names further columns of ``dose_days`` kept with each hit.

    A range join made into an equi-join: dose days are bucketed by ``days``-long
    spans of their date and each diagnosis looks only in the two spans its
    window can touch, so a patient's rows are compared only within one window.
    The diagnoses are the rows copied into both spans, as there are fewer of them.
    """
    carry = list(carry)
    # A span that is never null adds no filter of its own below the join, so a query that uses the same dose days
    # twice shuffles them once.
    starts = (dose_days.select("ssno", "date", *carry).distinct()
              .withColumn("_b", F.coalesce(F.floor(F.unix_date("date") / days), F.lit(0))))
    day = F.unix_date("found")
    diag = (diagnoses.select("ssno", "symptom", F.col("date").alias("found"))
            .withColumn("_b", F.explode(F.array_distinct(F.array(F.floor((day - days) / days), F.floor((day - 1) / days))))))
    return (starts.join(diag, ["ssno", "_b"])
            .filter((F.col("found") > F.col("date")) & (F.col("found") <= F.date_add("date", days)))
            .select("ssno", "date", *carry, "symptom").distinct())


def post_dose_window_rates(reg: Registry, days: int = 14) -> DataFrame:
    """Share of each type's doses followed by a given symptom 1 to ``days`` days later.

    Hits are found per (ssno, dose date, type, symptom) with a bucketed range
    join and weighted by the number of typed dose rows of that type on that day.
    """
    per_day = reg.typed_doses().groupBy("ssno", "date", "type").agg(F.count("*").alias("w"))
    hits = followed_within(per_day, reg.diagnoses(), days, carry=["type", "w"])
    hit_doses = hits.groupBy("type", "symptom").agg(F.sum("w").alias("doses_hit"))
    return (hit_doses.join(doses_by_type(reg), "type")
            .select("type", "symptom", "doses_hit", (F.col("doses_hit") / F.col("count")).alias("rate")))


POST_DOSE_WINDOW_RATES_SQL = f"""
WITH t AS ({TYPED_DOSES_SQL}), g AS ({CLEAN_DIAGNOSES_SQL}),
     h AS (SELECT t.type, g.symptom, count(*) AS doses_hit FROM t
           JOIN (SELECT DISTINCT t2.ssno, t2.date, g.symptom FROM (SELECT DISTINCT ssno, date FROM t) t2
                 JOIN g ON g.ssno = t2.ssno AND g.date BETWEEN t2.date + 1 AND t2.date + 14) g
             ON g.ssno = t.ssno AND g.date = t.date GROUP BY 1, 2),
     d AS ({DOSES_BY_TYPE_SQL})
SELECT h.type, h.symptom, h.doses_hit, h.doses_hit / d.count AS rate FROM h JOIN d ON d.type = h.type
"""


def symptom_onset_days(reg: Registry) -> DataFrame:
    """Days from the latest earlier typed dose to each diagnosis, per type and symptom.

    Each diagnosis finds the patient's latest typed dose date strictly before it
    (an as-of lookup, no pairs) and counts once per typed dose on that date.
    """
    per_day = reg.typed_doses().groupBy("ssno", "date", "type").agg(F.count("*").alias("w"))
    dose_dates = per_day.select("ssno", "date").distinct()
    attributed = (latest_before(dose_dates, reg.diagnoses(), ["ssno"], "date", "dose_date")
                  .filter(F.col("dose_date").isNotNull()))
    joined = attributed.join(per_day.withColumnRenamed("date", "dose_date"), ["ssno", "dose_date"])
    onset = F.datediff("date", "dose_date")
    return (joined.groupBy("type", "symptom")
            .agg(F.sum("w").alias("n"), (F.sum(F.col("w") * onset) / F.sum("w")).alias("mean_days"),
                 F.max(onset).cast("int").alias("max_days")))


SYMPTOM_ONSET_DAYS_SQL = f"""
WITH t AS ({TYPED_DOSES_SQL}), g AS ({CLEAN_DIAGNOSES_SQL}),
     a AS (SELECT g.ssno, g.symptom, g.date, max(t.date) AS dd FROM g JOIN t ON t.ssno = g.ssno AND t.date < g.date
           GROUP BY g.ssno, g.symptom, g.date)
SELECT t.type, a.symptom, count(*) AS n, CAST(avg(a.date - t.date) AS DOUBLE) AS mean_days,
       CAST(max(a.date - t.date) AS INTEGER) AS max_days
FROM a JOIN t ON t.ssno = a.ssno AND t.date = a.dd GROUP BY t.type, a.symptom
"""


def symptom_pair_support(reg: Registry, min_patients: int = 10) -> DataFrame:
    """Pairs of symptoms seen in the same patients, with support and lift.

    Patients are first grouped by their exact set of symptoms, and pairs are
    expanded once per distinct set, weighted by how many patients share it. So
    no pairs are formed per patient, and the expansion is bounded by the
    symptom list, not by the number of patients.
    """
    seen = reg.diagnoses().select("ssno", "symptom").distinct()
    sets = (seen.groupBy("ssno").agg(F.array_sort(F.collect_set("symptom")).alias("s"))
            .groupBy("s").agg(F.count("*").alias("m")))
    patients = sets.select(F.sum("m")).scalar()
    singles = sets.select(F.explode("s").alias("symptom"), "m").groupBy("symptom").agg(F.sum("m").alias("n"))
    pairs = (sets.select("m", "s", F.explode("s").alias("symptom_a"))
             .select("m", "symptom_a", F.explode("s").alias("symptom_b"))
             .filter(F.col("symptom_a") < F.col("symptom_b"))
             .groupBy("symptom_a", "symptom_b").agg(F.sum("m").alias("both"))
             .filter(F.col("both") >= min_patients))
    na = singles.select(F.col("symptom").alias("symptom_a"), F.col("n").alias("na"))
    nb = singles.select(F.col("symptom").alias("symptom_b"), F.col("n").alias("nb"))
    both = F.col("both").cast("double")
    return (pairs.join(na, "symptom_a").join(nb, "symptom_b")
            .select("symptom_a", "symptom_b", F.col("both").cast("long").alias("both"),
                    (both / patients).alias("support"),
                    (both * patients / (F.col("na").cast("double") * F.col("nb"))).alias("lift")))


SYMPTOM_PAIR_SUPPORT_SQL = f"""
WITH g AS (SELECT DISTINCT ssno, symptom FROM ({CLEAN_DIAGNOSES_SQL})),
     p AS (SELECT count(DISTINCT ssno) AS p FROM g),
     n AS (SELECT symptom, count(*) AS c FROM g GROUP BY symptom),
     pr AS (SELECT a.symptom AS sa, b.symptom AS sb, count(*) AS "both" FROM g a JOIN g b
            ON a.ssno = b.ssno AND a.symptom < b.symptom GROUP BY 1, 2)
SELECT sa AS symptom_a, sb AS symptom_b, "both", "both" / p.p AS support, "both" * p.p / (na.c * nb.c) AS lift
FROM pr, p, n na, n nb WHERE na.symptom = sa AND nb.symptom = sb AND "both" >= 10
"""
