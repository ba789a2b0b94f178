"""Coverage: patient status, age bands, dose counts, schedules, uptake and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.functions import AGE_BANDS, age_band, age_years, city_of
from immunolytics.operators import running_total
from immunolytics.registry import Registry

DEFAULT_AS_OF = "2022-05-28"


def _dose_day_counts(reg: Registry) -> DataFrame:
    """Number of distinct dose days per ssno, whatever the station or session."""
    return reg.dose_days().groupBy("ssno").agg(F.count("*").alias("n"))


def patient_status(reg: Registry) -> DataFrame:
    """Each distinct patient row with status = doses received minus one (0 for none or one)."""
    patients = reg["patient"].select("ssno", "name", "dob", "gender").distinct()
    n = F.coalesce(F.col("n"), F.lit(0))
    return (patients.join(_dose_day_counts(reg), "ssno", "left")
            .select("ssno", "name", "dob", "gender",
                    F.when(n >= 1, n - 1).otherwise(0).cast("long").alias("vaccinationstatus")))


PATIENT_STATUS_SQL = """
SELECT p.ssno, p.name, p.dob, p.gender, CAST(CASE WHEN coalesce(c.n, 0) >= 1 THEN c.n - 1 ELSE 0 END AS BIGINT)
       AS vaccinationstatus
FROM (SELECT DISTINCT ssno, name, dob, gender FROM patient) p
LEFT JOIN (SELECT ssno, count(*) AS n FROM (SELECT DISTINCT date, ssno FROM vaccinated) GROUP BY ssno) c
  ON c.ssno = p.ssno
"""


def patient_age_groups(reg: Registry, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each distinct (ssno, name, dob) with a birth date: completed years at ``as_of`` and age band."""
    age = age_years("dob", as_of)
    return (reg["patient"].filter(F.col("dob").isNotNull()).select("ssno", "name", "dob").distinct()
            .withColumn("age", age).withColumn("agegroup", age_band("age")))


PATIENT_AGE_GROUPS_SQL = """
SELECT ssno, name, dob, age,
       CASE WHEN age < 10 THEN '0-9' WHEN age < 20 THEN '10-19' WHEN age < 40 THEN '20-39'
            WHEN age < 60 THEN '40-59' ELSE '60+' END AS agegroup
FROM (SELECT DISTINCT ssno, name, dob, CAST(date_part('year', age(DATE '2022-05-28', dob)) AS INTEGER) AS age
      FROM patient WHERE dob IS NOT NULL)
"""


def patient_dose_counts(reg: Registry, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Patient age bands with status = number of distinct dose days, 0 when none."""
    return (patient_age_groups(reg, as_of).join(_dose_day_counts(reg), "ssno", "left")
            .withColumn("status", F.coalesce(F.col("n"), F.lit(0)).cast("long")).drop("n"))


PATIENT_DOSE_COUNTS_SQL = f"""
SELECT a.*, CAST(coalesce(c.n, 0) AS BIGINT) AS status FROM ({PATIENT_AGE_GROUPS_SQL}) a
LEFT JOIN (SELECT ssno, count(*) AS n FROM (SELECT DISTINCT date, ssno FROM vaccinated) GROUP BY ssno) c
  ON c.ssno = a.ssno
"""


def coverage_by_age_group(reg: Registry, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Percentage of each age band with exactly 0, 1 and 2 doses: one row per status, one column per band.

    Rounded half-to-even to two places; a band with no patients is NULL.
    Patients with three or more doses count only in the denominator.
    """
    counts = patient_dose_counts(reg, as_of)
    per_band = counts.groupBy("agegroup").agg(
        F.count("*").alias("_all"), *[F.count_if(F.col("status") == s).alias(f"_s{s}") for s in range(3)])
    long = per_band.select("agegroup", F.explode(F.array(*[
        F.struct(F.lit(s).cast("long").alias("status"),
                 F.bround(F.col(f"_s{s}") / F.col("_all") * 100, 2).alias("pct")) for s in range(3)])).alias("x"))
    wide = (long.select("agegroup", "x.status", "x.pct").groupBy("status")
            .pivot("agegroup", list(AGE_BANDS)).agg(F.first("pct")))
    statuses = counts.sparkSession.range(3).select(F.col("id").alias("status"))
    return statuses.join(wide, "status", "left").select("status", *[F.col(f"`{b}`") for b in AGE_BANDS])


def _band_sql(band: str) -> str:
    return (f"(SELECT round_even(CASE s.status WHEN 0 THEN s0 WHEN 1 THEN s1 ELSE s2 END / n * 100, 2) "
            f"FROM b WHERE agegroup = '{band}') AS \"{band}\"")


COVERAGE_BY_AGE_GROUP_SQL = f"""
WITH c AS ({PATIENT_DOSE_COUNTS_SQL}),
     b AS (SELECT agegroup, count(*) AS n, count(*) FILTER (WHERE status = 0) AS s0,
                  count(*) FILTER (WHERE status = 1) AS s1, count(*) FILTER (WHERE status = 2) AS s2
           FROM c GROUP BY agegroup),
     s AS (SELECT CAST(range AS BIGINT) AS status FROM range(3))
SELECT s.status, {", ".join(_band_sql(b) for b in AGE_BANDS)} FROM s
"""


def cumulative_doses(reg: Registry) -> DataFrame:
    """Running total of distinct (date, ssno) doses by date."""
    daily = reg.dose_days().groupBy("date").agg(F.count("*").alias("n"))
    return running_total(daily, "date", "n", "total").select("date", "total")


CUMULATIVE_DOSES_SQL = """
SELECT date, CAST(sum(n) OVER (ORDER BY date) AS BIGINT) AS total
FROM (SELECT date, count(*) AS n FROM (SELECT DISTINCT date, ssno FROM vaccinated) GROUP BY date)
"""


def cumulative_first_doses(reg: Registry) -> DataFrame:
    """Running total of people vaccinated at least once, counted on their earliest date."""
    daily = reg.first_dose_days().groupBy("date").agg(F.count("*").alias("n"))
    return running_total(daily, "date", "n", "total").select("date", "total")


CUMULATIVE_FIRST_DOSES_SQL = """
SELECT date, CAST(sum(n) OVER (ORDER BY date) AS BIGINT) AS total
FROM (SELECT date, count(*) AS n FROM (SELECT ssno, min(date) AS date FROM vaccinated GROUP BY ssno) GROUP BY date)
"""


def dose_intervals(reg: Registry) -> DataFrame:
    """Days between each dose day and the same patient's previous one.

    The window is per ssno over distinct dose days, so its size is bounded by
    the number of calendar days, however many rows one ssno has.
    """
    w = Window.partitionBy("ssno").orderBy("date")
    return (reg.dose_days().withColumn("prev_date", F.lag("date").over(w))
            .filter(F.col("prev_date").isNotNull())
            .select("ssno", "date", "prev_date", F.datediff("date", "prev_date").alias("gap_days")))


DOSE_INTERVALS_SQL = """
SELECT ssno, date, prev_date, CAST(date - prev_date AS INTEGER) AS gap_days FROM (
  SELECT ssno, date, lag(date) OVER (PARTITION BY ssno ORDER BY date) AS prev_date
  FROM (SELECT DISTINCT date, ssno FROM vaccinated)) WHERE prev_date IS NOT NULL
"""


def mixed_schedule_patients(reg: Registry) -> DataFrame:
    """Patients whose two earliest typed dose dates carry different vaccine types.

    The typed doses are read once: dates are ranked per patient over distinct
    (date, type) rows, of which a patient has at most a few per calendar day.
    """
    day_types = reg.typed_doses().filter(F.col("ssno").isNotNull()).select("ssno", "date", "type").distinct()
    ranked = day_types.withColumn("_day", F.dense_rank().over(Window.partitionBy("ssno").orderBy("date")))
    first, second = (F.collect_set(F.when(F.col("_day") == day, F.struct("date", "type"))) for day in (1, 2))
    return (ranked.filter(F.col("_day") <= 2).groupBy("ssno").agg(first.alias("_first"), second.alias("_second"))
            .select("ssno", F.inline("_first").alias("date1", "type1"), "_second")
            .select("ssno", "date1", "type1", F.inline("_second").alias("date2", "type2"))
            .filter(F.col("type1") != F.col("type2"))
            .select("ssno", "date1", "type1", "date2", "type2"))


MIXED_SCHEDULE_PATIENTS_SQL = """
WITH t AS (SELECT DISTINCT d.ssno, d.date, b.type
           FROM (SELECT DISTINCT date, station, ssno FROM vaccinated) d
           JOIN (SELECT DISTINCT date, station, batchid FROM vaccination) s ON d.date = s.date AND d.station = s.station
           JOIN (SELECT DISTINCT batchid, type FROM batch) b ON b.batchid = s.batchid),
     r AS (SELECT ssno, date, dense_rank() OVER (PARTITION BY ssno ORDER BY date) AS k FROM (SELECT DISTINCT ssno, date FROM t))
SELECT a.ssno, a.date AS date1, ta.type AS type1, b.date AS date2, tb.type AS type2
FROM r a JOIN r b ON a.ssno = b.ssno AND a.k = 1 AND b.k = 2
JOIN t ta ON ta.ssno = a.ssno AND ta.date = a.date JOIN t tb ON tb.ssno = b.ssno AND tb.date = b.date
WHERE ta.type <> tb.type
"""


def completed_schedules(reg: Registry) -> DataFrame:
    """Per known patient with a typed dose: whether the dose days reach what the first dose's type requires."""
    typed = reg.typed_doses().join(reg["patient"].select("ssno"), "ssno", "left_semi")
    per_patient = typed.groupBy("ssno").agg(F.min(F.struct("date", "type")).alias("_first"),
                                            F.countDistinct("date").alias("received"))
    required = reg["vaccine"].select(F.col("id").alias("first_type"), F.col("doses").alias("required"))
    return (per_patient.select("ssno", F.col("_first.type").alias("first_type"), "received")
            .join(required, "first_type", "left")
            .select("ssno", "first_type", "required", "received",
                    (F.col("received") >= F.col("required")).alias("complete")))


COMPLETED_SCHEDULES_SQL = """
WITH t AS (SELECT d.ssno, d.date, b.type
           FROM (SELECT DISTINCT date, station, ssno FROM vaccinated) d
           JOIN (SELECT DISTINCT date, station, batchid FROM vaccination) s ON d.date = s.date AND d.station = s.station
           JOIN (SELECT DISTINCT batchid, type FROM batch) b ON b.batchid = s.batchid
           WHERE d.ssno IN (SELECT ssno FROM patient)),
     p AS (SELECT ssno, arg_min(type, (date, type)) AS first_type, count(DISTINCT date) AS received FROM t GROUP BY ssno)
SELECT p.ssno, p.first_type, v.doses AS required, p.received, p.received >= v.doses AS complete
FROM p LEFT JOIN vaccine v ON v.id = p.first_type
"""


def second_dose_uptake_by_cohort(reg: Registry) -> DataFrame:
    """Per month of first dose: people, how many had another dose 21 to 84 days later, and any later dose."""
    w = Window.partitionBy("ssno")
    days = reg.dose_days().withColumn("first", F.min("date").over(w))
    gap = F.datediff("date", "first")
    per_person = days.groupBy("ssno", "first").agg(
        F.max(F.when(gap.between(21, 84), 1).otherwise(0)).alias("in12"),
        F.max(F.when(gap > 0, 1).otherwise(0)).alias("later"))
    return (per_person.groupBy(F.trunc("first", "month").alias("cohort"))
            .agg(F.count("*").alias("people"), F.sum("in12").cast("long").alias("second_in_12w"),
                 F.sum("later").cast("long").alias("any_second"))
            .withColumn("share", F.col("second_in_12w") / F.col("people")))


SECOND_DOSE_UPTAKE_BY_COHORT_SQL = """
WITH d AS (SELECT DISTINCT date, ssno FROM vaccinated),
     f AS (SELECT ssno, min(date) AS first FROM d GROUP BY ssno),
     p AS (SELECT f.ssno, f.first,
                  max(CASE WHEN d.date - f.first BETWEEN 21 AND 84 THEN 1 ELSE 0 END) AS in12,
                  max(CASE WHEN d.date > f.first THEN 1 ELSE 0 END) AS later
           FROM f JOIN d ON d.ssno = f.ssno GROUP BY f.ssno, f.first)
SELECT CAST(date_trunc('month', first) AS DATE) AS cohort, count(*) AS people,
       CAST(sum(in12) AS BIGINT) AS second_in_12w, CAST(sum(later) AS BIGINT) AS any_second,
       sum(in12) / count(*) AS share
FROM p GROUP BY 1
"""


def daily_programme_summary(reg: Registry) -> DataFrame:
    """One row per day with doses or usable diagnoses: daily counts and running totals."""
    doses = reg.dose_days().groupBy("date").agg(F.count("*").alias("doses"))
    firsts = (reg.dose_days().groupBy("ssno").agg(F.min("date").alias("date"))
              .groupBy("date").agg(F.count("*").alias("first_doses")))
    critical = reg.critical_symptoms().select(F.col("name").alias("symptom"), F.lit(1).alias("_crit"))
    diag = (reg.diagnoses().join(critical, "symptom", "left").groupBy("date")
            .agg(F.count("*").alias("diagnoses"), F.count("_crit").alias("critical")))
    days = doses.join(firsts, "date", "full").join(diag, "date", "full")
    filled = days.select("date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                   for c in ("doses", "first_doses", "diagnoses", "critical")])
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("date", "doses", "first_doses", F.sum("doses").over(w).alias("total_doses"),
                         F.sum("first_doses").over(w).alias("total_people"), "diagnoses", "critical")


def doses_by_city(reg: Registry) -> DataFrame:
    """Doses and distinct people per city, the city being the last word of the station address."""
    cities = reg["vaccstation"].select(F.col("name").alias("station"), city_of("address").alias("city"))
    return (reg.doses().join(cities, "station").groupBy("city")
            .agg(F.count("*").alias("doses"), F.countDistinct("ssno").alias("people")))


DOSES_BY_CITY_SQL = r"""
SELECT upper(regexp_extract(trim(s.address), '(\S+)$', 1)) AS city, count(*) AS doses, count(DISTINCT d.ssno) AS people
FROM (SELECT DISTINCT date, station, ssno FROM vaccinated) d JOIN vaccstation s ON s.name = d.station GROUP BY 1
"""


def station_daily_throughput(reg: Registry) -> DataFrame:
    """Doses per (station, date) and the trailing seven-day average, empty days counting as zero.

    The window is per station over one row per dose day, so it is bounded by
    the calendar, not by the station's share of the doses.
    """
    daily = reg["vaccinated"].distinct().groupBy("station", "date").agg(F.count("*").alias("doses"))
    w = Window.partitionBy("station").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.select("station", "date", "doses", (F.sum("doses").over(w) / 7.0).alias("avg7"))


STATION_DAILY_THROUGHPUT_SQL = """
WITH d AS (SELECT station, date, count(*) AS doses FROM (SELECT DISTINCT * FROM vaccinated) GROUP BY 1, 2)
SELECT station, date, doses,
       sum(doses) OVER (PARTITION BY station ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0
       AS avg7
FROM d
"""

DAILY_PROGRAMME_SUMMARY_SQL = r"""
WITH d AS (SELECT DISTINCT date, ssno FROM vaccinated),
     a AS (SELECT date, count(*) AS doses FROM d GROUP BY date),
     f AS (SELECT date, count(*) AS first_doses FROM (SELECT ssno, min(date) AS date FROM d GROUP BY ssno) GROUP BY date),
     g AS (SELECT DISTINCT ssno, symptom, date FROM (
             SELECT ssno, symptom, CAST(try_strptime(regexp_extract(date, '^(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) AS date
             FROM diagnosis) WHERE date IS NOT NULL),
     x AS (SELECT date, count(*) AS diagnoses,
                  count(*) FILTER (WHERE symptom IN (SELECT name FROM symptom WHERE criticality = 1)) AS critical
           FROM g GROUP BY date),
     j AS (SELECT date, CAST(coalesce(doses, 0) AS BIGINT) AS doses, CAST(coalesce(first_doses, 0) AS BIGINT) AS first_doses,
                  CAST(coalesce(diagnoses, 0) AS BIGINT) AS diagnoses, CAST(coalesce(critical, 0) AS BIGINT) AS critical
           FROM a FULL OUTER JOIN f USING (date) FULL OUTER JOIN x USING (date))
SELECT date, doses, first_doses, CAST(sum(doses) OVER (ORDER BY date) AS BIGINT) AS total_doses,
       CAST(sum(first_doses) OVER (ORDER BY date) AS BIGINT) AS total_people, diagnoses, critical
FROM j
"""


def patient_dose_pairs(reg: Registry) -> DataFrame:
    """Every earlier/later pair of a patient's typed doses; a dose with no later one pairs with NULLs.

    The pairs are the result, so they are formed; the join is on ssno with the
    date order as its residual condition. Both sides of the join keep only
    doses with a patient code, so they share one plan and the distinct doses
    are shuffled once; doses without a code are lone rows, added apart.
    """
    typed = reg.typed_doses()
    a = typed.filter(F.col("ssno").isNotNull()).select(
        F.col("ssno").alias("patientssno"), F.col("date").alias("date1"), F.col("type").alias("vaccinetype1"))
    b = typed.filter(F.col("ssno").isNotNull()).select(
        F.col("ssno").alias("_s2"), F.col("date").alias("date2"), F.col("type").alias("vaccinetype2"))
    lone = typed.filter(F.col("ssno").isNull()).select(
        F.col("ssno").alias("patientssno"), F.col("date").alias("date1"), F.col("type").alias("vaccinetype1"),
        F.lit(None).cast("date").alias("date2"), F.lit(None).cast("string").alias("vaccinetype2"))
    pairs = (a.join(b, (a["patientssno"] == b["_s2"]) & (b["date2"] > a["date1"]), "left")
             .select("patientssno", "date1", "vaccinetype1", "date2", "vaccinetype2"))
    return pairs.unionByName(lone)


PATIENT_DOSE_PAIRS_SQL = """
WITH t AS (SELECT d.ssno, d.date, b.type
           FROM (SELECT DISTINCT date, station, ssno FROM vaccinated) d
           JOIN (SELECT DISTINCT date, station, batchid FROM vaccination) s ON d.date = s.date AND d.station = s.station
           JOIN (SELECT DISTINCT batchid, type FROM batch) b ON b.batchid = s.batchid)
SELECT a.ssno AS patientssno, a.date AS date1, a.type AS vaccinetype1, b.date AS date2, b.type AS vaccinetype2
FROM t a LEFT JOIN t b ON a.ssno = b.ssno AND b.date > a.date
"""
