"""People behind the records: one record per person, mistyped codes, and who is protected when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.functions import age_band, age_years
from immunolytics.plans.coverage import DEFAULT_AS_OF
from immunolytics.registry import Registry
from immunolytics.sources.sinks import replace_table


def merged_patients(patients: DataFrame) -> DataFrame:
    """One record per ssno: each attribute on which all of its rows agree, NULL where they differ.

    Spaces around names and genders are ignored, and so is case; of several
    spellings of a name the last in binary order stands, which prefers
    'Aino Tervo' to 'AINO TERVO'. ``records`` counts the rows, ``conflict`` tells
    whether any attribute differs. All of it is minima and maxima, so the order of
    rows has no effect and a code with very many rows is combined before the shuffle.
    """
    gender = F.upper(F.trim("gender"))
    seen = patients.select("ssno", F.trim("name").alias("name"), "dob", F.when(gender.isin("M", "F"), gender).alias("gender"))
    per_person = seen.groupBy("ssno").agg(
        F.max("name").alias("spelled"), F.min(F.lower("name")).alias("name_lo"), F.max(F.lower("name")).alias("name_hi"),
        F.min("dob").alias("dob_lo"), F.max("dob").alias("dob_hi"),
        F.min("gender").alias("gender_lo"), F.max("gender").alias("gender_hi"), F.count("*").alias("records"))
    agreed = {c: F.col(f"{c}_lo") == F.col(f"{c}_hi") for c in ("name", "dob", "gender")}
    conflict = F.coalesce(~agreed["name"], F.lit(False)) | F.coalesce(~agreed["dob"], F.lit(False)) | F.coalesce(~agreed["gender"], F.lit(False))
    return per_person.select("ssno", F.when(agreed["name"], F.col("spelled")).alias("name"), F.when(agreed["dob"], F.col("dob_lo")).alias("dob"),
                             F.when(agreed["gender"], F.col("gender_lo")).alias("gender"), "records", conflict.alias("conflict"))


def merge_patient_records(reg: Registry, review: str) -> DataFrame:
    """One record per person; the rows of people whose rows disagree are written unchanged to the table at ``review``."""
    merged = merged_patients(reg["patient"])
    replace_table(reg["patient"].join(merged.filter("conflict").select("ssno"), "ssno", "left_semi").select(*reg["patient"].columns), review)
    return merged


MERGE_PATIENT_RECORDS_SQL = """
WITH p AS (SELECT ssno, trim(name, ' ') AS name, dob,
                  CASE WHEN upper(trim(gender, ' ')) IN ('M', 'F') THEN upper(trim(gender, ' ')) END AS gender FROM patient)
SELECT ssno, CASE WHEN count(DISTINCT lower(name)) = 1 THEN max(name) END AS name,
       CASE WHEN count(DISTINCT dob) = 1 THEN max(dob) END AS dob,
       CASE WHEN count(DISTINCT gender) = 1 THEN max(gender) END AS gender, count(*) AS records,
       count(DISTINCT lower(name)) > 1 OR count(DISTINCT dob) > 1 OR count(DISTINCT gender) > 1 AS conflict
FROM p GROUP BY ssno
"""


def protected_people_by_day(reg: Registry, days: int = 180, as_of=DEFAULT_AS_OF) -> DataFrame:
    """People per day and age band whom a dose of the last ``days`` days protects, also after the last dose.

    Each dose day counts until protection ends or the person's next dose begins,
    so nobody counts twice. Starts and ends are summed per date, and only the sums,
    at most one per date and band, are run through.
    """
    following = F.lead("date").over(Window.partitionBy("ssno").orderBy("date"))
    until = F.least(F.date_add("date", days), F.coalesce(following, F.date_add("date", days)))
    spans = reg.dose_days().withColumn("until", until)
    bands = merged_patients(reg["patient"]).select("ssno", age_band(age_years("dob", as_of)).alias("agegroup"))
    changes = (spans.join(bands, "ssno", "left")
               .select("agegroup", F.explode(F.array(F.struct(F.col("date"), F.lit(1).alias("n")), F.struct(F.col("until").alias("date"), F.lit(-1).alias("n")))).alias("c"))
               .groupBy("agegroup", "c.date").agg(F.sum("c.n").alias("n")))
    by_date = Window.partitionBy("agegroup").orderBy("date")
    levels = (changes.withColumn("people", F.sum("n").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("next", F.lead("date").over(by_date)).filter("people > 0"))
    return levels.select(F.explode(F.sequence("date", F.date_sub("next", 1))).alias("date"), "agegroup", "people")


PROTECTED_PEOPLE_BY_DAY_SQL = f"""
WITH m AS ({MERGE_PATIENT_RECORDS_SQL}),
     a AS (SELECT ssno, date_diff('year', dob, DATE '2022-05-28')
                  - CASE WHEN strftime(dob, '%m%d') > '0528' THEN 1 ELSE 0 END AS age FROM m),
     d AS (SELECT DISTINCT ssno, CAST(unnest(generate_series(date, date + 179, INTERVAL 1 DAY)) AS DATE) AS date
           FROM (SELECT DISTINCT ssno, date FROM vaccinated))
SELECT d.date, CASE WHEN age < 10 THEN '0-9' WHEN age < 20 THEN '10-19' WHEN age < 40 THEN '20-39'
                    WHEN age < 60 THEN '40-59' WHEN age >= 60 THEN '60+' END AS agegroup, count(*) AS people
FROM d LEFT JOIN a ON a.ssno = d.ssno GROUP BY 1, 2
"""


def _pieces(code: str) -> list:
    """A code without its first, second or last third: what it shares with any code that differs in one place."""
    length = F.length(code)
    a, b = F.floor(length / 3).cast("int"), F.floor(length * 2 / 3).cast("int")
    return F.explode(F.array(*[F.struct(length.alias("length"), F.lit(i).alias("cut"), rest.alias("rest")) for i, rest in enumerate((
        F.substring(code, a + 1, length), F.concat(F.substring(code, F.lit(1), a), F.substring(code, b + 1, length)),
        F.substring(code, F.lit(1), b)))]))


def codes_one_apart(codes: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (``ssno`` of ``codes``, ``candidate`` of ``known``) of equal length that differ in exactly one place.

    Such codes agree in two of three parts, so they meet in one join on these and
    nothing is compared with all codes. Both frames hold distinct values.
    """
    left = codes.select("ssno", _pieces("ssno").alias("p")).select("ssno", "p.*")
    right = known.select(F.col("ssno").alias("candidate"), _pieces("ssno").alias("p")).select("candidate", "p.*")
    places = F.aggregate(F.sequence(F.lit(1), F.greatest("length", F.lit(1))), F.lit(0),
                         lambda n, i: n + (F.substring("ssno", i, F.lit(1)) != F.substring("candidate", i, F.lit(1))).cast("int"))
    return left.join(right, ["length", "cut", "rest"]).filter(places == 1).select("ssno", "candidate")


def repair_person_codes(reg: Registry, target: str) -> DataFrame:
    """For every code of doses and diagnoses that no patient has: its records, and the patient code that is one character off.

    Writes to ``target`` the tables ``vaccinated`` and ``diagnosis`` with codes
    corrected where exactly one patient comes into question, and under
    ``review/`` the rows whose code stays unknown.
    """
    patients = reg["patient"].select("ssno").distinct()
    tables = {"vaccinated": "doses", "diagnosis": "diagnoses"}
    counts = [reg[t].groupBy("ssno").agg(F.count("*").alias(n)).join(patients, "ssno", "left_anti") for t, n in tables.items()]
    unknown = counts[0].join(counts[1], "ssno", "full").fillna(0, list(tables.values()))
    pairs = codes_one_apart(unknown.select("ssno"), patients).groupBy("ssno").agg(F.count("*").alias("candidates"), F.min("candidate").alias("match"))
    found = (unknown.join(pairs, "ssno", "left").withColumn("candidates", F.coalesce("candidates", F.lit(0)))
             .select("ssno", "doses", "diagnoses", "candidates", F.when(F.col("candidates") == 1, F.col("match")).alias("match")))
    found = replace_table(found, f"{target}/codes")
    for table in tables:
        columns = reg[table].columns
        checked = reg[table].join(found.select("ssno", "match", F.lit(True).alias("strange")), "ssno", "left")
        replace_table(checked.withColumn("ssno", F.coalesce("match", "ssno")).filter("match IS NOT NULL OR strange IS NULL").select(*columns), f"{target}/{table}")
        replace_table(checked.filter("strange AND match IS NULL").select(*columns), f"{target}/review/{table}")
    return found


REPAIR_PERSON_CODES_SQL = """
WITH p AS (SELECT DISTINCT ssno FROM patient),
     u AS (SELECT ssno, sum(d) AS doses, sum(g) AS diagnoses FROM (
             SELECT ssno, 1 AS d, 0 AS g FROM vaccinated UNION ALL SELECT ssno, 0, 1 FROM diagnosis)
           WHERE ssno NOT IN (SELECT ssno FROM p) GROUP BY ssno),
     c AS (SELECT u.ssno, count(*) AS n, min(p.ssno) AS m FROM u JOIN p ON length(u.ssno) = length(p.ssno)
             AND hamming(u.ssno, p.ssno) = 1 GROUP BY u.ssno)
SELECT u.ssno, CAST(doses AS BIGINT) AS doses, CAST(diagnoses AS BIGINT) AS diagnoses, coalesce(c.n, 0) AS candidates,
       CASE WHEN c.n = 1 THEN c.m END AS match
FROM u LEFT JOIN c ON c.ssno = u.ssno
"""
