"""Safety signals: symptoms more frequent after doses than before, suspect batches, and counts kept up to date."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from immunolytics.functions import parse_date
from immunolytics.plans.safety import (CLEAN_DIAGNOSES_SQL, DOSES_BY_TYPE_SQL, POST_DOSE_SYMPTOM_COUNTS_SQL,
                                       TYPED_DOSES_SQL, doses_by_type, followed_within, later_diagnosis_counts)
from immunolytics.registry import Registry
from immunolytics.session import ship_package
from immunolytics.sources.sinks import replace_table, write_load

DEFAULT_CUTOFF = dt.datetime(2022, 1, 1)


def before_after_risk(reg: Registry, days: int = 14) -> DataFrame:
    """Diagnoses 1 to ``days`` days after a dose against those as long before it, per vaccine type and symptom.

    Only doses count whose person has no other dose day within 2 x ``days`` days,
    so each diagnosis lies near one dose at most. ``ratio`` is after / before and
    ``low`` the lower end of its 95% interval. Diagnoses meet doses in spans of
    dates as long as one comparison, never with all records of a person.
    """
    by_date = Window.partitionBy("ssno").orderBy("date")
    apart = [F.coalesce(F.datediff("date", F.lag("date").over(by_date)), F.lit(2 * days + 1)),
             F.coalesce(F.datediff(F.lead("date").over(by_date), "date"), F.lit(2 * days + 1))]
    alone = reg.dose_days().withColumn("gap", F.least(*apart)).filter(F.col("gap") > 2 * days).select("ssno", "date")
    doses = reg.typed_doses().select("ssno", "date", "type").distinct().join(alone, ["ssno", "date"])
    span, day = 2 * days + 1, F.unix_date("date")
    doses = doses.select("ssno", "type", day.alias("dose"), F.explode(F.array_distinct(F.array(
        F.floor((day - days) / span), F.floor((day + days) / span)))).alias("span"))
    diagnoses = reg.diagnoses().select("ssno", "symptom", day.alias("day"), F.floor(day / span).alias("span"))
    later = F.col("day") - F.col("dose")
    counts = (doses.join(diagnoses, ["ssno", "span"]).filter((F.abs(later) <= days) & (later != 0))
              .groupBy("type", "symptom").agg(F.count_if(later > 0).alias("after"), F.count_if(later < 0).alias("before")))
    ratio = F.when(F.col("before") > 0, F.col("after") / F.col("before"))
    low = F.when((F.col("after") > 0) & (F.col("before") > 0), ratio * F.exp(-1.96 * F.sqrt(1 / F.col("after") + 1 / F.col("before"))))
    return counts.select("type", "symptom", "after", "before", ratio.alias("ratio"), low.alias("low"))


BEFORE_AFTER_RISK_SQL = f"""
WITH v AS (SELECT DISTINCT ssno, date FROM vaccinated),
     t AS (SELECT DISTINCT ssno, date, type FROM ({TYPED_DOSES_SQL}) t WHERE NOT EXISTS (
             SELECT 1 FROM v WHERE v.ssno = t.ssno AND v.date <> t.date AND abs(v.date - t.date) <= 28)),
     c AS (SELECT t.type, g.symptom, count(*) FILTER (WHERE g.date > t.date) AS after, count(*) FILTER (WHERE g.date < t.date) AS before
           FROM t JOIN ({CLEAN_DIAGNOSES_SQL}) g ON g.ssno = t.ssno AND g.date <> t.date AND abs(g.date - t.date) <= 14 GROUP BY 1, 2)
SELECT type, symptom, after, before, CASE WHEN before > 0 THEN after / before END AS ratio,
       CASE WHEN before > 0 AND after > 0 THEN after / before * exp(-1.96 * sqrt(1 / after + 1 / before)) END AS low
FROM c
"""


@F.pandas_udf(DoubleType())
def _poisson_at_least(n: pd.Series, mean: pd.Series) -> pd.Series:
    """Chance that a Poisson distributed number with this mean is at least ``n``."""
    def tail(k: int, m: float) -> float:
        # Sum whichever side has falling terms, starting at its largest one.
        def term(i: int) -> float:
            return math.exp(i * math.log(m) - m - math.lgamma(i + 1))
        above = k > m
        total, i = 0.0, k if above else k - 1
        part = term(i)
        while part > total * 1e-17 and i >= 0:
            total += part
            part *= m / (i + 1) if above else i / m
            i += 1 if above else -1
        return min(total, 1.0) if above else max(1 - total, 0.0)
    return pd.Series([tail(int(k), float(m)) for k, m in zip(n, mean)], dtype=float)


def recall_suspect_batches(reg: Registry, recall: str, days: int = 14, level: float = 0.01) -> DataFrame:
    """Batches with more critical diagnoses within ``days`` days of a dose than their vaccine type explains.

    A dose followed by a critical diagnosis is a case. ``expected`` applies the
    share of cases of the type to the batch's doses, and ``p`` is the chance of so
    many cases by accident. Below ``level`` the batch is suspect, and everyone dosed
    from it is written to the table at ``recall`` with date and station.
    """
    ship_package(reg.spark)
    typed = reg.typed_doses().filter("type IS NOT NULL").select("ssno", "date", "batchid", "type")
    # Doses without a patient code are never a case. Kept apart, they leave both uses of the others with one plan,
    # so that those are shuffled once.
    doses, uncoded = typed.filter("ssno IS NOT NULL").distinct(), typed.filter("ssno IS NULL").distinct()
    critical = reg.diagnoses().join(reg.critical_symptoms().withColumnRenamed("name", "symptom"), "symptom", "left_semi")
    ill = followed_within(doses, critical, days, carry=["batchid", "type"]).drop("symptom").distinct()
    batches = (doses.unionByName(uncoded).groupBy("batchid", "type").agg(F.count("*").alias("doses"))
               .join(ill.groupBy("batchid", "type").agg(F.count("*").alias("cases")), ["batchid", "type"], "left")
               .fillna(0, "cases"))
    types = batches.groupBy("type").agg(F.sum("doses").alias("all_doses"), F.sum("cases").alias("all_cases"))
    expected = F.col("doses") * F.col("all_cases") / F.col("all_doses")
    judged = (batches.filter("cases > 0").join(types, "type").withColumn("expected", expected)
              .withColumn("chance", _poisson_at_least("cases", "expected"))
              .select("batchid", "type", "doses", "cases", "expected", F.round("chance", 6).alias("p"), (F.col("chance") < level).alias("suspect")))
    judged = replace_table(judged, f"{recall}_batches")
    suspect = judged.filter("suspect").select("batchid").distinct()
    # Only doses of sessions with a suspect batch go through the matching of doses to batches.
    sessions = reg.session_types().join(suspect, "batchid", "left_semi").select("date", "station")
    given = reg["vaccinated"].join(sessions, ["date", "station"], "left_semi")
    typed = Registry(reg.spark, {"vaccinated": given, "vaccination": reg["vaccination"], "batch": reg["batch"]}).typed_doses()
    replace_table(typed.join(suspect, "batchid", "left_semi").select("ssno", "date", "station", "batchid").distinct(), recall)
    return judged


def _new_only(frame: DataFrame, known: DataFrame) -> DataFrame:
    return frame.join(known, frame.columns, "left_anti")


def refresh_symptom_counts(reg: Registry, table: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Symptom counts after doses, stored once for records entered before ``cutoff`` and then extended by the later ones.

    Each update is a load of its own in ``table``: the pairs of new doses with all
    diagnoses, and of old doses with new diagnoses. Old pairs are not counted
    again, and of the old records only those of people with new ones are read on.
    An update that is repeated replaces its own load. Returns the count before and
    after, and the rate per dose of the type.
    """
    early = F.col("entered_at") < F.lit(cutoff)
    given = reg["vaccinated"].filter("date IS NOT NULL AND station IS NOT NULL")
    found = reg["diagnosis"].withColumn("date", parse_date(F.col("date"))).filter("date IS NOT NULL")

    def doses_of(records: DataFrame, people: DataFrame) -> DataFrame:
        """Distinct doses of people with a diagnosis in ``people``; the doses of all others add nothing to the counts."""
        return records.join(people.select("ssno").distinct(), "ssno", "left_semi").select("date", "station", "ssno").distinct()

    old_doses, old_found = doses_of(given.filter(early), found), found.filter(early).select("ssno", "symptom", "date").distinct()
    new_doses = _new_only(doses_of(given.filter(~early), found), old_doses)
    new_found = _new_only(found.filter(~early).select("ssno", "symptom", "date").distinct(), old_found)

    def typed(frame: DataFrame) -> DataFrame:
        return frame.join(reg.session_types(), ["date", "station"])

    write_load(later_diagnosis_counts(typed(old_doses), old_found), table, "initial")
    known = old_found.join(new_doses.select("ssno").distinct(), "ssno", "left_semi")
    before = doses_of(given.filter(early), new_found)
    added = (later_diagnosis_counts(typed(new_doses), known.unionByName(new_found))
             .unionByName(later_diagnosis_counts(typed(before), new_found)).groupBy("type", "symptom").agg(F.sum("count").alias("count")))
    write_load(added, table, f"from-{cutoff:%Y%m%dT%H%M%S}")
    stored = reg.spark.read.schema("type string, symptom string, count bigint, _load string").parquet(table)
    first = F.coalesce(F.sum(F.when(F.col("_load") == "initial", F.col("count"))), F.lit(0))
    total = stored.groupBy("type", "symptom").agg(first.alias("before"), F.sum("count").alias("count"))
    given = doses_by_type(reg).withColumnRenamed("count", "given")
    return total.join(given, "type").select("type", "symptom", "before", "count", (F.col("count") / F.col("given")).alias("rate"))


REFRESH_SYMPTOM_COUNTS_SQL = f"""
WITH a AS ({POST_DOSE_SYMPTOM_COUNTS_SQL}), d AS ({DOSES_BY_TYPE_SQL}),
     v AS (SELECT * FROM vaccinated WHERE entered_at < TIMESTAMP '2022-01-01 00:00:00'),
     g AS (SELECT * FROM diagnosis WHERE entered_at < TIMESTAMP '2022-01-01 00:00:00'),
     b AS ({POST_DOSE_SYMPTOM_COUNTS_SQL.replace("FROM vaccinated", "FROM v").replace("FROM diagnosis", "FROM g")})
SELECT a.type, a.symptom, coalesce(b.count, 0) AS before, a.count, a.count / d.count AS rate
FROM a JOIN d ON d.type = a.type LEFT JOIN b ON b.type = a.type AND b.symptom = a.symptom
"""
