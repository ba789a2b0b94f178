"""Data quality: constraint checks over the raw tables, cleaning, and the validated load.

The checks are declared once in `immunolytics.schema` and each one is a single
pass per table: a grouped count (map-side combined) or an anti-join of
pre-aggregated child values against distinct parent keys. All checks of a
kind are unioned into one frame, so a whole report is one Spark job.
"""

from __future__ import annotations

import datetime
import json
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immunolytics.functions import concat_range, parse_date
from immunolytics.registry import Registry
from immunolytics.schema import (DOMAINS, FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS, REQUIRED, STORED_SCHEMAS,
                                 TABLES, UNIQUE)

Tables = Mapping[str, DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Cleaning and conforming ------------------------------------------------------

def split_diagnoses(diagnosis: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw diagnosis rows split into (usable rows with a real date, unusable rows unchanged)."""
    parsed = diagnosis.withColumn("_parsed", parse_date(F.col("date")))
    kept = parsed.filter(F.col("_parsed").isNotNull()).withColumn("date", F.col("_parsed")).drop("_parsed")
    rejected = parsed.filter(F.col("_parsed").isNull()).drop("_parsed")
    return kept, rejected


def clean_diagnosis_dates(reg: Registry) -> DataFrame:
    """Distinct usable (ssno, symptom, parsed date); spelling variants of one date collapse."""
    kept, _ = split_diagnoses(reg["diagnosis"])
    return kept.select("ssno", "symptom", "date").distinct()


CLEAN_DIAGNOSIS_DATES_SQL = r"""
SELECT DISTINCT ssno, symptom, date FROM (
  SELECT ssno, symptom,
         CAST(try_strptime(regexp_extract(date, '^(\d{4}-\d{1,2}-\d{1,2})', 1), '%Y-%m-%d') AS DATE) AS date
  FROM diagnosis) WHERE date IS NOT NULL
"""


def conform_vaccine_types(reg: Registry) -> DataFrame:
    """The stored vaccine table: the storage range packed as 'tempmin:tempmax' text."""
    return reg["vaccine"].select("id", "name", "doses", concat_range("tempmin", "tempmax").alias("criticaltemp"))


CONFORM_VACCINE_TYPES_SQL = """
SELECT id, name, doses, CAST(tempmin AS VARCHAR) || ':' || CAST(tempmax AS VARCHAR) AS criticaltemp FROM vaccine
"""


def conform(tables: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Raw tables shaped as the stored tables, plus the diagnosis rows set aside for unusable dates."""
    out = {name: tables[name] for name in TABLES}
    out["vaccine"] = tables["vaccine"].select("id", "name", "doses",
                                              concat_range("tempmin", "tempmax").alias("criticaltemp"))
    kept, rejected = split_diagnoses(tables["diagnosis"])
    out["diagnosis"] = kept.select("ssno", "symptom", "date")
    return out, rejected


# Checks -----------------------------------------------------------------------

def _key_text(cols: tuple[str, ...]):
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return F.when(~any_null, F.concat_ws("|", *[F.col(c).cast("string") for c in cols]))


def primary_key_detail(tables: Tables) -> DataFrame:
    """(tbl, key_value, n) for key values held by two or more rows, and NULL-key rows per table."""
    parts = [tables[t].select(F.lit(t).alias("tbl"), _key_text(PRIMARY_KEYS[t]).alias("key_value"))
             for t in TABLES]
    counted = _union(parts).groupBy("tbl", "key_value").agg(F.count("*").alias("n"))
    return counted.filter(F.col("key_value").isNull() | (F.col("n") >= 2))


def check_primary_keys(reg: Registry) -> DataFrame:
    """Key values that repeat, exact repeats included, and rows with a NULL key part.

    Diagnosis keys use the parsed date, and rows with unusable dates are left out.
    """
    tables = {t: reg[t] for t in TABLES}
    tables["diagnosis"] = split_diagnoses(reg["diagnosis"])[0]
    return primary_key_detail(tables)


def unique_detail(tables: Tables) -> DataFrame:
    table, (col,) = "vaccstation", UNIQUE["vaccstation"]
    return (tables[table].filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n"))
            .filter(F.col("n") >= 2))


def check_unique_phone(reg: Registry) -> DataFrame:
    """Station phone numbers used by more than one station row; NULL phones are ignored."""
    return unique_detail(reg)


CHECK_UNIQUE_PHONE_SQL = """
SELECT phone, count(*) AS n FROM vaccstation WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) >= 2
"""


def foreign_key_detail(tables: Tables) -> DataFrame:
    """(tbl, col, value, n): non-null references matching no parent key, with their row counts.

    Child values are counted before the anti-join, so each distinct value
    meets the parent keys once, however many rows carry it.
    """
    parts = []
    for child, col, parent, key in FOREIGN_KEYS:
        values = tables[child].filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")) \
            .agg(F.count("*").alias("n"))
        keys = tables[parent].select(F.col(key).alias("value")).distinct()
        parts.append(values.join(keys, "value", "left_anti")
                     .select(F.lit(child).alias("tbl"), F.lit(col).alias("col"),
                             F.col("value").cast("string").alias("value"), "n"))
    return _union(parts)


def check_foreign_keys(reg: Registry) -> DataFrame:
    """Non-null references that match no parent key exactly; n counts the child rows."""
    return foreign_key_detail(reg)


def _required_columns(table: str, df: DataFrame) -> list[str]:
    cols = [c for c in (*PRIMARY_KEYS[table], *REQUIRED[table]) if c in df.columns]
    if "criticaltemp" in df.columns:
        cols.append("criticaltemp")
    return cols


def _summary_rows(df: DataFrame, rows: list[Column]) -> DataFrame:
    """The structs ``rows`` of aggregates over the whole of ``df``, one row each.

    They are read as a scalar subquery: checks of one report that summarize the
    same table are merged by the optimizer and share one pass over it.
    """
    return df.sparkSession.range(1).select(F.inline(df.agg(F.array(*rows)).scalar()))


def not_null_detail(tables: Tables) -> DataFrame:
    """(tbl, col, n) for required columns with at least one NULL; one aggregate pass per table."""
    parts = []
    for t in TABLES:
        df = tables[t]
        cols = _required_columns(t, df)
        parts.append(_summary_rows(df, [F.struct(
            F.lit(t).alias("tbl"), F.lit(c).alias("col"), F.count_if(F.col(c).isNull()).alias("n")) for c in cols]))
    return _union(parts).filter(F.col("n") > 0)


def check_not_null(reg: Registry) -> DataFrame:
    """Null counts of key and required columns in the raw tables; empty text is not NULL."""
    return not_null_detail(reg)


def domain_detail(tables: Tables) -> DataFrame:
    """(tbl, col, value, n) for values outside the declared sets; NULL passes."""
    parts = []
    for t, col, allowed in DOMAINS:
        bad = tables[t].filter(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
        parts.append(bad.groupBy(F.col(col).cast("string").alias("value")).agg(F.count("*").alias("n"))
                     .select(F.lit(t).alias("tbl"), F.lit(col).alias("col"), "value", "n"))
    return _union(parts)


def check_domains(reg: Registry) -> DataFrame:
    """Rows breaking the value checks, compared exactly (case and spaces matter)."""
    return domain_detail(reg)


def length_detail(tables: Tables, limits: Mapping[str, Mapping[str, int]] = MAX_LENGTHS) -> DataFrame:
    """(tbl, col, n, max_len) for text columns holding values longer than declared."""
    parts = []
    for t in TABLES:
        df = tables[t]
        cols = {c: n for c, n in limits.get(t, {}).items()
                if c in df.columns and isinstance(df.schema[c].dataType, T.StringType)}
        if not cols:
            continue
        parts.append(_summary_rows(df, [F.struct(
            F.lit(t).alias("tbl"), F.lit(c).alias("col"), F.count_if(F.length(c) > limit).alias("n"),
            F.max(F.length(c)).cast("int").alias("max_len")) for c, limit in cols.items()]))
    return _union(parts).filter(F.col("n") > 0)


def check_lengths(reg: Registry) -> DataFrame:
    """Text values longer than their declared maximum, counted in characters, trailing spaces included."""
    return length_detail(reg)


def _pk_sql() -> str:
    parts = []
    for t in TABLES:
        cols = PRIMARY_KEYS[t]
        source = t
        if t == "diagnosis":
            source = ("(SELECT ssno, symptom, CAST(try_strptime(regexp_extract(date, '^(\\d{4}-\\d{1,2}-\\d{1,2})', 1), "
                      "'%Y-%m-%d') AS DATE) AS date FROM diagnosis) WHERE date IS NOT NULL")
            source = f"(SELECT * FROM {source})"
        guard = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        text = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        parts.append(f"SELECT '{t}' AS tbl, CASE WHEN {guard} THEN {text} END AS key_value FROM {source}")
    union = "\n  UNION ALL ".join(parts)
    return (f"SELECT tbl, key_value, count(*) AS n FROM (\n  {union}) GROUP BY tbl, key_value\n"
            "HAVING key_value IS NULL OR count(*) >= 2")


CHECK_PRIMARY_KEYS_SQL = _pk_sql()

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS tbl, '{col}' AS col, CAST({col} AS VARCHAR) AS value, count(*) AS n FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {p} WHERE {key} IS NOT NULL) GROUP BY {col}"
    for c, col, p, key in FOREIGN_KEYS)

CHECK_NOT_NULL_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tbl, '{c}' AS col, count(*) FILTER (WHERE {c} IS NULL) AS n FROM {t}"
    for t in TABLES for c in (*PRIMARY_KEYS[t], *REQUIRED[t])) + ") WHERE n > 0"


def _sql_value(v) -> str:
    return f"'{v}'" if isinstance(v, str) else str(v)


CHECK_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tbl, '{col}' AS col, CAST({col} AS VARCHAR) AS value, count(*) AS n FROM {t} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN ({', '.join(_sql_value(v) for v in allowed)}) GROUP BY {col}"
    for t, col, allowed in DOMAINS)

CHECK_LENGTHS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tbl, '{c}' AS col, count(*) FILTER (WHERE length({c}) > {n}) AS n, "
    f"CAST(max(length({c})) AS INTEGER) AS max_len FROM {t}"
    for t in TABLES for c, n in MAX_LENGTHS[t].items()) + ") WHERE n > 0"


# The validated load -----------------------------------------------------------

STORED_LENGTHS = {**MAX_LENGTHS, "vaccine": {**MAX_LENGTHS["vaccine"], "criticaltemp": 20}}

# The growing dated tables are stored in one folder per month, so date filters skip whole folders.
MONTH_PARTITIONED = {"vaccinated": "date", "vaccination": "date", "diagnosis": "date"}


def violation_summary(tables: Tables) -> DataFrame:
    """(tbl, rule, col, n) over conformed tables: rows breaking each rule, n >= 1.

    Under primary_key, every row beyond the first holding a key counts (exact
    repeats included), and so does every row with a NULL key part. Under the other
    rules all rows count that the check reports.
    """
    pk = primary_key_detail(tables).groupBy("tbl").agg(
        F.sum(F.when(F.col("key_value").isNull(), F.col("n")).otherwise(F.col("n") - 1)).alias("n"))
    pk = pk.select("tbl", F.lit("primary_key").alias("rule"),
                   F.element_at(F.create_map(*[x for t in TABLES for x in (F.lit(t), F.lit(",".join(PRIMARY_KEYS[t])))]),
                                F.col("tbl")).alias("col"), F.col("n").cast("long").alias("n"))
    uq = unique_detail(tables).agg(F.sum("n").alias("n")).select(
        F.lit("vaccstation").alias("tbl"), F.lit("unique").alias("rule"), F.lit("phone").alias("col"),
        F.col("n").cast("long").alias("n"))
    fk = foreign_key_detail(tables).groupBy("tbl", "col").agg(F.sum("n").alias("n")) \
        .select("tbl", F.lit("foreign_key").alias("rule"), "col", F.col("n").cast("long").alias("n"))
    nn = not_null_detail(tables).select("tbl", F.lit("not_null").alias("rule"), "col", F.col("n").cast("long"))
    dm = domain_detail(tables).groupBy("tbl", "col").agg(F.sum("n").alias("n")) \
        .select("tbl", F.lit("domain").alias("rule"), "col", F.col("n").cast("long").alias("n"))
    ln = length_detail(tables, STORED_LENGTHS).select("tbl", F.lit("length").alias("rule"), "col",
                                                      F.col("n").cast("long"))
    return _union([pk, uq, fk, nn, dm, ln]).filter(F.col("n") >= 1)


def load_registry(reg: Registry, target: str) -> DataFrame:
    """Conform, clean and validate all twelve tables; write them under ``target`` only when nothing is violated.

    Each run writes into its own new attempt folder and never touches earlier
    ones. Diagnosis rows with unusable dates go to ``<attempt>/rejected/diagnosis``
    and never count as violations. When the summary is empty, all twelve typed
    tables are written to the attempt folder and then published by one small
    manifest file under ``target/_published``: readers see all twelve or none,
    and a rerun after a stop simply publishes a newer attempt. Returns the
    violation summary.
    """
    spark = reg.spark
    attempt = f"{target}/v-{datetime.datetime.now(datetime.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    tables, rejected = conform({t: reg[t] for t in TABLES})
    typed = {t: tables[t].select(*[F.col(f.name).cast(f.dataType) for f in STORED_SCHEMAS[t].fields])
             for t in TABLES}
    rows = violation_summary(typed).collect()  # bounded: at most one row per table, rule and column
    rejected.write.mode("errorifexists").parquet(f"{attempt}/rejected/diagnosis")
    if not rows:
        for t in TABLES:
            if t in MONTH_PARTITIONED:
                (typed[t].withColumn("month", F.trunc(MONTH_PARTITIONED[t], "month")).hint("rebalance", "month").write.mode("errorifexists")
                 .partitionBy("month").parquet(f"{attempt}/{t}"))
            else:
                typed[t].write.mode("errorifexists").parquet(f"{attempt}/{t}")
        manifest = json.dumps({"attempt": attempt, "tables": list(TABLES)})
        spark.createDataFrame([(manifest,)], "value string").coalesce(1).write.mode("errorifexists").text(
            f"{target}/_published/{attempt.rsplit('/', 1)[1]}")
    return spark.createDataFrame([tuple(r) for r in rows], "tbl string, rule string, col string, n bigint")


def published_tables(spark, target: str) -> dict[str, DataFrame]:
    """The tables of the newest attempt published by `load_registry` under ``target``."""
    manifests = [json.loads(r[0]) for r in spark.read.text(f"{target}/_published/*").collect()]
    newest = max(manifests, key=lambda m: m["attempt"])
    return {t: spark.read.parquet(f"{newest['attempt']}/{t}").select(*STORED_SCHEMAS[t].fieldNames())
            for t in newest["tables"]}


def late_dose_records(reg: Registry) -> DataFrame:
    """Dose records entered at or after midnight starting date + 8 days, with the delay in days."""
    v = reg["vaccinated"]
    closes = F.to_timestamp(F.date_add("date", 8)).cast("timestamp_ntz")
    return (v.filter(F.col("entered_at") >= closes)
            .select("date", "station", "ssno", "entered_at",
                    F.datediff(F.to_date("entered_at"), F.col("date")).alias("delay_days")))


LATE_DOSE_RECORDS_SQL = """
SELECT date, station, ssno, entered_at, CAST(CAST(entered_at AS DATE) - date AS INTEGER) AS delay_days
FROM vaccinated WHERE entered_at >= CAST(date + 8 AS TIMESTAMP)
"""
