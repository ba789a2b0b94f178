"""One lasting registry, extended by deliveries of raw tables under all constraints.

Stored tables live in ``<root>/<table>``, one folder per delivery attempt and
outcome. A delivery counts once its entry under ``<root>/_published`` exists, which
is written last and as one small file: readers see all of its tables or none, and
an attempt that stopped half-way is never read.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunolytics.functions import concat_range, parse_date
from immunolytics.registry import Registry
from immunolytics.schema import (DOMAINS, FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS, REQUIRED, STORED_SCHEMAS, TABLES,
                                 UNIQUE)
from immunolytics.sources.sinks import read_table_or_empty

DEFAULT_CUTOFF = dt.datetime(2022, 1, 1)
# Doses are stored without the time at which they were entered.
COLUMNS = {t: [c for c in STORED_SCHEMAS[t].fieldNames() if c != "entered_at"] for t in TABLES}
QUARANTINED = ("invalid", "conflict", "orphan")
# The columns that rows are spread by: part of the key, and for records of people also the reference to
# their large parent table, so that rows move once for combining, key checks and references.
SPREAD_BY = {**PRIMARY_KEYS, "vaccinationshift": ("worker",), "vaccinated": ("ssno",), "diagnosis": ("ssno",)}


def invalid_row(table: str) -> Column:
    """True for raw rows with a missing required value, a value outside its domain, an overlong text or an unusable date."""
    rules = [F.col(c).isNull() for c in (*PRIMARY_KEYS[table], *REQUIRED[table])]
    rules += [F.coalesce(~F.col(c).isin(*allowed), F.lit(False)) for t, c, allowed in DOMAINS if t == table]
    rules += [F.coalesce(F.length(c) > most, F.lit(False)) for c, most in MAX_LENGTHS.get(table, {}).items()]
    if table == "diagnosis":
        rules.append(parse_date(F.col("date")).isNull())
    return reduce(lambda a, b: a | b, rules)


def _conformed(table: str, raw: DataFrame) -> DataFrame:
    """Raw rows in the stored form, equal ones combined: stored columns, ``date_text``, ``invalid`` and ``n``.

    ``date_text`` keeps what was entered as the date of an invalid diagnosis.
    """
    rows = raw.repartition(*SPREAD_BY[table]).withColumn("invalid", invalid_row(table)).withColumn("date_text", F.lit(None).cast("string"))
    if table == "vaccine":
        rows = rows.withColumn("criticaltemp", concat_range("tempmin", "tempmax"))
    if table == "diagnosis":
        rows = rows.withColumn("date_text", F.when(F.col("invalid"), F.col("date"))).withColumn("date", parse_date(F.col("date")))
    return rows.groupBy(*COLUMNS[table], "date_text", "invalid").agg(F.count("*").alias("n"))


def sort_rows(table: str, raw: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct rows of one delivered table with ``outcome`` and ``n``, the number of delivered rows that are equal to it.

    Outcomes, the first that applies: invalid; present (stored before); conflict
    (another valid or stored row has the same key, or unique value); orphan (a
    reference finds no stored row); stored. ``stored`` holds the stored parent
    tables and, unless it has no rows yet, this table, of which only rows that
    share a key with the delivery are compared.
    """
    columns, keys = COLUMNS[table], [list(PRIMARY_KEYS[table]), *([c] for c in UNIQUE.get(table, ()))]
    rows = _conformed(table, raw).withColumn("present", F.lit(False))
    if table in stored:
        good = rows.filter("NOT invalid")
        known = reduce(DataFrame.unionByName, [stored[table].join(good.select(*key).distinct(), key, "left_semi") for key in keys])
        known = known.select(*columns, F.lit(None).cast("string").alias("date_text"), F.lit(False).alias("invalid"),
                             F.lit(0).cast("long").alias("n"), F.lit(True).alias("present"))
        rows = (rows.unionByName(known).groupBy(*columns, "date_text", "invalid")
                .agg(F.sum("n").alias("n"), F.max("present").alias("present")))
    for i, key in enumerate(keys):
        rows = rows.withColumn(f"_holders{i}", F.count_if(~F.col("invalid")).over(Window.partitionBy(*key)))
    clash = reduce(lambda a, b: a | b, [F.col(f"_holders{i}") > 1 for i in range(len(keys))])
    orphan = F.lit(False)
    for i, (_, column, parent, key) in enumerate(reference for reference in FOREIGN_KEYS if reference[0] == table):
        # Keys of stored tables are unique, so this join adds no rows.
        found = stored[parent].select(F.col(key).alias(column), F.lit(True).alias(f"_found{i}"))
        rows = rows.join(found, column, "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(f"_found{i}").isNull())
    outcome = (F.when(F.col("invalid"), "invalid").when(F.col("present"), "present").when(clash, "conflict")
               .when(orphan, "orphan").otherwise("stored"))
    return rows.filter("n > 0").select(*columns, "date_text", "n", outcome.alias("outcome"))


def _published(spark: SparkSession, root: str) -> dict[str, dict]:
    """The entries of all published deliveries by name: the attempt that holds the rows, and its counts."""
    entries = [json.loads(r[0]) for r in read_table_or_empty_text(spark, f"{root}/_published/*")]
    return {e["delivery"]: e for e in entries}


def read_table_or_empty_text(spark: SparkSession, location: str) -> list:
    """The lines of the text files at ``location``, none if there is no such file."""
    try:
        return spark.read.text(location).collect()
    except Exception as err:  # a missing path is reported as an analysis error
        if "PATH_NOT_FOUND" in str(err):
            return []
        raise


def _rows(spark: SparkSession, root: str, table: str, attempts: Sequence[str]) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_SCHEMAS[table] if f.name in COLUMNS[table])
    rows = read_table_or_empty(spark, f"{root}/{table}", f"{schema}, date_text string, n bigint, attempt string, outcome string")
    return rows.filter(F.col("attempt").isin(list(attempts)))


def _stored(spark: SparkSession, root: str, table: str, attempts: Sequence[str]) -> DataFrame:
    return _rows(spark, root, table, attempts).filter("outcome = 'stored'").select(*COLUMNS[table])


def stored_registry(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The twelve stored tables as all published deliveries left them, also published as views named ``registry_<table>``."""
    attempts = [e["attempt"] for e in _published(spark, root).values()]
    tables = {t: _stored(spark, root, t, attempts) for t in TABLES}
    for name, frame in tables.items():
        frame.createOrReplaceTempView(f"registry_{name}")
    return tables


def quarantined_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of one table that published deliveries did not store, with ``outcome`` and ``n``; ``date_text`` is a diagnosis date as entered."""
    attempts = [e["attempt"] for e in _published(spark, root).values()]
    return _rows(spark, root, table, attempts).filter(F.col("outcome").isin(*QUARANTINED)).drop("attempt")


def add_delivery(spark: SparkSession, root: str, delivery: str, tables: Mapping[str, DataFrame]) -> None:
    """Add raw ``tables`` to the registry at ``root`` as one delivery, parents before children.

    A delivery that is already published is left as it is. One that stopped
    before is done again from the start under a new attempt.
    """
    published = _published(spark, root)
    if delivery in published:
        return
    attempt, counts = f"{delivery}-{uuid.uuid4().hex[:12]}", []
    attempts = [*(e["attempt"] for e in published.values()), attempt]
    for table in (t for t in TABLES if t in tables):
        # Before the first delivery is published, no row of the table itself can be stored.
        needed = {parent for child, _, parent, _ in FOREIGN_KEYS if child == table} | ({table} if published else set())
        rows = sort_rows(table, tables[table], {t: _stored(spark, root, t, attempts) for t in needed})
        # Rows that are present already are counted below, not stored again.
        (rows.filter("outcome <> 'present'").withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("attempt", "outcome").parquet(f"{root}/{table}"))
        written = {r[0]: r[1] for r in _rows(spark, root, table, [attempt]).groupBy("outcome").agg(F.sum("n")).collect()}
        present = tables[table].count() - sum(written.values()) if published else 0
        counts += [[table, outcome, n] for outcome, n in {**written, "present": present}.items() if n]
    entry = json.dumps({"delivery": delivery, "attempt": attempt, "counts": counts})
    spark.createDataFrame([(entry,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{root}/_published/{delivery}")


def extend_registry(reg: Registry, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Add all tables without later records as delivery 1, then doses and diagnoses entered from ``cutoff`` on as delivery 2.

    Returns the number of delivered rows per delivery, table and outcome.
    """
    late = {t: reg[t].filter(F.col("entered_at") >= F.lit(cutoff)) for t in ("vaccinated", "diagnosis")}
    first = {t: reg[t].filter(F.col("entered_at") < F.lit(cutoff)) if t in late else reg[t] for t in TABLES}
    add_delivery(reg.spark, root, "1", first)
    add_delivery(reg.spark, root, "2", late)
    counts = [(int(name), *count) for name, entry in _published(reg.spark, root).items() for count in entry["counts"]]
    stored_registry(reg.spark, root)
    return reg.spark.createDataFrame(counts, "delivery int, tbl string, outcome string, n bigint")
