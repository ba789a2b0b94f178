"""Invitations: who gets the next dose at which coming session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.functions.dates import as_column
from immunolytics.plans.coverage import completed_schedules
from immunolytics.registry import Registry

DEFAULT_INVITE_FROM = "2022-01-01"
# Days that must lie between two doses.
MIN_INTERVAL = 21


def due_people(reg: Registry, as_of=DEFAULT_INVITE_FROM) -> DataFrame:
    """Known patients whose schedule is incomplete and whose last dose is old enough: ssno, last_date and its smallest station.

    Only doses given before ``as_of`` count.
    """
    given = reg["vaccinated"].filter(F.col("date") < as_column(as_of))
    past = Registry(reg.spark, {**{t: reg[t] for t in ("patient", "vaccination", "batch", "vaccine")}, "vaccinated": given})
    open_schedules = completed_schedules(past).filter("NOT complete").select("ssno")
    last = (given.groupBy("ssno", "date").agg(F.min("station").alias("station"))
            .groupBy("ssno").agg(F.max_by("station", "date").alias("station"), F.max("date").alias("last_date")))
    return last.filter(F.col("last_date") <= F.date_sub(as_column(as_of), MIN_INTERVAL)).join(open_schedules, "ssno", "left_semi")


def coming_places(reg: Registry, as_of=DEFAULT_INVITE_FROM) -> DataFrame:
    """Sessions from ``as_of`` on with the places of their station's queue that they serve, ``first`` to ``last``.

    A batch serves its first session only, with its smallest amount if it was entered more than once.
    """
    amounts = reg["batch"].groupBy("batchid").agg(F.min("amount").cast("long").alias("amount")).filter("amount > 0")
    firsts = (reg["vaccination"].filter("batchid IS NOT NULL AND date IS NOT NULL AND station IS NOT NULL")
              .groupBy("batchid").agg(F.min(F.struct("date", "station")).alias("s")).select("batchid", "s.*"))
    so_far = Window.partitionBy("station").orderBy("date", "batchid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (firsts.filter(F.col("date") >= as_column(as_of)).join(amounts, "batchid").withColumn("last", F.sum("amount").over(so_far))
            .select("station", "date", "batchid", (F.col("last") - F.col("amount") + 1).alias("first"), "last"))


def invite(due: DataFrame, places: DataFrame) -> DataFrame:
    """Give each due person the session that serves their place in the station's queue, by last dose, then ssno.

    A station's queue is never sorted as a whole: people are numbered within the
    day of their last dose, and days are placed by running counts. Sessions are
    matched with days, of which there are as many as the calendar has, and each
    person looks up the few sessions of their own day.
    """
    before = Window.partitionBy("station").orderBy("last_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (due.groupBy("station", "last_date").agg(F.count("*").alias("people"))
            .withColumn("ahead", F.coalesce(F.sum("people").over(before), F.lit(0))))
    served = (days.join(places, "station").filter((F.col("first") <= F.col("ahead") + F.col("people")) & (F.col("last") > F.col("ahead")))
              .groupBy("station", "last_date", "ahead").agg(F.collect_list(F.struct("first", "last", "date", "batchid")).alias("sessions")))
    within = Window.partitionBy("station", "last_date").orderBy("ssno")
    return (due.withColumn("place", F.row_number().over(within)).join(served, ["station", "last_date"], "left")
            .withColumn("session", F.expr("filter(sessions, s -> ahead + place BETWEEN s.first AND s.last)"))
            .select("ssno", "station", "last_date", F.get("session", F.lit(0))["date"].alias("date"),
                    F.get("session", F.lit(0))["batchid"].alias("batchid")))


def schedule_next_doses(reg: Registry, as_of=DEFAULT_INVITE_FROM) -> DataFrame:
    """Everyone due for another dose with the coming session they are invited to, null where no session has room."""
    return invite(due_people(reg, as_of), coming_places(reg, as_of))


SCHEDULE_NEXT_DOSES_SQL = """
WITH v AS (SELECT DISTINCT date, station, ssno FROM vaccinated WHERE date < DATE '2022-01-01'),
     t AS (SELECT v.ssno, v.date, b.type FROM v JOIN vaccination s ON s.date = v.date AND s.station = v.station
           JOIN batch b ON b.batchid = s.batchid WHERE v.ssno IN (SELECT ssno FROM patient)),
     p AS (SELECT ssno, arg_min(type, (date, type)) AS type, count(DISTINCT date) AS received FROM t GROUP BY ssno),
     q AS (SELECT ssno, max(date) AS last_date, arg_min(station, (-epoch(date), station)) AS station FROM v
           WHERE ssno IN (SELECT p.ssno FROM p JOIN vaccine c ON c.id = p.type WHERE p.received < c.doses) GROUP BY ssno),
     r AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY last_date, ssno) AS place FROM q
           WHERE last_date <= DATE '2021-12-11'),
     f AS (SELECT batchid, min((date, station)) AS s FROM vaccination WHERE batchid IS NOT NULL AND date IS NOT NULL
           AND station IS NOT NULL GROUP BY batchid),
     a AS (SELECT batchid, min(amount) AS amount FROM batch GROUP BY batchid),
     c AS (SELECT f.batchid, f.s[1] AS date, f.s[2] AS station, a.amount,
                  sum(a.amount) OVER (PARTITION BY f.s[2] ORDER BY f.s[1], f.batchid) AS last
           FROM f JOIN a ON a.batchid = f.batchid WHERE f.s[1] >= DATE '2022-01-01' AND a.amount > 0)
SELECT r.ssno, r.station, r.last_date, c.date, c.batchid
FROM r LEFT JOIN c ON c.station = r.station AND r.place > c.last - c.amount AND r.place <= c.last
"""
