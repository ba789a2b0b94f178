"""Batches in time: whether a session's batch had arrived, and which stock will expire unused."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.functions.dates import as_column
from immunolytics.operators import latest_row_before
from immunolytics.plans.logistics import latest_move_per_batch
from immunolytics.registry import Registry


def session_batch_presence(reg: Registry) -> DataFrame:
    """For each session with a batch, where the transport log had that batch on the day.

    Of the moves that departed by that date the last logged one counts, also where
    moves were entered out of date order. ``finding`` is 'unlogged' without such a
    move, 'in transit' if it arrives later, 'unknown' without a destination,
    else 'here' or 'elsewhere'.
    """
    sessions = reg.sessions().filter(F.col("batchid").isNotNull())
    moves = reg["transportlog"].filter(F.col("batchid").isNotNull()).select("batchid", F.col("datedep").alias("date"), "logid", "arrival", "datearr")
    placed = latest_row_before(moves, sessions, ["batchid"], "date", "logid", ["arrival", "datearr"], "move")
    finding = (F.when(F.col("move").isNull(), "unlogged").when(F.col("move.datearr") > F.col("date"), "in transit")
               .when(F.col("move.arrival").isNull(), "unknown").when(F.col("move.arrival") == F.col("station"), "here").otherwise("elsewhere"))
    return placed.select("date", "station", "batchid", F.col("move.arrival").alias("place"), finding.alias("finding"))


SESSION_BATCH_PRESENCE_SQL = """
SELECT v.date, v.station, v.batchid, t.arrival AS place,
       CASE WHEN t.logid IS NULL THEN 'unlogged' WHEN t.datearr > v.date THEN 'in transit'
            WHEN t.arrival IS NULL THEN 'unknown' WHEN t.arrival = v.station THEN 'here' ELSE 'elsewhere' END AS finding
FROM (SELECT DISTINCT date, station, batchid FROM vaccination WHERE batchid IS NOT NULL) v
LEFT JOIN transportlog t ON t.batchid = v.batchid AND t.datedep <= v.date AND t.logid = (
  SELECT max(logid) FROM transportlog m WHERE m.batchid = v.batchid AND m.datedep <= v.date)
"""


def expiring_stock(stock: DataFrame, use: DataFrame, today) -> DataFrame:
    """How much of each batch its station leaves unused at its expiration.

    ``stock`` has (batchid, station, expiration, remaining), ``use`` the doses that
    a station gave in the last 28 days (station, given). Batches are used up in
    order of expiration. With R the stock up to a batch and C what the station can
    use until that batch expires, the total used by then is R plus the smallest
    C - R of this and earlier batches, if that is negative. Everything is counted
    in 28ths of a dose, so sums are exact.
    """
    order = Window.partitionBy("station").orderBy("expiration", "batchid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("station").orderBy("expiration", "batchid")
    timed = (stock.join(use, "station", "left")
             .withColumn("could", F.coalesce("given", F.lit(0)).cast("long") * F.datediff("expiration", as_column(today)))
             .withColumn("total", 28 * F.sum("remaining").over(order)))
    used = timed.withColumn("used", F.col("total") + F.least(F.lit(0), F.min(F.col("could") - F.col("total")).over(order)))
    left = 28 * F.col("remaining") - F.col("used") + F.coalesce(F.lag("used").over(before), F.lit(0))
    return used.select("batchid", "station", "expiration", "remaining", F.round(left / 28, 2).alias("unused"))


def stock_expiry_forecast(reg: Registry) -> DataFrame:
    """Per batch with doses left that hasn't expired: how many will expire unused at the batch's present place.

    A station's daily use is the mean of the last 28 days of dose records. A
    batch entered more than once counts with its smallest amount, expiration and
    station; its place is where its last logged move led, else its station.
    """
    last = reg["vaccinated"].select(F.max("date")).scalar()
    use = (reg.doses().filter(F.col("date") > F.date_sub(last, 28)).groupBy("station").agg(F.count("*").alias("given")))
    batches = reg["batch"].groupBy("batchid").agg(F.min("amount").alias("amount"), F.min("expiration").alias("expiration"), F.min("station").alias("home"))
    sessions = reg.sessions().filter(F.col("batchid").isNotNull())
    given = (reg.doses().join(sessions, ["date", "station"]).select("batchid", "date", "ssno").distinct()
             .groupBy("batchid").agg(F.count("*").alias("gone")))
    moves = latest_move_per_batch(reg).select("batchid", "arrival")
    stock = (batches.filter(F.col("expiration") > last).join(moves, "batchid", "left").join(given, "batchid", "left")
             .select("batchid", F.coalesce("arrival", "home").alias("station"), "expiration",
                     (F.col("amount") - F.coalesce("gone", F.lit(0))).cast("long").alias("remaining"))
             .filter(F.col("station").isNotNull() & (F.col("remaining") > 0)))
    return expiring_stock(stock, use, last)
