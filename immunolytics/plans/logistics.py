"""Logistics: where batches are, how they moved, stock, use and reserves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolytics.operators import latest_per_key
from immunolytics.registry import Registry


def latest_move_per_batch(reg: Registry) -> DataFrame:
    """The move with the highest logid (log order, not date order) of each non-null batchid."""
    moves = reg["transportlog"].filter(F.col("batchid").isNotNull())
    return latest_per_key(moves, ["batchid"], "logid", ["arrival", "departure", "datearr", "datedep"])


LATEST_MOVE_PER_BATCH_SQL = """
SELECT batchid, logid, arrival, departure, datearr, datedep FROM (
  SELECT *, row_number() OVER (PARTITION BY batchid ORDER BY logid DESC) AS r
  FROM transportlog WHERE batchid IS NOT NULL) WHERE r = 1
"""


def batch_locations(reg: Registry) -> DataFrame:
    """Each distinct (batchid, station) of batch with the arrival of its last logged move.

    ``arrival`` is NULL when the batch never moved or its last move has no
    arrival. A NULL batchid in the log hides nothing: it is a left join, not NOT IN.
    """
    last = latest_move_per_batch(reg).select("batchid", "arrival")
    return reg["batch"].select("batchid", "station").distinct().join(last, "batchid", "left")


BATCH_LOCATIONS_SQL = f"""
SELECT b.batchid, b.station, l.arrival
FROM (SELECT DISTINCT batchid, station FROM batch) b
LEFT JOIN ({LATEST_MOVE_PER_BATCH_SQL}) l ON l.batchid = b.batchid
"""


def misplaced_batches(reg: Registry) -> DataFrame:
    """Batches whose last destination differs from their recorded station, with that station's phone."""
    located = batch_locations(reg).filter(F.col("station").isNotNull() & F.col("arrival").isNotNull()
                                          & (F.col("station") != F.col("arrival")))
    phones = reg["vaccstation"].select(F.col("name").alias("station"), "phone")
    return located.join(phones, "station").select("batchid", "phone").distinct()


MISPLACED_BATCHES_SQL = f"""
SELECT DISTINCT q.batchid, s.phone FROM ({BATCH_LOCATIONS_SQL}) q JOIN vaccstation s ON q.station = s.name
WHERE q.arrival IS NOT NULL AND q.station IS NOT NULL AND q.arrival <> q.station
"""


def batch_move_history(reg: Registry) -> DataFrame:
    """Per batch: moves, departure of its first logged move, arrival of its last, and days in transit.

    One aggregation: the first and last moves are struct minima and maxima led
    by logid, combined map-side with the counts.
    """
    return (reg["transportlog"].filter(F.col("batchid").isNotNull()).groupBy("batchid")
            .agg(F.count("*").alias("moves"),
                 F.min(F.struct("logid", "departure")).alias("_first"),
                 F.max(F.struct("logid", "arrival")).alias("_last"),
                 F.sum(F.datediff("datearr", "datedep")).cast("long").alias("transit_days"))
            .select("batchid", "moves", F.col("_first.departure").alias("first_departure"),
                    F.col("_last.arrival").alias("last_arrival"), "transit_days"))


BATCH_MOVE_HISTORY_SQL = """
SELECT batchid, count(*) AS moves, arg_min_null(departure, logid) AS first_departure,
       arg_max_null(arrival, logid) AS last_arrival, CAST(sum(datearr - datedep) AS BIGINT) AS transit_days
FROM transportlog WHERE batchid IS NOT NULL GROUP BY batchid
"""


def transport_date_anomalies(reg: Registry) -> DataFrame:
    """Logged moves that arrive before they depart."""
    return (reg["transportlog"].filter(F.col("datearr") < F.col("datedep"))
            .select("logid", "batchid", "datedep", "datearr"))


TRANSPORT_DATE_ANOMALIES_SQL = """
SELECT logid, batchid, datedep, datearr FROM transportlog WHERE datearr < datedep
"""


def stock_by_station_type(reg: Registry) -> DataFrame:
    """Total amount of distinct batch rows per (station, type); used stock is not subtracted."""
    return (reg["batch"].distinct().groupBy("station", "type")
            .agg(F.sum("amount").cast("long").alias("sum")))


STOCK_BY_STATION_TYPE_SQL = """
SELECT station, type, CAST(sum(amount) AS BIGINT) AS sum FROM (SELECT DISTINCT * FROM batch) GROUP BY station, type
"""


def stock_by_station(reg: Registry) -> DataFrame:
    """Total amount of distinct batch rows per station."""
    return reg["batch"].distinct().groupBy("station").agg(F.sum("amount").cast("long").alias("total_number"))


STOCK_BY_STATION_SQL = """
SELECT station, CAST(sum(amount) AS BIGINT) AS total_number FROM (SELECT DISTINCT * FROM batch) GROUP BY station
"""


def session_utilization(reg: Registry) -> DataFrame:
    """Attendees divided by batch amount for each attended (date, station, batchid, amount).

    Doses are counted per (date, station) before they meet sessions and batches,
    so the largest table is reduced to one row per session day before the joins.
    """
    amounts = reg["batch"].select("batchid", "amount").distinct()
    sessions = reg.sessions().filter(F.col("batchid").isNotNull())
    return (reg.session_dose_counts().join(sessions, ["date", "station"]).join(amounts, "batchid")
            .select("date", "station", "batchid", "amount",
                    F.when(F.col("amount") != 0, F.col("n") / F.col("amount")).alias("ratio")))


SESSION_UTILIZATION_SQL = """
SELECT s.date, s.station, s.batchid, b.amount,
       CASE WHEN b.amount <> 0 THEN count(*) / b.amount END AS ratio
FROM (SELECT DISTINCT date, station, ssno FROM vaccinated) d
JOIN (SELECT DISTINCT date, station, batchid FROM vaccination) s ON d.date = s.date AND d.station = s.station
JOIN (SELECT DISTINCT batchid, amount FROM batch) b ON b.batchid = s.batchid
GROUP BY s.date, s.station, s.batchid, b.amount
"""


def reserve_estimate(reg: Registry) -> DataFrame:
    """Percentage of each session's batch to reserve: 100 x (r + (r - mean r)^2 / n).

    r is the session's use ratio; the mean and n are over all sessions with a
    ratio. They are scalar subqueries: computed once and passed to every row,
    not joined.
    """
    rated = session_utilization(reg).filter(F.col("ratio").isNotNull())
    mean = rated.select(F.avg("ratio")).scalar()
    n = rated.select(F.count("*")).scalar()
    r = F.col("ratio")
    return rated.select("date", "station", "batchid",
                        (F.lit(100.0) * (r + (r - mean) * (r - mean) / n)).alias("reserved"))


RESERVE_ESTIMATE_SQL = f"""
WITH u AS (SELECT * FROM ({SESSION_UTILIZATION_SQL}) WHERE ratio IS NOT NULL),
     st AS (SELECT avg(ratio) AS m, count(*) AS n FROM u)
SELECT date, station, batchid, 100.0 * (ratio + (ratio - m) * (ratio - m) / n) AS reserved FROM u, st
"""


def overdrawn_batches(reg: Registry) -> DataFrame:
    """Batches from which more distinct (date, ssno) doses were given than they hold."""
    sessions = reg.sessions().filter(F.col("batchid").isNotNull())
    used = (reg.doses().join(sessions, ["date", "station"]).select("batchid", "date", "ssno").distinct()
            .groupBy("batchid").agg(F.count("*").alias("used")))
    amounts = reg["batch"].select("batchid", "amount").distinct()
    return (amounts.join(used, "batchid").filter(F.col("used") > F.col("amount"))
            .select("batchid", "amount", "used", (F.col("used") - F.col("amount")).alias("excess")))


OVERDRAWN_BATCHES_SQL = """
WITH u AS (SELECT batchid, count(*) AS used FROM (
             SELECT DISTINCT s.batchid, d.date, d.ssno
             FROM (SELECT DISTINCT date, station, ssno FROM vaccinated) d
             JOIN (SELECT DISTINCT date, station, batchid FROM vaccination) s
               ON d.date = s.date AND d.station = s.station
             WHERE s.batchid IS NOT NULL) GROUP BY batchid)
SELECT b.batchid, b.amount, u.used, u.used - b.amount AS excess
FROM (SELECT DISTINCT batchid, amount FROM batch) b JOIN u ON u.batchid = b.batchid WHERE u.used > b.amount
"""


def expired_batch_doses(reg: Registry) -> DataFrame:
    """Doses given on or after their batch's expiration ('expired') or before it was made ('premature')."""
    dates = reg["batch"].select("batchid", "manufdate", "expiration").distinct()
    sessions = reg.sessions().filter(F.col("batchid").isNotNull())
    matched = reg.doses().join(sessions, ["date", "station"]).join(dates, "batchid")
    return (matched.filter((F.col("date") >= F.col("expiration")) | (F.col("date") < F.col("manufdate")))
            .select("ssno", "date", "station", "batchid", "manufdate", "expiration",
                    F.when(F.col("date") >= F.col("expiration"), "expired").otherwise("premature").alias("problem")))


EXPIRED_BATCH_DOSES_SQL = """
SELECT d.ssno, d.date, d.station, s.batchid, b.manufdate, b.expiration,
       CASE WHEN d.date >= b.expiration THEN 'expired' ELSE 'premature' END AS problem
FROM (SELECT DISTINCT date, station, ssno FROM vaccinated) d
JOIN (SELECT DISTINCT date, station, batchid FROM vaccination) s ON d.date = s.date AND d.station = s.station
JOIN (SELECT DISTINCT batchid, manufdate, expiration FROM batch) b ON b.batchid = s.batchid
WHERE d.date >= b.expiration OR d.date < b.manufdate
"""


def station_stock_balance(reg: Registry) -> DataFrame:
    """Stock recorded per (station, type) against typed doses given there; remaining may be negative.

    Used doses are summed from per-session dose counts, so no dose-level rows
    reach the join with stock.
    """
    stock = stock_by_station_type(reg).filter(F.col("station").isNotNull()).withColumnRenamed("sum", "stock")
    used = (reg.session_dose_counts().join(reg.session_types(), ["date", "station"])
            .groupBy("station", "type").agg(F.sum("n").alias("used")))
    both = stock.join(used, ["station", "type"], "full")
    stock_c = F.coalesce("stock", F.lit(0)).cast("long")
    used_c = F.coalesce("used", F.lit(0)).cast("long")
    return both.select("station", "type", stock_c.alias("stock"), used_c.alias("used"),
                       (stock_c - used_c).alias("remaining"))


STATION_STOCK_BALANCE_SQL = """
WITH st AS (SELECT station, type, sum(amount) AS stock FROM (SELECT DISTINCT * FROM batch)
            WHERE station IS NOT NULL GROUP BY 1, 2),
     u AS (SELECT d.station, b.type, count(*) AS used
           FROM (SELECT DISTINCT date, station, ssno FROM vaccinated) d
           JOIN (SELECT DISTINCT date, station, batchid FROM vaccination) s ON d.date = s.date AND d.station = s.station
           JOIN (SELECT DISTINCT batchid, type FROM batch) b ON b.batchid = s.batchid GROUP BY 1, 2)
SELECT station, type, CAST(coalesce(stock, 0) AS BIGINT) AS stock, CAST(coalesce(used, 0) AS BIGINT) AS used,
       CAST(coalesce(stock, 0) - coalesce(used, 0) AS BIGINT) AS remaining
FROM st FULL OUTER JOIN u USING (station, type)
"""


def doses_without_session(reg: Registry) -> DataFrame:
    """Distinct doses whose exact (date, station) matches no recorded session."""
    session_days = reg["vaccination"].select("date", "station").distinct()
    return reg.doses().join(session_days, ["date", "station"], "left_anti").select("date", "station", "ssno")


DOSES_WITHOUT_SESSION_SQL = """
SELECT DISTINCT date, station, ssno FROM vaccinated v
WHERE NOT EXISTS (SELECT 1 FROM vaccination s WHERE s.date = v.date AND s.station = v.station)
"""


def unattended_sessions(reg: Registry) -> DataFrame:
    """Distinct sessions (batchid possibly NULL) at whose exact (date, station) no dose was recorded.

    The dose side is reduced to its distinct (date, station) pairs, combined
    map-side, before the anti-join.
    """
    dose_days = reg.session_dose_counts().select("date", "station")
    return reg.sessions().join(dose_days, ["date", "station"], "left_anti").select("date", "station", "batchid")


UNATTENDED_SESSIONS_SQL = """
SELECT DISTINCT date, station, batchid FROM vaccination s
WHERE NOT EXISTS (SELECT 1 FROM vaccinated v WHERE v.date = s.date AND v.station = s.station)
"""
