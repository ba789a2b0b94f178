"""Contact tracing: who a worker may have met, and how staff and stations link up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunolytics.functions import weekday_name
from immunolytics.functions.dates import as_column
from immunolytics.operators import connected_components, hops_from
from immunolytics.registry import Registry

DEFAULT_START, DEFAULT_END = "2021-05-05", "2021-05-15"


def _is(worker: Column | str) -> Column:
    return F.col("worker") == (worker if isinstance(worker, Column) else F.lit(worker))


def first_worker(reg: Registry) -> Column:
    """The smallest worker code with a shift, as a scalar subquery (a default for the trace jobs)."""
    return reg["vaccinationshift"].select(F.min("worker")).scalar()


def patient_contacts(reg: Registry, worker: Column | str, start=DEFAULT_START, end=DEFAULT_END,
                     strict: bool = False) -> DataFrame:
    """Patients dosed from ``start`` to ``end`` inclusive at stations where ``worker`` has shifts.

    Default: any of the worker's shift stations, any weekday; one row per kept
    dose and matching patient row, duplicates kept. ``strict``: the dose's
    (station, weekday name) must be one of the worker's shift pairs, and the
    result is distinct (ssno, name). The worker's shifts are a small filtered
    side; the planner broadcasts them when their measured size allows.
    """
    doses = reg["vaccinated"].distinct().filter(F.col("date").between(as_column(start), as_column(end)))
    shifts = reg["vaccinationshift"].filter(_is(worker))
    patients = reg["patient"].select("ssno", "name")
    if not strict:
        kept = doses.join(shifts.select("station").distinct(), "station", "left_semi")
        return kept.select("ssno").join(patients, "ssno").select("ssno", "name")
    pairs = shifts.select("station", "weekday").distinct()
    kept = doses.withColumn("weekday", weekday_name("date")).join(pairs, ["station", "weekday"], "left_semi")
    return kept.select("ssno").join(patients, "ssno").select("ssno", "name").distinct()


def staff_contacts(reg: Registry, worker: Column | str, strict: bool = False) -> DataFrame:
    """Distinct staff (ssno, name) sharing a station and a weekday with ``worker``'s shifts.

    Default: station and weekday each match one of the worker's, separately, and
    the worker is included. ``strict``: the (station, weekday) pair must match
    and the worker is excluded.
    """
    shifts = reg["vaccinationshift"]
    mine = shifts.filter(_is(worker))
    if strict:
        met = shifts.join(mine.select("station", "weekday").distinct(), ["station", "weekday"], "left_semi") \
            .filter(~_is(worker))
    else:
        met = (shifts.join(mine.select("station").distinct(), "station", "left_semi")
               .join(mine.select("weekday").distinct(), "weekday", "left_semi"))
    staff = reg["employee"].select("ssno", "name")
    return (staff.join(met.select(F.col("worker").alias("ssno")), "ssno", "left_semi")
            .select("ssno", "name").distinct())


def contact_trace(reg: Registry, worker: Column | str, start=DEFAULT_START, end=DEFAULT_END,
                  strict: bool = False) -> DataFrame:
    """Patient contacts followed by staff contacts, duplicates kept."""
    return patient_contacts(reg, worker, start, end, strict).unionByName(staff_contacts(reg, worker, strict))


_WORKER_SQL = "(SELECT min(worker) FROM vaccinationshift)"

PATIENT_CONTACTS_SQL = f"""
SELECT p.ssno, p.name FROM (SELECT DISTINCT * FROM vaccinated) v JOIN patient p ON p.ssno = v.ssno
WHERE v.date BETWEEN DATE '2021-05-05' AND DATE '2021-05-15'
  AND v.station IN (SELECT station FROM vaccinationshift WHERE worker = {_WORKER_SQL})
"""

STAFF_CONTACTS_SQL = f"""
SELECT DISTINCT e.ssno, e.name FROM employee e
WHERE e.ssno IN (SELECT worker FROM vaccinationshift
                 WHERE station IN (SELECT station FROM vaccinationshift WHERE worker = {_WORKER_SQL})
                   AND weekday IN (SELECT weekday FROM vaccinationshift WHERE worker = {_WORKER_SQL}))
"""

CONTACT_TRACE_SQL = f"{PATIENT_CONTACTS_SQL} UNION ALL {STAFF_CONTACTS_SQL}"


def staff_contact_components(reg: Registry) -> DataFrame:
    """Groups of workers linked by chains of shared (station, weekday) shifts.

    Each shift slot links its workers to the slot's smallest worker, one edge
    per shift row, which connects the same groups as linking every pair in the
    slot without forming those pairs. Components are labelled by their smallest
    worker code.
    """
    shifts = reg["vaccinationshift"].select("station", "weekday", "worker").distinct()
    slot_min = shifts.groupBy("station", "weekday").agg(F.min("worker").alias("dst"))
    edges = shifts.join(slot_min, ["station", "weekday"]).select(F.col("worker").alias("src"), "dst")
    vertices = shifts.select(F.col("worker").alias("id")).distinct()
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return (labels.join(sizes, "label")
            .select(F.col("id").alias("worker"), F.col("label").alias("component"), "size"))


STAFF_CONTACT_COMPONENTS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT station, weekday, worker FROM vaccinationshift),
 e AS (SELECT DISTINCT a.worker AS src, b.worker AS dst FROM s a JOIN s b ON a.station = b.station AND a.weekday = b.weekday),
 r(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM r JOIN e ON e.src = r.dst),
 c AS (SELECT src AS worker, min(dst) AS component FROM r GROUP BY src)
SELECT worker, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""


def contact_trace_hops(reg: Registry, worker: Column | str, max_hops: int = 3) -> DataFrame:
    """Workers reachable from ``worker`` through 1 to ``max_hops`` shared-shift links, with the link count."""
    shifts = reg["vaccinationshift"].select("station", "weekday", "worker")
    start = worker if isinstance(worker, Column) else F.lit(worker)
    return hops_from(shifts, "worker", ["station", "weekday"], start, max_hops)


CONTACT_TRACE_HOPS_SQL = f"""
WITH RECURSIVE s AS (SELECT DISTINCT station, weekday, worker FROM vaccinationshift),
 e AS (SELECT DISTINCT a.worker AS src, b.worker AS dst FROM s a JOIN s b ON a.station = b.station AND a.weekday = b.weekday
       WHERE a.worker <> b.worker),
 r(worker, hops) AS (SELECT {_WORKER_SQL}, 0 UNION SELECT e.dst, r.hops + 1 FROM r JOIN e ON e.src = r.worker WHERE r.hops < 3)
SELECT worker, CAST(min(hops) AS INTEGER) AS hops FROM r WHERE worker <> {_WORKER_SQL} GROUP BY worker
"""


def station_transport_clusters(reg: Registry) -> DataFrame:
    """Groups of stations linked by batch moves in either direction, labelled by their smallest name."""
    log = reg["transportlog"]
    edges = (log.filter(F.col("departure").isNotNull() & F.col("arrival").isNotNull())
             .select(F.col("departure").alias("src"), F.col("arrival").alias("dst")).distinct())
    vertices = (reg["vaccstation"].select(F.col("name").alias("id"))
                .unionByName(log.select(F.col("departure").alias("id")))
                .unionByName(log.select(F.col("arrival").alias("id")))
                .filter(F.col("id").isNotNull()).distinct())
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("stations"))
    return (labels.join(sizes, "label")
            .select(F.col("id").alias("station"), F.col("label").alias("cluster"), "stations"))


STATION_TRANSPORT_CLUSTERS_SQL = """
WITH RECURSIVE v AS (SELECT name AS id FROM vaccstation UNION SELECT departure FROM transportlog WHERE departure IS NOT NULL
                     UNION SELECT arrival FROM transportlog WHERE arrival IS NOT NULL),
 e AS (SELECT departure AS src, arrival AS dst FROM transportlog WHERE departure IS NOT NULL AND arrival IS NOT NULL
       UNION SELECT arrival, departure FROM transportlog WHERE departure IS NOT NULL AND arrival IS NOT NULL
       UNION SELECT id, id FROM v),
 r(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM r JOIN e ON e.src = r.dst),
 c AS (SELECT src AS station, min(dst) AS cluster FROM r GROUP BY src)
SELECT station, cluster, count(*) OVER (PARTITION BY cluster) AS stations FROM c
"""


def trace_exposure_chains(reg: Registry, worker: Column | str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Everyone whom ``worker``, infectious from ``start`` on, may have reached until ``end`` through shared sessions.

    Whoever is at a session with an infectious person is exposed that day and
    infectious from the next day on. ``exposed`` is the earliest such date and
    ``steps`` the fewest meetings of a chain that reaches the person on it. The
    search goes forward day by day. Each day reads only its own records, finds the
    shortest chain present at each session and hands it to those there, without
    pairs of people; the people reached so far are checkpointed.
    """
    sessions = reg["vaccination"].select("date", "station").distinct()
    within = sessions.filter((F.col("date") >= as_column(start)) & (F.col("date") <= as_column(end)))
    # Per person the fewest meetings until now, which later meetings can lower, and those at the first exposure.
    reached = (reg.spark.range(1).select((worker if isinstance(worker, Column) else F.lit(worker)).alias("ssno"), F.lit(0).alias("fewest"),
                                         F.lit(None).cast("date").alias("exposed"), F.lit(0).alias("steps")).checkpoint())
    for day in sorted(r[0] for r in within.select("date").distinct().collect()):  # at most one row per day of the period
        open_today = sessions.filter(F.col("date") == F.lit(day)).select("station")
        staff = reg["vaccinationshift"].filter(F.col("weekday") == weekday_name(F.lit(day))).select("station", F.col("worker").alias("ssno"))
        dosed = reg["vaccinated"].filter(F.col("date") == F.lit(day)).select("station", "ssno")
        present = staff.unionByName(dosed).filter("ssno IS NOT NULL").distinct().join(open_today, "station", "left_semi")
        carried = present.join(reached, "ssno").groupBy("station").agg((F.min("fewest") + 1).alias("met"))
        met = present.join(carried, "station").groupBy("ssno").agg(F.min("met").alias("met"))
        known = F.col("fewest").isNotNull()
        reached = (reached.join(met, "ssno", "full")
                   .select("ssno", F.least("fewest", "met").alias("fewest"), F.when(known, F.col("exposed")).otherwise(F.lit(day)).alias("exposed"),
                           F.when(known, F.col("steps")).otherwise(F.col("met")).alias("steps")).checkpoint())
    return reached.filter("exposed IS NOT NULL").select("ssno", "exposed", "steps")
