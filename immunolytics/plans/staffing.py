"""Staffing: who is on duty, who is available, and how shifts cover sessions and doses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolytics.functions import city_of, weekday_name
from immunolytics.functions.dates import as_column
from immunolytics.registry import Registry
from immunolytics.schema import WEEKDAYS


def staff_on_duty(reg: Registry, on="2021-05-10") -> DataFrame:
    """Staff with a shift, on the weekday of ``on``, at a station holding a session that date.

    One row per matching (employee, shift, session) of distinct rows, so a
    worker on duty at several stations or sessions repeats. ``vaccstation`` is
    the employee's home station, which may differ from the shift's station.
    """
    day = as_column(on)
    shifts = reg["vaccinationshift"].distinct().filter(F.col("weekday") == weekday_name(day))
    sessions = reg["vaccination"].distinct().filter(F.col("date") == day).select("station")
    staff = reg["employee"].distinct()
    return (shifts.join(sessions, "station")
            .join(staff, shifts["worker"] == staff["ssno"])
            .select(staff["ssno"], staff["name"], staff["phone"], staff["role"], staff["status"],
                    staff["vaccstation"]))


STAFF_ON_DUTY_SQL = """
SELECT e.ssno, e.name, e.phone, e.role, e.status, e.vaccstation
FROM (SELECT DISTINCT * FROM vaccinationshift) s
JOIN (SELECT DISTINCT * FROM vaccination) v ON v.station = s.station
JOIN (SELECT DISTINCT * FROM employee) e ON e.ssno = s.worker
WHERE v.date = DATE '2021-05-10' AND s.weekday = dayname(DATE '2021-05-10')
"""


def staff_available(reg: Registry, weekday: str = "Monday", city: str = "HELSINKI",
                    role: str | None = None) -> DataFrame:
    """Names of staff with a shift on ``weekday`` whose home station's address ends with ``city``.

    The suffix test is case-sensitive and untrimmed. Distinct on (name,
    address), returning the name only, so one name can repeat.
    """
    staff = reg["employee"]
    if role is not None:
        staff = staff.filter(F.col("role") == role)
    on_day = reg["vaccinationshift"].filter(F.col("weekday") == weekday).select(F.col("worker").alias("ssno"))
    stations = reg["vaccstation"].select(F.col("name").alias("vaccstation"), "address")
    return (staff.join(on_day, "ssno", "left_semi").join(stations, "vaccstation")
            .filter(F.col("address").endswith(city))
            .select("name", "address").distinct().select("name"))


STAFF_AVAILABLE_SQL = """
SELECT name FROM (
  SELECT DISTINCT e.name, st.address
  FROM employee e JOIN vaccstation st ON e.vaccstation = st.name
  WHERE e.ssno IN (SELECT worker FROM vaccinationshift WHERE weekday = 'Monday')
    AND ends_with(st.address, 'HELSINKI'))
"""


def staff_vaccination_status(reg: Registry) -> DataFrame:
    """Per home station (NULL its own group): staff, vaccinated, unvaccinated and unknown counts."""
    status = F.col("status")
    return (reg["employee"].distinct().groupBy("vaccstation")
            .agg(F.count("*").alias("staff"),
                 F.count_if(status == 1).alias("vaccinated"),
                 F.count_if(status == 0).alias("unvaccinated"),
                 F.count_if(status.isNull() | ~status.isin(0, 1)).alias("unknown")))


STAFF_VACCINATION_STATUS_SQL = """
SELECT vaccstation, count(*) AS staff,
       count(*) FILTER (WHERE status = 1) AS vaccinated,
       count(*) FILTER (WHERE status = 0) AS unvaccinated,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN (0, 1)) AS unknown
FROM (SELECT DISTINCT * FROM employee) GROUP BY vaccstation
"""


def doses_per_shift_worker(reg: Registry) -> DataFrame:
    """Doses per scheduled worker for each station and weekday name.

    Doses are counted per (date, station) before the weekday is attached, so the
    dose table is reduced to one row per session day before any shuffle by
    station. Shift weekdays compare exactly; dirty spellings form their own rows.
    """
    doses = (reg.session_dose_counts().withColumn("weekday", weekday_name("date"))
             .groupBy("station", "weekday").agg(F.sum("n").alias("doses")))
    workers = (reg["vaccinationshift"].groupBy("station", "weekday")
               .agg(F.countDistinct("worker").alias("workers")))
    both = doses.join(workers, ["station", "weekday"], "full")
    doses_c, workers_c = F.coalesce("doses", F.lit(0)).cast("long"), F.coalesce("workers", F.lit(0)).cast("long")
    return both.select("station", "weekday", doses_c.alias("doses"), workers_c.alias("workers"),
                       F.when(workers_c > 0, doses_c / workers_c).alias("per_worker"))


DOSES_PER_SHIFT_WORKER_SQL = """
WITH d AS (SELECT station, dayname(date) AS weekday, count(*) AS doses
           FROM (SELECT DISTINCT date, station, ssno FROM vaccinated) GROUP BY 1, 2),
     w AS (SELECT station, weekday, count(DISTINCT worker) AS workers FROM vaccinationshift GROUP BY 1, 2)
SELECT station, weekday, CAST(coalesce(doses, 0) AS BIGINT) AS doses, CAST(coalesce(workers, 0) AS BIGINT) AS workers,
       CASE WHEN coalesce(workers, 0) > 0 THEN coalesce(doses, 0) / workers END AS per_worker
FROM d FULL OUTER JOIN w USING (station, weekday)
"""


def unstaffed_sessions(reg: Registry) -> DataFrame:
    """Session days (date, station) whose weekday has no shift at that station, compared exactly."""
    sessions = reg["vaccination"].select("date", "station").distinct().withColumn("weekday", weekday_name("date"))
    shifts = reg["vaccinationshift"].select("station", "weekday").distinct()
    return sessions.join(shifts, ["station", "weekday"], "left_anti").select("date", "station", "weekday")


UNSTAFFED_SESSIONS_SQL = """
SELECT date, station, dayname(date) AS weekday FROM (SELECT DISTINCT date, station FROM vaccination) v
WHERE NOT EXISTS (SELECT 1 FROM vaccinationshift s WHERE s.station = v.station AND s.weekday = dayname(v.date))
"""


def staff_open_sessions(reg: Registry, extra: int = 1) -> DataFrame:
    """A free worker from the same city for each session day without staff, or NULL.

    A worker takes at most one session a day, none on weekdays with a shift of
    their own, and ``extra`` in a week from Monday to Sunday. A session stays open
    only if everyone who could take it is used up. Days of a week are filled one
    after another, all weeks and cities at once: sessions and free workers of a city
    are numbered, and equal numbers belong together, so no pairs are tried. A
    city needs no more candidates than it has open sessions in the week.
    """
    cities = reg["vaccstation"].groupBy(F.col("name").alias("station")).agg(F.min(city_of("address")).alias("city"))
    week, weekday = F.date_trunc("week", "date").cast("date"), F.weekday("date")
    open_days = unstaffed_sessions(reg).join(cities, "station", "left").withColumn("week", week).withColumn("day", weekday)
    placed = open_days.filter("city IS NOT NULL").withColumn("slot", F.row_number().over(Window.partitionBy("city", "date").orderBy("station"))).checkpoint()
    needed = placed.groupBy("city", "week").agg(F.count("*").alias("needed"))
    homes = (reg["employee"].groupBy(F.col("ssno").alias("worker")).agg(F.min("vaccstation").alias("station")).join(cities, "station")
             .select("worker", "city"))
    taken = reg.spark.createDataFrame([], "city string, week date, date date, station string, worker string")
    for day, name in enumerate((*WEEKDAYS, "Saturday", "Sunday")):
        today = placed.filter(F.col("day") == day)
        busy = reg["vaccinationshift"].filter(F.col("weekday") == name).select("worker").distinct()
        free = (homes.join(busy, "worker", "left_anti").withColumn("place", F.row_number().over(Window.partitionBy("city").orderBy("worker"))))
        asked = needed.join(today.select("city", "week").distinct(), ["city", "week"], "left_semi")
        candidates = asked.join(free, "city").filter(F.col("place") <= F.col("needed")).select("city", "week", "worker", "place")
        tired = taken.groupBy("week", "worker").agg(F.count("*").alias("n")).filter(F.col("n") >= extra).select("week", "worker")
        rested = (candidates.join(tired, ["week", "worker"], "left_anti")
                  .withColumn("slot", F.row_number().over(Window.partitionBy("city", "week").orderBy("place"))))
        chosen = today.join(rested.select("city", "week", "slot", "worker"), ["city", "week", "slot"]).select(*taken.columns)
        taken = taken.unionByName(chosen).checkpoint()
    return unstaffed_sessions(reg).join(taken.select("date", "station", "worker"), ["date", "station"], "left").select("date", "station", "worker")
