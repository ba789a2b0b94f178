"""Exposure chains and staff for open sessions, against plain searches over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from immunolytics.plans.staffing import staff_open_sessions, unstaffed_sessions
from immunolytics.plans.tracing import trace_exposure_chains
from immunolytics.registry import Registry


def plain_chains(reg, worker, start, end):
    sessions = {tuple(r) for r in reg["vaccination"].select("date", "station").collect() if start <= r.date <= end}
    shifts, dosed = defaultdict(set), defaultdict(set)
    for r in reg["vaccinationshift"].collect():
        shifts[r.station, r.weekday].add(r.worker)
    for r in reg["vaccinated"].collect():
        dosed[r.date, r.station].add(r.ssno)
    fewest, exposed = {worker: 0}, {}
    for date in sorted({d for d, _ in sessions}):
        met = {}
        for station in (s for d, s in sessions if d == date):
            present = shifts[station, date.strftime("%A")] | dosed[date, station]
            carriers = [fewest[p] for p in present if p in fewest]
            for person in present if carriers else ():
                met[person] = min(met.get(person, 10**9), min(carriers) + 1)
        for person, steps in met.items():
            if person not in fewest:
                exposed[person] = (date, steps)
            fewest[person] = min(fewest.get(person, steps), steps)
    return {(p, *e) for p, e in exposed.items()}


def test_exposure_chains_equal_plain_search(spark, sf001, odd):
    start, end = dt.date(2021, 5, 5), dt.date(2021, 5, 15)
    for folder in (sf001, odd):
        reg = Registry.open(spark, folder)
        worker = min(r.worker for r in reg["vaccinationshift"].collect() if r.worker)
        found = trace_exposure_chains(reg, worker, start, end).collect()
        assert {tuple(r) for r in found} == plain_chains(reg, worker, start, end)
        assert len(found) == len({r.ssno for r in found})


def test_later_meetings_can_shorten_a_chain(spark):
    # b is reached on the 2nd day through a; c meets b only after b met w directly, so the chain to c has two meetings.
    days = [dt.date(2021, 5, d) for d in range(3, 7)]
    meetings = [("wa", 0), ("ab", 1), ("wb", 2), ("bc", 3)]
    rows = [(days[d], f"s{d}", p, None) for people, d in meetings for p in people]
    reg = Registry(spark, {"vaccinated": spark.createDataFrame(rows, "date date, station string, ssno string, entered_at timestamp_ntz"),
                           "vaccination": spark.createDataFrame([(days[d], f"s{d}", None) for d in range(4)], "date date, station string, batchid string"),
                           "vaccinationshift": spark.createDataFrame([], "station string, weekday string, worker string")})
    found = {tuple(r) for r in trace_exposure_chains(reg, "w", days[0], days[3]).collect()}
    assert found == {("a", days[0], 1), ("b", days[1], 2), ("c", days[3], 2)}


def test_open_sessions_keep_all_rules(spark, sf001, odd):
    for folder, extra in ((sf001, 1), (sf001, 3), (odd, 1)):
        reg = Registry.open(spark, folder)
        found = [(r.date, r.station, r.worker) for r in staff_open_sessions(reg, extra).collect()]
        assert sorted(f[:2] for f in found) == sorted((r.date, r.station) for r in unstaffed_sessions(reg).collect())
        city = {r.name: r.address.strip(" ").split()[-1].upper() for r in reg["vaccstation"].collect()}
        home = {r.ssno: city.get(r.vaccstation) for r in reg["employee"].collect()}
        shifts = {(r.worker, r.weekday) for r in reg["vaccinationshift"].collect()}
        days, weeks = defaultdict(set), defaultdict(int)
        for date, station, worker in found:
            if worker:
                assert home[worker] == city[station] and (worker, date.strftime("%A")) not in shifts and worker not in days[date]
                days[date].add(worker)
                weeks[worker, date.isocalendar()[:2]] += 1
        assert max(weeks.values(), default=0) <= extra
        by_city = defaultdict(list)
        for worker, name in home.items():
            by_city[name].append(worker)
        for date, station, worker in found:
            if not worker and station in city:
                assert all((w, date.strftime("%A")) in shifts or w in days[date] or weeks[w, date.isocalendar()[:2]] >= extra
                           for w in by_city[city[station]])
