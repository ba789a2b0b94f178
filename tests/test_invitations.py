"""Invitations to coming sessions, against a plain walk through each station's queue."""

from __future__ import annotations

import datetime as dt
import random

from immunolytics.jobs import schedule_next_doses
from immunolytics.plans.invitations import SCHEDULE_NEXT_DOSES_SQL, invite
from tests.conftest import assert_same_rows


def test_queue_fills_sessions_in_order(spark):
    chance, day = random.Random(7), dt.date(2021, 11, 1)
    # One station has most of the people; station s9 has no session, and some people no station.
    due = [(f"p{i:04}", chance.choice(["s1"] * 6 + ["s2", "s3", "s9", None]), day + dt.timedelta(chance.randrange(12))) for i in range(900)]
    sessions, places = {}, []
    for station in ("s1", "s2", "s3"):
        seats = sessions[station] = []
        for k in range(8):
            size = chance.randrange(1, 50)
            places.append((station, dt.date(2022, 1, 1 + k), f"b{station}{k}", len(seats) + 1, len(seats) + size))
            seats += [(dt.date(2022, 1, 1 + k), f"b{station}{k}")] * size
    want = {}
    for ssno, station, _ in sorted(due, key=lambda d: (d[2], d[0])):
        seats = sessions.get(station)
        want[ssno] = seats.pop(0) if seats else (None, None)
    found = invite(spark.createDataFrame(due, "ssno string, station string, last_date date"),
                   spark.createDataFrame(places, "station string, date date, batchid string, first long, last long")).collect()
    assert len(found) == len(due) and {r.ssno: (r.date, r.batchid) for r in found} == want
    assert any(r.station == "s1" and r.date is None for r in found)


def test_matches_statement_on_larger_tables(spark, sf001):
    assert_same_rows(schedule_next_doses(spark, sf001), sf001, SCHEDULE_NEXT_DOSES_SQL)
    assert schedule_next_doses(spark, sf001).filter("batchid IS NOT NULL").count() > 0
