"""Approximate answers within their stated error bounds, against exact answers computed by DuckDB."""

from __future__ import annotations

import math

import pytest

from immunolytics import jobs
from tests.conftest import duckdb_rows

TYPED = """(SELECT DISTINCT d.ssno, d.date, b.type FROM (SELECT DISTINCT date, station, ssno FROM vaccinated) d
            JOIN (SELECT DISTINCT date, station, batchid FROM vaccination) s ON d.date = s.date AND d.station = s.station
            JOIN (SELECT DISTINCT batchid, type FROM batch) b ON b.batchid = s.batchid)"""


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_people_within_five_percent_and_exact_when_small(spark, folder):
    got = {r.station: (r.people, r.doses) for r in jobs.approx_people_by_station(spark, folder).collect()}
    exact = {s: (p, d) for s, p, d in duckdb_rows(folder, "SELECT station, count(DISTINCT ssno), count(*) FROM vaccinated "
                                                          "GROUP BY station")}
    assert got.keys() == exact.keys()
    for station, (people, doses) in exact.items():
        est, rows = got[station]
        assert rows == doses and est <= doses
        assert est == people if people < 100 else abs(est - people) <= 0.05 * people


def _rank_ok(values: list[int], q: float, got: int) -> bool:
    n = len(values)
    tolerance = max(1, 0.01 * n)
    ranks = [i for i, v in enumerate(sorted(values)) if v == got]
    return bool(ranks) and any(abs(r - q * n) <= tolerance + 1 for r in ranks)


def test_gap_quantiles_within_one_percent_of_rank(spark, folder):
    gaps = duckdb_rows(folder, f"""
        WITH d AS (SELECT DISTINCT date, ssno FROM vaccinated),
             g AS (SELECT ssno, date, date - lag(date) OVER (PARTITION BY ssno ORDER BY date) AS gap FROM d)
        SELECT t.type, g.gap FROM g JOIN {TYPED} t ON t.ssno = g.ssno AND t.date = g.date WHERE g.gap IS NOT NULL""")
    by_type: dict[str, list[int]] = {}
    for t, gap in gaps:
        by_type.setdefault(t, []).append(gap)
    got = {r.type: r for r in jobs.approx_dose_gap_quantiles(spark, folder).collect()}
    assert got.keys() == by_type.keys()
    for t, values in by_type.items():
        assert got[t].n == len(values)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(values, q, got[t][col]), (t, col)


def test_median_age_within_one_percent_of_rank(spark, folder):
    ages = duckdb_rows(folder, """
        SELECT v.station, CAST(date_part('year', age(DATE '2022-05-28', p.dob)) AS INTEGER)
        FROM (SELECT DISTINCT station, ssno FROM vaccinated) v
        JOIN (SELECT DISTINCT ssno, dob FROM patient WHERE dob IS NOT NULL) p ON p.ssno = v.ssno""")
    by_station: dict[str, list[int]] = {}
    for s, a in ages:
        by_station.setdefault(s, []).append(a)
    got = {r.station: r for r in jobs.approx_station_median_age(spark, folder).collect()}
    assert got.keys() == by_station.keys()
    for s, values in by_station.items():
        assert got[s].n == len(values) and _rank_ok(values, 0.5, got[s].median_age)


def test_busiest_stations_bounds(spark, folder):
    counts = dict(duckdb_rows(folder, "SELECT station, count(*) FROM vaccinated GROUP BY station"))
    total = sum(counts.values())
    got = {r.station: r for r in jobs.busiest_stations(spark, folder).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= got.keys()
    assert all(counts[s] >= 0.009 * total for s in got)
    assert all(abs(r.doses - counts[s]) <= 0.001 * total and math.isclose(r.share, r.doses / total) for s, r in got.items())


def test_audit_sample_sizes(spark, folder):
    sizes = dict(duckdb_rows(folder, "SELECT station, count(*) FROM (SELECT DISTINCT date, station, ssno FROM vaccinated) "
                                     "GROUP BY station"))
    rows = [tuple(r) for r in jobs.sample_dose_audit(spark, folder, seed=5).collect()]
    assert len(rows) == len(set(rows))
    per_station: dict[str, int] = {}
    for _, station, _ in rows:
        per_station[station] = per_station.get(station, 0) + 1
    assert per_station == {s: max(1, math.floor(0.01 * n + 0.5)) for s, n in sizes.items()}
