"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from immunolytics.functions import age_years, parse_date
from immunolytics.operators import (connected_components, dense_positions, hops_from, latest_before, latest_per_key,
                                    prior_totals, stratified_sample)

D = dt.date.fromisoformat


def test_parse_date_rules(spark):
    texts = ["2021-05-07", "2021-5-7", "2021-05-07 00:00:00", " 2021-05-07", "44237", "2021-02-29", "2020-02-29",
             "", "unknown", None, "21-05-07", "2021-13-01"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t")).collect()]
    assert got == [D("2021-05-07"), D("2021-05-07"), D("2021-05-07"), None, None, None, D("2020-02-29"),
                   None, None, None, None, None]


def test_age_years_matches_calendar_rule(spark):
    rng = random.Random(3)
    pairs = [(dt.date(1950, 1, 1) + dt.timedelta(days=rng.randrange(25000)),
              dt.date(2000, 1, 1) + dt.timedelta(days=rng.randrange(9000))) for _ in range(300)]
    pairs += [(D("2000-02-29"), D("2021-02-28")), (D("2000-02-29"), D("2021-03-01")), (D("2000-02-29"), D("2024-02-29"))]
    df = spark.createDataFrame(pairs, "dob date, on date")
    got = [r[0] for r in df.select(age_years("dob", F.col("on"))).collect()]
    want = [on.year - dob.year - ((on.month, on.day) < (dob.month, dob.day)) for dob, on in pairs]
    assert got == want


def test_latest_per_key(spark):
    rows = [("a", 1, "x"), ("a", 3, None), ("a", 2, "y"), ("b", 5, "z"), (None, 9, "n")]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    got = {r.k: (r.o, r.v) for r in latest_per_key(df, ["k"], "o", ["v"]).collect()}
    assert got == {"a": (3, None), "b": (5, "z"), None: (9, "n")}


def test_prior_totals_brute_force(spark):
    rng = random.Random(1)
    events = [(rng.choice("abc"), rng.randrange(20), rng.randrange(1, 4)) for _ in range(200)]
    probes = [(rng.choice("abcd"), rng.randrange(22), i) for i in range(150)]
    ev = spark.createDataFrame(events, "k string, t int, w long")
    pr = spark.createDataFrame(probes, "k string, t int, id int")
    got = {r.id: r.n for r in prior_totals(ev, pr, ["k"], "t", "w", "n").collect()}
    want = {i: sum(w for k2, t2, w in events if k2 == k and t2 < t) for k, t, i in probes}
    assert {i: (got[i] or 0) for i in got} == want


def test_latest_before_brute_force(spark):
    rng = random.Random(2)
    events = [(rng.choice("ab"), rng.randrange(30)) for _ in range(60)]
    probes = [(rng.choice("abc"), rng.randrange(32), i) for i in range(80)]
    ev = spark.createDataFrame(events, "k string, t int")
    pr = spark.createDataFrame(probes, "k string, t int, id int")
    for inclusive in (False, True):
        got = {r.id: r.last for r in latest_before(ev, pr, ["k"], "t", "last", inclusive=inclusive).collect()}
        want = {i: max([t2 for k2, t2 in events if k2 == k and (t2 <= t if inclusive else t2 < t)], default=None)
                for k, t, i in probes}
        assert got == want


def test_dense_positions(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(50), rng.choice("xyz")) for _ in range(500)] + [(7, "x")] * 5
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    got = dense_positions(df, ["a", "b"]).collect()
    assert sorted(r.position for r in got) == list(range(len(rows)))
    ordered = [(r.a, r.b) for r in sorted(got, key=lambda r: r.position)]
    assert ordered == sorted(rows)


def _components(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_connected_components_brute_force(spark):
    rng = random.Random(5)
    vertices = [f"v{i:03d}" for i in range(120)]
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(90)]
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]  # a long path needs many rounds
    vertices += [f"c{i:03d}" for i in range(41)]
    edges += chain
    vdf = spark.createDataFrame([(v,) for v in vertices], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.label for r in connected_components(vdf, edf).collect()}
    assert got == _components(edges, vertices)


def test_hops_from_brute_force(spark):
    rng = random.Random(6)
    members = [(f"w{rng.randrange(40):02d}", f"g{rng.randrange(25):02d}") for _ in range(80)]
    df = spark.createDataFrame(members, "member string, grp string")
    start = members[0][0]
    got = {r.member: r.hops for r in hops_from(df, "member", ["grp"], start, 5).collect()}
    groups_of, members_of = {}, {}
    for m, g in members:
        groups_of.setdefault(m, set()).add(g)
        members_of.setdefault(g, set()).add(m)
    dist, frontier = {start: 0}, [start]
    for hop in range(1, 6):
        nxt = {o for m in frontier for g in groups_of[m] for o in members_of[g]} - dist.keys()
        dist.update({m: hop for m in nxt})
        frontier = list(nxt)
    assert got == {m: d for m, d in dist.items() if d > 0}


def test_stratified_sample_exact_sizes(spark):
    rows = [("big", i) for i in range(2500)] + [("half", i) for i in range(50)] + [("one", 0)] + \
        [("mid", i) for i in range(150)]
    df = spark.createDataFrame(rows, "s string, i int")
    a = stratified_sample(df, "s", 0.01, seed=11, bits=6)
    counts = {r.s: r["count"] for r in a.groupBy("s").count().collect()}
    assert counts == {"big": 25, "half": 1, "one": 1, "mid": 2}
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, stratified_sample(df, "s", 0.01, 11, 6).collect()))
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, stratified_sample(df, "s", 0.01, 12, 6).collect()))
    assert a.subtract(df).count() == 0
