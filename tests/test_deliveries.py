"""Deliveries into one lasting registry, against a row-by-row model of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from immunolytics.plans import deliveries
from immunolytics.registry import Registry
from immunolytics.schema import DOMAINS, FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS, REQUIRED, TABLES, UNIQUE

CUTOFF = dt.datetime(2022, 1, 1)


def parsed(text):
    found = re.match(r"(\d{4})-(\d{1,2})-(\d{1,2})", text or "")
    try:
        return dt.date(*map(int, found.groups())) if found else None
    except ValueError:
        return None


def plain_registry(steps):
    stored, counts = {t: set() for t in TABLES}, Counter()
    for number, tables in enumerate(steps, 1):
        for table in (t for t in TABLES if t in tables):
            valid = Counter()
            for row in (r.asDict() for r in tables[table]):
                bad = any(row[c] is None for c in (*PRIMARY_KEYS[table], *REQUIRED[table]))
                bad |= any(row[c] is not None and row[c] not in allowed for t, c, allowed in DOMAINS if t == table)
                bad |= any(row[c] is not None and len(row[c]) > most for c, most in MAX_LENGTHS.get(table, {}).items())
                row.pop("entered_at", None)
                if table == "diagnosis":
                    row["date"] = parsed(row["date"])
                    bad |= row["date"] is None
                if table == "vaccine":
                    row["criticaltemp"] = f"{row.pop('tempmin')}:{row.pop('tempmax')}"
                if bad:
                    counts[number, table, "invalid"] += 1
                else:
                    valid[tuple(row[c] for c in deliveries.COLUMNS[table])] += 1
            names, before, kept = deliveries.COLUMNS[table], frozenset(stored[table]), set()
            keys = [PRIMARY_KEYS[table], *((c,) for c in UNIQUE.get(table, ()))]
            holders = defaultdict(set)
            for row in before | set(valid):
                for key in keys:
                    holders[key, tuple(row[names.index(c)] for c in key)].add(row)
            parents = {(c, p, k): {r[deliveries.COLUMNS[p].index(k)] for r in stored[p]} for t, c, p, k in FOREIGN_KEYS if t == table}
            for row, n in valid.items():
                if row in before:
                    outcome = "present"
                elif any(len(holders[key, tuple(row[names.index(c)] for c in key)]) > 1 for key in keys):
                    outcome = "conflict"
                elif any(row[names.index(c)] is not None and row[names.index(c)] not in known for (c, _, _), known in parents.items()):
                    outcome = "orphan"
                else:
                    outcome = "stored"
                    kept.add(row)
                counts[number, table, outcome] += n
            stored[table] |= kept
    return stored, {(*k, n) for k, n in counts.items()}


@pytest.fixture
def small(spark, odd, data_root):
    """Tables with nulls and repeats, and a phone that two stations share."""
    frames = {t: Registry.open(spark, odd)[t] for t in TABLES}
    twin = frames["vaccstation"].limit(1).selectExpr("'Twin Station' AS name", "address", "phone")
    frames["vaccstation"] = frames["vaccstation"].unionByName(twin)
    return Registry(spark, {t: f.cache() for t, f in frames.items()})


def test_outcomes_equal_row_by_row_model(spark, small, tmp_path):
    root = str(tmp_path / "registry")
    late = {t: [r for r in small[t].collect() if r.entered_at >= CUTOFF] for t in ("vaccinated", "diagnosis")}
    first = {t: [r for r in small[t].collect() if t not in late or r.entered_at < CUTOFF] for t in TABLES}
    stored, counts = plain_registry([first, late])
    assert {tuple(r) for r in deliveries.extend_registry(small, root).collect()} == counts
    assert {c[2] for c in counts} >= {"invalid", "conflict", "orphan", "stored"}
    tables = deliveries.stored_registry(spark, root)
    for table in TABLES:
        assert sorted(map(repr, (tuple(r) for r in tables[table].collect()))) == sorted(map(repr, stored[table]))
    assert spark.table("registry_vaccinated").count() == len(stored["vaccinated"])
    held = sum(n for _, t, outcome, n in counts if t == "diagnosis" and outcome in deliveries.QUARANTINED)
    quarantine = deliveries.quarantined_rows(spark, root, "diagnosis").collect()
    assert sum(r.n for r in quarantine) == held
    assert all(parsed(r.date_text) is None or r.ssno is None for r in quarantine if r.outcome == "invalid" and r.date is None)


def test_repeated_and_interrupted_deliveries_add_nothing_twice(spark, small, tmp_path, monkeypatch):
    root = str(tmp_path / "registry")
    late = small["vaccinated"].filter("entered_at >= '2022-01-01'")
    first = {t: small[t] for t in TABLES} | {"vaccinated": small["vaccinated"].filter("entered_at < '2022-01-01'")}
    sort_rows = deliveries.sort_rows

    def stop_at_patients(table, *rest):
        if table == "patient":
            raise RuntimeError("stopped")
        return sort_rows(table, *rest)
    monkeypatch.setattr(deliveries, "sort_rows", stop_at_patients)
    with pytest.raises(RuntimeError):
        deliveries.add_delivery(spark, root, "1", first)
    assert all(t.count() == 0 for t in deliveries.stored_registry(spark, root).values())
    monkeypatch.setattr(deliveries, "sort_rows", sort_rows)
    for _ in range(2):
        deliveries.add_delivery(spark, root, "1", first)
        deliveries.add_delivery(spark, root, "2", {"vaccinated": late})
    once = {t: f.count() for t, f in deliveries.stored_registry(spark, root).items()}
    assert once["vaccinated"] == deliveries.stored_registry(spark, root)["vaccinated"].distinct().count()
    # The same rows under another name are present already.
    deliveries.add_delivery(spark, root, "3", {"vaccinated": late, "patient": small["patient"]})
    assert {t: f.count() for t, f in deliveries.stored_registry(spark, root).items()} == once


def test_first_delivery_reads_its_rows_and_their_parents_once(spark):
    day, at = dt.date(2021, 5, 1), dt.datetime(2021, 5, 1, 9)
    doses = [(day, "A", "p1", at), (day, "A", "p1", at), (day, "A", "p2", at), (day, "B", "p2", at), (day, "A", "p9", at), (day, "A", None, at)]
    parents = {"vaccstation": spark.createDataFrame([("A",), ("B",)], "name string"), "patient": spark.createDataFrame([("p1",), ("p2",)], "ssno string")}
    rows = deliveries.sort_rows("vaccinated", spark.createDataFrame(doses, "date date, station string, ssno string, entered_at timestamp_ntz"), parents)
    assert sorted((r.outcome, r.ssno, r.n) for r in rows.filter("ssno IS NOT NULL").collect()) == [
        ("conflict", "p2", 1), ("conflict", "p2", 1), ("orphan", "p9", 1), ("stored", "p1", 2)]
    assert [r.n for r in rows.filter("outcome = 'invalid'").collect()] == [1]
    assert rows._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 3
