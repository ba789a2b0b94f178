"""Mixing: exact targets by repeated re-sharing, sample sizes, and defined results for odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from immunolytics.llm.mixing import mix_sources, source_mix_report
from tests.llm.conftest import ODD


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, total = set(), share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        rest = total - sum(most * sizes[s] for s in capped)
        goal = {s: most * sizes[s] if s in capped else rest * weight[s] / sum(weight[f] for f in free) for s in order}
        over = {s for s in free if goal[s] > most * sizes[s] + 1e-9}
        if not over:
            return goal
        capped |= over


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_targets_and_taken(spark, data_root, folder):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    rows = source_mix_report(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mix_report(spark, f"{data_root}/{folder}").collect()))
    sizes, taken, longest, goal = Counter(), Counter(), defaultdict(int), {}
    for r in rows:
        source = docs[r.doc_id].source
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id].text or ""))
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[source] += r.size
        taken[source] += r.taken
        longest[source] = max(longest[source], r.size)
        goal[source] = r.target
    assert len(rows) == len(docs)
    assert goal == pytest.approx(targets(dict(sizes)))
    assert all(abs(taken[s] - goal[s]) <= longest[s] / 2 + 1 for s in goal)


def test_copies_keep_columns(make_docs):
    docs = make_docs([*ODD, *[(i, "w " * (i % 9 + 1), "c") for i in range(10, 200)]]).withColumnRenamed("lang", "size")
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    counts = Counter((r.doc_id, r.text) for r in mixed.collect())
    assert max(counts.values()) <= 4  # one row stands in the table twice
    assert counts == Counter((r.doc_id, r.text) for r in mix_sources(docs).collect())


def test_empty_table(make_docs):
    assert mix_sources(make_docs([])).count() == 0
