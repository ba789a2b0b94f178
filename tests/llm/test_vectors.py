"""Neighbour search and near-duplicate vectors against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from immunolytics.llm.neighbours import nearest_neighbours, neighbour_report
from immunolytics.llm.vector_duplicates import near_duplicate_vectors, vector_duplicate_report

ODD = [(1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf"), 1.0]), (20, [1.0, 0.0]), (21, [2.0, 0.0]), (22, [2.0, 0.0]),
       (None, [1.0, 1.0]), (40, [0.0, 1.0]), (60, [])]
SCHEMA = "vec_id long, embedding array<float>"


def table(spark, path):
    rows = [r for r in spark.read.parquet(path).collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_recall_and_scores(spark, data_root, folder):
    ids, vectors = table(spark, f"{data_root}/{folder}/embeddings.parquet")
    got = {}
    for r in neighbour_report(spark, f"{data_root}/{folder}").collect():
        got.setdefault(r.query_id, []).append(r)
    assert set(got) == set(ids[ids % 20 == 0])
    hits = total = 0
    for query, rows in got.items():
        near = vectors @ vectors[ids == query][0]
        near[ids == query] = -np.inf
        want = ids[np.lexsort((ids, -near.round(12)))[:20]]
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        assert np.allclose([r.score for r in rows], [near[ids == r.vec_id][0] for r in rows], atol=1e-12)
        hits += len({r.vec_id for r in rows} & set(want))
        total += 20
    assert hits / total >= 0.9


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_near_duplicates(spark, data_root, folder):
    ids, vectors = table(spark, f"{data_root}/{folder}/embeddings.parquet")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & (ids[:, None] != ids)
    label = ids.copy()
    while True:
        lower = np.minimum(label, np.where(near, label, ids.max() + 1).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    got = {r.vec_id: r for r in vector_duplicate_report(spark, f"{data_root}/{folder}").collect()}
    assert all(got[i].kept == (got[i].component_id == i) for i in got)
    assert all(got[i].n_links <= n for i, n in zip(ids, near.sum(axis=1)))
    assert np.mean([got[i].component_id == c for i, c in zip(ids, label)]) >= 0.99
    assert sum(r.n_links for r in got.values()) >= 0.98 * near.sum()


def test_planted_pairs_in_a_crowded_topic(spark):
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    vectors = unit(rng.normal(size=(40_000, 64)))
    topic = unit(rng.normal(size=64))
    vectors[:20_000] = unit(0.7 ** 0.5 * topic + 0.3 ** 0.5 * vectors[:20_000])
    # The first 1,000 vectors have a partner at a cosine of 0.90 to 0.95, and one vector is there 100 times.
    cosine = rng.uniform(0.901, 0.95, (1000, 1))
    aside = rng.normal(size=(1000, 64))
    aside = unit(aside - (aside * vectors[:1000]).sum(axis=1, keepdims=True) * vectors[:1000])
    vectors[1000:2000] = cosine * vectors[:1000] + (1 - cosine ** 2) ** 0.5 * aside
    vectors[2000:2100] = vectors[2000]
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()}), SCHEMA)
    component = {r.vec_id: r.component_id for r in near_duplicate_vectors(frame).filter("vec_id < 2100").collect()}
    assert np.mean([component[i] == component[i + 1000] for i in range(1000)]) >= 0.98
    assert {component[i] for i in range(2000, 2100)} == {2000}


def test_odd_rows(spark):
    vectors = spark.createDataFrame(ODD, SCHEMA)
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).collect()
    assert sorted(map(tuple, found)) == [(20, 1, 21, 2.0), (20, 2, 22, 2.0), (20, 3, 40, 0.0), (40, 1, 20, 0.0), (40, 2, 21, 0.0), (40, 3, 22, 0.0)]
    rows = {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(vectors).collect()}
    assert len(rows) == len(ODD)
    assert rows[20] == (2, 20, True) and rows[22] == (2, 20, False) and rows[1] == (0, 1, True)
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty, empty).count() == 0 and near_duplicate_vectors(empty).count() == 0


def test_links_at_exactly_the_border_end_the_search(spark):
    vectors = [(1, [-1.0, -1.0, 3.0, 2.0, 2.0, -1.0]), (2, [-1.0, -2.0, 2.0, 1.0, 3.0, -1.0])]
    found = near_duplicate_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")).collect()
    # Their cosine is 0.9 but for rounding; links, probes and counts decide alike.
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} in ({1: (1, 1), 2: (1, 1)}, {1: (0, 1), 2: (0, 2)})
