"""The shingle join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from immunolytics.llm.sets import parity_words, shingle_component_report, shingle_components
from tests.llm.conftest import ODD


def expected(rows):
    """All pairs that share a shingle, compared by brute force."""
    sets, holders = [], {}
    for at, (_, text) in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
        for s in sets[-1]:
            holders.setdefault(s, []).append(at)
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in {j for s in a for j in holders[s] if j > i}:
            shared = len(a & sets[j])
            if 100 * shared >= 75 * (len(a) + len(sets[j]) - shared):
                x, y = sorted((find(i), find(j)), key=lambda k: rows[k][0])
                parent[y] = x
    return sorted((doc_id, len(sets[at]), rows[find(at)][0]) for at, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()]
    assert sorted(map(tuple, shingle_component_report(spark, f"{data_root}/{folder}").collect())) == expected(rows)


def test_copies_with_growing_differences(make_docs):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    passage = " ".join(f"common{i}" for i in range(40))
    rows = [(7, "One two THREE"), (5, "one  two\tthree"), (6, "one two three four")]
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(120)] = f"x{rng.randrange(4000)}"
        rows.append((1000 - i, " ".join(words)))
        rows.append((2000 + i, passage + " " + " ".join(f"y{rng.randrange(10**6)}" for _ in range(rng.randrange(30)))))
    assert sorted(map(tuple, shingle_components(make_docs(rows)).collect())) == expected(rows)


def test_odd_rows(make_docs):
    got = shingle_components(make_docs(ODD)).collect()
    assert len(got) == len(ODD)
    assert {(r.doc_id, r.n_shingles) for r in got if r.doc_id in (1, 2, 3)} == {(1, 0), (2, 0), (3, 0)}
    assert shingle_components(make_docs([])).count() == 0


def test_parity_bitmaps_never_overstate_the_difference():
    random = np.random.default_rng(5)
    for size in (0, 1, 30, 33, 500, 5000):
        own = np.unique(random.integers(0, 2**64, size, np.uint64))
        other = np.concatenate([own[size // 10:], random.integers(0, 2**64, size // 8, np.uint64)])
        a, b = sorted((parity_words(own), parity_words(other)), key=len)
        if len(b) > len(a):
            b = b[:len(a)] ^ b[len(a):]
        assert np.bitwise_count((a ^ b).view(np.uint64)).sum() <= size // 10 + size // 8
