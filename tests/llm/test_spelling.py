"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from immunolytics.llm import spelling
from tests.llm.conftest import ODD


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_variants(texts, shortest, least, ratio):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in counts.items() if len(w) >= shortest and c >= least}
    beside = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, others in beside.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(beside[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("indexed,ratio", [(spelling.INDEXED, 10), (5, 2)])
def test_equals_all_pairs(spark, make_docs, monkeypatch, indexed, ratio):
    monkeypatch.setattr(spelling, "INDEXED", indexed)
    chance = random.Random(4)
    # Few letters make many near words and runs of equal letters; the made-up errors nest into chains.
    words = ["".join(chance.choices("abÀÿ", k=chance.randrange(6, 12))) for _ in range(150)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab"]
    for word in words[:100]:
        at = chance.randrange(len(word))
        words += [word[:at] + chance.choice(["", "a", word[at] * 2]) + word[at + 1:], word[:at] + word[at + 1:]]
    texts = [" ".join([w] * int(2 ** chance.uniform(0, 10))) for w in words] + ["Aaaaaaa-ABABABAB×aaaaaaaaa÷", None, ""]
    for shortest in (7, 2):
        found = spelling.spelling_variants(make_docs(list(enumerate(texts))), shortest, 2, ratio).collect()
        assert {tuple(r) for r in found} == plain_variants(texts, shortest, 2, ratio)
        assert len(found) == len({r.word for r in found})


def test_odd_rows_and_extra_columns(spark, make_docs):
    docs = make_docs([*ODD, (7, "z" * 30_000 + " " + "z" * 30_000 + " " + "z" * 29_999 + " " + "z" * 29_999)]).selectExpr("*", "1 AS word", "2 AS n")
    found = spelling.spelling_variants(docs).collect()
    assert {(len(r.word), r.n, r.n_near) for r in found} == {(30_000, 2, 1), (29_999, 2, 1)}
    assert spelling.spelling_variants(docs.filter("false")).count() == 0
