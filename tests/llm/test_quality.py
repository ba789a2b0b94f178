"""Importance resampling: models agree with plain counts, and labelled junk is drawn less."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from immunolytics.llm.quality import BUCKETS, importance_resample, ngram_buckets, quality_report
from tests.llm.conftest import ODD


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_good_documents_are_kept(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    rows = quality_report(spark, path).collect()
    share = sum(labels.values()) / len(labels)
    assert sum(r.kept for r in rows) == pytest.approx(share * len(rows), abs=2)
    good = [r.kept for r in rows if labels.get(r.doc_id) == 1]
    junk = [r.kept for r in rows if labels.get(r.doc_id) == 0]
    assert sum(good) / len(good) > 0.97 and sum(junk) / len(junk) < 0.25


def test_share_and_odd_rows(make_docs):
    docs = make_docs([*ODD, *[(i, "good words here" if i % 2 else "bad $$$ stuff") for i in range(10, 110)]])
    rows = importance_resample(docs, docs.filter("text like 'good%'"), 0.5).collect()
    assert len(rows) == docs.count() and all(r.kept is not None for r in rows)
    assert rows and {tuple(r) for r in rows} == {tuple(r) for r in importance_resample(docs, docs.filter("text like 'good%'"), 0.5).collect()}
    assert sum(r.kept for r in importance_resample(docs, docs.limit(0), 1.0).collect()) == len(rows)
    assert importance_resample(make_docs([]), make_docs([]), 0.5).count() == 0


def test_log_weights_equal_plain_counts(make_docs):
    chance = random.Random(6)
    texts = [" ".join(chance.choices(["good", "fine", "bad", "worse", "Word"], k=chance.randrange(30))) for _ in range(60)]

    def counts(chosen):
        total = [0] * BUCKETS
        for text in chosen:
            for bucket in ngram_buckets(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))[0]:
                total[bucket] += 1
        return total
    good, raw = counts(texts[:20]), counts(texts)
    docs = make_docs(list(enumerate(texts)))
    for row in importance_resample(docs, docs.filter("doc_id < 20"), 0.5).collect():
        buckets = ngram_buckets(np.frombuffer(texts[row.doc_id].encode(), np.uint8), np.array([0, len(texts[row.doc_id])]))[0]
        plain = sum(math.log((good[b] + 0.5) / (sum(good) + 0.5 * BUCKETS)) - math.log((raw[b] + 0.5) / (sum(raw) + 0.5 * BUCKETS)) for b in buckets)
        assert row.log_weight == pytest.approx(plain, abs=1e-6)
