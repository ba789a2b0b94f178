"""The recurrent network: gradients against finite differences, held-out accuracy, odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from immunolytics.llm.language import ByteLanguageNetwork, identify_languages, language_report, train_language_network, windows
from tests.llm.conftest import ODD


def test_gradients():
    rng = np.random.default_rng(1)
    texts = [bytes(rng.integers(97, 105, n).astype(np.uint8)) for n in (5, 70, 64)]
    codes, valid, which = windows(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert which.tolist() == [0, 1, 1, 2] and valid.sum() == 139
    labels = np.array([0, 1, 1, 2])
    network = ByteLanguageNetwork(["a", "b", "c"])
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}

    def loss():
        chances = network.probabilities(codes, valid)[:, labels, np.arange(4)]
        return -(np.log(chances) * valid).sum() / valid.sum()

    for name, gradient in network.gradients(codes, valid, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight, step = network.weights[name], 1e-2
        weight[at] += step
        up = loss()
        weight[at] -= 2 * step
        down = loss()
        weight[at] += step
        assert gradient[at] == pytest.approx((up - down) / (2 * step), rel=0.03, abs=1e-5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, data_root, folder):
    truth = {r.doc_id: r for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    rows = language_report(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(truth)
    new = [r for r in rows if r.held_out and truth[r.doc_id].lang and r.lang_pred != "und"]
    assert np.mean([r.lang_pred == truth[r.doc_id].lang for r in new]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in truth[r.doc_id].text or "")) for r in rows)


def test_odd_rows(make_docs):
    assert train_language_network(make_docs([(1, "text"), (2, None, "a", "en")])) is None
    network = train_language_network(make_docs([(i, "the and of " * 9 if i % 2 else "der die das " * 9, "s", "en" if i % 2 else "de") for i in range(60)]))
    rows = identify_languages(make_docs(ODD).withColumnRenamed("n_chars", "score"), network).collect()
    assert len(rows) == len(ODD)
    assert {r.lang_pred for r in rows if not (r.text or "").strip()} == {"und"}
    assert identify_languages(make_docs([]), None).count() == 0
    assert {r.lang_pred for r in identify_languages(make_docs(ODD), None).collect()} == {"und"}


def test_columns_with_clashing_names_pass_through(make_docs):
    docs = make_docs([(1, "text"), (2, None)])
    docs = docs.withColumns({"_letter": docs.doc_id, "_LETTER_": docs.doc_id, "Score": docs.doc_id})
    found = identify_languages(docs, None)
    assert found.columns == [*docs.columns[:-1], "lang_pred", "score"]
    assert sorted((r.doc_id, r._letter, r["_LETTER_"], r.score) for r in found.collect()) == [(1, 1, 1, 0.0), (2, 2, 2, 0.0)]


def test_the_sample_takes_the_first_drawn_documents_of_each_language(make_docs, monkeypatch):
    monkeypatch.setattr("immunolytics.llm.language.SAMPLE_DOCUMENTS", 5)
    seen = []
    monkeypatch.setattr(ByteLanguageNetwork, "fit", lambda self, codes, valid, labels: seen.append((codes.shape[1], np.bincount(labels).tolist())))
    train_language_network(make_docs([(i, f"text {i}", "s", "en" if i % 3 else "de") for i in range(90)] + [(99, "x", "s", "sv")]))
    assert seen == [(33, [15, 15, 3])]
