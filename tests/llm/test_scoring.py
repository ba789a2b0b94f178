"""Language-model scores: counts against plain Python, chances that sum to 1, and better scores than counts alone."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from immunolytics.llm import scoring
from tests.llm.conftest import ODD


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("held", [scoring.HELD, 20])
def test_base_scores_equal_plain_counts(spark, make_docs, monkeypatch, held):
    monkeypatch.setattr(scoring, "HELD", held)
    chance = random.Random(1)
    known, new = [f"w{i}é" for i in range(150)], ["Unseen", "other"]
    texts = [" ".join(chance.choices(known, [1 / (i + 1) for i in range(150)], k=chance.randrange(1, 80))) for _ in range(200)]
    model = scoring.train_language_model(make_docs(list(enumerate(texts))))
    counts = Counter(w for t in texts for w in [*words_of(t), ""])
    total, distinct = sum(counts.values()), len(counts)
    asked = [*texts[:50], "", None, "W1É w2é\n" + " ".join(new), "unseen"]
    scored = {r.doc_id: r for r in model.score(make_docs(list(enumerate(asked)))).collect()}
    for n, text in enumerate(asked):
        tokens = [*words_of(text), ""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert (scored[n].n_tokens, scored[n].n_known) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert scored[n].base_score == pytest.approx(base, abs=1e-6)
        assert scored[n].score < 0


def test_chances_sum_to_one(spark, make_docs):
    chance = random.Random(2)
    known = [f"w{i}{'abcdefgh'[i % 8]}{'xyz'[i % 3]}" for i in range(1500)]
    texts = [" ".join(chance.choices(known, [1 / (i + 1) for i in range(1500)], k=100)) for _ in range(200)]
    model = scoring.train_language_model(make_docs(list(enumerate(texts))))
    # One word that training never saw for every class of endings, and every word that it saw.
    unseen = {}
    while len(unseen) < scoring.ENDINGS:
        word = "".join(chance.choices("klmnopqrstuv", k=6))
        tokens, endings, _ = scoring.token_stream(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)]))
        unseen.setdefault(int(endings[0]), word)
    words = [*set(" ".join(texts).split()), *unseen.values()]
    last = scoring.CLASSES - 1
    total = 10 ** model.chances[last, last]
    for row in model.score(make_docs(list(enumerate(words)))).collect():
        word = words[row.doc_id].encode()
        of_word, _ = model.classes.look_up(*scoring.token_stream(np.frombuffer(word, np.uint8), np.array([0, len(word)]))[:2])
        total += 10 ** (row.score - model.chances[of_word[0], last])
    assert total == pytest.approx(1, abs=1e-3)


def test_word_order_raises_scores_of_unseen_texts(spark, make_docs):
    chance = random.Random(3)
    follow = {w: chance.sample(range(40), 4) for w in range(40)}

    def text():
        word, out = chance.randrange(40), []
        for _ in range(50):
            out.append(f"word{word}")
            word = chance.choice(follow[word])
        return " ".join(out)
    model = scoring.train_language_model(make_docs([(n, text()) for n in range(400)]))
    row = model.score(make_docs([(n, text()) for n in range(100)])).selectExpr("sum(score) s", "sum(base_score) b").first()
    # Each word has 4 successors instead of 40, which is worth a factor of 10 per word.
    assert row.s > row.b * 0.5


def test_odd_rows_and_extra_columns(spark, make_docs):
    docs = make_docs(ODD).selectExpr("*", "1 AS score", "2 AS token", "3 AS _row", "4 AS n")
    scored = scoring.train_language_model(docs).score(docs)
    assert scored.count() == len(ODD)
    assert {r.n_tokens for r in scored.filter("doc_id IN (1, 2, 3)").collect()} == {1}
    assert scored.select("doc_id", "score").distinct().count() == len({r[0:2] for r in ODD})
    empty = scoring.train_language_model(docs.filter("false"))
    assert empty.score(docs).filter("n_known = 0").count() == len(ODD)
    assert empty.score(docs.filter("false")).count() == 0
