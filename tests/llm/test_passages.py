"""Repeated passages: planted ones are found wherever they stand, others are left alone."""

from __future__ import annotations

import random

import numpy as np

from immunolytics.llm.passages import chunk_spans, repeated_passages
from tests.llm.conftest import ODD


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmno", k=rng.randint(3, 8))) for _ in range(n))


def test_planted_passages(make_docs):
    rng = random.Random(4)
    passages = [words(rng, rng.randint(52, 70)) for _ in range(60)]
    rows, planted = [], set()
    for i in range(400):
        text = words(rng, rng.randint(1, 150))
        if i % 3 == 0:
            text = f"{text} {passages[i // 3 % 60]} {words(rng, rng.randint(0, 50))}"
            planted.add(i)
        rows.append((i, text))
    found = repeated_passages(make_docs(rows)).collect()
    assert {r.doc_id for r in found} <= planted
    assert len({r.doc_id for r in found}) >= 0.98 * len(planted)
    texts = dict(rows)
    for r in found:
        span = texts[r.doc_id].encode()[r.start:r.end].decode()
        assert span in texts[r.first_doc_id] and r.repeats == (r.first_doc_id != r.doc_id)


def test_dropping_repeats_leaves_one_copy_of_each_part(make_docs):
    rng = random.Random(7)
    head, tail = words(rng, 80), words(rng, 80)
    texts = {1: head, 2: f"{head} {tail}", 3: f"{head} {tail}"}
    left = {i: text.encode() for i, text in texts.items()}
    for r in sorted(repeated_passages(make_docs(list(texts.items()))).collect(), key=lambda r: -r.start):
        if r.repeats:
            left[r.doc_id] = left[r.doc_id][:r.start] + left[r.doc_id][r.end:]
    assert left[1].decode() == head and left[2].decode().endswith(tail) and len(left[2]) < len(tail) + 200 and len(left[3]) < 200


def test_chunks_resist_insertions():
    text = words(random.Random(1), 3000).encode()
    moved = text[:5000] + b"an insertion" + text[5000:]
    cut = [{t[a:b] for a, b in zip(*chunk_spans(np.frombuffer(t, np.uint8), np.array([0, len(t)])))} for t in (text, moved)]
    assert len(cut[0] - cut[1]) <= 4
    flat = np.frombuffer(b"ab" * 50_000, np.uint8)
    assert len(chunk_spans(flat, np.array([0, len(flat)]))[0]) < 10


def test_odd_rows(make_docs):
    assert repeated_passages(make_docs(ODD)).count() == 0
    assert repeated_passages(make_docs([])).count() == 0
    assert repeated_passages(make_docs([(8, ODD[-1][1]), *ODD])).select("doc_id").distinct().count() == 2
