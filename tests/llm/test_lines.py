"""Shared lines against a plain count over whole documents."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from immunolytics.llm.lines import drop_shared_lines, shared_line_report
from tests.llm.conftest import ODD

BLANK = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(BLANK).translate(LOWER)].add((doc_id, text))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (k := x.strip(BLANK).translate(LOWER)) or len(holders[k]) < least]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=repr)


def test_whole_table(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()]
        got = sorted((tuple(r) for r in shared_line_report(spark, f"{data_root}/{folder}").collect()), key=repr)
        assert got == expected(rows, 10)


def test_many_lines_case_and_gaps(make_docs):
    many = "\n".join("Footer" if i in (3, 70, 300) else f"line {i}" for i in range(500))
    rows = [(1, many), (2, " footer\nfooter \nFOOTER\t"), (3, "É\nfooter"), (4, "é\n\n"), *[(r[0], r[1]) for r in ODD]]
    got = drop_shared_lines(make_docs(rows), 3)
    digest = [(r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in got.collect()]
    assert sorted(digest, key=repr) == expected(rows, 3)


def test_empty_table(make_docs):
    assert drop_shared_lines(make_docs([])).count() == 0


def test_columns_with_clashing_names_pass_through(make_docs):
    docs = make_docs([(i, f"Footer\nline {i}") for i in range(4)])
    for name in ("_keep", "_id", "_hash", "_dropped", "_shared", "_Shared_", "keep", "text_hash", "position", "n_lines"):
        docs = docs.withColumn(name, docs.doc_id + 10)
    rows = drop_shared_lines(docs, 3).collect()
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped, r._keep, r._shared, r["_Shared_"], r.text_hash) for r in rows) == [
        (i, f"line {i}", 2, 1, i + 10, i + 10, i + 10, i + 10) for i in range(4)]
