"""The stages one after another: columns, what goes and what stays."""

from __future__ import annotations

from corpus_pipeline import COLUMNS, STAGES, run
from tests.llm.conftest import ODD


def test_stages_keep_clean_documents(spark, make_docs):
    footer = "\nAll rights reserved by nobody in particular"
    docs = [(i, " ".join(f"word{i * 100 + k}" for k in range(60)) + footer, f"s{i % 3}", "en") for i in range(30)]
    near = docs[4][1].replace("word401", "changed")
    frame = make_docs([*docs, (100, docs[3][1], "s0", "en"), (101, near, "s1", "en"), (102, "12 34 !!", "s0", "en"), (103, footer, "s1", "en")])
    held = []
    for _, stage in STAGES[:3]:
        frame = stage(spark, frame, "")
        assert frame.columns == COLUMNS
        held.append({r.doc_id for r in frame.collect()})
    assert held == [{*range(30), 100, 101, 103}, {*range(30), 100, 101}, {*range(30)}]
    assert all(footer not in r.text and r.n_chars == len(r.text) for r in frame.collect())
    mixed = STAGES[3][1](spark, frame, "")
    assert mixed.columns == COLUMNS and 30 < mixed.count() <= 60
    assert all(len(r.ids) > 60 for r in STAGES[4][1](spark, mixed, "").collect())


def test_one_whole_copy_of_a_common_text_stays(spark, make_docs):
    footer = "All rights reserved by nobody in particular"
    common = [" ".join(f"part{k}word{i}" for i in range(40)) for k in range(5)]
    own = [(i, " ".join(f"word{i * 100 + k}" for k in range(60)) + f"\n{footer}") for i in range(1, 13)]
    quoting = (0, f"{common[2]}\n" + " ".join(f"quoting{k}" for k in range(90)))
    copies = [(100 + i, "\n".join([*common, *([f"copy number {i}"] if i % 2 else []), footer])) for i in range(24)]
    frame = make_docs([quoting, *own, *copies, (200, footer)])
    for _, stage in STAGES[1:3]:
        frame = stage(spark, frame, "")
    texts = {r.doc_id: r.text for r in frame.collect()}
    assert texts == {0: quoting[1], 100: "\n".join(common), **{i: text.removesuffix(f"\n{footer}") for i, text in own}}


def test_rows_without_id_and_repeated_rows(spark, make_docs):
    texts = [" ".join(f"word{i * 100 + k}" for k in range(60)) for i in range(4)]
    near = texts[1].replace("word130", "changed")
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, near), (None, texts[2]), (None, texts[2]), (None, texts[3])]
    kept = STAGES[2][1](spark, make_docs(rows), "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(
        [(1, texts[0]), (2, texts[1]), (None, texts[2]), (None, texts[3])], key=repr)


def test_odd_and_empty_tables(spark, make_docs):
    for rows in (ODD, []):
        frame = make_docs(rows)
        for _, stage in STAGES:
            frame = stage(spark, frame, "")
        frame.collect()


def test_run_on_a_table(spark, data_root):
    assert run(spark, f"{data_root}/sf0.001").count() > 100
