"""Builders of small document tables."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text[, source[, lang]]) tuples, spread over three partitions."""
    def make(rows):
        full = [(r[0], r[1], r[3] if len(r) > 3 else None, r[2] if len(r) > 2 else None, len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)
    return make


#: Rows that operators must survive: nulls, empty and blank texts, repeated rows and ids, one very long text.
ODD = [(1, None, None), (2, "", "a"), (3, "  \n\t\n ", "a"), (4, "same words here", "b"), (4, "same words here", "b"),
       (4, "another text", None), (None, "no id", "b"), (5, "É ÀB c \U0001F600 x\r\n", "b"), (6, "long word " * 40_000, "a")]
