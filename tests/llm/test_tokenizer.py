"""Byte-pair encoding against the tiktoken library, and round trips."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from immunolytics.llm.common import text_blocks
from immunolytics.llm.tokenizer import decode_ids, encode_texts, encoding_report, load_tokenizer
from tests.llm.conftest import ODD

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_all(texts):
    out = []
    for _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        ids, at = load_tokenizer(RANKS).encode(data, offsets)
        out += [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])]
    return out


PARTS = st.sampled_from(["'s", "'S", "'re", "'ll", "'l", "'", "''", " ", "  ", "\n", "\t", " \n ", " ", "　", "e", "ve", "thinwh",
                         "É", "ß", "12", "½", "!?", "$$$", "\U0001F600", "漢字", "é", "<|endoftext|>", "\x1c", "\x85"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=12).map("".join) | st.text(alphabet=st.characters(max_codepoint=0x2FFF, codec="utf-8")), max_size=6))
def test_same_ids_as_library(library, texts):
    assert encode_all(texts) == [library.encode_ordinary(t) for t in texts]


def test_long_piece(library):
    text = "ab" * 3_000 + "é" * 500 + " " * 5_000 + "x"
    assert encode_all([text]) == [library.encode_ordinary(text)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, library, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    rows = encoding_report(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_round_trip_of_odd_rows(make_docs):
    docs = make_docs(ODD).withColumnRenamed("lang", "ids")
    back = decode_ids(encode_texts(docs, RANKS), RANKS)
    assert sorted(((r.doc_id, r.text) for r in back.collect()), key=repr) == sorted(((r[0], r[1] or "") for r in ODD), key=repr)
    assert encode_texts(make_docs([]), RANKS).count() == 0


def test_table_is_minimal_and_perfect():
    table = load_tokenizer(RANKS).table
    assert len(table.keys) == len(load_tokenizer(RANKS).ranks) == len(np.unique(table.keys))
    assert (table.find(table.keys) == table.values).all()
    assert (table.find(table.keys + np.uint64(1)) == -1).all()
