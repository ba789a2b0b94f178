"""Scan of texts for credentials, including weak candidates that only count next to a complementary part."""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from immunolytics.llm.common import read_table
from immunolytics.session import ship_package

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Weak parts: a bare key of 40 base-64 characters, a user or client name, and the address of a service.
_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
_USER = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.A | re.I)
_ENDPOINT = re.compile(r"\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+", re.A | re.I)
_SCOPE_END = re.compile(r"\n[ \t\r]*\n")

KINDS = ("assign", "access", "hex", "key", "user", "endpoint")
Span = tuple[int, str, int]


def certain_spans(text: str) -> list[Span]:
    """Spans that are secrets by themselves, as (start, kind, end) in text order, kinds in the order assign, access, hex."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def linked_spans(text: str, certain: list[Span]) -> list[Span]:
    """Weak candidates that share a scope with a complementary part.

    Scopes are paragraphs, the intervals between blank lines; no part runs over
    one. A bare key counts when an access identifier, a user name or an endpoint
    lies in its scope, however far away; user names and endpoints count when a
    key or an assigned secret does. Each side only keeps the scopes that it
    occurs in, so no list of pairs is formed.
    """
    keys = [(m.start(), "key", m.end()) for m in _KEY.finditer(text)]
    strong = [s for s in certain if s[1] == "assign"]
    if not keys and not strong:
        return []
    named = [(m.start(), "user", m.end()) for m in _USER.finditer(text)]
    if "://" in text:
        named += [(m.start(), "endpoint", m.end()) for m in _ENDPOINT.finditer(text)]
    borders = [m.start() for m in _SCOPE_END.finditer(text)]

    def scope(span: Span) -> int:
        return bisect.bisect_left(borders, span[0])

    def linked(candidates: list[Span], partners: list[Span]) -> list[Span]:
        held = {scope(partner) for partner in partners}
        return [span for span in candidates if scope(span) in held]

    return linked(keys, named + [s for s in certain if s[1] == "access"]) + linked(named, keys + strong)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Every secret of every document: ``doc_id`` and ``spans``, an array of (start, end, kind) in text order.

    Offsets count code points and ends are exclusive. Kinds ``assign``,
    ``access`` and ``hex`` stand alone; ``key``, ``user`` and ``endpoint``
    are reported only together with a complementary part. One row per input
    row; a null or empty text has no spans. Memory is bounded by one batch of rows.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"].fillna(""):
                certain = certain_spans(text)
                spans = sorted(certain + linked_spans(text, certain), key=lambda s: (s[0], KINDS.index(s[1])))
                rows.append([{"start": start, "end": end, "kind": kind} for start, kind, end in spans])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": pd.Series(rows, dtype=object)})

    return docs.select("doc_id", "text").mapInPandas(scan, "doc_id long, spans array<struct<start int, end int, kind string>>")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: numbers of assigned secrets, access identifiers and hex keys, a digest of those spans, and all spans as text."""
    found = scan_secrets(read_table(spark, folder, "documents"))

    counts = [f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long) as n_{kind}" for kind in KINDS[:3]]
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    certain = joined.format("filter(spans, s -> s.kind in ('assign', 'access', 'hex'))")
    return found.selectExpr("doc_id", *counts, f"sha2(cast({certain} as binary), 256) as base_sha256", f"{joined.format('spans')} as spans")
