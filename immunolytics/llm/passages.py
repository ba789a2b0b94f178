"""Passages that repeat across documents, found by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunolytics.llm.common import read_table, text_blocks
from immunolytics.llm.shingles import BYTE_CODES, span_hashes, word_spans
from immunolytics.session import ship_package

_GEAR = (BYTE_CODES >> np.uint64(40)).astype(np.uint16)
# A chunk ends where the rolling hash of the last 16 bytes falls below this share of its range: every 24 bytes or so.
_CUT = (1 << 16) // 24
# Ends that follow another candidate within this many bytes are dropped, so repetitive text makes no flood of chunks.
_APART = 8


def chunk_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the content-defined chunks of a block of texts.

    The gear hash shifts left by one bit per byte and adds the byte's random
    number, so in 16 bits it depends on the last 16 bytes only: an insertion
    changes the chunks around it and no others.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gears = _GEAR[data]
    rolling = gears.copy()
    for back in range(1, 16):
        rolling[back:] += gears[:-back] << np.uint16(back)
    ends = np.flatnonzero(rolling < _CUT) + 1
    # The hash of a text's first bytes still holds bytes of the text before it.
    ends = ends[ends - offsets[np.searchsorted(offsets, ends, "left") - 1] >= 16]
    ends = ends[np.diff(ends, prepend=-_APART) >= _APART]
    ends = np.union1d(ends, offsets[offsets > 0])
    return np.append(0, ends[:-1]), ends


def repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Passages that stand in more than one document: ``doc_id``, ``start``, ``end``, ``words``, ``first_doc_id`` and ``repeats``.

    Offsets count UTF-8 bytes; ends are exclusive. Chunks of all documents are
    compared by 64-bit digest, and runs of neighbouring shared chunks of
    ``min_words`` words or more are reported, in every document that holds
    them. A run starts and ends at chunk borders, so it is some words shorter
    than the passage itself: the default finds passages of 50 words. ``repeats``
    tells whether documents with smaller ids hold all chunks of the span; a run
    of which they hold only parts is cut into several spans there, so dropping
    the repeating spans leaves one copy of everything. ``first_doc_id`` is the
    smallest id that holds part of the span.

    Rows that repeat a ``doc_id`` count as one document. Null and empty texts
    and rows without an id have no passages. A chunk that very many documents
    share is sorted on disk like any other key; no task collects it.
    """
    ship_package(docs.sparkSession)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                starts, ends = chunk_spans(data, offsets)
                text = np.searchsorted(offsets, starts, "right") - 1
                words = np.searchsorted(word_spans(data, offsets)[0], [starts, ends])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hashes(data, starts, ends).view(np.int64)), batch["doc_id"].slice(row, len(offsets) - 1).take(pa.array(text)),
                     pa.array((starts - offsets[text]).astype(np.int32)), pa.array((ends - offsets[text]).astype(np.int32)),
                     pa.array((words[1] - words[0]).astype(np.int32))], ["digest", "doc_id", "start", "end", "words"])

    same = Window.partitionBy("digest")
    in_order = Window.partitionBy("doc_id").orderBy("start")
    shared = (docs.select("doc_id", "text").filter("doc_id is not null")
              .mapInArrow(chunks, "digest long, doc_id long, start int, end int, words int")
              .withColumns({"first": F.min("doc_id").over(same), "last": F.max("doc_id").over(same)}).filter("first != last")
              .drop("digest", "last").distinct())
    runs = (shared.withColumn("new", F.coalesce((F.lag("end").over(in_order) != F.col("start")).cast("int"), F.lit(1)))
            .withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    # The length of the whole run decides; only then is it cut where an earlier holder begins or ends.
    in_run = Window.partitionBy("doc_id", "run")
    spans = (runs.withColumns({"total": F.sum("words").over(in_run), "repeats": F.col("first") != F.col("doc_id")})
             .filter(F.col("total") >= min_words)
             .withColumn("turn", F.coalesce((F.lag("repeats").over(in_run.orderBy("start")) != F.col("repeats")).cast("int"), F.lit(0)))
             .withColumn("span", F.sum("turn").over(in_run.orderBy("start").rowsBetween(Window.unboundedPreceding, 0))))
    return (spans.groupBy("doc_id", "run", "span", "repeats")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"), F.min("first").alias("first_doc_id"))
            .select("doc_id", "start", "end", "words", "first_doc_id", "repeats"))


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of about 50 words or more that several documents hold."""
    return repeated_passages(read_table(spark, folder, "documents"))
