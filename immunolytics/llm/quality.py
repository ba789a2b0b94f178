"""Quality selection by importance resampling: documents are drawn as if from the distribution of good ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolytics.llm.common import read_table, text_blocks
from immunolytics.llm.shingles import mixed, span_hashes, word_spans
from immunolytics.session import ship_package

# Hashed counters of the two n-gram models.
BUCKETS = 1 << 14
# Most documents labelled good that the model of good texts learns from.
LABELLED = 100_000


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word and every pair of neighbouring words; each word also counts by its last three bytes.

    Word endings carry what rare words have in common, such as glued-on signs.
    """
    starts, ends, first = word_spans(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    words = span_hashes(data, starts, ends)
    tails = mixed(span_hashes(data, np.maximum(starts, ends - 3), ends) + np.uint64(1))
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])[text[:-1] == text[1:]] if len(words) > 1 else words[:0]
    hashes = np.concatenate([words, tails, pairs])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text, text[:-1][text[:-1] == text[1:]]])


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """N-gram counts per bucket over all texts; each task sends one fixed-size row of counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                counts += np.bincount(ngram_buckets(data, offsets)[0], minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def importance_resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 13) -> DataFrame:
    """Draw ``share`` of the documents so that they resemble ``target``: ``doc_id``, ``log_weight``, ``kept``.

    ``log_weight`` is the log-ratio of a text's n-grams under the models of the
    target texts and of all texts. Adding Gumbel noise and keeping the largest
    sums draws without replacement in proportion to the weights. The noise is a
    hash of id and text: reruns agree, and rows that repeat both are drawn together.
    Texts without words weigh 0 in the logarithm. One row per input row; ties at the border are
    all kept. Without target texts every weight is equal.
    """
    ship_package(docs.sparkSession)
    good, raw = count_ngrams(target), count_ngrams(docs)
    ratio = np.log((good + 0.5) / (good.sum() + 0.5 * BUCKETS)) - np.log((raw + 0.5) / (raw.sum() + 0.5 * BUCKETS)) if good.any() else np.zeros(BUCKETS)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                buckets, text = ngram_buckets(data, offsets)
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], pa.array(np.bincount(text, ratio[buckets], len(offsets) - 1).astype(float))],
                    ["doc_id", "text_hash", "log_weight"])

    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(1 << 50)) + 0.5) / (1 << 50)
    weighed = (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
               .mapInArrow(weigh, "doc_id long, text_hash long, log_weight double")
               .withColumn("drawn", F.col("log_weight") - F.log(-F.log(chance))).checkpoint())
    return weighed.withColumn("kept", F.col("drawn") >= _border(weighed, share)).select("doc_id", "log_weight", "kept")


def _border(weighed: DataFrame, share: float) -> float:
    """The value of ``drawn`` that ``share`` of all rows reach, found exactly by narrowing a histogram around it."""
    rows, low, high = weighed.agg(F.count("*"), F.min("drawn"), F.max("drawn")).first()
    wanted = round(share * rows)
    if wanted <= 0:
        return float("inf")
    while low < high:
        width = (high - low) / 1024
        inside = weighed.filter(F.col("drawn").between(low, high))
        slices = (inside.groupBy(F.least(F.floor((F.col("drawn") - low) / width), F.lit(1023)).alias("slice"))
                  .agg(F.count("*").alias("n"), F.min("drawn").alias("low"), F.max("drawn").alias("high")).orderBy(F.desc("slice")).collect())
        for part in slices:
            if part["n"] >= wanted:
                low, high = part["low"], part["high"]
                break
            wanted -= part["n"]
    return low


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Draw as many documents as the labels say are good, weighted by their likeness to documents labelled good.

    The model of good texts learns from ``LABELLED`` of those documents at most, chosen by a hash of their ids.
    """
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    share = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    good = labels.filter("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED)
    return importance_resample(docs, docs.join(F.broadcast(good), "doc_id", "left_semi"), float(share))
