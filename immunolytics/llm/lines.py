"""Removal of lines that many documents share, decided on line hashes and returned as one bitmap per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunolytics.llm.common import broadcast_if_small, free_name, read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANK = " \t\n\x0b\f\r"
_DOCUMENT = ["doc_id", "text_hash"]


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does it faster where no other upper-case letter is present."""
    other = text.rlike(r"[\p{javaUpperCase}\p{javaTitleCase}&&[^A-Z]]")
    return F.when(other, F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))


def split_lines(text: Column) -> Column:
    """The lines of a text; null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def shared_line_bitmaps(docs: DataFrame, min_documents: int = 10, spare_copies: bool = False) -> DataFrame:
    """Bitmaps of the lines to keep, for each document that loses a line.

    Two lines are the same when they agree after stripping blanks at both ends
    and lower-casing A-Z. A line found in ``min_documents`` documents or more
    goes from all of them; blank lines always stay. Returns ``doc_id``,
    ``text_hash``, ``n_dropped`` and ``keep``, an array of 64-bit words with one
    bit per line; lines past its end stay.

    Only 128-bit line hashes and positions are shuffled. They are
    range-partitioned by hash and document, so one line that a third of all
    documents holds is spread over many tasks, and sorted by document and
    position, so each document's first occurrence is picked from the stream
    and the per-line counts are partly summed before they meet. A document is
    told by ``doc_id`` and text together: exact repeats of a row count once,
    and rows that share an id but not a text count separately.

    With ``spare_copies``, documents of which shared lines make up more than
    half are taken for copies of a text and do not count as holders: a line
    goes only if ``min_documents`` other documents hold it. Copies so keep
    their text, however many there are, and still lose their boilerplate.
    """
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         F.posexplode(split_lines(F.col("text"))).alias("position", "line"))
             .withColumn("line", lower_ascii(F.btrim("line", F.lit(_BLANK)))).filter(F.col("line") != "")
             .select(F.xxhash64("line").alias("hash"), F.xxhash64(F.lit(1), "line").alias("hash2"), *_DOCUMENT, "position",
                     *([F.length("line").alias("size")] if spare_copies else [])).checkpoint())
    ranged = (lines.drop("size").repartitionByRange("hash", "hash2", *_DOCUMENT)
              .sortWithinPartitions("hash", "hash2", *_DOCUMENT, "position"))
    in_document = Window.partitionBy("hash", "hash2", *_DOCUMENT).orderBy("position")
    first = ranged.withColumn("nth", F.row_number().over(in_document)).filter("nth = 1")
    shared = first.groupBy("hash", "hash2").count().filter(F.col("count") >= min_documents).select("hash", "hash2").checkpoint()
    if spare_copies:
        shared = _held_beside_copies(lines, shared, min_documents)
    dropped = ranged.join(broadcast_if_small(shared), ["hash", "hash2"], "left_semi")
    words = (dropped.groupBy(*_DOCUMENT, F.floor(F.col("position") / 64).cast("int").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, position % 64))").alias("bits")))
    return (words.groupBy(*_DOCUMENT)
            .agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"),
                 F.sum(F.bit_count("bits")).alias("n_dropped"))
            .select(*_DOCUMENT, "n_dropped", F.expr("""flatten(transform(words, (w, i) -> concat(
                array_repeat(-1L, w.word - if(i = 0, -1, words[i - 1].word) - 1), array(~w.bits))))""").alias("keep")))


def _held_beside_copies(lines: DataFrame, shared: DataFrame, min_documents: int) -> DataFrame:
    """Those of the shared lines that ``min_documents`` documents hold which do not mostly consist of shared lines."""
    document = F.xxhash64(*_DOCUMENT).alias("document")
    marked = lines.join(broadcast_if_small(shared.withColumn("size_shared", F.lit(1))), ["hash", "hash2"], "left")
    copies = (marked.groupBy(document).agg(F.sum("size").alias("size"), F.sum(F.col("size") * F.col("size_shared")).alias("size_shared"))
              .filter("2 * size_shared > size").select("document").checkpoint())
    holders = (lines.join(broadcast_if_small(shared), ["hash", "hash2"], "left_semi").select("hash", "hash2", document)
               .join(broadcast_if_small(copies), "document", "left_anti").distinct())
    return holders.groupBy("hash", "hash2").count().filter(F.col("count") >= min_documents).select("hash", "hash2").checkpoint()


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, spare_copies: bool = False) -> DataFrame:
    """The documents with their shared lines removed from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    Every row stays, also one that loses all its lines (its text is then
    empty); a null text stays null. Other columns pass through, except that
    ``n_lines`` and ``n_dropped`` replace columns of those names. With
    ``spare_copies``, a text that many documents hold stays in all of them.
    """
    mark = free_name(docs, "_shared")
    keep = shared_line_bitmaps(docs, min_documents, spare_copies).select(F.struct("*").alias(mark))
    both = docs.join(keep, F.col("doc_id").eqNullSafe(F.col(f"{mark}.doc_id")) & (F.xxhash64("text") == F.col(f"{mark}.text_hash")), "left")
    kept = F.filter(split_lines(F.col("text")), lambda _, i: F.coalesce(
        F.getbit(F.get(f"{mark}.keep", F.floor(i / 64).cast("int")), i % 64), F.lit(1)) == 1)
    return (both.withColumns({"n_lines": F.size(split_lines(F.col("text"))).cast("long"),
                              "n_dropped": F.coalesce(f"{mark}.n_dropped", F.lit(0)).cast("long"),
                              "text": F.when(F.col(f"{mark}.keep").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))})
            .drop(mark))


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped because 10 or more documents hold them, and the digest of the text that stays."""
    cleaned = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
