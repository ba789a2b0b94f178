"""Phrase collocations: word sequences that occur together far more often than their parts do apart.

Counts of all frequent sequences are kept as one table that is streamed twice,
once sorted by first words and once by last words. In the first order a phrase
follows its own beginnings and precedes its continuations, in the second the
same holds for its endings, so each pass reads the counts it needs from
neighbouring rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunolytics.llm.common import read_table, text_blocks
from immunolytics.llm.shingles import LOWER, mixed, span_hashes, span_strings, word_spans
from immunolytics.session import ship_package

# Longest phrase, fewest occurrences, and the share of a phrase's occurrences (in per cent) within one longer phrase that makes it redundant.
LONGEST, LEAST, WITHIN = 4, 30, 80
# Language of texts that name none.
UNKNOWN = "und"
# Groups over which the phrases that share their first (or last) word are spread.
PARTS = 4
# 64-bit cells of a filter of frequent phrases, and the bits of a phrase's hash that stand for it before its text is needed.
_CELLS, _SLOT = 1 << 20, np.uint64((1 << 32) - 1)

_BREAK, _BETWEEN = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_BETWEEN[[*np.flatnonzero(_BREAK), *b" \t"]] = True


class BlockWords:
    """The words of a block of texts in lower case, written one after another with a single blank behind each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, first = word_spans(data, offsets, _BETWEEN)
        sizes = ends - starts
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        # Words of one piece have no punctuation mark between them.
        self.piece = np.concatenate([[0], np.cumsum(_BREAK[data])])[starts] + self.text
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        at = np.arange(int((sizes + 1).sum())) + np.repeat(starts - self.starts, sizes + 1)
        self.data = LOWER[data[np.minimum(at, len(data) - 1)]] if len(data) else data
        self.data[self.ends] = 32

    def phrases(self, size: int) -> np.ndarray:
        """Indexes of the words at which a phrase of ``size`` words starts."""
        last = len(self.piece) - size + 1
        return np.flatnonzero(self.piece[:max(last, 0)] == self.piece[size - 1:]) if last > 0 else np.zeros(0, np.int64)

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        return span_hashes(self.data, self.starts[at], self.ends[at + size - 1])

    def strings(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases that start at the words ``at``, words joined by a blank."""
        return span_strings(self.data, self.starts[at], self.ends[at + size - 1])


def _held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which phrases a filter lets through."""
    return bits[(hashes >> np.uint64(6)) % np.uint64(_CELLS)] >> (hashes & np.uint64(63)) & np.uint64(1) != 0


def phrase_filter(slots: DataFrame) -> np.ndarray:
    """A bit set of fixed size that holds every phrase whose ``slot`` is given, and some others by chance."""
    filled = (slots.groupBy(F.pmod(F.shiftright("slot", 6), F.lit(_CELLS)).alias("cell"))
              .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("bits")).toArrow())
    bits = np.zeros(_CELLS, np.uint64)
    bits[filled["cell"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return bits


def text_slots(phrases: DataFrame) -> DataFrame:
    """The ``slot`` of each ``phrase``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch["phrase"]):
                slots = span_hashes(data, offsets[:-1], offsets[1:]) & _SLOT
                yield pa.RecordBatch.from_arrays([pa.array(slots.view(np.int64))], ["slot"])

    return phrases.select("phrase").mapInArrow(place, "slot long")


def frequent_slots(docs: DataFrame, sizes: Sequence[int], part: int, known: np.ndarray, least: int) -> DataFrame:
    """The ``slot`` of every phrase of the given sizes that may occur ``least`` times; phrases that share one count together.

    Only phrases count whose parts of ``part`` words are all in the filter ``known``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                words = BlockWords(data, offsets)
                at, good = words.phrases(part), np.zeros(len(words.text), bool)
                good[at[_held(known, words.hashes(at, part))]] = True
                for size in sizes:
                    at = words.phrases(size)
                    for shift in range(size - part + 1):
                        at = at[good[at + shift]]
                    slots, n = np.unique(words.hashes(at, size) & _SLOT, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(slots.view(np.int64)), pa.array(n)], ["slot", "n"])

    return (docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least).select("slot"))


def count_phrases(docs: DataFrame, sizes: Sequence[int], chosen: np.ndarray | None = None, by_parts: int = 0) -> DataFrame:
    """Occurrences of all phrases of the given sizes that the filter ``chosen`` lets through: ``lang``, ``phrase``, ``n``.

    Phrases of ``by_parts`` words count where the filter lets both parts through that
    are one word shorter, which then must be counted too. Without a filter all phrases
    count, and a row with a null phrase gives the number of all words of each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "n"]
        for batch in batches:
            langs = pc.fill_null(batch["lang"], UNKNOWN).dictionary_encode()
            codes = langs.indices.to_numpy()
            for row, data, offsets in text_blocks(batch["text"]):
                words = BlockWords(data, offsets)
                lang = codes[row + words.text]
                if chosen is None:
                    total = np.bincount(lang, minlength=len(langs.dictionary))
                    yield pa.RecordBatch.from_arrays([langs.dictionary, pa.nulls(len(total), pa.string()), pa.array(total)], names)
                good = np.zeros(len(words.text), bool)
                for size in sizes:
                    at = words.phrases(size)
                    if size == by_parts:
                        at = at[good[at] & good[at + 1]]
                    hashes = words.hashes(at, size)
                    if chosen is not None and size != by_parts:
                        held = _held(chosen, hashes)
                        at, hashes = at[held], hashes[held]
                    good[:] = False
                    good[at] = True
                    _, first, n = np.unique(hashes + mixed(lang[at].astype(np.uint64)), return_index=True, return_counts=True)
                    at = at[first]
                    yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[at])), words.strings(at, size), pa.array(n)], names)

    return (docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """All phrases of 1 to ``longest`` words that occur ``least`` times or more in a language: ``lang``, ``phrase``, ``n``.

    A null phrase stands for all words of the language. A phrase is at most as
    frequent as its parts, so pairs are counted only of frequent words, and
    longer phrases only where all pairs in them are frequent. Both are first counted
    by hash alone; only what may be frequent is counted by its text. The filters
    that decide this have a fixed size: on very large corpora they let more
    phrases through to be counted, and lose none.
    """
    ship_package(docs.sparkSession)
    words = count_phrases(docs, [1]).filter((F.col("n") >= least) | F.col("phrase").isNull()).checkpoint()
    if longest < 2:
        return words
    chosen = pairs = phrase_filter(frequent_slots(docs, [2], 1, phrase_filter(text_slots(words.filter("phrase IS NOT NULL"))), least))
    if longest > 3:
        chosen = pairs | phrase_filter(frequent_slots(docs, range(3, longest), 2, pairs, least))
    # The longest phrases are few where their parts are frequent, so their texts are counted at once.
    longer = (count_phrases(docs, range(2, longest + 1), chosen, longest if longest > 2 else 0).filter(F.col("n") >= least).checkpoint())
    return words.unionByName(longer)


def _stream(phrases: DataFrame, words: DataFrame, backwards: bool, longest: int) -> DataFrame:
    """Read the counts in the order of first words, or of last words if ``backwards``.

    Adds the counts of the first (last) 1 to ``longest`` - 1 words of each phrase
    as an array, and the largest count of a phrase that is longer by one word
    behind (before) it. Sorted this way, the last phrase of k words above a row
    is the row's own beginning. Single words stand in every part of their phrases.
    """
    side = "ending" if backwards else "beginning"
    listed = F.split("phrase", " ")
    place = [f"_{i}" for i in range(longest)]
    table = (phrases.unionByName(words.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), allowMissingColumns=True)
             .withColumn("_w", F.reverse(listed) if backwards else listed).withColumn("size", F.size("_w"))
             .select("*", *[F.get("_w", F.lit(i)).alias(name) for i, name in enumerate(place)]).drop("_w")
             .withColumn("part", F.coalesce("part", F.pmod(F.xxhash64("_1"), F.lit(PARTS)).cast("int")))
             .repartitionByRange("lang", "_0", "part"))
    group = ["lang", "_0", "part"]
    above = Window.partitionBy(*group).orderBy(*place[1:]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = F.array(*[F.last(F.when(F.col("size") == k, F.col("n")), ignorenulls=True).over(above) for k in range(1, longest)])
    longer = [F.when(F.col("size") == k, F.max(F.when(F.col("size") == k + 1, F.col("n"))).over(Window.partitionBy(*group, *place[1:k])))
              for k in range(2, longest)]
    return (table.withColumn(side, counts).withColumn(f"{side}_longer", F.coalesce(*longer, F.lit(0)))
            .filter("size > 1").drop("part", *place))


def collocations(docs: DataFrame, top: int = 2000, longest: int = LONGEST, least: int = LEAST, within: int = WITHIN) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language that hold together best.

    Texts (null: empty) are split at punctuation and line ends; A-Z count as
    lower case; a missing language is ``und``. A phrase of count ``a`` is cut in
    two parts with counts ``l`` and ``r`` so that 2,000,000 * a / (l + r),
    rounded down, is smallest (first such cut); this is its ``score``. Phrases
    that occur to ``within`` per cent inside one longer phrase are left out.
    Ordered by score, then count, then text: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language), ``score``. Tables
    without frequent phrases give no rows.
    """
    counts = frequent_phrases(docs, longest, least)
    words = counts.filter("phrase IS NOT NULL AND instr(phrase, ' ') = 0")
    table = _stream(counts.filter("instr(phrase, ' ') > 0"), words, False, longest).drop("size").checkpoint()
    table = _stream(table, words, True, longest)

    def cut(k: int):
        left, right = F.get("beginning", F.lit(k - 1)), F.get("ending", F.col("size") - k - 1)
        score = F.call_function("div", F.col("n").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"), (left + right).cast("decimal(20,0)"))
        return F.when(F.col("size") > k, F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))

    exact = F.col("n").cast("decimal(20,0)")
    kept = table.filter(F.greatest("beginning_longer", "ending_longer").cast("decimal(20,0)") * 100 < exact * within)
    scored = kept.select("lang", "phrase", F.col("n").alias("a"), F.array_min(F.array(*[cut(k) for k in range(1, longest)])).alias("cut"))
    # The best of each slice of a language come first, so that no task ranks all phrases of a language.
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    ranked = scored
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= top)
    total = counts.filter("phrase IS NULL").select("lang", "n")
    return (ranked.join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language among all documents."""
    return collocations(read_table(spark, folder, "documents"))
