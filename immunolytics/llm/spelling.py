"""Spelling variants: words one inserted, deleted or replaced letter apart, and the common form that each stands for.

Two such words agree in their first half or in their last half. Words are dealt
to tasks by these halves. Each task indexes its words in an FM-index, read
forwards for first halves and backwards for last halves, matches the half
exactly and extends the match across the rest with one error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolytics.llm.common import broadcast_if_small, text_blocks
from immunolytics.llm.shingles import LOWER, marked_spans, span_hashes, span_strings
from immunolytics.session import ship_package

SHORTEST, LEAST = 7, 2
# How many times as frequent as a word its form must be.
RATIO = 10
# Words of one half that are indexed together, and words of the vocabulary per deal.
INDEXED, DEALT = 100_000, 100_000
_GAP = 10


class SuffixRanks:
    """FM-index of distinct words, each between two delimiters.

    A string read so far corresponds to an interval of ranks: the sorted
    positions behind its occurrences. `extend` reads one more letter.
    """

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        """``letters`` holds one word per row, of which the first ``sizes`` letters count."""
        cells = np.concatenate([np.full((len(letters), 1), _GAP, np.uint8), letters], axis=1)
        # Reading a letter extends a string to the left in an FM-index, so the words are indexed backwards.
        text = np.append(cells[np.arange(cells.shape[1]) <= sizes[:, None]], np.uint8(_GAP))[::-1]
        self.size, reach = len(text), 7
        key = np.zeros(self.size, np.int64)
        for i in range(reach):
            key = key << 8 | np.roll(text, -i)
        while True:
            order = np.argsort(key, kind="stable")
            rank = np.empty(self.size, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            if rank[order[-1]] == self.size - 1:
                break
            key = rank * self.size + np.roll(rank, -reach)
            reach *= 2
        self.order, self.next = order, text[order - 1]
        self.behind = np.cumsum(sizes + 1)
        # Where a pair (letter, rank) stands among all such pairs is the rank of the string with that letter.
        self.pairs = np.sort(self.next * np.int64(self.size + 1) + np.arange(self.size))

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = letters * np.int64(self.size + 1)
        return np.searchsorted(self.pairs, at + low), np.searchsorted(self.pairs, at + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of each interval with every letter that can follow in it, and the intervals that these lead to.

        The strings behind the intervals are equally long, so intervals with a common start are the same.
        """
        start, first, same = np.unique(low, return_index=True, return_inverse=True)
        wide = high[first] - start
        inside = np.arange(wide.sum()) + np.repeat(start - np.cumsum(wide) + wide, wide)
        found = np.sort(np.repeat(np.arange(len(start)), wide) * 256 + self.next[inside])
        found = found[(found % 256 != _GAP) & (np.diff(found, prepend=-1) != 0)]
        interval, letter = found // 256, (found % 256).astype(np.uint8)
        begin, end = self.extend(letter, start[interval], high[first][interval])
        each = np.bincount(interval, minlength=len(start))
        n = each[same]
        at = np.arange(n.sum()) + np.repeat((np.cumsum(each) - each)[same] - np.cumsum(n) + n, n)
        return np.repeat(np.arange(len(low)), n), letter[at], begin[at], end[at]

    def word(self, rank: np.ndarray) -> np.ndarray:
        """Row of the word behind which the string at ``rank`` ends with a delimiter."""
        return np.searchsorted(self.behind, self.size - 1 - self.order[rank])


def one_error_matches(index: SuffixRanks, letters: np.ndarray, sizes: np.ndarray, indexed: np.ndarray, longest: int, exact: int,
                      backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``letters``, indexed word) that agree in the first ``exact`` letters and differ by one letter behind.

    The longer word of a pair has ``longest`` letters: a word of that size gets
    one letter replaced or deleted, a shorter one gets one inserted. A letter of a
    run of equal ones can be deleted or inserted anywhere in the run. Only the last
    place in the word counts, which is the first one where words are written
    ``backwards``; so each pair is found once and in one direction. A word is given up
    once no other has the same beginning; ``indexed`` tells which words are in the index themselves.
    """
    text = np.full((len(letters), longest + 2), _GAP, np.uint8)
    text[:, 1:-1][np.arange(longest) < sizes[:, None]] = letters[np.arange(longest) < sizes[:, None]]
    query, wrong = np.arange(len(letters)), []
    low, high = index.extend(text[:, 0], np.zeros(len(query), np.int64), np.full(len(query), index.size))
    for at in range(1, longest + 2):
        letter = text[query, at]
        if at > exact:
            full, ended, before = sizes[query] == longest, letter == _GAP, text[query, at - 1]
            which, new, a, b = index.branches(low, high)
            replaced = (full & ~ended)[which] & (new != letter[which])
            inserted = ~full[which] & (new != (before if backwards else letter)[which])
            deleted = full & ~ended & (letter != (before if backwards else text[query, min(at + 1, longest + 1)]))
            for column, rows, begin, end in ((at + 1, query[which][replaced], a[replaced], b[replaced]),
                                             (at, query[which][inserted], a[inserted], b[inserted]),
                                             (at + 1, query[deleted], low[deleted], high[deleted])):
                wrong.append((rows, np.full(len(rows), column), begin, end))
        low, high = index.extend(letter, low, high)
        live = (high - low > indexed[query]) & (letter != _GAP)
        query, low, high = query[live], low[live], high[live]
    query, column, low, high = map(np.concatenate, zip(*wrong))
    found = [(query[:0], query[:0])]
    while len(query):
        letter = text[query, column]
        low, high = index.extend(letter, low, high)
        done, live = (low < high) & (letter == _GAP), (low < high) & (letter != _GAP)
        found.append((query[done], index.word(low[done])))
        query, column, low, high = query[live], column[live] + 1, low[live], high[live]
    return tuple(map(np.concatenate, zip(*found)))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (number of near words) and ``best`` (the most frequent of them, ``n`` negated) for words with near ones.

    ``words`` has one row per ``word``, of two Latin letters or more, with its
    count ``n``. Of a pair whose longer word has m letters, the words share the first
    m / 2 letters or else the last ones. Halves that very many words share are
    indexed in several parts, and each word is searched in all of them.
    """
    ship_package(words.sparkSession)
    half = F.floor(F.col("longest") / 2).cast("int")
    halves = (words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest"))
              .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
              .withColumn("half", F.when(F.col("backwards"), F.right("word", F.col("longest") - half)).otherwise(F.left("word", half))))
    key = ["longest", "backwards", "half"]
    crowded = broadcast_if_small(halves.groupBy(*key).agg(F.ceil(F.count("*") / INDEXED).cast("int").alias("parts"))
                                 .filter("parts > 1").checkpoint())
    deals = 1 + words.count() // DEALT
    dealt = (halves.join(crowded, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("longest", "backwards", "part", F.pmod(F.xxhash64("half"), F.lit(deals)).alias("deal"), "word", "n",
                     (F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part")).alias("indexed")))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        longest, backwards = int(group["longest"].iloc[0]), bool(group["backwards"].iloc[0])
        names, n, sizes = group["word"].to_numpy(), group["n"].to_numpy(), group["word"].str.len().to_numpy()
        letters = np.zeros((len(names), longest), np.uint8)
        letters[np.arange(longest) < sizes[:, None]] = np.frombuffer("".join(names).encode("latin-1"), np.uint8)
        by_name = np.argsort(np.argsort(letters.view(f"S{longest}").ravel()))
        if backwards:
            letters = np.take_along_axis(letters, np.maximum(sizes[:, None] - 1 - np.arange(longest), 0), axis=1)
        indexed = np.flatnonzero(group["indexed"])
        if not len(indexed):
            return pd.DataFrame({"word": [], "n_near": [], "near_n": [], "near": []})
        exact = longest - longest // 2 if backwards else longest // 2
        index = SuffixRanks(letters[indexed], sizes[indexed])
        query, match = one_error_matches(index, letters, sizes, group["indexed"].to_numpy(), longest, exact, backwards)
        match = indexed[match]
        order = np.lexsort((by_name[match], -n[match], query))
        asked, first, found = np.unique(query[order], return_index=True, return_counts=True)
        best = match[order[first]]
        return pd.DataFrame({"word": names[asked], "n_near": found, "near_n": n[best], "near": names[best]})

    return (dealt.groupBy("longest", "backwards", "deal", "part").applyInPandas(search, "word string, n_near long, near_n long, near string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")))


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF), and for each text the index of its first run."""
    inside = (LOWER[data] >= 97) & (LOWER[data] <= 122)
    # The letters of two bytes are those that start with C3.
    wide = data == 0xC3
    inside |= wide
    inside[1:] |= wide[:-1]
    return marked_spans(inside, offsets)


def count_words(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """Runs of Latin letters in all texts with ``shortest`` letters and ``least`` occurrences or more: ``word``, ``n``; A-Z count as lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                starts, ends, _ = letter_runs(data, offsets)
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                long = letters[ends] - letters[starts] >= shortest
                starts, ends = starts[long], ends[long]
                _, first, n = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([span_strings(LOWER[data], starts[first], ends[first]), pa.array(n)], ["word", "n"])

    ship_package(docs.sparkSession)
    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, ratio: int = RATIO) -> DataFrame:
    """The words of all texts with the common form of each: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    A word's ``form`` is the most frequent of its near words (ties: first in
    code-point order) if that is at least ``ratio`` times as frequent, else null.
    ``root`` follows forms to the last; it is the word itself where there is none.
    Words are runs of Latin letters, each of which fits one byte in an index. Null
    texts hold no words.
    """
    words = count_words(docs, max(shortest, 2), least).checkpoint()
    form = F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    variants = (words.join(near_words(words), "word", "left").withColumn("form", form)
                .select("word", F.col("form.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("form.n")).alias("form_n"))
                .checkpoint())
    roots = variants.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each step to a form multiplies the count, which bounds the steps; every round doubles the steps followed.
    steps = math.log((words.agg(F.max("n")).first()[0] or 1) / least, ratio)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
