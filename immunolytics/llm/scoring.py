"""Language-model scores of whole texts: a log-bilinear network over word classes, and counts of every word.

The network predicts the class of each token from the word before it. Frequent
words are classes of their own; all others share a class with words that end
alike, and within a class a word is as likely as its count says. Counts and
transitions come from all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from immunolytics.llm.common import read_table, text_blocks
from immunolytics.llm.shingles import span_hashes, word_spans
from immunolytics.session import ship_package

# Words that are classes of their own, and classes of words that share an ending.
OWN, ENDINGS = 767, 256
CLASSES = OWN + ENDINGS + 1
# Most frequent words whose counts every task holds; counts of the others are joined.
HELD = 1 << 18
# Added to every count; one more word stands for all that training never saw.
ADDED = 0.1
# Noise words per observed word, length of word vectors, and steps of the training.
NOISE, WIDTH, STEPS = 16, 48, 250
# The token behind each text, which also stands before the first word.
_END = np.uint64(0)


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending class and text of all tokens of a block: words (A-Z as lower case), then one end per text."""
    starts, ends, first = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    endings = span_hashes(data, np.maximum(starts, ends - 3), ends) % np.uint64(ENDINGS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first) + 1)
    return np.insert(hashes, first[1:], _END), np.insert(endings.astype(np.int64), first[1:], 0), text


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: ``token`` (a 64-bit hash), ``ending``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                tokens, endings, _ = token_stream(data, offsets)
                found, first, n = np.unique(tokens, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(endings[first]), pa.array(n)], ["token", "ending", "n"])

    return docs.select("text").mapInArrow(count, "token long, ending long, n long").groupBy("token", "ending").agg(F.sum("n").alias("n"))


@dataclass
class WordClasses:
    """Counts of the most frequent tokens, and the class of every token."""

    tokens: np.ndarray       # sorted hashes of the held tokens
    counts: np.ndarray
    own: np.ndarray          # class of each held token, -1 if it belongs to the class of its ending
    spread: np.ndarray       # log10 of what the chances within each class are divided by
    total: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> "WordClasses":
        """Classes from the counts of all tokens: one sum per ending and at most ``HELD`` of the largest counts are gathered."""
        # Counts of about the same size are held together or not at all.
        size = F.floor(8 * F.log2("n"))
        least, words = float("inf"), 0
        for row in counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect():
            words += row["words"]
            if words > HELD:
                break
            least = row["size"]
        held = counts.filter(size >= least).toArrow()
        endings = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
        tokens, n, ending = held["token"].to_numpy().view(np.uint64), held["n"].to_numpy(), held["ending"].to_numpy()
        by_count = np.lexsort((tokens, -n))
        own = np.full(len(n), -1)
        # The end of a text always has a class of its own, the last.
        words = by_count[tokens[by_count] != _END][:OWN]
        own[words] = np.arange(len(words))
        own[tokens == _END] = CLASSES - 1
        mass = np.bincount(endings["ending"].to_numpy(), endings["n"].to_numpy() + ADDED * endings["words"].to_numpy(), ENDINGS)
        mass -= np.bincount(ending[own >= 0], n[own >= 0] + ADDED, ENDINGS)
        spread = np.zeros(CLASSES)
        spread[OWN:-1] = np.log10(np.maximum(mass, 0) + ADDED)
        order = np.argsort(tokens)
        return cls(tokens[order], n[order], own[order], spread, int(endings["n"].to_numpy().sum()), int(endings["words"].to_numpy().sum()))

    def look_up(self, tokens: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each token; count -1 where it isn't held here."""
        if not len(self.tokens):
            return np.where(tokens == _END, CLASSES - 1, OWN + endings), np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        known = self.tokens[at] == tokens
        own = np.where(known, self.own[at], np.where(tokens == _END, CLASSES - 1, -1))
        return np.where(own >= 0, own, OWN + endings), np.where(known, self.counts[at], -1)


def _before(classes: np.ndarray) -> np.ndarray:
    """The class in front of each token; a text follows the end of another."""
    return np.concatenate([[CLASSES - 1], classes[:-1]])


def count_transitions(docs: DataFrame, classes: WordClasses) -> np.ndarray:
    """How often each class follows each other one in all texts. At most ``CLASSES`` squared sums are gathered."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                of_token, _ = classes.look_up(*token_stream(data, offsets)[:2])
                cells += np.bincount(_before(of_token) * CLASSES + of_token, minlength=len(cells))
        filled = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(cells[filled])], ["cell", "n"])

    sums = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.zeros(CLASSES * CLASSES)
    cells[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return cells.reshape(CLASSES, CLASSES)


def train_log_bilinear(transitions: np.ndarray, steps: int = STEPS, seed: int = 5) -> np.ndarray:
    """log10 chances of every class (column) after every class (row), from a log-bilinear model; each row sums to 1.

    The score of a class is the product of its vector with that of the class
    before it, plus a bias. Training tells observed words from ``NOISE`` times as
    many drawn by frequency alone. As all transitions are counted, each step
    takes the expected noise instead of drawing it, so results don't vary.
    """
    size = len(transitions)
    share = (transitions.sum(axis=0) + ADDED) / (transitions.sum() + ADDED * size)
    chance = np.random.default_rng(seed)
    before, after = (chance.normal(0, 0.1, (size, WIDTH)).astype(np.float32) for _ in range(2))
    bias = np.log(share).astype(np.float32)
    weights = [before, after, bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    scale = 1 / max(transitions.sum(), 1)
    seen = (transitions * scale).astype(np.float32)
    noise = (NOISE * seen.sum(axis=1, keepdims=True) * share).astype(np.float32)
    offset = np.log(NOISE * share).astype(np.float32)
    for step in range(1, steps + 1):
        odds = 1 / (1 + np.exp(np.clip(offset - bias - before @ after.T, -30, 30)))
        error = seen * (1 - odds) - noise * odds
        rate = 0.05 * (1 - step / (steps + 1))
        for weight, (mean, square), slope in zip(weights, moments, (error @ after, error.T @ before, error.sum(axis=0))):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            weight += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    scores = before.astype(float) @ after.T.astype(float) + bias
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


@dataclass
class LanguageModel:
    """Class transitions and the counts of all training tokens; only ``counts`` grows with the corpus, and stays a table."""

    counts: DataFrame
    classes: WordClasses
    chances: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add to each row ``n_tokens``, ``n_known``, ``base_score`` and ``score``; ``text`` is left out.

        ``score`` is the log10 probability of the whole text and its end under
        the model, ``base_score`` that under word counts alone, each smoothed by
        ``ADDED``; ``n_known`` counts tokens that training saw. Null texts count as
        empty. Columns of these names are replaced, ``_rare`` and ``_row`` are left
        out. Words that tasks do not hold
        travel as hashes to the table of counts.
        """
        ship_package(docs.sparkSession)
        classes, chances = self.classes, self.chances.astype(np.float32)
        added = ["n_tokens", "n_known", "base_score", "score"]
        kept = [c for c in docs.columns if c not in ("text", *added, "_rare", "_row")]
        divided = np.log10(classes.total + ADDED * (classes.distinct + 1))

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, data, offsets in text_blocks(batch["text"]):
                    tokens, endings, text = token_stream(data, offsets)
                    rows = len(offsets) - 1
                    of_token, counts = classes.look_up(tokens, endings)
                    held = counts >= 0
                    own = (of_token < OWN) | (of_token == CLASSES - 1)
                    word = np.where(held, np.log10(np.maximum(counts, 0) + ADDED), 0)
                    model = chances[_before(of_token), of_token] + np.where(own, 0, word - classes.spread[of_token])
                    n = np.bincount(text, minlength=rows)
                    ends_unseen = ~held & own
                    base = np.bincount(text, word + np.where(ends_unseen, np.log10(ADDED), 0), rows) - n * divided
                    rare = ~held & ~own
                    at = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=rows))])
                    part = batch.slice(row, rows)
                    yield pa.RecordBatch.from_arrays(
                        [*[part[c] for c in kept], pa.array(n), pa.array(np.bincount(text[held], minlength=rows)), pa.array(base),
                         pa.array(np.bincount(text, model, rows)),
                         pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(tokens[rare].view(np.int64)))], [*kept, *added, "_rare"])

        frame = docs.select("text", *[f"`{c}`" for c in kept])
        schema = frame.drop("text").schema
        for name, kind in zip([*added, "_rare"], [LongType(), LongType(), DoubleType(), DoubleType(), ArrayType(LongType())]):
            schema = schema.add(name, kind)
        scored = frame.mapInArrow(weigh, schema).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
        rare = (scored.select("_row", F.explode("_rare").alias("token")).join(self.counts.select("token", "n"), "token", "left")
                .groupBy("_row").agg(F.count("n").alias("_seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(ADDED))).alias("_sum")))
        more = F.coalesce("_sum", F.lit(0.0))
        return (scored.join(rare, "_row", "left")
                .select(*[F.col(f"`{c}`") for c in kept], "n_tokens", (F.col("n_known") + F.coalesce("_seen", F.lit(0))).alias("n_known"),
                        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score")))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from every text of ``docs``; null texts count as empty, and an empty table gives a model without words."""
    ship_package(docs.sparkSession)
    counts = count_tokens(docs).checkpoint()
    classes = WordClasses.of(counts)
    return LanguageModel(counts, classes, train_log_bilinear(count_transitions(docs, classes)))


def held_out(doc_id: Column, folds: int = 10) -> Column:
    """True for one in ``folds`` documents, chosen by a checksum of the id; rows without an id are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that learned from those that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    model = train_language_model(docs.filter(~F.col("held_out")))
    return (model.score(docs).withColumn("train_tokens", F.lit(model.classes.total).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
