"""Language identification with a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunolytics.llm.common import free_name, read_table, text_blocks
from immunolytics.session import ship_package

# Bytes that the network reads in a row; each byte of a text is in exactly one such window.
WINDOW = 64
HIDDEN = 12
# The training sample holds at most this many documents of each language, and this many cuts of each document.
SAMPLE_DOCUMENTS, CUTS = 600, 3
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteLanguageNetwork:
    """Two gated recurrent layers, one reading forwards and one backwards, and a softmax over languages at every byte.

    Arrays are laid out (time, feature, window), so that each step works on
    contiguous rows for all windows of a batch at once.
    """

    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        scale = 1 / np.sqrt(HIDDEN)
        self.weights = {}
        for way in ("ahead", "back"):
            self.weights[f"{way}_byte"] = rng.normal(0, 0.3, (3 * HIDDEN, 256))
            self.weights[f"{way}_state"] = rng.uniform(-scale, scale, (3 * HIDDEN, HIDDEN))
            self.weights[f"{way}_out"] = rng.uniform(-scale, scale, (len(languages), HIDDEN))
        self.weights["bias"] = np.zeros((len(languages), 1))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, way: str, codes: np.ndarray, valid: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte, (time, hidden, window). Padding keeps the state at zero."""
        byte, state = self.weights[f"{way}_byte"], self.weights[f"{way}_state"]
        states = np.empty((len(codes), HIDDEN, codes.shape[1]), np.float32)
        h = np.zeros((HIDDEN, codes.shape[1]), np.float32)
        for t in range(len(codes)) if way == "ahead" else reversed(range(len(codes))):
            given, own = np.take(byte, codes[t], axis=1), state @ h
            gates = _sigmoid(given[:2 * HIDDEN] + own[:2 * HIDDEN])
            keep, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(given[2 * HIDDEN:] + reset * own[2 * HIDDEN:])
            if trace is not None:
                trace.append((t, h, keep, reset, new, own[2 * HIDDEN:]))
            h = (new + keep * (h - new)) * valid[t]
            states[t] = h
        return states

    def probabilities(self, codes: np.ndarray, valid: np.ndarray) -> np.ndarray:
        """Probability of each language at every byte, (time, language, window)."""
        return self._softmax(self._run("ahead", codes, valid), self._run("back", codes, valid))

    def _softmax(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        scores = self.weights["ahead_out"] @ ahead + self.weights["back_out"] @ back + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def gradients(self, codes: np.ndarray, valid: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
        traces: dict[str, list] = {"ahead": [], "back": []}
        states = {way: self._run(way, codes, valid, traces[way]) for way in traces}
        error = self._softmax(states["ahead"], states["back"])
        error[:, labels, np.arange(len(labels))] -= 1
        error *= valid[:, None] / valid.sum()
        out = {"bias": error.sum(axis=(0, 2))[:, None]}
        for way, trace in traces.items():
            byte, state = np.zeros((256, 3 * HIDDEN), np.float32), np.zeros_like(self.weights[f"{way}_state"])
            out[f"{way}_out"] = np.einsum("tcw,thw->ch", error, states[way], optimize=True)
            from_out = self.weights[f"{way}_out"].T @ error
            later = np.zeros_like(states[way][0])
            for t, h, keep, reset, new, own in reversed(trace):
                d = (from_out[t] + later) * valid[t]
                d_new = d * (1 - keep) * (1 - new * new)
                d_keep = d * (h - new) * keep * (1 - keep)
                d_reset = d_new * own * reset * (1 - reset)
                d_own = np.concatenate([d_keep, d_reset, d_new * reset])
                state += d_own @ h.T
                np.add.at(byte, codes[t], np.concatenate([d_keep, d_reset, d_new]).T)
                later = d * keep + self.weights[f"{way}_state"].T @ d_own
            out[f"{way}_byte"], out[f"{way}_state"] = byte.T, state
        return out

    def fit(self, codes: np.ndarray, valid: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 256, rate: float = 0.01) -> None:
        """Adam over shuffled batches of windows; the step size falls linearly to a tenth."""
        rng, step = np.random.default_rng(11), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps = epochs * -(-len(labels) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for rows in np.split(order, range(batch, len(order), batch)):
                step += 1
                for k, g in self.gradients(codes[:, rows], valid[:, rows], labels[rows]).items():
                    g = np.clip(g, -0.1, 0.1)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    pace = rate * (1 - 0.9 * step / steps) / (1 - 0.9 ** step)
                    self.weights[k] -= (pace * first[k] / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)

    def pooled(self, data: np.ndarray, offsets: np.ndarray, batch: int = 2048) -> np.ndarray:
        """Mean probability of each language over all bytes of each text, (text, language); zeros for empty texts."""
        codes, valid, text = windows(data, offsets)
        totals = np.zeros((len(offsets) - 1, len(self.languages)))
        for at in range(0, codes.shape[1], batch):
            part = slice(at, at + batch)
            sums = (self.probabilities(codes[:, part], valid[:, part]) * valid[:, None, part]).sum(axis=0)
            np.add.at(totals, text[part], sums.T)
        return totals / np.maximum(np.diff(offsets), 1)[:, None]


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each text into windows: byte codes and validity, both (time, window), and the text that each window is from."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[text] + nth * WINDOW + np.arange(WINDOW)[:, None]
    valid = at < offsets[text + 1]
    return np.append(data, np.uint8(0))[np.where(valid, at, len(data))], valid.astype(np.float32), text


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the checksum of its id leaves remainder 1 by 3."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_language_network(docs: DataFrame) -> ByteLanguageNetwork | None:
    """Fit the network to a bounded sample of labelled texts; None when no document has both text and language.

    Takes up to ``SAMPLE_DOCUMENTS`` documents of each language, by a hash of
    their id, and ``CUTS`` cuts from anywhere in each. Only those cuts reach the driver.
    """
    cuts = ("transform(sequence(1, {1}), cut -> struct(cut, substring(text, 1 + cast("
            "pmod(xxhash64(doc_id, cut), greatest(length(text) - {0}, 0) + 1) as int), {0}) as text))").format(WINDOW, CUTS)
    # Only the cuts are shuffled. Each language is first thinned out in many groups, so no task sorts all documents of one.
    order = ["drawn", "doc_id", "text_hash"]
    sample = (docs.filter(F.col("lang").isNotNull() & (F.length("text") > 0))
              .select("doc_id", "lang", F.xxhash64("doc_id").alias("drawn"), F.xxhash64("text").alias("text_hash"), F.expr(cuts).alias("cuts")))
    for groups in (["lang", F.pmod("text_hash", F.lit(256))], ["lang"]):
        sample = (sample.withColumn("place", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
                  .filter(F.col("place") <= SAMPLE_DOCUMENTS).drop("place"))
    sample = sample.select("lang", "doc_id", F.inline("cuts")).toPandas().sort_values(["lang", "doc_id", "cut", "text"])
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    texts = [t.encode()[:WINDOW] for t in sample["text"]]
    codes, valid, which = windows(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    network = ByteLanguageNetwork(languages)
    network.fit(codes, valid, np.searchsorted(languages, sample["lang"].to_numpy())[which])
    return network


def identify_languages(docs: DataFrame, network: ByteLanguageNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the most probable language of the whole text and its mean probability.

    Null texts, texts without a letter, and all texts when there is no network
    are ``und`` with score 0. Row by row in Arrow batches, without a shuffle;
    columns already named so are replaced, all others pass through unchanged.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    letter = free_name(docs, "_letter")
    frame = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(letter))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                part = batch.slice(row, len(offsets) - 1)
                known = part[letter].to_numpy(zero_copy_only=False).astype(bool) & (network is not None)
                chances = network.pooled(data, offsets) if network else np.zeros((len(known), 1))
                names = np.array([*network.languages] if network else [UNDETERMINED], object)
                labels = np.where(known, names[chances.argmax(axis=1)], UNDETERMINED)
                score = np.where(known, np.clip(chances.max(axis=1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], pa.array(labels, pa.string()), pa.array(score)],
                                                 [*kept, "lang_pred", "score"])

    return frame.mapInArrow(predict, frame.drop(letter).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; the network learns from the documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = train_language_network(docs.filter(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    return identify_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
