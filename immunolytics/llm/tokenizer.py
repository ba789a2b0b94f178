"""Byte-level byte-pair encoding of whole corpora, and decoding back to text.

A text is cut into pieces by the usual split pattern (contractions, letters,
numbers, other signs, white space). A piece that is itself a vocabulary entry
is found in a minimal perfect hash table; any other piece is merged byte pair
by byte pair with a heap over a linked list.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from immunolytics.llm.common import read_table, text_blocks
from immunolytics.llm.shingles import BYTE_CODES, mixed, span_hashes
from immunolytics.session import ship_package

_LETTER, _NUMBER, _SPACE = 1, 2, 3
# Pieces outside the vocabulary whose ids a task remembers at a time, about 20 MB.
_REMEMBERED = 130_000


@functools.cache
def _character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    classes = np.zeros(0x110000, np.uint8)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for value, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, characters):
            classes[ord(found[0][0]):ord(found[0][-1]) + 1] = value
    return classes


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of a block of texts start.

    Pieces are those of the pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+|
    ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``, matched in each text alone.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(points) + 3, bool)
    first[np.searchsorted(at, offsets)] = True
    first[len(points):] = True
    kind = np.append(_character_classes()[points], [0, 0, 0])
    points = np.append(points, np.zeros(3, np.uint32))
    space, joins = kind == _SPACE, points == 32
    start = first.copy()
    # A run starts where the class changes; one blank before it belongs to it.
    start[1:] |= (kind[1:] != kind[:-1]) & (space[1:] | ~joins[:-1])
    # The last white space before other text is a piece of its own or belongs to what follows.
    start[:-1] |= space[:-1] & ~space[1:] & ~first[1:]
    quote = np.flatnonzero((points[:-2] == ord("'")) & start[:-2] & (kind[1:-1] == _LETTER) & ~first[1:-1])
    one, two = points[quote + 1], points[quote + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))) & ~first[quote + 2]
    for suffix, length in ((quote[short], 2), (quote[long], 3)):
        start[suffix + 1] = False
        rest = suffix + length
        start[rest[(kind[rest] == _LETTER)]] = True
    return at[start[:len(at)]]


class PerfectTable:
    """Minimal perfect hash table from 64-bit keys to numbers: as many slots as keys, one probe per lookup.

    Keys fall into buckets. Each bucket of several keys stores the first
    displacement that sends them all to free slots; single keys take what is left.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        n = len(keys)
        self.size, self.shift = n, np.zeros(n // 2 + 1, np.int64)
        buckets = keys % np.uint64(len(self.shift))
        order = np.argsort(buckets, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
        slot_of, free = np.zeros(n, np.int64), np.ones(n, bool)
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                break
            tries = np.arange(1, 65)
            while True:
                slots = np.sort(self._slots(keys[group], tries[:, None]), axis=1)
                fits = np.flatnonzero(free[slots].all(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1))
                if len(fits):
                    break
                tries += len(tries)
            shift = tries[fits[:1]]
            slots = self._slots(keys[group], shift)
            free[slots] = False
            slot_of[group] = slots
            self.shift[int(buckets[group[0]])] = shift[0]
        alone = np.array([g[0] for g in groups if len(g) == 1], np.int64)
        slot_of[alone] = np.flatnonzero(free)
        self.shift[buckets[alone].astype(np.int64)] = -1 - slot_of[alone]
        self.keys, self.values = np.empty(n, np.uint64), np.empty(n, np.int32)
        self.keys[slot_of], self.values[slot_of] = keys, values

    def _slots(self, keys: np.ndarray, shift: np.ndarray) -> np.ndarray:
        moved = mixed(keys ^ (shift.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
        return (moved % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys, -1 where a key is not in the table."""
        shift = self.shift[(keys % np.uint64(len(self.shift))).astype(np.int64)]
        slots = np.where(shift < 0, -1 - shift, self._slots(keys, np.maximum(shift, 0)))
        return np.where(self.keys[slots] == keys, self.values[slots], -1)


class BytePairTokenizer:
    """Encoder and decoder over a rank file: one base64 token and its rank per line."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        sizes = np.array([len(t) for t in self.ranks])
        ends = np.cumsum(sizes)
        keys = span_hashes(np.frombuffer(b"".join(self.ranks), np.uint8), ends - sizes, ends, BYTE_CODES)
        self.table = PerfectTable(keys, np.array(list(self.ranks.values())))
        self.ranks_of_bytes = [self.ranks[bytes([b])] for b in range(256)]
        # Rank of the token that two neighbouring tokens make together.
        self.pairs = {self.ranks[token[:cut]] << 32 | self.ranks[token[cut:]]: rank for token, rank in self.ranks.items()
                      for cut in range(1, len(token)) if token[:cut] in self.ranks and token[cut:] in self.ranks}
        self.merged: dict[int, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the lowest-ranked pair of neighbours merges first, the leftmost of equals.

        The heap holds ``rank << 32 | position``. A pair that changed since it
        was pushed no longer has that rank and is skipped.
        """
        pair, n = self.pairs.get, len(piece)
        ids = [self.ranks_of_bytes[b] for b in piece]
        after, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [rank << 32 | i for i in range(n - 1) if (rank := pair(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            top = heapq.heappop(heap)
            rank, left = top >> 32, top & 0xFFFFFFFF
            right = after[left]
            if right >= n or ids[left] < 0 or pair(ids[left] << 32 | ids[right]) != rank:
                continue
            ids[left], ids[right], after[left] = rank, -1, after[right]
            if (right := after[left]) < n:
                before[right] = left
                if (rank := pair(ids[left] << 32 | ids[right])) is not None:
                    heapq.heappush(heap, rank << 32 | left)
            if (first := before[left]) >= 0 and (rank := pair(ids[first] << 32 | ids[left])) is not None:
                heapq.heappush(heap, rank << 32 | first)
        return [i for i in ids if i >= 0]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts one after another, and the offsets of each text's ids."""
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys = span_hashes(data, starts, ends, BYTE_CODES)
        found = self.table.find(keys)
        missing = np.flatnonzero(found < 0)
        unseen, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
        if len(self.merged) > _REMEMBERED:
            self.merged.clear()
        raw, merged = data.tobytes(), []
        for key, piece in zip(unseen.tolist(), missing[first].tolist()):
            ids = self.merged.get(key)
            if ids is None:
                ids = self.merged[key] = np.array(self.merge(raw[starts[piece]:ends[piece]]), np.int32).tobytes()
            merged.append(ids)
        sizes = np.array([len(ids) // 4 for ids in merged], np.int64)
        counts = np.ones(len(starts), np.int64)
        counts[missing] = sizes[which]
        at = np.concatenate([[0], np.cumsum(counts)])
        ids = np.empty(at[-1], np.int32)
        ids[at[:-1][found >= 0]] = found[found >= 0]
        if len(missing):
            flat = np.frombuffer(b"".join(merged), np.int32)
            lengths = counts[missing]
            within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            ids[np.repeat(at[missing], lengths) + within] = flat[np.repeat((np.cumsum(sizes) - sizes)[which], lengths) + within]
        return ids, at[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def load_tokenizer(rank_file: str) -> BytePairTokenizer:
    """The tokenizer of a rank file, built once per process."""
    return BytePairTokenizer(rank_file)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``ids``, the token ids of the whole text (null or empty text: no ids); ``text`` is left out, other columns stay.

    Works row by row in Arrow batches without a shuffle. ``rank_file`` must be
    readable on every executor. A column already named ``ids`` is replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("text", "ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(rank_file)
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                ids, at = tokenizer.encode(data, offsets)
                part = batch.slice(row, len(at) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*[part[c] for c in kept], pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))], [*kept, "ids"])

    frame = docs.select("text", *[f"`{c}`" for c in kept])
    schema = frame.drop("text").schema.add("ids", ArrayType(IntegerType()))
    return frame.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Replace ``ids`` by ``text``, the text they stand for; null ids give an empty text, bytes that are no UTF-8 replacement signs."""
    ship_package(encoded.sparkSession)
    kept = [c for c in encoded.columns if c not in ("text", "ids")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(rank_file)
        for batch in batches:
            texts = [tokenizer.decode(np.asarray(ids.values)).decode("utf-8", "replace") if ids.is_valid else "" for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array(texts, pa.string())], [*kept, "text"])

    frame = encoded.select("ids", *[f"`{c}`" for c in kept])
    return frame.mapInArrow(decode, frame.drop("ids").schema.add("text", "string"))


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every text and decode it again: number of ids, digest of the ids, digest of the decoded bytes."""
    ship_package(docs.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(rank_file)
        written = np.array([f"{i} ".encode() for i in range(len(tokenizer.tokens))])
        digits = written.view(np.uint8).reshape(len(written), -1)
        for batch in batches:
            for row, data, offsets in text_blocks(batch["text"]):
                ids, at = tokenizer.encode(data, offsets)
                rows = []
                for begin, end in zip(at[:-1], at[1:]):
                    text = digits[ids[begin:end]].ravel()
                    rows.append((hashlib.sha256(text[text > 0][:-1].tobytes()).hexdigest(),
                                 hashlib.sha256(tokenizer.decode(ids[begin:end])).hexdigest()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(rows)), pa.array(np.diff(at)), *map(pa.array, zip(*rows))],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, with the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return encoding_digests(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
