"""Hashes of words and of runs of words, computed over whole blocks of text with numpy.

Words are maximal runs of characters other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as lower case.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from immunolytics.llm.common import BLOCK_BYTES

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True
_SEEDED = np.random.default_rng(20210104)
BYTE_CODES = _SEEDED.integers(0, 2**64, 256, np.uint64)
_FOLDED = BYTE_CODES.copy()
_FOLDED[65:91] = _FOLDED[97:123]
# Every byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_PLACE = _SEEDED.integers(0, 2**64, 64, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers))
    return both[0], both[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _FOLDED) -> np.ndarray:
    """64-bit hashes of the byte spans ``starts[i]:ends[i]``; equal spans hash alike wherever they stand.

    A span's hash is the difference of two prefix sums of a polynomial in the
    position, divided by the power at its start.
    """
    powers, inverse = _powers(max(BLOCK_BYTES, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words of a block, and for each text the index of its first word (with the total at the end).

    ``separator`` says for each byte value whether it stands between words.
    """
    return marked_spans(~separator[data], offsets)


def marked_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As `word_spans`, for a mark on every byte that belongs to a word."""
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The UTF-8 byte spans ``starts[i]:ends[i]`` as strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    copied = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(copied)])


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and for each text the offset of its first one.

    A text of fewer words gives its whole word sequence as one run, a text
    without words none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    head = np.arange(at[-1]) - np.repeat(at[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(counts, width), runs)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = length.astype(np.uint64)
    for k in range(width):
        total += np.where(length > k, padded[head + k] * _PLACE[k], np.uint64(0))
    return mixed(total), at
