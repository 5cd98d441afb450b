"""64-bit hashes of words and word shingles, computed over whole Arrow columns.

Words are runs of bytes other than space and tab to carriage return; A to Z
count as a to z. A word's hash is a polynomial over its bytes, read off running
sums, so a column is hashed with a few array operations and no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

# Texts are hashed in runs of about this many bytes to keep arrays in cache.
RUN_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII but letters and digits, for words without punctuation.
PUNCTUATION = np.array([x < 128 and not chr(x).isalnum() for x in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that their order looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
BYTE_CODES[65:91] = BYTE_CODES[97:123]


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * RUN_BYTES)
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]), dtype=np.uint64)
                for b in (_BASE, _INVERSE))
        return self.up[:n], self.down[:n]


POWERS = _Powers()


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and each text's bounds in them; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word runs over from one text into the next."""
    inside = ~between[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + RUN_BYTES)))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = POWERS.upto(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[low:high]] * up, out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(out)


def column_words(column: pa.Array, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column in order, and each text's bounds among them."""
    data, offsets = utf8_column(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_bounds(data, offsets, between)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def join_words(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += words[k:len(words) - size + 1 + k]
    return mix(total)


def in_runs(column: pa.Array, run_bytes: int = 1 << 22) -> Iterator[pa.Array]:
    """Slices of about ``run_bytes`` each; a longer text is a slice of its own."""
    if not len(column):
        return
    ends = utf8_column(column)[1][1:]
    i = 0
    while i < len(column):
        start = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, start + run_bytes, side="right")))
        yield column.slice(i, j - i)
        i = j


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has one shingle, its whole sequence; a text without
    words, or null, has none.
    """
    for part in in_runs(column):
        words, bounds = column_words(part)
        runs = join_words(words, size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            else:
                yield join_words(words[a:b], b - a) if b > a else words[:0]
