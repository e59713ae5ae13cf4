"""Words, lines and shingles of many texts at once, as 64-bit hashes in NumPy arrays.

Texts arrive as Arrow string arrays. Their UTF-8 bytes are hashed in place, in slices of
two megabytes, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

#: Each byte with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: ASCII digits, lower-case ASCII letters and every byte of a character beyond ASCII.
IS_ALPHANUMERIC = np.zeros(256, dtype=bool)
IS_ALPHANUMERIC[48:58] = IS_ALPHANUMERIC[97:123] = IS_ALPHANUMERIC[128:] = True


class Slice(NamedTuple):
    first: int            # index of the first text
    data: np.ndarray      # UTF-8 bytes of the texts, one after another
    bounds: np.ndarray    # text i lies in data[bounds[i]:bounds[i + 1]]


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut an array of texts into slices of at most ``limit`` bytes, or of one text.
    A null counts as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield Slice(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) <= n:
        size = n + 1 + n // 4
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers


class RangeHasher:
    """Hashes any byte range of ``data`` from prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        power, self._inverse = _power_tables(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of ``data[start:end]``, equal for equal bytes wherever they stand."""
        value = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(value + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


class Words(NamedTuple):
    hashes: np.ndarray    # of the lower-cased words
    starts: np.ndarray    # byte positions in the slice
    ends: np.ndarray
    bounds: np.ndarray    # words of text i: bounds[i]:bounds[i + 1]


def words_of(piece: Slice, is_word: np.ndarray) -> Words:
    """The maximal runs of word bytes of each text, A-Z lower-cased."""
    data = LOWER[piece.data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[piece.bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | fresh[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | fresh[1:])) + 1
    return Words(RangeHasher(data)(starts, ends), starts, ends,
                 np.searchsorted(starts, piece.bounds))


def _in_order(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    value = np.full(len(starts), n, np.uint64)
    for i in range(n):
        value = value * np.uint64(0xC2B2AE3D27D4EB4F | 1) + hashes[starts + i]
    return mix(value)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``n`` words; a text of fewer
    words has one, of all its words; a text without words has none."""
    counts = np.diff(words.bounds)
    total = len(words.hashes)
    value = _in_order(words.hashes, np.arange(max(0, total - n + 1)), n)
    sets = []
    for first, count in zip(words.bounds[:-1].tolist(), counts.tolist(), strict=True):
        if count >= n:
            sets.append(np.unique(value[first:first + count - n + 1]))
        elif count:
            sets.append(_in_order(words.hashes, np.array([first]), count))
        else:
            sets.append(value[:0])
    return sets


def text_shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """``shingle_sets`` over white-space separated words, for every text of an array."""
    for piece in byte_slices(texts):
        yield from shingle_sets(words_of(piece, ~IS_SPACE), n)
