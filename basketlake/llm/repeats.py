"""Two Bloom filters that tell which hashes of a corpus may occur more than once.

Each task fills a pair of bit arrays: ``once`` holds every hash it has met, ``twice`` those
it met again. Pairs merge segment by segment: a bit is in the merged ``twice`` if either
side has it there or both have it in ``once``. A hash that occurs twice is therefore always
found; a few others are found too, and callers confirm them exactly.

The filter has 16 bits for each hash up to a fixed largest size. A larger corpus fills it
more densely: more hashes are suspected then, but none is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlake.llm.textops import mix

MAX_BITS = 1 << 28
_SEGMENT_BYTES = 1 << 17


def filter_bits(n_hashes: int) -> int:
    return min(MAX_BITS, max(_SEGMENT_BYTES * 8, 1 << (16 * max(1, n_hashes) - 1).bit_length()))


def _positions(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bit positions for each hash, in the same segment."""
    x = mix(hashes)
    segment = (x >> np.uint64(40)) % np.uint64(bits // (_SEGMENT_BYTES * 8))
    low = np.uint64(_SEGMENT_BYTES * 8 - 1)
    base = segment * np.uint64(_SEGMENT_BYTES * 8)
    return base + (x & low), base + ((x >> np.uint64(20)) & low)


def _has(array: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (array[positions >> np.uint64(3)] >> (positions & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _set(array: np.ndarray, positions: np.ndarray) -> None:
    if len(positions):
        positions = np.unique(positions)
        places, first = np.unique(positions >> np.uint64(3), return_index=True)
        values = np.uint8(1) << (positions & np.uint64(7)).astype(np.uint8)
        array[places] |= np.bitwise_or.reduceat(values, first)


def may_repeat(array: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may occur more than once; true for all that do."""
    a, b = _positions(hashes, len(array) * 8)
    return _has(array, a) & _has(array, b)


def repeat_filter(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  n_hashes: int) -> np.ndarray:
    """The ``twice`` filter over all hashes that ``hashes_of`` finds in the rows of ``df``.

    It reaches the driver whole, as at most ``MAX_BITS`` bits whatever the size of the corpus.
    """
    bits = filter_bits(n_hashes)
    schema = "segment int, once binary, twice binary"

    def pack(segment: int, once: np.ndarray, twice: np.ndarray) -> dict:
        return {"segment": segment, "once": zlib.compress(once.tobytes(), 1),
                "twice": zlib.compress(twice.tobytes(), 1)}

    arrow = pa.schema([("segment", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for hashes in hashes_of(batch):
                hashes, counts = np.unique(hashes, return_counts=True)
                a, b = _positions(hashes, bits)
                again = (counts > 1) | (_has(once, a) & _has(once, b))
                _set(twice, np.concatenate([a[again], b[again]]))
                _set(once, np.concatenate([a, b]))
        for i in range(0, len(once), _SEGMENT_BYTES):
            part = slice(i, i + _SEGMENT_BYTES)
            if once[part].any():
                yield pa.RecordBatch.from_pylist(
                    [pack(i // _SEGMENT_BYTES, once[part], twice[part])], schema=arrow)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(zlib.decompress(row[k]), np.uint8)
                               for k in ("once", "twice"))
                have = merged.get(row["segment"])
                if have is None:
                    merged[row["segment"]] = [once.copy(), twice.copy()]
                else:
                    have[1] |= twice | (have[0] & once)
                    have[0] |= once
        for segment, (once, twice) in merged.items():
            yield pa.RecordBatch.from_pylist([pack(segment, once[:0], twice)], schema=arrow)

    found = df.mapInArrow(fill, schema).repartition("segment").mapInArrow(merge, schema)
    array = np.zeros(bits // 8, np.uint8)
    for row in found.select("segment", "twice").collect():
        at = row["segment"] * _SEGMENT_BYTES
        array[at:at + _SEGMENT_BYTES] = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
    return array
