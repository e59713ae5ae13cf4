"""Pack documents into training sequences, similar documents side by side.

Each text becomes a hashed bag of words, projected to two dimensions. The position of that
point on a Hilbert curve is the document's key: Spark sorts the corpus by it in ranges, and
each range is cut into sequences in curve order. A document is cut where a sequence is full.

The last sequences of a range take the binary parts of what remains (say 512 + 64 + 4
tokens). Trainers that bucket sequences by powers of two then need no padding at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from basketlake.llm.stored import with_columns
from basketlake.llm.textops import IS_SPACE, byte_slices, mix, words_of
from basketlake.llm.tokens import in_groups, text_encoder

CURVE_BITS = 16


def hilbert_key(x: np.ndarray, y: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The position of grid points on a Hilbert curve that fills a square of ``2**bits``."""
    x, y = x.astype(np.int64), y.astype(np.int64)
    key = np.zeros(len(x), np.int64)
    for level in reversed(range(bits)):
        side = 1 << level
        right, upper = (x & side) > 0, (y & side) > 0
        key += side * side * ((3 * right) ^ upper)
        # The curve in each quadrant is turned so that neighbours meet at its ends.
        flip = ~upper & right
        x, y = np.where(flip, side - 1 - (x & (side - 1)), x & (side - 1)), \
            np.where(flip, side - 1 - (y & (side - 1)), y & (side - 1))
        x, y = np.where(upper, x, y), np.where(upper, y, x)
    return key


def curve_keys(texts: pa.Array) -> np.ndarray:
    """The Hilbert key of each text's hashed word vector. Texts without words get 0."""
    keys = []
    for piece in byte_slices(texts):
        words = words_of(piece, ~IS_SPACE)
        count = np.maximum(np.diff(words.bounds), 1)
        point = []
        for axis in (1, 2):
            # Each hashed dimension has a fixed random weight in the projection.
            weight = mix(words.hashes + np.uint64(axis)).astype(np.float64) / 2.0**64 - 0.5
            total = np.diff(np.append(0, np.cumsum(weight))[words.bounds])
            spread = np.tanh(3 * total / np.sqrt(count))
            point.append(((spread + 1) / 2 * ((1 << CURVE_BITS) - 1)).astype(np.int64))
        keys.append(np.where(np.diff(words.bounds) > 0, hilbert_key(*point), 0))
    return np.concatenate([*keys, np.zeros(0, np.int64)])


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                   text_col: str = "text", size: int = 1024, end_id: int = 0) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``size`` tokens (a power
    of two).

    ``start`` and ``length`` say which of the document's tokens the piece holds, ``tokens``
    has them as little-endian 32-bit integers, ``sequence_id`` and ``offset`` where it lies;
    ``doc_tokens`` counts the document's tokens with its end id. A null text is empty; rows
    with equal ids are packed each for itself.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    keyed = with_columns(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                         [StructField("curve_key", LongType())],
                         lambda batch: [pa.array(curve_keys(batch["text"]))])
    # The id splits a large group of equal texts over several ranges.
    ordered = keyed.repartitionByRange("curve_key", "doc_id").sortWithinPartitions(
        "curve_key", "doc_id")
    columns = ["start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        filled, held = 0, []  # the pieces of the sequence that is being filled

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            ids, *rest, tokens = zip(*pieces, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, batch_type), *(pa.array(x, pa.int64()) for x in rest),
                 pa.array(tokens, pa.binary())], ["doc_id", *columns])

        for batch in batches:
            batch_type = batch.schema.field("doc_id").type
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for group in in_groups(texts):
                done = []
                for i, encoded in zip(group, encoder.encode([texts[i] for i in group]),
                                      strict=True):
                    tokens = np.append(np.frombuffer(encoded, encoder.dtype), end_id).astype("<u4")
                    start = 0
                    while start < len(tokens):
                        part = tokens[start:start + size - filled]
                        held.append((ids[i], start, len(part), len(tokens), sequence, filled,
                                     part.tobytes()))
                        start += len(part)
                        filled += len(part)
                        if filled == size:
                            done += held
                            sequence, filled, held = sequence + 1, 0, []
                if done:
                    yield rows(done)
        if held:
            yield rows(_binary_parts(held, filled))

    id_type = keyed.schema["doc_id"].dataType
    schema = StructType([StructField("doc_id", id_type)]).add("start", "long").add(
        "length", "long").add("doc_tokens", "long").add("sequence_id", "long").add(
        "offset", "long").add("tokens", "binary")
    return ordered.mapInArrow(pack, schema)


def _binary_parts(pieces: list[tuple], total: int) -> list[tuple]:
    """Cut the pieces of a part-filled sequence into sequences whose lengths are powers of two."""
    parts, left, offset = [], 1 << (total.bit_length() - 1), 0
    sequence = pieces[0][4]
    for doc, start, length, doc_tokens, _, _, tokens in pieces:
        while length:
            if not left:
                sequence, offset = sequence + 1, 0
                left = 1 << (total.bit_length() - 1)
            n = min(left, length)
            parts.append((doc, start, n, doc_tokens, sequence, offset, tokens[:4 * n]))
            start, length, tokens = start + n, length - n, tokens[4 * n:]
            left, offset, total = left - n, offset + n, total - n
    return parts
