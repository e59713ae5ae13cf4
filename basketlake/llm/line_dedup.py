"""Remove lines that many documents share.

A line's key is the line without outer white space, A-Z lower-cased. Two Bloom filters over
all keys leave only suspected repeats; those alone are shuffled, as 128-bit digests, to be
counted exactly. Each shared line stays in one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from basketlake.llm.repeats import may_repeat, repeat_filter
from basketlake.llm.stored import stored, with_columns
from basketlake.llm.textops import IS_SPACE, LOWER, RangeHasher, Slice, byte_slices

_SPACE = b" \t\n\r\x0b\x0c"


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _long_lines(piece: Slice, min_chars: int) -> tuple[np.ndarray, ...]:
    """Text number, key hash, start and end of each line whose key has ``min_chars`` code
    points or more; a line that a text repeats is given once."""
    data = LOWER[piece.data]
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([piece.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, piece.bounds[1:]]))
    solid = np.flatnonzero(~IS_SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = last > first
    starts, ends = solid[first[full]], solid[last[full] - 1] + 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    wide = chars[ends] - chars[starts] >= min_chars
    starts, ends = starts[wide], ends[wide]
    text = np.searchsorted(piece.bounds, starts, "right") - 1
    hashes = RangeHasher(data)(starts, ends)
    order = np.lexsort((hashes, text))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (np.diff(text[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    order = order[fresh]
    return text[order], hashes[order], starts[order], ends[order]


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``docs`` with shared lines removed from the text, plus ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` rows is removed everywhere but in the rows with the largest id that holds it.
    Rows with the same id are treated alike; a null id counts as smaller than any other. A
    null text has one empty line and stays null.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    n_lines = source.agg(F.sum(F.lit(1) + F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"), F.lit(""))))).first()[0] or 0

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for piece in byte_slices(batch.column(0)):
            yield _long_lines(piece, min_chars)[1]

    repeated = spark.sparkContext.broadcast(
        repeat_filter(source.select("text"), keys, n_lines))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in byte_slices(batch.column(1)):
                text, hashes, starts, ends = _long_lines(piece, min_chars)
                found = np.flatnonzero(may_repeat(repeated.value, hashes))
                data = LOWER[piece.data].tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text[found] + piece.first)),
                    pa.array([_digest(data[a:b]) for a, b in zip(
                        starts[found].tolist(), ends[found].tolist(), strict=True)],
                        pa.binary())], names=["id", "line"])

    id_type = source.schema["id"].dataType
    found = stored(source.mapInArrow(suspects, StructType().add("id", id_type)
                                     .add("line", "binary")), "suspected-lines")
    shared = stored(found.groupBy("line").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
                    .where(F.col("n") >= min_docs).select("line", "keeper"), "shared-lines")
    dropped = (found.join(shared, "line").where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("id").alias("__id")).agg(F.collect_set("line").alias("__lines")))

    def clean(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, lines, gone = [], [], []
        for text, drop in zip(batch[text_col].to_pylist(), batch["__lines"].to_pylist(),
                              strict=True):
            lines.append((text or "").count("\n") + 1)
            gone.append(0)
            if drop:
                drop, every = set(drop), text.split("\n")
                kept = [x for x in every if _digest(x.encode().strip(_SPACE).lower()) not in drop]
                gone[-1] = len(every) - len(kept)
                text = "\n".join(kept)
            texts.append(text)
        return [pa.array(texts, pa.string()), pa.array(lines, pa.int64()),
                pa.array(gone, pa.int64())]

    joined = docs.join(dropped, docs[id_col].eqNullSafe(dropped["__id"]), "left")
    return with_columns(joined, [StructField(text_col, StringType()),
                                 StructField("n_lines", LongType()),
                                 StructField("n_dropped", LongType())],
                        clean, drop=["__id", "__lines"])
