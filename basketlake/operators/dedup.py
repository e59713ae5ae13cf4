"""Duplicate removal and deterministic winners per key."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.columns import nulls_last_key
from basketlake.session import work_root


def drop_duplicates(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per value of ``cols``, or per whole row; nulls compare equal.

    With ``cols`` the other columns come from an arbitrary row, so callers that need
    a stable result select only ``cols`` afterwards or use :func:`one_per_key`.
    """
    return df.dropDuplicates(cols) if cols else df.dropDuplicates()


#: Hashes that one task sorts at a time, and hashes of the whole table that are compared together.
_SORTED_TOGETHER, _COMPARED_TOGETHER = 1 << 23, 1 << 22
#: Bits of the filter that marks repeated hashes; it is sent to every task as at most 2^21 words.
_FILTER_BITS = 27


def drop_few_duplicates(df: DataFrame) -> DataFrame:
    """The same rows as ``drop_duplicates(df)``, for a large stored table with few repeated rows.

    Hashes of all rows are compared first, in about two bytes each. Only rows whose hash may occur
    again are then shuffled and compared in full; the others are passed on as they lie. The more rows
    are repeated, the more are shuffled, at worst all of them. ``df`` is read three times.
    """
    work_root(df.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    at = F.shiftrightunsigned(F.xxhash64(row), 32).bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    words = (_repeated_hashes(df.select(F.xxhash64(row).alias("hash")), df.count())
             .groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(at & 63))")).alias("bits"))
             .checkpoint(eager=True))
    marked = (df.select(row.alias("row"), at.alias("at"))
                .join(F.broadcast(words), F.shiftright("at", 6) == F.col("word"), "left"))
    again = F.expr("coalesce(shiftrightunsigned(bits, int(at & 63)) & 1, 0) = 1")
    return (marked.where(~again).select("row.*")
            .union(drop_duplicates(marked.where(again).select("row.*"))))


def _repeated_hashes(hashes: DataFrame, rows: int) -> DataFrame:
    """Where the filter has the hashes that occur more than once among ``rows`` hashes. About one in a
    thousand of the others is found too.

    Each task sorts its hashes and passes on the gaps between them, which are small numbers. A hash
    that a task has many times is passed on twice.
    """
    groups = max(1, -(-rows // _COMPARED_TOGETHER))
    low = np.uint64(0xFFFFFFFF)

    def pack(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = np.concatenate(held).view(np.uint64)
        found = np.sort((found & low) % np.uint64(groups) << np.uint64(32) | found >> np.uint64(32))
        found = np.concatenate([found[:2], found[2:][found[2:] != found[:-2]]])
        ends = np.searchsorted(found, np.arange(1, groups, dtype=np.uint64) << np.uint64(32))
        for group, part in enumerate(np.split(found & low, ends)):
            if len(part):
                gaps = np.diff(part, prepend=np.uint64(0)).astype("<u4")
                planes = gaps.view(np.uint8).reshape(-1, 4).T.tobytes()
                yield pa.RecordBatch.from_pydict({"group": [group], "gaps": [zlib.compress(planes, 1)]})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy())
            size += batch.num_rows
            if size >= _SORTED_TOGETHER:
                yield from pack(held)
                held, size = [], 0
        if size:
            yield from pack(held)

    def unpack(gaps: bytes) -> np.ndarray:
        planes = np.frombuffer(zlib.decompress(gaps), np.uint8).reshape(4, -1)
        return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)

    def repeated(group: pa.Table) -> pa.Table:
        found = np.sort(np.concatenate([unpack(gaps) for gaps in group["gaps"].to_pylist()]))
        again = np.unique(found[1:][found[1:] == found[:-1]])
        return pa.table({"at": again & ((1 << _FILTER_BITS) - 1)})

    return (hashes.mapInArrow(packed, "group long, gaps binary")
                  .groupBy("group").applyInArrow(repeated, "at long"))


def one_per_key(df: DataFrame, keys: list[str], order_by: list[str],
                descending: tuple[str, ...] = ()) -> DataFrame:
    """The first row per key under ``order_by`` (nulls last, ``descending`` reversed).

    Written as ``row_number() == 1`` over a window so that Spark plans a partial
    window group limit before the shuffle: each map task already keeps only its best
    row per key, so a key repeated in a third of the rows costs no more than any
    other. Include enough columns in ``order_by`` to make the winner unique.
    """
    w = Window.partitionBy(*keys).orderBy(*nulls_last_key(order_by, descending))
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1)
              .drop("_rank"))


def dense_index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Each distinct value of ``col`` numbered 0, 1, 2, ... without gaps, in parallel.

    ``monotonically_increasing_id`` holds the partition number and the row's position
    within it; adding each partition's offset (a running sum over one count per
    partition, broadcast: its size is the number of partitions) makes the numbers
    dense. The distinct values are checkpointed first, so the positions the counts
    were taken from are the ones numbered.
    """
    work_root(df.sparkSession)
    values = (df.select(col).distinct()
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (values.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
                     .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (values.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
                  .select(col, (F.col("_offset") + position).alias(out)))
