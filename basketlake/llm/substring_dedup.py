"""Remove byte strings that a corpus holds more than once.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else. Sorting
every suffix of the corpus would show this, at many times its size. Here a suffix is sorted only
where it can matter:

1. Each string of ``length`` bytes names one anchor, the smallest hashed 8-byte group in its first
   half. The choice depends on the string alone, so equal strings have anchors at the same place,
   and an anchor stands for all strings that name it. About one byte in fifty is an anchor.
2. All strings of an anchor hold the ``length // 2 + 1`` bytes behind it. A pair of Bloom filters
   over their hashes drops anchors that nothing else can match.
3. The suffixes at the other anchors are sorted in runs, exchanged front-coded and merged by loser
   trees. Suffixes that can match share their first half and so meet in one partition.
4. The merged order gives the common prefixes behind the anchors. With the bytes before them they
   tell exactly which strings occur again.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from basketlake.llm.repeats import may_repeat, repeat_filter
from basketlake.llm.stored import stored, with_columns
from basketlake.llm.suffix_merge import front_code, merge_runs
from basketlake.llm.textops import RangeHasher, Slice, byte_slices, mix

GROUP = 8
RUN_SUFFIXES = 50_000
#: Finding anchors takes many times the memory of the text.
SLICE_BYTES = 1 << 19


def _sliding_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def _anchors(piece: Slice, length: int) -> tuple[np.ndarray, ...]:
    """Text number, position, and smallest and largest distance from the start of a string, for
    each anchor of the texts of a slice."""
    n = len(piece.data)
    if n < length:
        return (np.zeros(0, np.int64),) * 4
    places = np.arange(n - GROUP + 1)
    hashes = RangeHasher(piece.data)(places, places + GROUP)
    # The position in the lower bits makes the first of equal groups the smallest.
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width = length // 2
    anchor = (_sliding_smallest(keys, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(n - length + 1)
    text = np.repeat(np.arange(len(piece.bounds) - 1), np.diff(piece.bounds))
    starts = starts[text[starts] == text[starts + length - 1]]
    anchor = anchor[starts]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    # Strings with the same anchor stand side by side.
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    at = anchor[first]
    return text[at], at, at - starts[last], at - starts[first]


def _pack(value: object) -> bytes:
    return zlib.compress(pickle.dumps(value, protocol=5), 1)


def _anchor_table(source: DataFrame, length: int) -> DataFrame:
    """The anchors that something else may match: where they lie, hashes of the bytes behind them
    (``core``) and of all their strings together (``whole``), and those bytes (``context``)."""
    core = length - length // 2 + 1
    n_bytes = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def cores(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for piece in byte_slices(batch["text"], SLICE_BYTES):
            _, at, _, _ = _anchors(piece, length)
            yield RangeHasher(piece.data)(at, at + core)

    repeated = source.sparkSession.sparkContext.broadcast(
        repeat_filter(source.select("text"), cores, 4 * n_bytes // length))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in byte_slices(batch["text"], SLICE_BYTES):
                text, at, near, far = _anchors(piece, length)
                hasher = RangeHasher(piece.data)
                hashes = hasher(at, at + core)
                keep = may_repeat(repeated.value, hashes)
                text, at, near, far = text[keep], at[keep], near[keep], far[keep]
                whole = hasher(at - far, at - near + length)
                data = piece.data.tobytes()
                context = [data[a:b] for a, b in zip(
                    (at - far).tolist(), (at - near + length).tolist(), strict=True)]
                rows = pa.array(text + piece.first)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(rows), batch["text_hash"].take(rows),
                     *(pa.array(x) for x in (at - piece.bounds[text], near, far,
                                             hashes[keep].view(np.int64), whole.view(np.int64))),
                     pa.array(context, pa.binary())], schema.names)

    schema = StructType([source.schema["id"], *(StructField(name, LongType()) for name in (
        "text_hash", "at", "near", "far", "core", "whole")), StructField("context", BinaryType())])
    return stored(source.mapInArrow(suspects, schema), "anchors")


def _sorted_runs(anchors: DataFrame, parts: int) -> DataFrame:
    """``part`` and ``run``: the distinct suffixes of each task, sorted and front-coded."""
    def cut(rows: list[tuple]) -> Iterator[tuple[int, bytes]]:
        distinct: dict[tuple, int] = {}
        for row in rows:
            distinct[row] = distinct.get(row, 0) + 1
        by_part: dict[int, list] = {}
        for (core, whole, near, far, context), n in distinct.items():
            by_part.setdefault(core % parts, []).append(
                (context[far:], context[:far], core, whole, near, far, n))
        for part, suffixes in by_part.items():
            suffixes.sort()
            strings, lefts, *numbers = zip(*suffixes, strict=True)
            yield part, _pack((*front_code(list(strings)), lefts,
                               np.array(numbers, np.int64)))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            rows += zip(*(column.to_pylist() for column in batch.columns), strict=True)
            if len(rows) >= RUN_SUFFIXES:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in zip(*cut(rows), strict=True)], ["part", "run"])
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in zip(*cut(rows), strict=True)], ["part", "run"])

    return anchors.select("core", "whole", "near", "far", "context").mapInArrow(
        sort, "part long, run binary")


def _spans(runs: list[tuple], length: int) -> list[np.ndarray]:
    """Merge the runs of one part; ``core``, ``whole``, ``far`` and the smallest and largest
    distance from the anchor of neighbouring strings that occur again."""
    merged = np.array([(shared, run, place) for shared, run, place, _ in
                       merge_runs([(shared, rests) for shared, rests, _, _ in runs])], np.int64)
    first = np.cumsum([0, *(len(r[0]) for r in runs)])
    order = first[merged[:, 1]] + merged[:, 2]
    core, whole, near, far, count = np.concatenate([r[3] for r in runs], axis=1)[:, order]
    lefts = [left for r in runs for left in r[2]]
    widest = int(far.max())
    before = np.frombuffer(b"".join(lefts[i].rjust(widest, b"\0") for i in order.tolist()),
                           np.uint8).reshape(len(order), widest)
    again = np.zeros((len(order), widest + 1), dtype=bool)
    left_hash = np.zeros(len(order), np.uint64)
    for distance in range(widest + 1):
        if distance:
            left_hash = mix(left_hash + before[:, widest - distance] + np.uint64(1))
        valid = np.flatnonzero((near <= distance) & (distance <= far))
        # Suffixes between two breaks share all that the strings hold behind the anchor.
        group = np.cumsum(merged[:, 0] < length - distance).astype(np.uint64)
        key = mix(left_hash[valid] * np.uint64(3) + mix(group[valid]))
        by_key = np.argsort(key)
        equal = key[by_key][1:] == key[by_key][:-1]
        again[valid[by_key[1:][equal]], distance] = True
        again[valid[by_key[:-1][equal]], distance] = True
        again[valid[count[valid] > 1], distance] = True
    # In periodic text equal bytes can have their anchor at different distances.
    _, once = np.unique(np.stack([core, whole, far]), axis=1, return_index=True)
    edges = np.diff(np.pad(again[once], ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, low = np.nonzero(edges == 1)
    high = np.nonzero(edges == -1)[1] - 1
    return [core[once][row], whole[once][row], far[once][row], low, high]


def _repeated_strings(anchors: DataFrame, length: int) -> DataFrame:
    parts = 4 * int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["core", "whole", "far", "low", "high"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part: dict[int, list[bytes]] = {}
        for batch in batches:
            for part, run in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_part.setdefault(part, []).append(run)
        for runs in by_part.values():
            spans = _spans([pickle.loads(zlib.decompress(r)) for r in runs], length)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in spans], names)

    return stored(_sorted_runs(anchors, parts).repartition("part").mapInArrow(
        merge, ", ".join(f"{n} long" for n in names)), "repeated-strings")


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 200) -> DataFrame:
    """``docs`` plus ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``.

    Every byte that lies in a string of ``length`` bytes which starts more than once in the
    corpus, in the same text or another, is removed from the text's UTF-8 bytes; ``n_spans``
    counts the gaps. ``kept_bytes`` is binary, as a cut may fall inside a character. Strings never
    reach across texts. A null text is empty. Rows may share an id.
    """
    if length < 4 * GROUP:
        raise ValueError(f"length must be at least {4 * GROUP}")
    text_hash = F.xxhash64(F.col(text_col))
    anchors = _anchor_table(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                        text_hash.alias("text_hash")), length)
    ranges = (anchors.select("id", "text_hash", "at", "core", "whole", "far")
              .join(_repeated_strings(anchors, length), ["core", "whole", "far"])
              .groupBy(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"))
              .agg(F.collect_list(F.struct((F.col("at") - F.col("high")).alias("start"),
                                           (F.col("at") - F.col("low") + length).alias("end")))
                   .alias("__ranges")))

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for text, spans in zip(batch[text_col].to_pylist(), batch["__ranges"].to_pylist(),
                               strict=True):
            data = (text or "").encode()
            kept, end, gaps = [], 0, 0
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if span["start"] > end or not gaps:
                    kept.append(data[end:span["start"]])
                    gaps += 1
                end = max(end, span["end"])
            kept = b"".join([*kept, data[end:]])
            rows.append((len(data), len(data) - len(kept), gaps, kept))
        sizes = np.array([r[:3] for r in rows], np.int64).reshape(-1, 3)
        return [*(pa.array(x) for x in sizes.T), pa.array([r[3] for r in rows], pa.binary())]

    joined = docs.join(ranges, docs[id_col].eqNullSafe(ranges["__id"])
                       & (text_hash == ranges["__hash"]), "left")
    return with_columns(joined, [
        *(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")),
        StructField("kept_bytes", BinaryType())], cut, drop=["__id", "__hash", "__ranges"])
