"""Find benchmark passages in documents.

An item's windows are its runs of 13 words. A window can only occur where its rarest word
does, so words are ranked by how often the corpus uses them and each window is looked up by
that one word (the prefix that a full match needs). A hit fixes where the window would start
and end; what does not fit into the document is skipped, and the rest is compared word by
word.

Spark tasks cut the items into windows. Equal windows of different items are one window with a
list of items. Windows are taken in blocks of bounded size, each broadcast in turn; documents
are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from basketlake.llm.stored import stored, with_columns, without
from basketlake.llm.textops import IS_ALPHANUMERIC, byte_slices, words_of

#: About how many windows, counted once for each item that has them, a broadcast block holds.
BLOCK_WINDOWS = 1_000_000
#: Possible occurrences that are compared at a time.
COMPARED = 500_000
#: Documents in one batch, since each can list many items.
BATCH_ROWS = 256


class Windows(NamedTuple):
    anchors: np.ndarray   # the distinct rarest words, sorted
    bounds: np.ndarray    # windows of anchor i: bounds[i]:bounds[i + 1]
    offset: np.ndarray    # where the rarest word stands in the window
    length: np.ndarray
    words: np.ndarray     # the words of each window, zeros behind a short one
    items: pa.ListArray   # ids of the items that have the window


def _item_windows(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """The distinct windows of each item: ``words``, the hashes of its words, and ``item``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in byte_slices(batch.column(1)):
                words = words_of(piece, IS_ALPHANUMERIC)
                for i, (first, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                    length = min(size, end - first)
                    for start in range(first, end - length + 1 if length else first, 100_000):
                        runs = np.lib.stride_tricks.sliding_window_view(
                            words.hashes[start:min(end, start + 100_000 + length - 1)], length)
                        yield pa.RecordBatch.from_arrays([
                            pa.array([run.tobytes() for run in runs], pa.binary()),
                            pa.repeat(batch.column(0)[piece.first + i], len(runs))], ["words", "item"])

    return benchmark.select(F.col(item_col).cast("string").alias("item"),
                            F.col(text_col).alias("text")).mapInArrow(
        cut, "words binary, item string").distinct()


def _indexed(found: pa.Table, docs: DataFrame, text_col: str, size: int) -> Windows:
    """A block of windows, to be looked up by the word of each that the documents use least."""
    merged = found.group_by("words").aggregate([("item", "list")])
    rows = merged["words"].to_pylist()
    length = np.array([len(row) // 8 for row in rows], np.int64)
    used = np.arange(size) < length[:, None]
    words = np.zeros((len(rows), size), np.uint64)
    words[used] = np.frombuffer(b"".join(rows), np.uint64)
    vocabulary = np.unique(words[used])
    count = np.full(words.shape, np.iinfo(np.int64).max)
    count[used] = _count_words(docs, text_col, vocabulary)[np.searchsorted(vocabulary, words[used])]
    offset = count.argmin(axis=1)
    anchor = words[np.arange(len(rows)), offset]
    order = np.argsort(anchor, kind="stable")
    anchors, first = np.unique(anchor[order], return_index=True)
    items = pa.concat_arrays([*merged["item_list"].chunks, pa.array([], pa.list_(pa.string()))])
    return Windows(anchors, np.append(first, len(rows)), offset[order], length[order], words[order],
                   items.take(pa.array(order)))


def _occurrences(windows: Windows, hashes: np.ndarray,
                 bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every occurrence in the texts that ``bounds`` cuts."""
    if not len(windows.anchors) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(windows.anchors, hashes), len(windows.anchors) - 1)
    at = np.flatnonzero(windows.anchors[place] == hashes)
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    text_start = np.repeat(bounds[:-1], np.diff(bounds))
    possible = np.cumsum(np.diff(windows.bounds)[place[at]])
    starts, numbers = [], []
    for at in np.split(at, np.flatnonzero(np.diff(possible // COMPARED)) + 1):
        low, high = windows.bounds[place[at]], windows.bounds[place[at] + 1]
        many = high - low
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        number, word = np.repeat(low, many) + within, np.repeat(at, many)
        start = word - windows.offset[number]
        fits = (start >= text_start[word]) & (start + windows.length[number] <= text_end[word])
        number, start = number[fits], start[fits]
        for i in range(windows.words.shape[1]):
            place_i = np.minimum(start + i, len(hashes) - 1)
            same = (i >= windows.length[number]) | (hashes[place_i] == windows.words[number, i])
            number, start = number[same], start[same]
        starts.append(start)
        numbers.append(number)
    return np.concatenate(starts), np.concatenate(numbers)


def _count_words(docs: DataFrame, text_col: str, wanted: np.ndarray) -> np.ndarray:
    """How often all documents use each of the ``wanted`` words (sorted hashes)."""
    counts = np.zeros(len(wanted), np.int64)
    if not len(wanted):
        return counts
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for piece in byte_slices(batch.column(0)):
                hashes = words_of(piece, IS_ALPHANUMERIC).hashes
                place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                total += np.bincount(place[words[place] == hashes], minlength=len(words))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "n"])

    rows = docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word").sum("n")
    found = rows.toDF("word", "n").toArrow()
    counts[found["word"].to_numpy()] = found["n"].to_numpy()
    return counts


def _item_lists(windows: Windows, found: list[np.ndarray], known: pa.Array | None) -> pa.ListArray:
    """For each document the sorted ids of the items that have the windows ``found`` in it, or
    that are ``known`` to be in it."""
    none = pa.array([], pa.string())
    lists = []
    for i, numbers in enumerate(found):
        ids = windows.items.take(pa.array(np.unique(numbers))).flatten() if len(numbers) else none
        if known is not None:
            ids = pa.concat_arrays([ids, pa.array(known[i].as_py(), pa.string())])
        ids = ids.drop_null().unique()
        lists.append(ids.take(pc.sort_indices(ids)) if len(ids) else none)
    ends = np.cumsum([0, *map(len, lists)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays([none, *lists]))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      window_words: int = 13, min_percent: int = 5) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, lower-cased.
    ``n_hit`` counts the document's words inside any occurrence of a benchmark window (an item
    with fewer words is one window); ``items`` lists the ids of the items found, sorted as
    text. A document is contaminated if at least ``min_percent`` of a hundred of its words are hit. A null
    text has no words; an item without an id marks words but is not listed.
    """
    spark = docs.sparkSession
    fields = [StructField("n_words", LongType()),
              StructField("n_hit", LongType()),
              StructField("__hits", ArrayType(LongType())),
              StructField("items", ArrayType(StringType()))]
    windows = stored(_item_windows(benchmark, item_col, item_text_col, window_words), "windows")
    n_blocks = max(1, math.ceil(windows.count() / BLOCK_WINDOWS))
    result = docs
    for number in range(n_blocks):
        block = windows.where(F.pmod(F.xxhash64("words", "item"), F.lit(n_blocks)) == number)
        shared = spark.sparkContext.broadcast(_indexed(block.toArrow(), docs, text_col, window_words))

        def match(batch: pa.RecordBatch, shared=shared, more=number > 0) -> list[pa.Array]:
            windows = shared.value
            n_words, hits, found = [], [], []
            for piece in byte_slices(batch[text_col]):
                words = words_of(piece, IS_ALPHANUMERIC)
                start, window = _occurrences(windows, words.hashes, words.bounds)
                order = np.argsort(start, kind="stable")
                start, window = start[order], window[order]
                cuts = np.searchsorted(start, words.bounds)
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    n_words.append(int(words.bounds[i + 1] - words.bounds[i]))
                    first = start[a:b] - words.bounds[i]
                    hits.append(_merged(first, first + windows.length[window[a:b]]))
                    found.append(window[a:b])
            if more:
                for i, old in enumerate(batch["__hits"].to_pylist()):
                    both = np.array(old + hits[i], np.int64).reshape(-1, 2)
                    both = both[np.argsort(both[:, 0], kind="stable")]
                    hits[i] = _merged(both[:, 0], both[:, 1])
            n_hit = [sum(x[1::2]) - sum(x[::2]) for x in hits]
            return [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                    pa.array(hits, pa.list_(pa.int64())),
                    _item_lists(windows, found, batch["items"] if more else None)]

        if number:
            result = stored(result, "overlap")
        result = with_columns(result, fields, match, most_rows=BATCH_ROWS)

    hit = (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * min_percent)
    return without(result, ["__hits", "contaminated"]).withColumn("contaminated", hit)


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """The union of ranges given in order of their starts, as start, end, start, end ..."""
    if not len(starts):
        return []
    reach = np.maximum.accumulate(ends)
    cut = np.flatnonzero(starts[1:] > reach[:-1]) + 1
    return np.stack([starts[np.append(0, cut)], reach[np.append(cut - 1, len(ends) - 1)]],
                    axis=1).ravel().tolist()
