"""What each of several quality filters removes, in every order in which they can run.

Which documents a filter removes depends on the filters before it. The set that is left does
not: it depends only on which filters have run. So the documents are first counted by the set of
filters that they fail, one cell for each of 2^k sets. A walk in Gray code then visits every set
of running filters, switching one filter at a time: each cell keeps the number of running
filters that it fails and belongs to the survivors while that number is zero. The survivors of
all sets are stored, and a step of any order is the difference of two of them.

Only counts leave the scan of the documents, so the audit costs one pass and a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letter of the filter that removes repeated texts, and the filters on a text by itself.
REPEATED = "E"
_SPACES = r"[\x20\x09-\x0D]+"
#: What is counted of the documents: all, those of good quality, toxic ones.
COUNTS = ["documents", "good", "toxic"]
STEP_COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
                "shapley"]


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, each true where the text fails.

    A: under 100 words. B: under 80% of the words are distinct. C: over 10% of the characters are
    capital letters A-Z. D: holds one of ``#$%&*|``. Words are runs without white space. A null
    counts as an empty text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _SPACES), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 80 * F.size(words).cast("long"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 10 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``part``, ``failed`` (a bit for each failed filter, A lowest) and the ``COUNTS``.

    ``labels`` has one row for each labelled ``id_col``, with the booleans ``good`` and ``toxic``; null or
    no label counts as false. Filter E fails every document whose text another one with a smaller id
    has; of rows equal in text and id one passes. Equal texts fail the same other filters, so it is
    enough to find each text's first document: what a cell has beyond its first documents failed E.
    A null part is the empty one.
    """
    failed = sum((F.when(fails, 1 << i).otherwise(0)
                  for i, fails in enumerate(text_failures(F.col(text_col)).values())), F.lit(0))
    # Texts end here: only digests and flags are shuffled.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(part_col, F.lit("")).alias("part"),
                        failed.alias("failed"),
                        F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("digest"))
    labels = labels.select(F.col(id_col).alias("id"), *COUNTS[1:])
    flags = [F.coalesce(c, F.lit(False)).cast("long").alias(c) for c in COUNTS[1:]]
    texts = texts.join(labels, "id", "left").select("digest", F.struct(
        "id", "part", "failed", F.lit(1).cast("long").alias(COUNTS[0]), *flags).alias("doc"))
    cell = [F.col("part"), F.col("failed")]
    # One row for each distinct text and cell leaves a map task, however many copies there are.
    grouped = (texts.groupBy("digest", "doc.part", "doc.failed")
               .agg(F.min("doc").alias("first"), *[F.sum(f"doc.{c}").alias(c) for c in COUNTS])
               .groupBy("digest").agg(F.min("first").alias("first"), F.collect_list(
                   F.struct(*cell, *COUNTS)).alias("cells")))
    repeated = 1 << (ord(REPEATED) - ord("A"))
    signed = F.concat(
        F.transform("cells", lambda c: c.withField("failed", c["failed"] + repeated)),
        F.array(F.struct("first.part", "first.failed", *[f"first.{c}" for c in COUNTS]),
                F.struct("first.part", (F.col("first.failed") + repeated).alias("failed"),
                         *[(-F.col(f"first.{c}")).alias(c) for c in COUNTS])))
    return (grouped.select(F.inline(signed)).groupBy("part", "failed")
            .agg(*[F.sum(c).alias(c) for c in COUNTS]))


def survivors(cells: np.ndarray) -> np.ndarray:
    """``cells`` has a row for each set of failed filters; the result has, for each set of running
    filters, the total of the rows that fail none of them."""
    sets = np.arange(len(cells))
    failures = np.zeros(len(cells), np.int64)
    left, running = cells.sum(axis=0), 0
    states = np.empty((len(cells), *left.shape), np.int64)
    states[0] = left
    for step in range(1, len(cells)):
        switched = step & -step
        running ^= switched
        hit = (sets & switched) > 0
        if running & switched:
            left = left - cells[hit & (failures == 0)].sum(axis=0)
            failures += hit
        else:
            failures -= hit
            left = left + cells[hit & (failures == 0)].sum(axis=0)
        states[running] = left
    return states


def _steps(cells: np.ndarray, letters: str) -> tuple[list[str], np.ndarray]:
    """The orders of all filters, and for each order and step the ``STEP_COLUMNS``."""
    states = survivors(cells)
    orders = np.array(list(permutations(range(len(letters)))))
    running = np.cumsum(1 << orders, axis=1)
    before, after = states[running - (1 << orders)], states[running]
    lost = before - after
    fails = states[0, 0] - states[1 << np.arange(len(letters)), 0]
    alone = cells[1 << np.arange(len(letters)), 0]
    removed = lost[:, :, 0]
    total = np.zeros(len(letters), np.int64)
    np.add.at(total, orders, removed)
    return (["".join(letters[i] for i in order) for order in orders],
            np.stack([after[:, :, 0], removed, fails[orders] - removed, alone[orders],
                      lost[:, :, 1], lost[:, :, 2], total[orders]], axis=2))


def filter_steps(counts: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """A row for each part, order of the filters and step, from the result of
    :func:`failure_counts`.

    ``kept``: documents left after the step; ``removed``: by this step; ``redundant``: fail its filter
    but were gone already; ``unique_fails``: fail no other filter; ``good_lost`` and ``toxic_lost``:
    removed here and labelled so; ``shapley``: removed by the filter in total over all orders, at
    whatever step (its Shapley value times the number of orders). Without documents, no rows.
    """
    width, orders = len(letters), factorial(len(letters))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch["part"].to_pylist(), batch["cells"].to_pylist(), strict=True):
                table = np.zeros((1 << width, len(COUNTS)), np.int64)
                for cell in cells:
                    table[cell["failed"]] = [cell[c] for c in COUNTS]
                names, steps = _steps(table, letters)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * orders * width), pa.array(np.repeat(names, width)),
                     pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), orders)),
                     *[pa.array(np.ascontiguousarray(x)) for x in steps.reshape(-1, len(STEP_COLUMNS)).T]],
                    ["part", "filter_order", "step", *STEP_COLUMNS])

    schema = "part string, filter_order string, step int, " + ", ".join(
        f"{name} long" for name in STEP_COLUMNS)
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells"))
    return cells.mapInArrow(walk, schema)
