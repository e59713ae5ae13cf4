"""Group documents whose sets of word shingles are nearly the same.

1. Each text's set of five-word shingles gets a similarity sketch: shingles are thrown into
   bins in rounds, a bin keeps the smallest value of the first round that reached it, and
   from round ``BINS`` on each round fills one given bin. So every bin fills even for a text of one
   shingle, and the share of equal bins estimates the Jaccard similarity closely.
2. Texts with equal sets are one class from here on.
3. Four bins make a band; classes that agree in a band share a bucket. In each bucket every
   class is compared with one centre only, on full sets, which joins a large group of copies
   without listing its pairs. The centre is the class with the most company in all its buckets: in a
   group of edited copies that is the one closest to the original.
4. Where a bucket still holds several components, its classes outside the largest one look for
   further links. Their shingles are put in order of rarity. Two sets that are near must share one
   of their first, rarest shingles, early enough in both for the rest to make up the overlap; only
   such pairs are compared on full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from basketlake.llm.components import connected_components
from basketlake.llm.stored import stored
from basketlake.llm.textops import (IS_SPACE, byte_slices, mix, shingle_sets, text_shingle_sets,
                                    words_of)

BINS, ROWS = 128, 4
#: Counters of the order of rarity, four megabytes in all.
RARITY_SLOTS = 1 << 19
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def similarity_sketches(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` values for each set; two sets agree in a bin with a probability
    equal to their Jaccard similarity. The row of an empty set is meaningless."""
    sketch = np.full(len(sets) * bins, _EMPTY)
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for step in range(2 * bins):
        if not len(items):
            break
        value = mix(items + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        place = (value >> np.uint64(40)) % np.uint64(bins) if step < bins else step - bins
        # The round stands in the upper bits: an earlier round always wins.
        np.minimum.at(sketch, owner * bins + np.asarray(place).astype(np.int64),
                      (value >> np.uint64(9)) | np.uint64(step) << np.uint64(55))
        full = (sketch.reshape(-1, bins) != _EMPTY).all(axis=1)
        if full.any():
            left = ~full[owner]
            items, owner = items[left], owner[left]
    return sketch.reshape(-1, bins)


def _buckets(sketches: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """A 64-bit hash of each band of ``rows`` bins."""
    bands = sketches.reshape(len(sketches), -1, rows)
    value = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(rows):
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return value.astype(np.int64)


def _verified(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Pairs ``(a, b)`` with ``shared`` and ``total``: the sizes of the intersection and of the
    union of their full shingle sets."""
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y))
                     for x, y in zip(text_shingle_sets(batch["text_a"], words),
                                     text_shingle_sets(batch["text_b"], words), strict=True)]
            shared = np.array([s for s, _ in sizes], np.int64)
            both = np.array([n for _, n in sizes], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], pa.array(shared), pa.array(both - shared)],
                ["a", "b", "shared", "total"])

    schema = StructType([*pairs.schema.fields]).add("shared", "long").add("total", "long")
    return stored(pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
                  .mapInArrow(compare, schema), "compared-pairs")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 75) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Two documents are linked if their shingle sets overlap in at least ``percent`` of a hundred
    parts of their union; a component is everything reachable over links, named by its smallest
    id, whose document is the one kept. Texts without words are linked with nothing. Rows with
    the same id count as one document; a null id belongs to no component.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_field = StructField("id", texts.schema["id"].dataType)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in byte_slices(batch["text"]):
                sets = shingle_sets(words_of(piece, ~IS_SPACE), words)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                           for s in sets]
                buckets = _buckets(similarity_sketches(sets))
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(piece.first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(list(buckets), pa.list_(pa.int64()))],
                    ["id", "n_shingles", "same", "buckets"])

    schema = StructType([id_field]).add("n_shingles", "long").add("same", "binary").add(
        "buckets", ArrayType(LongType()))
    sketches = stored(texts.mapInArrow(sketch, schema), "sketches")
    classes = stored(sketches.where("same IS NOT NULL AND id IS NOT NULL").groupBy("same")
                     .agg(F.min("id").alias("id")), "classes")
    members = stored(sketches.select("id", "same", F.explode("buckets").alias("bucket"))
                     .join(classes, ["id", "same"]).select("bucket", "id").distinct(), "buckets")
    crowds = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(crowds, "bucket"), "shared-buckets")
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    centres = members.join(company, "id").groupBy("bucket").agg(
        F.min(F.struct(-F.col("company"), "id"))["id"].alias("centre"))
    members = stored(members.drop("n").join(centres, "bucket"), "centred-buckets")

    near = F.col("shared") * 100 >= F.col("total") * percent
    pairs = members.where("id <> centre").select(F.least("centre", "id").alias("a"),
                                                 F.greatest("centre", "id").alias("b"))
    links = _verified(pairs.distinct(), texts, words).where(near).select("a", "b")
    component = connected_components(links)

    apart = _apart(members, component, texts, words, percent)
    more = _verified(apart, texts, words).where(near).select("a", "b")
    if not more.isEmpty():
        component = connected_components(links.union(more))

    named = classes.join(component, classes["id"] == component["node"], "left").select(
        "same", F.coalesce("component", "id").alias("component"))
    return (sketches.join(named, "same", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _slots(sets: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    return (s % np.uint64(RARITY_SLOTS) for s in sets)


def _rarity(texts: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all texts fall into each of ``RARITY_SLOTS`` slots: a shingle's rarity, at
    a fixed size. Slots that shingles share only make the order of rarity less sharp."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_SLOTS, np.int64)
        for batch in batches:
            for slots in _slots(text_shingle_sets(batch["text"], words)):
                np.add.at(total, slots, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    found = (texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot")
             .agg(F.sum("n").alias("n")).toPandas())
    rarity = np.zeros(RARITY_SLOTS, np.int64)
    rarity[found["slot"]] = found["n"]
    return rarity


def _rarest_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``texts`` (``id``, ``component``, ``odd``, ``text``) as one row for each of the rarest shingles of a text
    that a near text may share first: the ``shingle``, the number ``left`` from it on in the order of
    rarity, and the ``size`` of the whole set."""
    rarity = texts.sparkSession.sparkContext.broadcast(_rarity(texts, words))
    names = ["id", "component", "odd"]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts, sizes, counts = [], [], []
            for shingles in text_shingle_sets(batch["text"], words):
                size = len(shingles)
                order = np.lexsort((shingles, rarity.value[shingles % np.uint64(RARITY_SLOTS)]))
                firsts.append(shingles[order[:size - -(-percent * size // 100) + 1]])
                sizes.append(size)
                counts.append(len(firsts[-1]))
            owner = np.repeat(np.arange(len(batch)), counts)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            size = np.array(sizes, np.int64)[owner]
            some = batch.select(names).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [*some.columns, pa.array(np.concatenate([*firsts, np.zeros(0, np.uint64)]).view(np.int64)),
                 pa.array(size - place), pa.array(size)], [*names, "shingle", "left", "size"])

    schema = StructType([texts.schema[n] for n in names])
    for name in ("shingle", "left", "size"):
        schema = schema.add(name, "long")
    return stored(texts.select(*names, "text").mapInArrow(pick, schema), "rarest-shingles")


def _apart(members: DataFrame, component: DataFrame, texts: DataFrame, words: int,
           percent: int) -> DataFrame:
    """Pairs from buckets with several components that lie in different ones and may still be near."""
    placed = (members.select("bucket", "id").join(component.withColumnRenamed("node", "id"), "id", "left")
              .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = (sizes.groupBy("bucket").agg(F.max_by("component", "n").alias("largest"),
                                         F.count("*").alias("components"))
             .where("components > 1").select("bucket", "largest"))
    searched = placed.join(mixed, "bucket").groupBy("id", "component").agg(
        F.bool_or(F.col("component") != F.col("largest")).alias("odd"))
    shingles = _rarest_shingles(stored(searched.join(texts, "id"), "mixed-texts"), words, percent)
    other = shingles.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("id", "component", "left", "size")))
    enough = ((100 + percent) * F.least("left", "other_left")
              >= percent * (F.col("size") + F.col("other_size")))
    return (shingles.where("odd").join(other, "shingle")
            .where((F.col("component") != F.col("other_component")) & enough)
            .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct())
