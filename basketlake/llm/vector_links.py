"""Find the vectors of each label that point in nearly the same direction.

1. Equal vectors are merged, with a count.
2. A filter is a cap of the sphere around one of many fixed directions. A direction joins two
   shorter ones from random codes, so the filters that hold a vector are listed from the best short
   directions without looking at the others (list decoding). Similar vectors share filters.
3. Vectors within half the greatest angle of the first vector of a shared filter form a cluster
   around it. Its members are all linked with each other, so a large group of near copies costs no
   more than its size.
4. Clusters that share a filter are compared by their centres and radii, members with
   centres where that leaves doubt, and single vectors last, in blocks. Every link rests
   on exact cosines; pairs are counted, not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import acos, ceil, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from basketlake.llm.components import connected_components
from basketlake.llm.stored import stored

#: Expected number of filters that two vectors at the least cosine share.
SHARED_FILTERS = 12
#: Codes of two short directions each. Many small codes miss fewer pairs than few large ones.
CODES = 64
#: Expected number of unrelated vectors in a filter.
STRANGERS = 0.5
#: Sides of random planes kept of each vector, to rule out unlike vectors early.
SIDES = 128
BLOCK = 256
_ROUNDING = 1e-7


def _unit_rows(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The positions of the vectors of each length, and the vectors themselves with length 1."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        rows = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
        rows = rows.reshape(-1, size).astype(np.float64)
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        yield at, rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cap_share(size: int, height: float) -> float:
    """The share of the sphere in ``size`` dimensions that lies above ``height`` along an axis."""
    grid = np.linspace(-1, 1, 200_001)
    density = (1 - grid ** 2) ** ((size - 3) / 2)
    return float(density[grid >= height].sum() / density.sum())


class FilterCode:
    """Filters for vectors of ``size`` dimensions, ``most`` of which carry the same label."""

    def __init__(self, size: int, cosine: float, most: int):
        self._size, size = size, max(size, 16)
        share = min(1e-3, STRANGERS / max(most, 1))
        low, high = 0.0, 1.0
        while high - low > 1e-4:
            middle = (low + high) / 2
            low, high = (middle, high) if _cap_share(size, middle) > share else (low, middle)
        self._height = high * sqrt(2)
        both = _cap_share(size - 1, (1 - cosine) * high / sqrt((1 - cosine ** 2) * (1 - high ** 2)))
        self.width = ceil(sqrt(SHARED_FILTERS / (share * both * CODES)))
        rng = np.random.default_rng(size)
        parts = []
        for _ in range(CODES):
            axes = np.linalg.qr(rng.normal(size=(size, size)))[0]
            for half in np.array_split(axes, 2, axis=1):
                short = rng.normal(size=(half.shape[1], self.width))
                parts.append(half @ (short / np.linalg.norm(short, axis=0)))
        self._directions = np.concatenate(parts, axis=1)[:self._size]
        self._planes = rng.normal(size=(size, SIDES))[:self._size]

    def filters(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and number of each filter that holds one of ``rows``, unit vectors."""
        owners, numbers = [], []
        parts = (rows @ self._directions).reshape(len(rows), CODES, 2, self.width)
        for code in range(CODES):
            first, second = parts[:, code, 0], parts[:, code, 1]
            row, i = np.nonzero(first >= self._height - second.max(axis=1, keepdims=True))
            hit, j = np.nonzero(second[row] >= self._height - first[row, i][:, None])
            owners.append(row[hit])
            numbers.append((code * self.width + i[hit]) * self.width + j)
        return np.concatenate(owners), np.concatenate(numbers)

    def sides(self, rows: np.ndarray) -> np.ndarray:
        """On which side of each random plane the rows lie, as two integers for each."""
        return np.packbits(rows @ self._planes > 0, axis=1).view(np.int64)


@lru_cache(maxsize=4)
def filter_code(size: int, cosine: float, most: int) -> FilterCode:
    """One code for each Python worker and size."""
    return FilterCode(size, cosine, most)


def _coded(vectors: DataFrame, cosine: float) -> DataFrame:
    """``vectors`` with their ``sides`` and the numbers of their ``filters``."""
    most = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    names = vectors.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BLOCK):
                batch = whole.slice(start, BLOCK)
                for at, rows in _unit_rows(batch["vector"]):
                    code = filter_code(rows.shape[1], cosine, most)
                    owner, number = code.filters(rows)
                    order = np.argsort(owner, kind="stable")
                    ends = np.searchsorted(owner[order], np.arange(len(rows) + 1))
                    sides = code.sides(rows)
                    some = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays([
                        *[some[name] for name in names], pa.array(sides[:, 0]), pa.array(sides[:, 1]),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(number[order]))],
                        [*names, "low", "high", "filters"])

    schema = StructType([*vectors.schema.fields]).add("low", "long").add("high", "long")
    return stored(vectors.mapInArrow(encode, schema.add("filters", ArrayType(LongType()))), "filters")


def _angles(pairs: DataFrame, vectors: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` of vector numbers in the columns ``a`` and ``b``, with the ``angle`` between them."""
    names = pairs.columns
    for column, vector in ((a, "left"), (b, "right")):
        pairs = pairs.join(vectors.select(F.col("number").alias(column),
                                          F.col("vector").alias(vector)), column)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angle = np.zeros(len(batch))
            for (at, left), (_, right) in zip(_unit_rows(batch["left"]), _unit_rows(batch["right"]),
                                              strict=True):
                angle[at] = np.arccos(np.clip((left * right).sum(axis=1), -1, 1))
            yield pa.RecordBatch.from_arrays([*[batch[n] for n in names], pa.array(angle)],
                                             [*names, "angle"])

    schema = StructType([pairs.schema[n] for n in names]).add("angle", "double")
    return stored(pairs.select(*names, "left", "right").mapInArrow(measure, schema), "angles")


def _may_lie_within(angle: Column, a: str, b: str) -> Column:
    """False if the sides of two vectors differ too often for an angle of at most ``angle``; wrong
    with a probability of about one in a billion."""
    share = F.least(angle / pi, F.lit(1.0))
    differ = sum(F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in ("low", "high"))
    return differ <= SIDES * share + 6 * F.sqrt(SIDES * share * (1 - share))


def _linked_in_blocks(pairs: DataFrame, members: DataFrame, vectors: DataFrame,
                      cosine: float) -> DataFrame:
    """``number``, ``cluster``, ``other`` and ``links``: how many vectors of the cluster ``other`` have at
    least the cosine with vector ``number``, for each of ``pairs``. The members of ``other`` are read in
    blocks of about ``BLOCK``."""
    wanted = members.join(pairs.select(F.col("other").alias("cluster")).distinct(), "cluster")
    sizes = wanted.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = (wanted.join(sizes, "cluster").join(vectors.select("number", "vector"), "number")
              .groupBy(F.col("cluster").alias("other"), F.pmod(F.xxhash64("number"), "blocks"))
              .agg(F.collect_list("vector").alias("block"), F.collect_list("copies").alias("copies"))
              .select("other", "block", "copies"))
    pairs = (pairs.select("number", "cluster", "other").join(vectors.select("number", "vector"), "number")
             .join(blocks, "other"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.zeros(len(batch), np.int64)
            for at, rows in _unit_rows(batch["vector"]):
                for i, row in zip(at, rows, strict=True):
                    [(_, block)] = _unit_rows(batch["block"][i].values)
                    links[i] = batch["copies"][i].values.to_numpy()[block @ row >= cosine].sum()
            yield pa.RecordBatch.from_arrays(
                [batch["number"], batch["cluster"], batch["other"], pa.array(links)],
                ["number", "cluster", "other", "links"])

    return pairs.mapInArrow(count, "number long, cluster long, other long, links long")


def similar_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", cosine: float = 0.93) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two vectors are linked if they have the same label, the same length and at least the given
    cosine. ``n_links`` counts the other rows linked directly; a component is everything reachable and
    named by its smallest id, whose row is the one kept. A null label or id and a vector that is
    null, empty, zero or holds a null or non-finite value link with nothing. Repeated rows are linked
    with each other. No false links are made; about one in 200 pairs at exactly the given cosine is
    missed, and hardly any of the closer ones.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                       F.col(vector_col).alias("vector"))
    sound = (F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    merged = (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
              .groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    vectors = _coded(stored(merged.withColumn("number", F.monotonically_increasing_id()),
                            "distinct-vectors"), cosine)
    widest = acos(cosine)

    # Clusters around the first vector of a filter.
    sketch = F.struct("number", "low", "high")
    filters = vectors.select("label", F.size("vector").alias("dims"), sketch.alias("own"),
                             F.explode("filters").alias("filter"))
    filters = filters.select(F.xxhash64("label", "dims", "filter").alias("filter"), "own")
    heads = filters.groupBy("filter").agg(F.min("own").alias("head"), F.count("*").alias("n"))
    filters = stored(filters.join(heads.where("n > 1").drop("n"), "filter"), "shared-filters")
    close = (filters.where(F.col("own.number") != F.col("head.number"))
             .where(_may_lie_within(F.lit(widest / 2), "own", "head"))
             .select(F.col("own.number").alias("number"), F.col("head.number").alias("centre")).distinct())
    close = (_angles(close, vectors, "number", "centre").where(F.col("angle") < widest / 2 - _ROUNDING)
             .groupBy("number").agg(F.min(F.struct("centre", "angle")).alias("near")))
    members = stored(vectors.join(close, "number", "left").select(
        "number", "id", "copies", F.coalesce("near.centre", "number").alias("cluster"),
        F.coalesce("near.angle", F.lit(0.0)).alias("angle")), "clusters")
    clusters = members.groupBy("cluster").agg(
        F.sum("copies").alias("size"), F.max("angle").alias("radius"), F.min("id").alias("id"))
    clusters = stored(clusters.join(vectors.select(F.col("number").alias("cluster"), "low", "high"),
                                    "cluster"), "cluster-sizes")

    # Pairs of clusters that share a filter.
    placed = (filters.select("filter", F.col("own.number").alias("number"))
              .join(members.select("number", "cluster"), "number").select("filter", "cluster").distinct()
              .join(clusters.drop("id"), "cluster"))
    placed = placed.select("filter", F.struct("cluster", "size", "radius", "low", "high").alias("a"))
    reach = F.lit(widest) + F.col("a.radius") + F.col("b.radius")
    pairs = (placed.join(placed.withColumnRenamed("a", "b"), "filter")
             .where((F.col("a.cluster") < F.col("b.cluster")) & _may_lie_within(reach, "a", "b"))
             .select(F.col("a.cluster").alias("cluster"), F.col("b.cluster").alias("other"),
                     *[F.col(f"{x}.{c}").alias(f"{x}_{c}") for x in "ab" for c in ("size", "radius")])
             .distinct())
    pairs = _angles(pairs, vectors, "cluster", "other")
    radii = F.col("a_radius") + F.col("b_radius")
    linked = F.col("angle") + radii < widest - _ROUNDING
    possible = F.col("angle") - radii < widest + _ROUNDING
    swapped = pairs.select(F.col("other").alias("cluster"), F.col("cluster").alias("other"),
                           F.col("b_size").alias("a_size"), F.col("b_radius").alias("a_radius"),
                           F.col("a_size").alias("b_size"), F.col("a_radius").alias("b_radius"), "angle")
    pairs = pairs.union(swapped)
    whole = pairs.where(linked)

    # Members against the centre of the other cluster, then against its members.
    doubtful = (members.select("number", "cluster")
                .join(pairs.where(possible & ~linked).drop("angle", "a_size", "a_radius"), "cluster"))
    doubtful = _angles(doubtful, vectors, "number", "other")
    linked = F.col("angle") + F.col("b_radius") < widest - _ROUNDING
    possible = F.col("angle") - F.col("b_radius") < widest + _ROUNDING
    single = stored(doubtful.where(linked).select("number", "cluster", "other", F.col("b_size").alias("links"))
                    .union(_linked_in_blocks(doubtful.where(possible & ~linked), members, vectors, cosine)
                           .where("links > 0")), "single-links")

    links = whole.select("cluster", "other").union(single.select("cluster", "other")).distinct()
    component = connected_components(links.select(F.col("cluster").alias("a"), F.col("other").alias("b")))
    named = stored(clusters.join(component, clusters["cluster"] == component["node"], "left").select(
        "cluster", "size", "id", F.coalesce("component", "cluster").alias("component")), "components")
    named = named.drop("id").join(named.groupBy("component").agg(F.min("id").alias("component_id")),
                                  "component")
    facts = (members.select("number", "cluster").join(named.drop("component"), "cluster")
             .join(whole.groupBy("cluster").agg(F.sum("b_size").alias("near")), "cluster", "left")
             .join(single.groupBy("number").agg(F.sum("links").alias("some")), "number", "left")
             .select("number", "component_id", (F.col("size") - 1 + F.coalesce("near", F.lit(0))
                                                + F.coalesce("some", F.lit(0))).alias("n_links")))
    facts = facts.join(vectors.select("number", "label", "vector"), "number").drop("number")
    return (rows.withColumn("known", F.col("id").isNotNull())
            .join(facts.withColumn("known", F.lit(True)), ["label", "vector", "known"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
