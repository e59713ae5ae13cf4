"""Basket mining: frequent product sets, co-purchase counts and association rules.

Orders are gathered into baskets and stored once. Pairs are listed basket by basket, after products
sold in too few orders are dropped, and counted by Spark. Larger sets can only be frequent if all
their pairs are; they are counted on baskets turned into bits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.operators.joins import broadcast_if_small
from basketlake.sources.tables import stored_once

#: Room for the bits of the baskets that are looked at together, one for each basket and product.
_BITS_AT_ONCE = 1 << 26
_SETS_AT_ONCE = 1024


def baskets(fact: DataFrame) -> DataFrame:
    """One row per order: its distinct product ids, ascending."""
    return fact.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def _sold(stored: DataFrame, min_orders: int) -> DataFrame:
    """``product_id`` and ``sold``, the baskets that hold it, if they are at least ``min_orders``."""
    return (stored.select(F.explode("items").alias("product_id")).groupBy("product_id")
            .agg(F.count("*").alias("sold")).where(F.col("sold") >= min_orders))


def _counted_pairs(stored: DataFrame, min_orders: int, min_sold: int | None = None) -> DataFrame:
    """Product pairs in at least ``min_orders`` baskets, with the baskets of the pair and of
    each product. A pair is never more frequent than its rarer product, so only products that can
    still be part of a result are paired: those in ``min_sold`` baskets or more."""
    sold = broadcast_if_small(_sold(stored, min_sold or min_orders).persist())
    of = {x: sold.select(F.col("product_id").alias(f"product_{x}"), F.col("sold").alias(f"sold_{x}"))
          for x in "ab"}
    later = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs = (stored.select("items", F.posexplode("items").alias("place", "product_a"))
             .join(of["a"].select("product_a"), "product_a", "left_semi")
             .select("product_a", F.explode(later).alias("product_b"))
             .join(of["b"].select("product_b"), "product_b", "left_semi")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
             .where(F.col("orders") >= min_orders))
    return pairs.join(of["a"], "product_a").join(of["b"], "product_b")


def counted_pairs(fact: DataFrame, min_orders: int, min_sold: int | None = None) -> DataFrame:
    """Product pairs in at least ``min_orders`` orders, of products in at least ``min_sold`` orders (or
    as many), with the orders of the pair and of each product."""
    return _counted_pairs(baskets(fact).select("items").persist(), min_orders, min_sold)


def _larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets of one more product all of whose parts are in ``sets``; everything ascends."""
    known = set(sets)
    return [(*a, b[-1]) for _, alike in groupby(sets, key=lambda s: s[:-1]) for a, b in combinations(alike, 2)
            if all((*a[:i], *a[i + 1:], b[-1]) in known for i in range(len(a) - 1))]


def _count_sets(ids: np.ndarray, sets: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the baskets that hold each of ``sets``, given by places in the ascending ``ids``."""
    step = max(64, _BITS_AT_ONCE // len(ids))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(sets), np.int64)
        for batch in batches:
            for start in range(0, len(batch), step):
                items = batch["items"].slice(start, step)
                basket = np.repeat(np.arange(len(items)), items.value_lengths().to_numpy())
                product = items.flatten().to_numpy()
                place = np.minimum(np.searchsorted(ids, product), len(ids) - 1)
                wanted = ids[place] == product
                held = np.zeros((len(ids), -(-len(items) // 64) * 64), bool)
                held[place[wanted], basket[wanted]] = True
                bits = np.packbits(held, axis=1).view(np.uint64)
                for first in range(0, len(sets), _SETS_AT_ONCE):
                    some = sets[first:first + _SETS_AT_ONCE]
                    both = bits[some[:, 0]]
                    for column in some.T[1:]:
                        both &= bits[column]
                    totals[first:first + _SETS_AT_ONCE] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sets))), pa.array(totals)], names=["place", "freq"])

    return count


def frequent_itemsets(fact: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every product set in at least ``min_support`` of baskets, with its basket count.

    The sets found pass through the driver, the baskets do not. A share of all baskets holds about
    as many sets however many baskets there are.
    """
    stored = stored_once(baskets(fact).select("items"))
    need = max(1, math.ceil(min_support * stored.count() - 1e-9))
    found = [((r.product_id,), r.sold) for r in _sold(stored, need).collect()]
    level = sorted(((r.product_a, r.product_b), r.orders) for r in _counted_pairs(stored, need).collect())
    ids = np.array(sorted({product for pair, _ in level for product in pair}), np.int64)
    while level:
        found += level
        wanted = _larger_sets([items for items, _ in level])
        if not wanted:
            break
        counts = (stored.where(F.size("items") >= len(wanted[0]))
                  .mapInArrow(_count_sets(ids, np.searchsorted(ids, np.array(wanted))), "place long, freq long")
                  .groupBy("place").agg(F.sum("freq").alias("freq")).where(F.col("freq") >= need))
        level = sorted((wanted[r.place], r.freq) for r in counts.collect())
    return fact.sparkSession.createDataFrame([(list(items), n) for items, n in found],
                                             "items array<bigint>, freq bigint")


def product_pair_counts(fact: DataFrame, min_orders: int = 50) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` orders."""
    return _counted_pairs(stored_once(baskets(fact).select("items")), min_orders).select(
        F.col("product_a").cast("bigint").alias("product_a"),
        F.col("product_b").cast("bigint").alias("product_b"), "orders")


def association_rules(fact: DataFrame, min_orders: int = 50,
                      min_confidence: float = 0.1) -> DataFrame:
    """Single-product rules A -> C held by at least ``min_orders`` baskets, with
    support, confidence and lift over all baskets."""
    stored = stored_once(baskets(fact).select("items"))
    total = F.lit(float(max(1, stored.count())))
    pairs = _counted_pairs(stored, min_orders)
    rules = pairs.select(F.explode(F.array(*(
        F.struct(F.col(f"product_{x}").cast("bigint").alias("antecedent"),
                 F.col(f"product_{y}").cast("bigint").alias("consequent"),
                 (F.col("orders") / total).alias("support"),
                 (F.col("orders") / F.col(f"sold_{x}")).alias("confidence"),
                 (F.col("orders") * total / (F.col("sold_a") * F.col("sold_b"))).alias("lift"))
        for x, y in ("ab", "ba")))).alias("rule")).select("rule.*")
    return rules.where(F.col("confidence") >= min_confidence)
