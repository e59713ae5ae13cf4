"""Products that can stand in for each other, learned from till receipts.

Substitutes are seldom bought together, but with the same other products. So a product is described
by the company it keeps: how much more often than by chance each other product is on its receipts
(the logarithm of the lift, nothing below chance). Each of these companions has a fixed random
direction, and a product's vector is their weighted sum. The cosine of two such vectors is close to
that of the full descriptions, while their size does not grow with the catalogue.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.operators.factor_ranking import best_products
from basketlake.plans.mining import counted_pairs
from basketlake.session import work_root

#: Multiple of 64. The cosine is off by about one over its root.
DIMENSIONS = 1024
_COMPANIONS_AT_ONCE = 4096
#: Products whose vectors pass through the driver together, about 270 MB, to every Python worker.
_ROUND_PRODUCTS = 1 << 15


def directions(products: np.ndarray) -> np.ndarray:
    """A fixed row of random signs for each product id."""
    seeds = products.astype(np.uint64)[:, None] + np.arange(DIMENSIONS // 64, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        seeds = (seeds ^ (seeds >> np.uint64(shift))) * np.uint64(factor)
    return np.unpackbits(seeds.view(np.uint8), axis=1).astype(np.float64) * 2 - 1


def _vector(company: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(DIMENSIONS)
    for start in range(0, len(company), _COMPANIONS_AT_ONCE):
        some = company.iloc[start:start + _COMPANIONS_AT_ONCE]
        total += some["weight"].to_numpy() @ directions(some["companion"].to_numpy())
    length = np.linalg.norm(total)
    return pd.DataFrame({"product_id": company["product_id"].iloc[:1],
                         "vector": [total / length if length else total]})


def product_vectors(receipts: DataFrame, min_receipts: int = 20) -> DataFrame:
    """``product_id`` and ``vector`` (of length 1, or 0 for a product that is never bought more often than
    by chance with any other) of each product on at least ``min_receipts`` receipts.

    ``receipts`` has a row for each ``receipt_id`` and ``product_id``; rows with a null and repeated rows
    add nothing.
    """
    lines = (receipts.where("receipt_id IS NOT NULL AND product_id IS NOT NULL")
             .select(F.col("receipt_id").alias("order_id"), F.col("product_id").cast("long")).distinct())
    total = lines.select("order_id").distinct().count()
    pairs = counted_pairs(lines, 1, min_receipts)
    weight = F.greatest(F.lit(0.0), F.log(F.col("orders") * float(total) / F.col("sold_a") / F.col("sold_b")))
    both = F.array(*[F.struct(F.col(f"product_{x}").alias("product_id"), F.col(f"product_{y}").alias("companion"),
                              "weight") for x, y in ("ab", "ba")])
    company = pairs.withColumn("weight", weight).select(F.inline(both))
    sold = (lines.groupBy("product_id").count().where(F.col("count") >= min_receipts)
            .select("product_id", F.col("product_id").alias("companion"), F.lit(0.0).alias("weight")))
    return company.where("weight > 0").union(sold).groupBy("product_id").applyInPandas(
        _vector, "product_id long, vector array<double>")


def product_substitutes(receipts: DataFrame, min_receipts: int = 20, k: int = 5) -> DataFrame:
    """The ``k`` other products whose vectors lie closest to each product's, by cosine; of equal ones
    the smaller id comes first."""
    work_root(receipts.sparkSession)
    vectors = product_vectors(receipts, min_receipts).checkpoint()
    near = best_products(vectors.select(F.col("product_id").alias("user_id"), F.col("vector").alias("tastes")),
                         vectors.select("product_id", F.col("vector").alias("traits")), k + 1, _ROUND_PRODUCTS)
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    return (near.where("user_id <> product_id").withColumn("rank", place).where(F.col("rank") <= k)
            .select(F.col("user_id").alias("product_id"), "rank", F.col("product_id").alias("substitute_id"),
                    F.col("score").cast("double").alias("similarity")))
