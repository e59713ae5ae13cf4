"""Approximate and thresholded figures for fast reach and distribution reports.

Distinct counts use HyperLogLog++ sketches merged across map tasks; quantiles use
Spark's Greenwald-Khanna summaries, whose answers are values present in the input
with a bounded rank error. Both keep a fixed amount of memory per group however
many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: about 3 KB per group.
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile summaries: rank error at most 1/10,000 of the rows.
QUANTILE_ACCURACY = 10_000
BASKET_QUANTILES = (0.5, 0.75, 0.9, 0.99)


def approx_distinct_users_per_product(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return fact.groupBy("product_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_estimate"))


def approx_basket_size_quantiles(baskets: DataFrame,
                                 probabilities: tuple[float, ...] = BASKET_QUANTILES) -> DataFrame:
    q = F.percentile_approx("item_count", list(probabilities), QUANTILE_ACCURACY)
    ps = F.array(*[F.lit(p) for p in probabilities])
    return (baskets.agg(q.alias("q"))
                   .select(F.inline(F.arrays_zip(ps.alias("p"), F.col("q").alias("item_count"))))
                   .select(F.col("p").cast("double").alias("p"),
                           F.col("item_count").cast("bigint").alias("item_count")))


def approx_gap_quantiles_by_department(fact: DataFrame) -> DataFrame:
    """Median and 90th percentile of the gap before the order, over the lines of
    non-first orders; the fact must carry the order's gap and first-order flag."""
    q = F.percentile_approx("days_since_prior_order", [0.5, 0.9], QUANTILE_ACCURACY)
    return (fact.filter(F.col("is_first_order") == 0)
                .groupBy("department_name").agg(q.alias("q"))
                .select("department_name", F.col("q")[0].alias("gap_p50"),
                        F.col("q")[1].alias("gap_p90")))


def heavy_hitter_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all lines, with their line count.

    Counts are exact: a grouped count keeps one counter per product and map task
    (partial aggregation, spilling if needed), so no product needs a sketch. The
    total is the sum of the per-product counts, taken as one scalar.
    """
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    counts = counts.persist()
    total = counts.agg(F.sum("lines_estimate")).first()[0] or 0
    return counts.filter(F.col("lines_estimate") >= F.lit(min_share * total))
