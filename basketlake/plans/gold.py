"""Gold layer: the denormalised order-line fact and the four headline aggregates.

Plan shape of the fact: the small dimensions (departments, aisles) are joined to
products first, giving one product dimension row per sellable product. Lines meet
orders in one shuffle on ``order_id``, while they still hold only numbers. The product
dimension is joined last, so that its names are never shuffled; it is broadcast when
it is measured as small, so the large order-line side never shuffles on the skewed
product key either (one product may hold a tenth of all lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.operators.joins import broadcast_if_small, join_orders
from basketlake.plans.silver import SILVER_CTES
from basketlake.schemas import ORDER_FACT

FACT_COLUMNS = [f.name for f in ORDER_FACT.fields]


def product_dimension(products: DataFrame, departments: DataFrame,
                      aisles: DataFrame) -> DataFrame:
    """Products whose department and aisle both exist, with their names.

    Departments and aisles are a few hundred rows; Spark broadcasts them from its
    own size estimates (or at run time, once adaptive execution has measured them).
    """
    return (products.select("product_id", "product_name", "department_id", "aisle_id")
            .join(departments, on="department_id", how="inner")
            .join(aisles, on="aisle_id", how="inner")
            .select("product_id", "product_name", "department_name", "aisle_name"))


def order_fact(items: DataFrame, orders: DataFrame, products: DataFrame,
               departments: DataFrame, aisles: DataFrame,
               order_cols: tuple[str, ...] = (), item_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per silver order line that reaches an order, a product, and that
    product's department and aisle; everything else is dropped.

    ``order_cols`` and ``item_cols`` carry further silver columns (such as
    ``is_first_order`` or ``cart_position``) through the same joins, for analyses
    that would otherwise join the fact back to silver on its keys.
    """
    dim = broadcast_if_small(product_dimension(products, departments, aisles).persist())
    lines = items.select("order_id", "product_id", "reordered", *item_cols)
    heads = orders.select("order_id", "user_id", "hour_of_day", "day_of_week", "day_name",
                          *order_cols)
    return (join_orders(lines, heads).join(dim, "product_id", "inner")
            .select(*FACT_COLUMNS, *order_cols, *item_cols))


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The lines in which two versions of the fact differ, nulls being equal: ``change`` is
    ``insert``, ``delete`` or ``update``, the other columns are the new line's (a deleted
    line's old ones)."""
    line = F.struct(*FACT_COLUMNS)
    keys = ["order_id", "product_id"]
    both = (old.select(*keys, line.alias("was"))
            .join(new.select(*keys, line.alias("now")), keys, "full_outer")
            .where(~F.col("was").eqNullSafe(F.col("now"))))
    change = (F.when(F.col("was").isNull(), "insert").when(F.col("now").isNull(), "delete")
              .otherwise("update"))
    return both.select(change.alias("change"), F.coalesce("now", "was").alias("line")).select(
        "line.order_id", "line.product_id", "change",
        *[f"line.{c}" for c in FACT_COLUMNS if c not in keys])


def touched_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The lines whose order or product is among the given ids, each of which is there once. Ids that
    are few are broadcast, so the lines stay where they are."""
    orders, products = (broadcast_if_small(ids) for ids in (orders.select("order_id"), products.select("product_id")))
    marked = (lines.join(orders.withColumn("in_orders", F.lit(True)), "order_id", "left")
              .join(products.withColumn("in_products", F.lit(True)), "product_id", "left"))
    return marked.where("in_orders OR in_products").select(*lines.columns)


def apply_changes(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """The fact after the lines of :func:`fact_changes` have been brought in."""
    changed = broadcast_if_small(changes.select("order_id", "product_id"))
    kept = fact.join(changed, ["order_id", "product_id"], "left_anti")
    return kept.select(*FACT_COLUMNS).unionByName(
        changes.where("change <> 'delete'").select(*FACT_COLUMNS))


def product_sales(fact: DataFrame) -> DataFrame:
    """Best sellers: order lines per product and the share that were reorders
    (mean of the flag over non-null values)."""
    return fact.groupBy("product_id", "product_name").agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.avg("reordered").alias("reorder_rate"))


def demand_by_time(fact: DataFrame) -> DataFrame:
    """Peak hours: order lines (not orders) per hour of day and weekday."""
    return fact.groupBy("hour_of_day", "day_of_week").agg(F.count(F.lit(1)).alias("item_count"))


def basket_sizes(fact: DataFrame) -> DataFrame:
    """Basket size: fact lines per order."""
    return fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))


def user_order_counts(fact: DataFrame) -> DataFrame:
    """Purchase frequency: distinct orders per shopper (null shopper is one group)."""
    return fact.groupBy("user_id").agg(F.count_distinct("order_id").alias("total_orders"))


#: The reports that are rebuilt with the fact.
AGGREGATES = {
    "product_sales": product_sales,
    "demand_by_time": demand_by_time,
    "basket_sizes": basket_sizes,
    "user_order_counts": user_order_counts,
}


# Reference SQL (DuckDB) over the bronze tables.
ORDER_FACT_CTES = SILVER_CTES + """,
order_fact AS (
  SELECT i.order_id, o.user_id, i.product_id, p.product_name, d.department_name,
         a.aisle_name, o.hour_of_day, o.day_of_week, o.day_name, i.reordered
  FROM silver_order_items i
  JOIN silver_orders o ON o.order_id = i.order_id
  JOIN silver_products p ON p.product_id = i.product_id
  JOIN silver_departments d ON d.department_id = p.department_id
  JOIN silver_aisles a ON a.aisle_id = p.aisle_id)"""

ORDER_FACT_SQL = f"WITH {ORDER_FACT_CTES} SELECT * FROM order_fact"

PRODUCT_SALES_SQL = f"""WITH {ORDER_FACT_CTES}
SELECT product_id, product_name, count(*)::BIGINT AS total_sales,
       avg(reordered)::DOUBLE AS reorder_rate
FROM order_fact GROUP BY product_id, product_name"""

DEMAND_BY_TIME_SQL = f"""WITH {ORDER_FACT_CTES}
SELECT hour_of_day, day_of_week, count(*)::BIGINT AS item_count
FROM order_fact GROUP BY hour_of_day, day_of_week"""

BASKET_SIZES_SQL = f"""WITH {ORDER_FACT_CTES}
SELECT order_id, count(*)::BIGINT AS item_count FROM order_fact GROUP BY order_id"""

USER_ORDER_COUNTS_SQL = f"""WITH {ORDER_FACT_CTES}
SELECT user_id, count(DISTINCT order_id)::BIGINT AS total_orders
FROM order_fact GROUP BY user_id"""
