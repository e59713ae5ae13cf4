"""Analyses over the fact and the silver tables: reorder rates, rankings, rollups,
heatmaps, distributions and per-shopper statistics.

All are grouped aggregates, so Spark combines partial results on the map side before
any shuffle; a hot key (one product in a tenth of all lines, one department with most
of them) reduces to one row per map task. Windows only run over already-aggregated
rows whose count is bounded by the number of groups (products per department, hours,
basket sizes, order numbers), never over raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.operators.joins import broadcast_if_small
from basketlake.plans.gold import ORDER_FACT_CTES
from basketlake.schemas import WEEKDAY_NAMES


def _lines():
    """Row count of a group."""
    return F.count(F.lit(1))


def reorder_rate_by_department(fact: DataFrame) -> DataFrame:
    return fact.groupBy("department_name").agg(
        _lines().alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.avg("reordered").alias("reorder_rate"))


def reorder_rate_by_aisle(fact: DataFrame) -> DataFrame:
    return fact.groupBy("department_name", "aisle_name").agg(
        _lines().alias("lines"), F.avg("reordered").alias("reorder_rate"))


def top_products_per_department(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best sellers of each department by lines, ties at the cut kept
    (rank = 1 + products with strictly more sales)."""
    sales = fact.groupBy("department_name", "product_id", "product_name").agg(
        _lines().alias("sales"))
    w = Window.partitionBy("department_name").orderBy(F.col("sales").desc())
    return (sales.withColumn("rank", F.rank().over(w))
                 .filter(F.col("rank") <= k)
                 .select("department_name", "product_id", "product_name", "sales",
                         F.col("rank").cast("int").alias("rank")))


def sales_rollup(fact: DataFrame) -> DataFrame:
    """Lines and distinct orders by (department, aisle), by department, and overall.
    ``level`` is 2, 1, 0 for the three; rolled-up names are null.

    Within each order, the first line of the order, of each department and of each aisle is
    marked. Distinct orders are then sums of marks, so lines are not repeated for each level.
    """
    names = ["department_name", "aisle_name"]
    in_order = Window.partitionBy("order_id").orderBy(*names)
    known = F.col("order_id").isNotNull()
    order = known & (F.row_number().over(in_order) == 1)
    department, aisle = (known & ~F.col(n).eqNullSafe(F.lag(n).over(in_order)) for n in names)
    groups = (fact.select(*names, order.alias("_0"), (order | department).alias("_1"),
                          (order | department | aisle).alias("_2"))
                  .groupBy(*names).agg(_lines().alias("lines"),
                                       *[F.count_if(F.col(f"_{i}")).alias(f"_{i}") for i in range(3)]))
    gid = F.grouping_id(*names)
    return (groups.rollup(*names)
                  .agg(gid.alias("_gid"), F.sum("lines").alias("lines"),
                       F.when(gid == 0, F.sum("_2")).when(gid == 1, F.sum("_1"))
                        .otherwise(F.sum("_0")).alias("orders"))
                  .select(*names, F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1)
                                   .otherwise(0).cast("int").alias("level"),
                          "lines", "orders"))


def demand_heatmap(fact: DataFrame) -> DataFrame:
    """One row per hour with a line count per weekday name (0 when none); lines with
    no weekday name count in no column."""
    return fact.groupBy("hour_of_day").agg(
        *[F.count_if(F.col("day_name") == n).alias(n) for n in WEEKDAY_NAMES])


def department_demand_by_hour(fact: DataFrame) -> DataFrame:
    """Lines per department and hour, and each department's share of the hour."""
    per = fact.groupBy("department_name", "hour_of_day").agg(_lines().alias("lines"))
    hour_total = F.sum("lines").over(Window.partitionBy("hour_of_day"))
    return per.withColumn("share", F.col("lines") / hour_total)


def reorder_rate_by_cart_position(items: DataFrame) -> DataFrame:
    return items.groupBy("cart_position").agg(
        _lines().alias("lines"), F.avg("reordered").alias("reorder_rate"))


def first_vs_repeat_baskets(fact: DataFrame) -> DataFrame:
    """Basket size and reorder share of first orders against later orders; the fact
    must carry ``is_first_order``."""
    return (fact.groupBy("is_first_order")
                .agg(F.count_distinct("order_id").alias("orders"), _lines().alias("_lines"),
                     F.avg("reordered").alias("reorder_rate"))
                .select("is_first_order", "orders",
                        (F.col("_lines") / F.col("orders")).alias("avg_basket"),
                        "reorder_rate"))


def _with_share_of_all(df: DataFrame, count_col: str, out: str) -> DataFrame:
    # The window has no partition key, so it runs in one task: only ever applied to
    # small aggregated tables (one row per gap value or basket size).
    return df.withColumn(out, F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def days_between_orders_histogram(orders: DataFrame) -> DataFrame:
    counted = (orders.filter(F.col("is_first_order") == 0)
                     .groupBy("days_since_prior_order").agg(_lines().alias("orders")))
    return _with_share_of_all(counted, "orders", "share")


def basket_size_distribution(baskets: DataFrame) -> DataFrame:
    """Orders per basket size and the cumulative share of orders up to each size."""
    per = baskets.groupBy("item_count").agg(_lines().alias("orders"))
    upto = Window.orderBy("item_count").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn(
        "cumulative_share",
        F.sum("orders").over(upto) / F.sum("orders").over(Window.partitionBy()))


def _mode(orders: DataFrame, col: str, out: str) -> DataFrame:
    """Most frequent non-null value of ``col`` per shopper, ties to the smallest."""
    counts = (orders.filter(F.col(col).isNotNull())
                    .groupBy("user_id", col).agg(_lines().alias("_n")))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col(col).alias("v")))
    return counts.groupBy("user_id").agg(best.getField("v").alias(out))


def user_order_cadence(orders: DataFrame) -> DataFrame:
    """Per shopper: orders, mean and longest gap over non-first orders, and the most
    frequent weekday and hour."""
    orders = orders.filter(F.col("user_id").isNotNull())
    gap = F.when(F.col("is_first_order") == 0, F.col("days_since_prior_order"))
    base = orders.groupBy("user_id").agg(
        _lines().alias("orders"), F.avg(gap).alias("mean_gap"), F.max(gap).alias("max_gap"))
    return (base.join(_mode(orders, "day_of_week", "top_dow"), "user_id", "left")
                .join(_mode(orders, "hour_of_day", "top_hour"), "user_id", "left")
                .select("user_id", "orders", "mean_gap", "max_gap", "top_dow", "top_hour"))


# Orders per block of a shopper's time line; see user_order_timeline.
TIMELINE_BLOCK = 1024


def user_order_timeline(orders: DataFrame, block: int = TIMELINE_BLOCK) -> DataFrame:
    """Each order's day on its shopper's own time line: the running sum of gaps in
    order-number order (ties by order id, a missing number last), not counting the
    shopper's first row.

    The running sum is split in two levels so that no shopper's orders need to sit
    in one task: orders are cut into blocks of ``block`` consecutive order numbers;
    each block's total comes from a grouped sum, a window over the (few) blocks of a
    shopper turns those totals into block offsets, and the running sum inside each
    (shopper, block) adds its offset. The shopper's first gap is a grouped minimum.
    """
    orders = orders.filter(F.col("user_id").isNotNull())
    number = F.col("order_number")
    blk = F.when(number.isNull(), F.lit(2 ** 31 // block + 1)).otherwise(
        F.floor(number / F.lit(block))).cast("long")
    o = orders.select("user_id", "order_id", "order_number", "days_since_prior_order",
                      blk.alias("_block"))
    first_row = F.min(F.struct(number.isNull().alias("n_null"), number.alias("n"),
                               F.col("order_id").alias("o"),
                               F.col("days_since_prior_order").alias("g")))
    firsts = o.groupBy("user_id").agg(first_row.getField("g").alias("_first_gap"))
    totals = o.groupBy("user_id", "_block").agg(F.sum("days_since_prior_order").alias("_t"))
    before = Window.partitionBy("user_id").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("_offset", F.coalesce(F.sum("_t").over(before), F.lit(0.0)))
                     .join(firsts, "user_id")
                     .select("user_id", "_block", "_offset", "_first_gap"))
    inside = Window.partitionBy("user_id", "_block").orderBy(
        number.asc_nulls_last(), F.col("order_id").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = F.sum("days_since_prior_order").over(inside)
    return (o.withColumn("_running", running)
             .join(offsets, ["user_id", "_block"])
             .select("user_id", "order_id", "order_number",
                     (F.col("_offset") + F.col("_running") - F.col("_first_gap"))
                     .alias("day_index")))


def user_product_stats(fact: DataFrame) -> DataFrame:
    """Per shopper and product; the fact must carry ``order_number`` and
    ``cart_position``."""
    return fact.groupBy("user_id", "product_id").agg(
        _lines().alias("times_bought"),
        F.min("order_number").alias("first_order_number"),
        F.max("order_number").alias("last_order_number"),
        F.avg("cart_position").alias("avg_cart_position"),
        F.coalesce(F.sum("reordered"), F.lit(0)).cast("bigint").alias("reorders"))


def user_favorite_products(purchases: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Each shopper's ``k`` most bought products, ties at the cut kept. Only these get their names,
    from ``products``, so that no name is shuffled."""
    counts = (purchases.filter(F.col("user_id").isNotNull())
                  .groupBy("user_id", "product_id").agg(_lines().alias("times_bought")))
    w = Window.partitionBy("user_id").orderBy(F.col("times_bought").desc())
    names = broadcast_if_small(products.select("product_id", "product_name").persist())
    return (counts.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
                  .join(names, "product_id")
                  .select("user_id", "product_id", "product_name", "times_bought",
                          F.col("rank").cast("int").alias("rank")))


def unsold_products(products: DataFrame, fact: DataFrame) -> DataFrame:
    return (products.join(fact.select("product_id").distinct(), "product_id", "left_anti")
                    .select("product_id", "product_name", "aisle_id", "department_id"))


def product_lifecycle(product_loads: DataFrame, items: DataFrame) -> DataFrame:
    """First and last landing, loads and distinct versions per product, with its
    silver order-line count (0 if none)."""
    version = F.struct("product_name", "aisle_id", "department_id")
    life = (product_loads.filter(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(
                F.min("load_date").alias("first_load"), F.max("load_date").alias("last_load"),
                F.count_distinct("load_date").alias("loads"),
                F.count_distinct(version).alias("versions")))
    lines = items.groupBy("product_id").agg(_lines().alias("order_lines"))
    return (life.join(lines, "product_id", "left")
                .select("product_id", "first_load", "last_load", "loads", "versions",
                        F.coalesce("order_lines", F.lit(0)).alias("order_lines")))


def eval_set_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    per_set = orders.groupBy("eval_set").agg(
        _lines().alias("orders"), F.count_distinct("user_id").alias("users"))
    lines = (items.select("order_id").join(orders.select("order_id", "eval_set"), "order_id")
                  .groupBy("eval_set").agg(_lines().alias("lines")))
    return (per_set.join(lines, per_set["eval_set"].eqNullSafe(lines["eval_set"]), "left")
                   .select(per_set["eval_set"], "orders", "users",
                           F.coalesce(lines["lines"], F.lit(0)).alias("lines")))


def department_basket_share(fact: DataFrame) -> DataFrame:
    """Share of baskets holding at least one product of each department. The basket
    total is one scalar aggregate, computed first and applied as a literal."""
    baskets = fact.agg(F.count_distinct("order_id")).first()[0]
    return (fact.groupBy("department_name")
                .agg(F.count_distinct("order_id").alias("baskets"))
                .withColumn("share", F.col("baskets") / F.lit(baskets)))


def hourly_reorder_rate(fact: DataFrame) -> DataFrame:
    return fact.groupBy("day_name", "hour_of_day").agg(
        _lines().alias("lines"), F.avg("reordered").alias("reorder_rate"))


def order_number_survival(orders: DataFrame) -> DataFrame:
    """Shoppers reaching their n-th order, for n from 1 to the largest reached.

    Shoppers are counted per highest order number (one row per distinct value), a
    zero-count row is added for every n, and a running sum from the top gives the
    shoppers at or beyond each n. The single-task window sees one row per n only.
    """
    spark = orders.sparkSession
    reached = (orders.filter(F.col("user_id").isNotNull())
                     .groupBy("user_id").agg(F.max("order_number").alias("n"))
                     .filter(F.col("n") >= 1)
                     .groupBy("n").agg(_lines().alias("c")))
    top = reached.agg(F.max("n")).first()[0]
    if top is None:
        return spark.createDataFrame([], "order_number int, users bigint, share double")
    grid = spark.range(1, top + 1).select(F.col("id").cast("int").alias("n"),
                                          F.lit(0).cast("bigint").alias("c"))
    per_n = grid.unionByName(reached).groupBy("n").agg(F.sum("c").alias("c"))
    from_top = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    users = per_n.withColumn("users", F.sum("c").over(from_top))
    at_one = F.max(F.when(F.col("n") == 1, F.col("users"))).over(Window.partitionBy())
    return users.select(F.col("n").alias("order_number"), "users",
                        (F.col("users") / at_one).alias("share"))


def peak_hour_per_weekday(demand: DataFrame) -> DataFrame:
    valid = demand.filter(F.col("hour_of_day").isNotNull() & F.col("day_of_week").between(0, 6))
    top = F.max("item_count").over(Window.partitionBy("day_of_week"))
    return (valid.withColumn("_top", top).filter(F.col("item_count") == F.col("_top"))
                 .select("day_of_week", "hour_of_day", "item_count"))


def product_sales_by_load_week(items: DataFrame) -> DataFrame:
    """New silver order lines per product and load batch against the batch exactly
    seven days earlier (0 when none)."""
    per = items.groupBy("product_id", "load_date").agg(_lines().alias("lines"))
    prev = per.select("product_id", F.date_add("load_date", 7).alias("load_date"),
                      F.col("lines").alias("prev_lines"))
    return (per.join(prev, ["product_id", "load_date"], "left")
               .select("product_id", "load_date", "lines",
                       F.coalesce("prev_lines", F.lit(0)).alias("prev_lines"))
               .withColumn("change", F.col("lines") - F.col("prev_lines")))


def reorder_rate_by_gap(fact: DataFrame) -> DataFrame:
    """Reorder share of order lines by days since the shopper's previous order (first
    orders, which have no previous order, are left out); the fact must carry the
    order's gap and first-order flag. Shows how repeat buying depends on cadence."""
    return (fact.filter(F.col("is_first_order") == 0)
                .groupBy("days_since_prior_order")
                .agg(_lines().alias("lines"), F.count_distinct("order_id").alias("orders"),
                     F.avg("reordered").alias("reorder_rate")))


def basket_size_by_hour(fact: DataFrame) -> DataFrame:
    """Orders and mean lines per order for each hour of day (null hour a group)."""
    per_order = fact.groupBy("order_id", "hour_of_day").agg(_lines().alias("n"))
    return per_order.groupBy("hour_of_day").agg(
        _lines().alias("orders"), F.avg("n").alias("avg_basket"),
        F.max("n").alias("max_basket"))


def repeat_purchase_interval(fact: DataFrame, block: int = TIMELINE_BLOCK) -> DataFrame:
    """Per product: how many orders pass before a shopper buys it again.

    Each shopper's purchases of a product are ordered by order number; every
    consecutive pair gives one interval (difference of order numbers). Per product:
    shoppers who bought it, repeat purchases, and the mean and largest interval
    (null without repeats). The fact must carry ``order_number``; rows with a null
    shopper or order number are left out.

    No shopper's purchases need one task: the intervals of one shopper and product
    telescope, so their sum is last minus first order number and the mean needs only
    grouped aggregates; the largest interval is the larger of the gaps inside blocks
    of ``block`` order numbers and the gaps between consecutive blocks.
    """
    rows = (fact.filter(F.col("user_id").isNotNull() & F.col("order_number").isNotNull())
                .select("user_id", "product_id", "order_number",
                        F.floor(F.col("order_number") / F.lit(block)).alias("_block")))
    pair = ["user_id", "product_id"]
    inside = Window.partitionBy(*pair, "_block").orderBy("order_number")
    blocks = (rows.withColumn("_gap", F.col("order_number") - F.lag("order_number").over(inside))
              .groupBy(*pair, "_block").agg(
                  _lines().alias("_n"), F.min("order_number").alias("_lo"),
                  F.max("order_number").alias("_hi"), F.max("_gap").alias("_gap")))
    across = F.col("_lo") - F.lag("_hi").over(Window.partitionBy(*pair).orderBy("_block"))
    per_pair = blocks.withColumn("_gap", F.greatest("_gap", across)).groupBy(*pair).agg(
        (F.sum("_n") - 1).alias("_repeats"),
        (F.max("_hi") - F.min("_lo")).alias("_span"), F.max("_gap").alias("_max"))
    total_repeats = F.sum("_repeats")
    return per_pair.groupBy("product_id").agg(
        _lines().alias("shoppers"),
        total_repeats.cast("bigint").alias("repeats"),
        F.when(total_repeats > 0, F.sum("_span") / total_repeats).alias("mean_interval"),
        F.max("_max").alias("max_interval"))


# Reference SQL (DuckDB) over the bronze tables.
_F = f"WITH {ORDER_FACT_CTES}"
_FO = f"""WITH {ORDER_FACT_CTES},
fo AS (SELECT f.*, o.is_first_order, o.order_number, o.days_since_prior_order
       FROM order_fact f JOIN silver_orders o ON o.order_id = f.order_id)"""

REORDER_RATE_BY_DEPARTMENT_SQL = f"""{_F}
SELECT department_name, count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders,
       avg(reordered)::DOUBLE AS reorder_rate FROM order_fact GROUP BY department_name"""

REORDER_RATE_BY_AISLE_SQL = f"""{_F}
SELECT department_name, aisle_name, count(*)::BIGINT AS lines,
       avg(reordered)::DOUBLE AS reorder_rate FROM order_fact GROUP BY 1, 2"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = f"""{_F},
s AS (SELECT department_name, product_id, product_name, count(*)::BIGINT AS sales
      FROM order_fact GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, (rank() OVER (PARTITION BY department_name ORDER BY sales DESC))::INT
               AS rank FROM s) WHERE rank <= 10"""

SALES_ROLLUP_SQL = f"""{_F}
SELECT department_name, aisle_name,
       (CASE grouping(department_name, aisle_name) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END)::INT
         AS level,
       count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders
FROM order_fact GROUP BY ROLLUP (department_name, aisle_name)"""

DEMAND_HEATMAP_SQL = f"""{_F}
SELECT hour_of_day,
  count(*) FILTER (WHERE day_name = 'domingo')::BIGINT AS domingo,
  count(*) FILTER (WHERE day_name = 'segunda')::BIGINT AS segunda,
  count(*) FILTER (WHERE day_name = 'terca')::BIGINT AS terca,
  count(*) FILTER (WHERE day_name = 'quarta')::BIGINT AS quarta,
  count(*) FILTER (WHERE day_name = 'quinta')::BIGINT AS quinta,
  count(*) FILTER (WHERE day_name = 'sexta')::BIGINT AS sexta,
  count(*) FILTER (WHERE day_name = 'sabado')::BIGINT AS sabado
FROM order_fact GROUP BY hour_of_day"""

DEPARTMENT_DEMAND_BY_HOUR_SQL = f"""{_F},
p AS (SELECT department_name, hour_of_day, count(*)::BIGINT AS lines FROM order_fact GROUP BY 1, 2)
SELECT *, lines / sum(lines) OVER (PARTITION BY hour_of_day) AS share FROM p"""

REORDER_RATE_BY_CART_POSITION_SQL = f"""WITH {ORDER_FACT_CTES}
SELECT cart_position, count(*)::BIGINT AS lines, avg(reordered)::DOUBLE AS reorder_rate
FROM silver_order_items GROUP BY cart_position"""

FIRST_VS_REPEAT_BASKETS_SQL = f"""{_FO}
SELECT is_first_order, count(DISTINCT order_id)::BIGINT AS orders,
       count(*) / count(DISTINCT order_id) AS avg_basket, avg(reordered)::DOUBLE AS reorder_rate
FROM fo GROUP BY is_first_order"""

DAYS_BETWEEN_ORDERS_HISTOGRAM_SQL = f"""{_F},
h AS (SELECT days_since_prior_order, count(*)::BIGINT AS orders FROM silver_orders
      WHERE is_first_order = 0 GROUP BY 1)
SELECT *, orders / sum(orders) OVER () AS share FROM h"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""{_F},
b AS (SELECT order_id, count(*)::BIGINT AS item_count FROM order_fact GROUP BY order_id),
d AS (SELECT item_count, count(*)::BIGINT AS orders FROM b GROUP BY 1)
SELECT *, sum(orders) OVER (ORDER BY item_count) / sum(orders) OVER () AS cumulative_share FROM d"""

USER_ORDER_CADENCE_SQL = f"""{_F},
o AS (SELECT * FROM silver_orders WHERE user_id IS NOT NULL),
base AS (SELECT user_id, count(*)::BIGINT AS orders,
    avg(CASE WHEN is_first_order = 0 THEN days_since_prior_order END) AS mean_gap,
    max(CASE WHEN is_first_order = 0 THEN days_since_prior_order END) AS max_gap
  FROM o GROUP BY user_id),
dw AS (SELECT user_id, day_of_week AS v, count(*) AS n FROM o WHERE day_of_week IS NOT NULL GROUP BY 1, 2),
hr AS (SELECT user_id, hour_of_day AS v, count(*) AS n FROM o WHERE hour_of_day IS NOT NULL GROUP BY 1, 2),
tdw AS (SELECT user_id, v FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, v) rn FROM dw) WHERE rn = 1),
thr AS (SELECT user_id, v FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, v) rn FROM hr) WHERE rn = 1)
SELECT b.user_id, b.orders, b.mean_gap, b.max_gap, tdw.v AS top_dow, thr.v AS top_hour
FROM base b LEFT JOIN tdw ON tdw.user_id = b.user_id LEFT JOIN thr ON thr.user_id = b.user_id"""

USER_ORDER_TIMELINE_SQL = f"""{_F}
SELECT user_id, order_id, order_number,
  sum(days_since_prior_order) OVER w - first_value(days_since_prior_order) OVER w AS day_index
FROM silver_orders WHERE user_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY order_number NULLS LAST, order_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

USER_PRODUCT_STATS_SQL = f"""{_FO}
SELECT f.user_id, f.product_id, count(*)::BIGINT AS times_bought,
  min(f.order_number) AS first_order_number, max(f.order_number) AS last_order_number,
  avg(i.cart_position)::DOUBLE AS avg_cart_position, coalesce(sum(f.reordered), 0)::BIGINT AS reorders
FROM fo f JOIN silver_order_items i ON i.order_id = f.order_id AND i.product_id = f.product_id
GROUP BY f.user_id, f.product_id"""

USER_FAVORITE_PRODUCTS_SQL = f"""{_F},
c AS (SELECT user_id, product_id, product_name, count(*)::BIGINT AS times_bought
      FROM order_fact WHERE user_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, (rank() OVER (PARTITION BY user_id ORDER BY times_bought DESC))::INT
               AS rank FROM c) WHERE rank <= 3"""

UNSOLD_PRODUCTS_SQL = f"""{_F}
SELECT product_id, product_name, aisle_id, department_id FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM order_fact f WHERE f.product_id = p.product_id)"""

PRODUCT_LIFECYCLE_SQL = f"""{_F},
l AS (SELECT product_id, min(load_date) AS first_load, max(load_date) AS last_load,
        count(DISTINCT load_date)::BIGINT AS loads,
        count(DISTINCT struct_pack(n := product_name, a := aisle_id, d := department_id))::BIGINT
          AS versions
      FROM product_loads WHERE product_id IS NOT NULL GROUP BY product_id),
c AS (SELECT product_id, count(*) AS n FROM silver_order_items GROUP BY 1)
SELECT l.*, coalesce(c.n, 0)::BIGINT AS order_lines FROM l LEFT JOIN c ON c.product_id = l.product_id"""

EVAL_SET_SUMMARY_SQL = f"""{_F},
s AS (SELECT eval_set, count(*)::BIGINT AS orders, count(DISTINCT user_id)::BIGINT AS users
      FROM silver_orders GROUP BY 1),
l AS (SELECT o.eval_set, count(*) AS lines FROM silver_order_items i
      JOIN silver_orders o ON o.order_id = i.order_id GROUP BY 1)
SELECT s.*, coalesce(l.lines, 0)::BIGINT AS lines FROM s
LEFT JOIN l ON l.eval_set IS NOT DISTINCT FROM s.eval_set"""

DEPARTMENT_BASKET_SHARE_SQL = f"""{_F}
SELECT department_name, count(DISTINCT order_id)::BIGINT AS baskets,
  count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM order_fact) AS share
FROM order_fact GROUP BY department_name"""

HOURLY_REORDER_RATE_SQL = f"""{_F}
SELECT day_name, hour_of_day, count(*)::BIGINT AS lines, avg(reordered)::DOUBLE AS reorder_rate
FROM order_fact GROUP BY 1, 2"""

ORDER_NUMBER_SURVIVAL_SQL = f"""{_F},
r AS (SELECT user_id, max(order_number) AS reached FROM silver_orders
      WHERE user_id IS NOT NULL GROUP BY 1),
n AS (SELECT range::INT AS order_number FROM range(1, (SELECT max(reached) FROM r) + 1)),
u AS (SELECT n.order_number, (SELECT count(*) FROM r WHERE r.reached >= n.order_number)::BIGINT
        AS users FROM n)
SELECT order_number, users, users / (SELECT count(*) FROM r WHERE reached >= 1) AS share FROM u"""

PEAK_HOUR_PER_WEEKDAY_SQL = f"""{_F},
d AS (SELECT hour_of_day, day_of_week, count(*)::BIGINT AS item_count FROM order_fact
      WHERE hour_of_day IS NOT NULL AND day_of_week BETWEEN 0 AND 6 GROUP BY 1, 2)
SELECT day_of_week, hour_of_day, item_count FROM d
WHERE item_count = (SELECT max(item_count) FROM d d2 WHERE d2.day_of_week = d.day_of_week)"""

PRODUCT_SALES_BY_LOAD_WEEK_SQL = f"""{_F},
p AS (SELECT product_id, load_date, count(*)::BIGINT AS lines FROM silver_order_items GROUP BY 1, 2)
SELECT p.product_id, p.load_date, p.lines, coalesce(q.lines, 0)::BIGINT AS prev_lines,
       (p.lines - coalesce(q.lines, 0))::BIGINT AS change
FROM p LEFT JOIN p q ON q.product_id = p.product_id AND q.load_date = p.load_date - INTERVAL 7 DAY"""

REORDER_RATE_BY_GAP_SQL = f"""{_FO}
SELECT days_since_prior_order, count(*)::BIGINT AS lines,
       count(DISTINCT order_id)::BIGINT AS orders, avg(reordered)::DOUBLE AS reorder_rate
FROM fo WHERE is_first_order = 0 GROUP BY 1"""

BASKET_SIZE_BY_HOUR_SQL = f"""{_F},
b AS (SELECT order_id, hour_of_day, count(*) AS n FROM order_fact GROUP BY 1, 2)
SELECT hour_of_day, count(*)::BIGINT AS orders, avg(n)::DOUBLE AS avg_basket,
       max(n)::BIGINT AS max_basket FROM b GROUP BY 1"""

REPEAT_PURCHASE_INTERVAL_SQL = f"""{_FO},
g AS (SELECT user_id, product_id,
        order_number - lag(order_number) OVER (PARTITION BY user_id, product_id
                                               ORDER BY order_number, order_id) AS gap
      FROM fo WHERE user_id IS NOT NULL AND order_number IS NOT NULL)
SELECT product_id, count(DISTINCT user_id)::BIGINT AS shoppers, count(gap)::BIGINT AS repeats,
       avg(gap)::DOUBLE AS mean_interval, max(gap) AS max_interval FROM g GROUP BY product_id"""
