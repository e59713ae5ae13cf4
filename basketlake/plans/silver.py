"""Silver tables: cleaned, keyed state built from the append-only bronze history.

Every builder here is a pure function of bronze DataFrames. The winner per key is
chosen deterministically (latest load first for dimensions and orders, earliest for
order items), so rebuilding from the same bronze always gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.columns import int_from_text, normalized_name
from basketlake.operators.cleaning import (
    drop_flagged, fill_missing, flag_invalid_ints, flag_missing, label_codes, rename_and_select,
)
from basketlake.operators.dedup import one_per_key
from basketlake.operators.loads import drop_null_keys


def _named_dimension(bronze: DataFrame, key: str, raw_name: str, name: str) -> DataFrame:
    df = drop_null_keys(bronze, [key]).select(
        key, normalized_name(raw_name).alias(name), "load_date")
    return one_per_key(df, [key], ["load_date", name], descending=("load_date",)).select(key, name)


def silver_aisles(aisle_loads: DataFrame) -> DataFrame:
    """One row per aisle id: its normalised name from its latest load.

    Names are trimmed and lower-cased before choosing, so case or padding variants
    of one name never leave two rows for an id; among the latest load's names the
    smallest by code point wins, nulls last.
    """
    return _named_dimension(aisle_loads, "aisle_id", "aisle", "aisle_name")


def silver_departments(department_loads: DataFrame) -> DataFrame:
    """One row per department id, chosen as for aisles."""
    return _named_dimension(department_loads, "department_id", "department", "department_name")


def _validated_products(product_loads: DataFrame) -> DataFrame:
    """Product rows with a product id and two valid integer foreign keys: each id
    text gets an ``*_invalid`` flag, flagged rows are dropped, and the ids are kept
    as integers in ``_aisle`` and ``_department``."""
    flagged = flag_invalid_ints(product_loads.filter(F.col("product_id").isNotNull()),
                                ["aisle_id", "department_id"])
    return drop_flagged(flagged, ["aisle_id_invalid", "department_id_invalid"]).withColumns({
        "_aisle": int_from_text("aisle_id"),
        "_department": int_from_text("department_id"),
    })


_PRODUCT_TIES = ["product_name", "aisle_id", "department_id"]


def silver_products(product_loads: DataFrame) -> DataFrame:
    """One row per product: the latest row whose aisle and department ids are valid.

    Ties within a load go to the smallest name, then aisle id text, then department
    id text, nulls last. The name is kept as landed; the ids become integers; the
    two ``*_invalid`` flags are kept and are always 0 after the filter.
    """
    winners = one_per_key(_validated_products(product_loads), ["product_id"],
                          ["load_date", *_PRODUCT_TIES], descending=("load_date",))
    return winners.select(
        "product_id", "product_name",
        F.col("_aisle").alias("aisle_id"), F.col("_department").alias("department_id"),
        "load_date", "aisle_id_invalid", "department_id_invalid")


def invalid_product_quarantine(product_loads: DataFrame) -> DataFrame:
    """Every product row the silver load rejects, as landed, with the reason."""
    aisle_bad = int_from_text("aisle_id").isNull()
    dept_bad = int_from_text("department_id").isNull()
    reason = (F.when(F.col("product_id").isNull(), "null_product_id")
               .when(aisle_bad & dept_bad, "invalid_both")
               .when(aisle_bad, "invalid_aisle_id")
               .when(dept_bad, "invalid_department_id"))
    return (product_loads
            .select("product_id", "product_name", "aisle_id", "department_id", "load_date",
                    reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def product_change_history(product_loads: DataFrame) -> DataFrame:
    """Slowly changing history of each product's attributes.

    Per product and load date the silver tie rule picks one valid row; a new version
    starts where name, aisle id or department id differ (null equal to null) from the
    previous load's. ``valid_to`` is the next version's start, null for the current.
    Each product has at most one row per load date here, so the per-product windows
    stay as small as the number of batches.
    """
    per_load = one_per_key(_validated_products(product_loads), ["product_id", "load_date"],
                           _PRODUCT_TIES)
    per_load = per_load.select("product_id", "product_name",
                               F.col("_aisle").alias("aisle_id"),
                               F.col("_department").alias("department_id"), "load_date")
    by_date = Window.partitionBy("product_id").orderBy("load_date")
    prev = [F.lag(c).over(by_date) for c in ("product_name", "aisle_id", "department_id")]
    first = F.row_number().over(by_date) == 1
    changed = (~F.col("product_name").eqNullSafe(prev[0])
               | ~F.col("aisle_id").eqNullSafe(prev[1])
               | ~F.col("department_id").eqNullSafe(prev[2]))
    starts = per_load.withColumn("_start", first | changed).filter("_start")
    nxt = F.lead("load_date").over(Window.partitionBy("product_id").orderBy("load_date"))
    return (starts.withColumn("valid_to", nxt)
                  .select("product_id", "product_name", "aisle_id", "department_id",
                          F.col("load_date").alias("valid_from"), "valid_to",
                          F.col("valid_to").isNull().cast("int").alias("is_current")))


_ORDER_TIES = ["user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
               "days_since_prior_order"]


def latest_orders(order_loads: DataFrame) -> DataFrame:
    """The winning bronze row per order id, with raw column names."""
    return one_per_key(drop_null_keys(order_loads, ["order_id"]), ["order_id"],
                       ["load_date", *_ORDER_TIES], descending=("load_date",))


def shape_orders(orders: DataFrame) -> DataFrame:
    """Silver columns of one bronze row per order.

    The first-order flag is taken from the unfilled gap, so a real gap of 0.0 is not
    a first order; only then is a missing gap filled with 0.0.
    """
    renamed = rename_and_select(
        orders, {"order_dow": "day_of_week", "order_hour_of_day": "hour_of_day"},
        ["order_id", "user_id", "eval_set", "order_number", "day_of_week", "hour_of_day",
         "days_since_prior_order", "load_date"])
    flagged = flag_missing(renamed, "days_since_prior_order", "is_first_order")
    filled = fill_missing(flagged, {"days_since_prior_order": 0.0})
    return label_codes(filled, "day_of_week", "day_name").select(
        "order_id", "user_id", "eval_set", "order_number", "day_of_week", "hour_of_day",
        "days_since_prior_order", "is_first_order", "day_name", "load_date")


def silver_orders(order_loads: DataFrame) -> DataFrame:
    """One row per order: latest load wins, first-order flag, filled gap, weekday."""
    return shape_orders(latest_orders(order_loads))


ITEM_ORDER = ["load_date", "add_to_cart_order", "reordered"]


def silver_order_items(order_item_loads: DataFrame, by_order: bool = False) -> DataFrame:
    """One row per (order, product): the earliest load, then the lowest cart position,
    then the lowest reorder flag, nulls last. Orphans are kept here.

    This equals loading every batch in load order insert-only, each appending only
    pairs not yet stored, but is computed in one pass. ``by_order`` first brings the lines of
    each order together: they are then shuffled once for this step and all joins and groups
    on the order that follow, and are not sorted before that shuffle.
    """
    lines = drop_null_keys(order_item_loads, ["order_id", "product_id"])
    if by_order:
        lines = lines.repartition("order_id")
    kept = one_per_key(lines, ["order_id", "product_id"], ITEM_ORDER)
    return kept.select("order_id", "product_id",
                       F.col("add_to_cart_order").alias("cart_position"),
                       "reordered", "load_date")


def ordered_products(order_item_loads: DataFrame) -> DataFrame:
    """The ``order_id`` and ``product_id`` of the silver order items. Every landed copy of a line has the
    same two, so the lines are shuffled without their other columns. Those of an order lie together."""
    keys = ["order_id", "product_id"]
    return drop_null_keys(order_item_loads, keys).select(
        *[F.col(key).cast("bigint").alias(key) for key in keys]).repartition("order_id").distinct()


# Reference SQL (DuckDB) for the silver tables, as common table expressions over the
# bronze tables. ``trim(x, ' ')`` strips spaces only, as Spark's ``trim`` does, and
# integer text is guarded by a pattern because DuckDB's TRY_CAST is more lenient.
SILVER_AISLES_CTE = """silver_aisles AS (
  SELECT aisle_id, aisle_name FROM (
    SELECT aisle_id, lower(trim(aisle, ' ')) AS aisle_name,
           row_number() OVER (PARTITION BY aisle_id
             ORDER BY load_date DESC, lower(trim(aisle, ' ')) ASC NULLS LAST) AS rn
    FROM aisle_loads WHERE aisle_id IS NOT NULL) WHERE rn = 1)"""

SILVER_DEPARTMENTS_CTE = """silver_departments AS (
  SELECT department_id, department_name FROM (
    SELECT department_id, lower(trim(department, ' ')) AS department_name,
           row_number() OVER (PARTITION BY department_id
             ORDER BY load_date DESC, lower(trim(department, ' ')) ASC NULLS LAST) AS rn
    FROM department_loads WHERE department_id IS NOT NULL) WHERE rn = 1)"""

VALID_PRODUCTS_CTE = """valid_products AS (
  SELECT * FROM (
    SELECT *,
      CASE WHEN regexp_full_match(trim(aisle_id, ' '), '[+-]?[0-9]+')
           THEN TRY_CAST(trim(aisle_id, ' ') AS INTEGER) END AS aisle_int,
      CASE WHEN regexp_full_match(trim(department_id, ' '), '[+-]?[0-9]+')
           THEN TRY_CAST(trim(department_id, ' ') AS INTEGER) END AS department_int
    FROM product_loads WHERE product_id IS NOT NULL)
  WHERE aisle_int IS NOT NULL AND department_int IS NOT NULL)"""

SILVER_PRODUCTS_CTE = VALID_PRODUCTS_CTE + """,
silver_products AS (
  SELECT product_id, product_name, aisle_int AS aisle_id, department_int AS department_id,
         load_date, 0 AS aisle_id_invalid, 0 AS department_id_invalid FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
      ORDER BY load_date DESC, product_name ASC NULLS LAST, aisle_id ASC NULLS LAST,
               department_id ASC NULLS LAST) AS rn
    FROM valid_products) WHERE rn = 1)"""

SILVER_ORDERS_CTE = """silver_orders AS (
  SELECT order_id, user_id, eval_set, order_number, order_dow AS day_of_week,
         order_hour_of_day AS hour_of_day,
         coalesce(days_since_prior_order, 0.0) AS days_since_prior_order,
         CASE WHEN days_since_prior_order IS NULL THEN 1 ELSE 0 END AS is_first_order,
         CASE order_dow WHEN 0 THEN 'domingo' WHEN 1 THEN 'segunda' WHEN 2 THEN 'terca'
              WHEN 3 THEN 'quarta' WHEN 4 THEN 'quinta' WHEN 5 THEN 'sexta'
              WHEN 6 THEN 'sabado' END AS day_name,
         load_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY load_date DESC, user_id ASC NULLS LAST, eval_set ASC NULLS LAST,
               order_number ASC NULLS LAST, order_dow ASC NULLS LAST,
               order_hour_of_day ASC NULLS LAST, days_since_prior_order ASC NULLS LAST) AS rn
    FROM order_loads WHERE order_id IS NOT NULL) WHERE rn = 1)"""

SILVER_ORDER_ITEMS_CTE = """silver_order_items AS (
  SELECT order_id, product_id, add_to_cart_order AS cart_position, reordered, load_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_id
      ORDER BY load_date ASC, add_to_cart_order ASC NULLS LAST, reordered ASC NULLS LAST) AS rn
    FROM order_item_loads WHERE order_id IS NOT NULL AND product_id IS NOT NULL) WHERE rn = 1)"""

SILVER_CTES = ",\n".join([SILVER_AISLES_CTE, SILVER_DEPARTMENTS_CTE, SILVER_PRODUCTS_CTE,
                          SILVER_ORDERS_CTE, SILVER_ORDER_ITEMS_CTE])

SILVER_AISLES_SQL = f"WITH {SILVER_AISLES_CTE} SELECT * FROM silver_aisles"
SILVER_DEPARTMENTS_SQL = f"WITH {SILVER_DEPARTMENTS_CTE} SELECT * FROM silver_departments"
SILVER_PRODUCTS_SQL = f"WITH {SILVER_PRODUCTS_CTE} SELECT * FROM silver_products"
SILVER_ORDERS_SQL = f"WITH {SILVER_ORDERS_CTE} SELECT * FROM silver_orders"
SILVER_ORDER_ITEMS_SQL = f"WITH {SILVER_ORDER_ITEMS_CTE} SELECT * FROM silver_order_items"

INVALID_PRODUCT_QUARANTINE_SQL = """
SELECT product_id, product_name, aisle_id, department_id, load_date, reason FROM (
  SELECT *, CASE
      WHEN product_id IS NULL THEN 'null_product_id'
      WHEN a IS NULL AND d IS NULL THEN 'invalid_both'
      WHEN a IS NULL THEN 'invalid_aisle_id'
      WHEN d IS NULL THEN 'invalid_department_id' END AS reason
  FROM (SELECT *,
      CASE WHEN regexp_full_match(trim(aisle_id, ' '), '[+-]?[0-9]+')
           THEN TRY_CAST(trim(aisle_id, ' ') AS INTEGER) END AS a,
      CASE WHEN regexp_full_match(trim(department_id, ' '), '[+-]?[0-9]+')
           THEN TRY_CAST(trim(department_id, ' ') AS INTEGER) END AS d
    FROM product_loads))
WHERE reason IS NOT NULL"""

PRODUCT_CHANGE_HISTORY_SQL = f"""
WITH {VALID_PRODUCTS_CTE},
per_load AS (
  SELECT product_id, product_name, aisle_int AS aisle_id, department_int AS department_id,
         load_date FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, load_date
      ORDER BY product_name ASC NULLS LAST, aisle_id ASC NULLS LAST,
               department_id ASC NULLS LAST) AS rn
    FROM valid_products) WHERE rn = 1),
marked AS (
  SELECT *, row_number() OVER w = 1
      OR product_name IS DISTINCT FROM lag(product_name) OVER w
      OR aisle_id IS DISTINCT FROM lag(aisle_id) OVER w
      OR department_id IS DISTINCT FROM lag(department_id) OVER w AS is_start
  FROM per_load WINDOW w AS (PARTITION BY product_id ORDER BY load_date)),
starts AS (SELECT * FROM marked WHERE is_start)
SELECT product_id, product_name, aisle_id, department_id, load_date AS valid_from,
       lead(load_date) OVER (PARTITION BY product_id ORDER BY load_date) AS valid_to,
       CASE WHEN lead(load_date) OVER (PARTITION BY product_id ORDER BY load_date) IS NULL
            THEN 1 ELSE 0 END AS is_current
FROM starts"""
