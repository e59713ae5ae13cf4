"""Data-quality audits and profiles of the bronze, silver and gold tables.

Each audit is one or a few grouped aggregates. Whole-row duplicate counts come from a
``groupBy`` over every column (partial aggregation first), never from collecting rows.
Results that are a handful of scalars are built as unions of one-row aggregates and
regrouped, so no audit needs a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketlake.plans.gold import ORDER_FACT_CTES
from basketlake.schemas import BRONZE_KEYS


def _lines():
    """Row count of a group."""
    return F.count(F.lit(1))


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def duplicate_rows(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows minus distinct rows (whole-row equality, nulls equal), per ``by``."""
    by = by or []
    groups = df.groupBy(*df.columns).agg(_lines().alias("_n"))
    return groups.groupBy(*by).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_repeats"))


def profile_table(df: DataFrame, table: str, layer: str, run_at: str) -> DataFrame:
    """One row: row count, duplicate rows, column count and ``name:type`` list."""
    types = ",".join(f"{n}:{t}" for n, t in df.dtypes)
    return duplicate_rows(df).select(
        F.lit(table).alias("table_name"), F.lit(layer).alias("layer"),
        F.lit(run_at).alias("run_at"),
        F.col("_rows").cast("bigint").alias("total_records"),
        F.col("_repeats").cast("bigint").alias("duplicates"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.lit(types).alias("column_types"))


def _as_text(c: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def describe_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per column: non-null count, mean and sample deviation (numeric columns only),
    smallest and largest value as text. One pass computes every column's figures;
    the single result row is then turned into one row per column."""
    cols = cols or df.columns
    dtypes = dict(df.dtypes)
    aggs = []
    for i, c in enumerate(cols):
        numeric = dtypes[c] in _NUMERIC or dtypes[c].startswith("decimal")
        aggs += [
            F.count(c).alias(f"n{i}"),
            (F.avg(c) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(c) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            _as_text(F.min(c), dtypes[c]).alias(f"lo{i}"),
            _as_text(F.max(c), dtypes[c]).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"n{i}").alias("non_null"),
                              F.col(f"m{i}").cast("double").alias("mean"),
                              F.col(f"s{i}").cast("double").alias("stddev"),
                              F.col(f"lo{i}").alias("min_value"),
                              F.col(f"hi{i}").alias("max_value"))
                     for i, c in enumerate(cols)])
    return one.select(F.inline(rows))


def load_batch_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per bronze table and load date: rows, distinct non-null keys, exact repeats and
    rows with a null key column.

    One scan per table: rows are first grouped on every column (exact repeats
    collapse on the map side), and all four figures come from that grouped result.
    Distinct keys are unchanged by the grouping; null keys and repeats are weighted by
    each group's row count.
    """
    parts = []
    for name, df in tables.items():
        keys = BRONZE_KEYS[name]
        groups = df.groupBy(*df.columns).agg(_lines().alias("_n"))
        per = groups.groupBy("load_date").agg(
            F.sum("_n").alias("rows"),
            F.count_distinct(*keys).alias("distinct_keys"),
            F.sum(F.col("_n") - 1).alias("repeats"),
            F.coalesce(F.sum(F.when(_any_null(keys), F.col("_n"))), F.lit(0)).alias("null_keys"))
        parts.append(per.select(
            F.lit(name).alias("table_name"), "load_date",
            *[F.col(c).cast("bigint").alias(c)
              for c in ("rows", "distinct_keys", "repeats", "null_keys")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_validation_report(order_loads: DataFrame) -> DataFrame:
    """Failing bronze order rows per documented rule and load date."""
    gap = F.col("days_since_prior_order")
    rules = {
        "null_order_id": F.col("order_id").isNull(),
        "null_user_id": F.col("user_id").isNull(),
        "bad_eval_set": ~F.coalesce(F.col("eval_set").isin("prior", "train", "test"), F.lit(False)),
        "bad_weekday": ~F.coalesce(F.col("order_dow").between(0, 6), F.lit(False)),
        "bad_hour": ~F.coalesce(F.col("order_hour_of_day").between(0, 23), F.lit(False)),
        "bad_gap": F.coalesce((gap < 0) | (gap > 30), F.lit(False))
                   | (gap.isNull() & F.coalesce(F.col("order_number") > 1, F.lit(False))),
        "bad_order_number": ~F.coalesce(F.col("order_number") >= 1, F.lit(False)),
    }
    failed = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()]),
                      lambda x: x.isNotNull())
    return (order_loads.select("load_date", F.explode(failed).alias("rule"))
                       .groupBy("rule", "load_date").agg(_lines().alias("failing_rows")))


def conflicting_versions_report(order_loads: DataFrame) -> DataFrame:
    """Orders whose bronze rows disagree beyond the load date.

    Rows are grouped on every column but the load date (nulls equal), then those
    versions are grouped per order: two plain aggregates, no distinct-count expansion.
    """
    version_cols = [c for c in order_loads.columns if c != "load_date"]
    versions = (order_loads.filter(F.col("order_id").isNotNull())
                .groupBy(*version_cols).agg(
                    _lines().alias("_rows"), F.min("load_date").alias("_first"),
                    F.max("load_date").alias("_last")))
    return (versions.groupBy("order_id").agg(
                _lines().alias("versions"), F.sum("_rows").alias("rows"),
                F.min("_first").alias("first_load"), F.max("_last").alias("last_load"))
            .filter(F.col("versions") >= 2))


def late_item_report(order_item_loads: DataFrame, order_loads: DataFrame) -> DataFrame:
    """Order lines first landed after their order first landed."""
    order_first = (order_loads.filter(F.col("order_id").isNotNull())
                   .groupBy("order_id").agg(F.min("load_date").alias("order_first")))
    line_first = (order_item_loads
                  .filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
                  .groupBy("order_id", "product_id").agg(F.min("load_date").alias("line_first")))
    return (line_first.join(order_first, "order_id")
            .filter(F.col("line_first") > F.col("order_first"))
            .select("order_id", "product_id", "order_first", "line_first",
                    F.datediff("line_first", "order_first").alias("days_late")))


def orphan_item_report(items: DataFrame, orders: DataFrame, products: DataFrame,
                       departments: DataFrame, aisles: DataFrame) -> DataFrame:
    """Silver order lines the fact drops, with the first missing link."""
    from basketlake.operators.joins import broadcast_if_small
    o = orders.select("order_id", F.lit(True).alias("_has_order"))
    # Departments and aisles are a few hundred rows, joined to products before the
    # large side; only the product side is broadcast behind a size check.
    d = departments.select("department_id", F.lit(True).alias("_has_dept"))
    a = aisles.select("aisle_id", F.lit(True).alias("_has_aisle"))
    p = broadcast_if_small(
        products.select("product_id", "department_id", "aisle_id",
                        F.lit(True).alias("_has_product"))
        .join(d, "department_id", "left").join(a, "aisle_id", "left").persist())
    j = (items.select("order_id", "product_id", "load_date")
         .join(p, "product_id", "left")
         .join(o, "order_id", "left"))
    reason = (F.when(F.col("_has_order").isNull(), "unknown_order")
               .when(F.col("_has_product").isNull(), "unknown_product")
               .when(F.col("_has_dept").isNull(), "unknown_department")
               .when(F.col("_has_aisle").isNull(), "unknown_aisle"))
    return (j.select("order_id", "product_id", "load_date", reason.alias("reason"))
             .filter(F.col("reason").isNotNull()))


# Dictionary table names and the silver tables they document.
DICTIONARY_TABLES = {
    "aisle": "silver_aisles",
    "departments": "silver_departments",
    "products": "silver_products",
    "orders": "silver_orders",
    "order_items": "silver_order_items",
}


def dictionary_conformance(spark: SparkSession, dictionary: DataFrame,
                           silver_tables: dict[str, DataFrame]) -> DataFrame:
    """Declared against actual columns of each silver table, with a status.

    The actual columns come from the silver DataFrames' schemas (planning only, no
    data is read); the declared ones from the dictionary table.
    """
    back = {v: k for k, v in DICTIONARY_TABLES.items()}
    actual_rows = [(back[name], col, dtype)
                   for name, df in silver_tables.items() if name in back
                   for col, dtype in df.dtypes]
    actual = spark.createDataFrame(actual_rows, StructType([
        StructField("table_name", StringType()), StructField("column_name", StringType()),
        StructField("actual_type", StringType())]))
    declared = (dictionary.filter(F.col("table_name").isin(list(DICTIONARY_TABLES)))
                .groupBy("table_name", "column_name")
                .agg(F.min_by("column_type", "position").alias("declared_type")))
    j = declared.join(actual, ["table_name", "column_name"], "full_outer")
    norm = F.when(F.col("actual_type") == "bigint", "int").otherwise(F.col("actual_type"))
    status = (F.when(F.col("actual_type").isNull(), "missing")
               .when(F.col("declared_type").isNull(), "undeclared")
               .when(F.lower(F.col("declared_type")) != norm, "type_mismatch")
               .otherwise("ok"))
    return j.select("table_name", "column_name", "declared_type", "actual_type",
                    status.alias("status"))


def reconciliation_checks(fact: DataFrame, sales: DataFrame, demand: DataFrame,
                          baskets: DataFrame, users: DataFrame) -> DataFrame:
    """Checks that the aggregates agree with the fact, one row per check.

    Each figure is a one-row aggregate tagged with its check and side; the union is
    regrouped by check, which pairs expected with actual without any cross join.
    """
    def figure(df: DataFrame, value: Column, check: str, side: str) -> DataFrame:
        return df.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("v")).select(
            F.lit(check).alias("check_name"), F.lit(side).alias("side"), "v")

    fact_rows = F.count(F.lit(1))
    fact_orders = F.count_distinct("order_id")
    figures = [
        figure(fact, fact_rows, "product_sales_lines", "expected"),
        figure(sales, F.sum("total_sales"), "product_sales_lines", "actual"),
        figure(fact, fact_rows, "demand_by_time_lines", "expected"),
        figure(demand, F.sum("item_count"), "demand_by_time_lines", "actual"),
        figure(fact, fact_rows, "basket_sizes_lines", "expected"),
        figure(baskets, F.sum("item_count"), "basket_sizes_lines", "actual"),
        figure(fact, fact_orders, "basket_sizes_orders", "expected"),
        figure(baskets, F.count(F.lit(1)), "basket_sizes_orders", "actual"),
        figure(fact, fact_orders, "user_order_counts_orders", "expected"),
        figure(users, F.sum("total_orders"), "user_order_counts_orders", "actual"),
    ]
    allf = figures[0]
    for f in figures[1:]:
        allf = allf.unionByName(f)
    return (allf.groupBy("check_name").agg(
                F.max(F.when(F.col("side") == "expected", F.col("v"))).alias("expected"),
                F.max(F.when(F.col("side") == "actual", F.col("v"))).alias("actual"))
                .withColumn("ok", F.col("expected") == F.col("actual")))


# Reference SQL (DuckDB) over the bronze tables.
_BRONZE = [("aisle_loads", "aisle_id IS NULL", "count(DISTINCT aisle_id)"),
           ("department_loads", "department_id IS NULL", "count(DISTINCT department_id)"),
           ("product_loads", "product_id IS NULL", "count(DISTINCT product_id)"),
           ("order_loads", "order_id IS NULL", "count(DISTINCT order_id)"),
           ("order_item_loads", "order_id IS NULL OR product_id IS NULL",
            "count(DISTINCT CASE WHEN order_id IS NOT NULL AND product_id IS NOT NULL "
            "THEN struct_pack(o := order_id, p := product_id) END)")]

LOAD_BATCH_COUNTS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, load_date, count(*)::BIGINT AS rows, {k}::BIGINT AS distinct_keys,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d WHERE d.load_date = x.load_date))::BIGINT
    AS repeats,
  count(*) FILTER (WHERE {n})::BIGINT AS null_keys
FROM {t} x GROUP BY load_date""" for t, n, k in _BRONZE)

ORDER_VALIDATION_REPORT_SQL = """
WITH r AS (
  SELECT load_date, unnest([
    CASE WHEN order_id IS NULL THEN 'null_order_id' END,
    CASE WHEN user_id IS NULL THEN 'null_user_id' END,
    CASE WHEN eval_set IS NULL OR eval_set NOT IN ('prior', 'train', 'test') THEN 'bad_eval_set' END,
    CASE WHEN order_dow IS NULL OR order_dow NOT BETWEEN 0 AND 6 THEN 'bad_weekday' END,
    CASE WHEN order_hour_of_day IS NULL OR order_hour_of_day NOT BETWEEN 0 AND 23 THEN 'bad_hour' END,
    CASE WHEN days_since_prior_order < 0 OR days_since_prior_order > 30
           OR (days_since_prior_order IS NULL AND order_number > 1) THEN 'bad_gap' END,
    CASE WHEN order_number IS NULL OR order_number < 1 THEN 'bad_order_number' END]) AS rule
  FROM order_loads)
SELECT rule, load_date, count(*)::BIGINT AS failing_rows FROM r WHERE rule IS NOT NULL GROUP BY 1, 2"""

CONFLICTING_VERSIONS_REPORT_SQL = """
SELECT order_id,
  count(DISTINCT struct_pack(u := user_id, e := eval_set, n := order_number, d := order_dow,
                             h := order_hour_of_day, g := days_since_prior_order))::BIGINT AS versions,
  count(*)::BIGINT AS rows, min(load_date) AS first_load, max(load_date) AS last_load
FROM order_loads WHERE order_id IS NOT NULL GROUP BY order_id HAVING versions >= 2"""

LATE_ITEM_REPORT_SQL = """
WITH o AS (SELECT order_id, min(load_date) AS order_first FROM order_loads
           WHERE order_id IS NOT NULL GROUP BY 1),
l AS (SELECT order_id, product_id, min(load_date) AS line_first FROM order_item_loads
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT l.order_id, l.product_id, o.order_first, l.line_first,
       (l.line_first - o.order_first)::INT AS days_late
FROM l JOIN o ON o.order_id = l.order_id WHERE l.line_first > o.order_first"""

ORPHAN_ITEM_REPORT_SQL = f"""WITH {ORDER_FACT_CTES}
SELECT i.order_id, i.product_id, i.load_date,
  CASE WHEN o.order_id IS NULL THEN 'unknown_order'
       WHEN p.product_id IS NULL THEN 'unknown_product'
       WHEN d.department_id IS NULL THEN 'unknown_department'
       WHEN a.aisle_id IS NULL THEN 'unknown_aisle' END AS reason
FROM silver_order_items i
LEFT JOIN silver_orders o ON o.order_id = i.order_id
LEFT JOIN silver_products p ON p.product_id = i.product_id
LEFT JOIN silver_departments d ON d.department_id = p.department_id
LEFT JOIN silver_aisles a ON a.aisle_id = p.aisle_id
WHERE o.order_id IS NULL OR p.product_id IS NULL OR d.department_id IS NULL OR a.aisle_id IS NULL"""

DESCRIBE_ORDER_LOADS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count({c})::BIGINT AS non_null,
  {"avg(" + c + ")::DOUBLE" if num else "NULL::DOUBLE"} AS mean,
  {"stddev_samp(" + c + ")::DOUBLE" if num else "NULL::DOUBLE"} AS stddev,
  {lo} AS min_value, {hi} AS max_value FROM order_loads""" for c, num, lo, hi in [
    ("order_id", True, "min(order_id)::VARCHAR", "max(order_id)::VARCHAR"),
    ("user_id", True, "min(user_id)::VARCHAR", "max(user_id)::VARCHAR"),
    ("eval_set", False, "min(eval_set)", "max(eval_set)"),
    ("order_number", True, "min(order_number)::VARCHAR", "max(order_number)::VARCHAR"),
    ("order_dow", True, "min(order_dow)::VARCHAR", "max(order_dow)::VARCHAR"),
    ("order_hour_of_day", True, "min(order_hour_of_day)::VARCHAR", "max(order_hour_of_day)::VARCHAR"),
    ("days_since_prior_order", True,
     "printf('%.1f', min(days_since_prior_order))", "printf('%.1f', max(days_since_prior_order))"),
    ("load_date", False, "strftime(min(load_date), '%Y-%m-%d')", "strftime(max(load_date), '%Y-%m-%d')"),
])

BRONZE_PROFILE_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, 'bronze' AS layer, '2026-07-10T00:00:00' AS run_at,
  (SELECT count(*) FROM {t})::BIGINT AS total_records,
  ((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT
    AS duplicates,
  {n}::INT AS column_count, '{types}' AS column_types""" for t, n, types in [
    ("aisle_loads", 3, "aisle_id:int,aisle:string,load_date:date"),
    ("department_loads", 3, "department_id:int,department:string,load_date:date"),
    ("product_loads", 5, "product_id:bigint,product_name:string,aisle_id:string,"
                         "department_id:string,load_date:date"),
    ("order_loads", 8, "order_id:bigint,user_id:bigint,eval_set:string,order_number:int,"
                       "order_dow:int,order_hour_of_day:int,days_since_prior_order:double,"
                       "load_date:date"),
    ("order_item_loads", 5, "order_id:bigint,product_id:bigint,add_to_cart_order:int,"
                            "reordered:int,load_date:date"),
])

BRONZE_COMPACTION_SQL = "SELECT DISTINCT * FROM order_item_loads"

DICTIONARY_CONFORMANCE_SQL = """
WITH actual(table_name, column_name, actual_type) AS (VALUES
  ('aisle', 'aisle_id', 'int'), ('aisle', 'aisle_name', 'string'),
  ('departments', 'department_id', 'int'), ('departments', 'department_name', 'string'),
  ('products', 'product_id', 'bigint'), ('products', 'product_name', 'string'),
  ('products', 'aisle_id', 'int'), ('products', 'department_id', 'int'),
  ('products', 'load_date', 'date'), ('products', 'aisle_id_invalid', 'int'),
  ('products', 'department_id_invalid', 'int'),
  ('orders', 'order_id', 'bigint'), ('orders', 'user_id', 'bigint'), ('orders', 'eval_set', 'string'),
  ('orders', 'order_number', 'int'), ('orders', 'day_of_week', 'int'), ('orders', 'hour_of_day', 'int'),
  ('orders', 'days_since_prior_order', 'double'), ('orders', 'is_first_order', 'int'),
  ('orders', 'day_name', 'string'), ('orders', 'load_date', 'date'),
  ('order_items', 'order_id', 'bigint'), ('order_items', 'product_id', 'bigint'),
  ('order_items', 'cart_position', 'int'), ('order_items', 'reordered', 'int'),
  ('order_items', 'load_date', 'date')),
declared AS (SELECT table_name, column_name, arg_min(column_type, position) AS declared_type
  FROM column_dictionary
  WHERE table_name IN ('aisle', 'departments', 'products', 'orders', 'order_items') GROUP BY 1, 2)
SELECT coalesce(d.table_name, a.table_name) AS table_name,
       coalesce(d.column_name, a.column_name) AS column_name, d.declared_type, a.actual_type,
  CASE WHEN a.actual_type IS NULL THEN 'missing' WHEN d.declared_type IS NULL THEN 'undeclared'
       WHEN lower(d.declared_type) <> CASE WHEN a.actual_type = 'bigint' THEN 'int' ELSE a.actual_type END
       THEN 'type_mismatch' ELSE 'ok' END AS status
FROM declared d FULL OUTER JOIN actual a
  ON a.table_name = d.table_name AND a.column_name = d.column_name"""
