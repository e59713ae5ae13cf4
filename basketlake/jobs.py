"""Runnable jobs: each takes a session and the folder holding the bronze tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that the data model says must store something (a silver load, a gold
overwrite) write into a fresh run folder below the shared work folder (see
:mod:`basketlake.session`) and return the table as read back from storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.cleaning import conform_to_dictionary
from basketlake.operators.loads import append_new_keys
from basketlake.plans import (
    analytics, approx, audit, erasure, gold, learning, mining, planning,
    publishing, recovery, silver, substitutes,
)
from basketlake.schemas import SILVER
from basketlake.session import new_run_dir
from basketlake.sources.buckets import upsert_buckets
from basketlake.sources.tables import (
    append_table, compact_table, create_or_load, erase_rows, overwrite_partitions,
    overwrite_table, read_table, replace_table, table_exists,
)


def bronze(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One bronze (or other input) table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Silver:
    """The five silver tables built lazily from one folder of bronze tables, each with exactly
    its declared columns. ``before`` leaves out loads from that date on; ``instead`` has tables
    that take the place of those in the folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, before: str | None = None,
                 instead: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.dir = tables_dir
        self.before = before
        self.instead = instead or {}

    def _b(self, name: str) -> DataFrame:
        loads = self.instead.get(name) or bronze(self.spark, self.dir, name)
        return _before(loads, self.before) if self.before else loads

    @property
    def aisles(self) -> DataFrame:
        return conform_to_dictionary(silver.silver_aisles(self._b("aisle_loads")),
                                     SILVER["silver_aisles"])

    @property
    def departments(self) -> DataFrame:
        return conform_to_dictionary(silver.silver_departments(self._b("department_loads")),
                                     SILVER["silver_departments"])

    @property
    def products(self) -> DataFrame:
        return conform_to_dictionary(silver.silver_products(self._b("product_loads")),
                                     SILVER["silver_products"])

    @property
    def orders(self) -> DataFrame:
        return conform_to_dictionary(silver.silver_orders(self._b("order_loads")),
                                     SILVER["silver_orders"])

    @property
    def order_items(self) -> DataFrame:
        return conform_to_dictionary(silver.silver_order_items(self._b("order_item_loads")),
                                     SILVER["silver_order_items"])

    @property
    def items_by_order(self) -> DataFrame:
        """The same rows as ``order_items``, with the lines of an order together."""
        return conform_to_dictionary(silver.silver_order_items(self._b("order_item_loads"), by_order=True),
                                     SILVER["silver_order_items"])

    def fact(self, order_cols: tuple[str, ...] = (),
             item_cols: tuple[str, ...] = ()) -> DataFrame:
        return gold.order_fact(self.items_by_order, self.orders, self.products,
                               self.departments, self.aisles, order_cols, item_cols)

    def purchases(self, *cols: str) -> DataFrame:
        """``order_id``, ``product_id`` and ``cols`` of the fact's lines. ``cols`` describe the order or the
        product, never the line itself, so it does not matter which landed copy of a line is taken."""
        items = silver.ordered_products(self._b("order_item_loads")).withColumn("reordered", F.lit(None))
        more = tuple(c for c in cols if c not in gold.FACT_COLUMNS)
        fact = gold.order_fact(items, self.orders, self.products, self.departments, self.aisles, more)
        return fact.select("order_id", "product_id", *cols)


SILVER_ORDER_COLUMNS = [f.name for f in SILVER["silver_orders"].fields]


# Silver loads into an empty store --------------------------------------------------

def silver_aisles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver aisles from bronze and load them by changed-name upsert."""
    path = f"{new_run_dir(spark, 'silver')}/silver_aisles"
    return create_or_load(spark, Silver(spark, tables_dir).aisles, path, "upsert_changed",
                          keys=["aisle_id"], cols=["aisle_name"])


def silver_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver departments from bronze and load them by changed-name upsert."""
    path = f"{new_run_dir(spark, 'silver')}/silver_departments"
    return create_or_load(spark, Silver(spark, tables_dir).departments, path, "upsert_changed",
                          keys=["department_id"], cols=["department_name"])


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver products from bronze and load them by full-row upsert."""
    path = f"{new_run_dir(spark, 'silver')}/silver_products"
    return create_or_load(spark, Silver(spark, tables_dir).products, path, "upsert_all",
                          keys=["product_id"])


def silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver orders from all of bronze, stored partitioned by load date with
    every partition replaced, so an order sits in one partition only."""
    path = f"{new_run_dir(spark, 'silver')}/silver_orders"
    overwrite_partitions(Silver(spark, tables_dir).orders, path, "load_date", dynamic=False)
    return read_table(spark, path).select(*SILVER_ORDER_COLUMNS)


def silver_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver order items and load them insert-only."""
    path = f"{new_run_dir(spark, 'silver')}/silver_order_items"
    return create_or_load(spark, Silver(spark, tables_dir).order_items, path, "append_new_keys",
                          keys=["order_id", "product_id"],
                          order_by=["load_date", "cart_position", "reordered"])


# Gold ------------------------------------------------------------------------------

def _stored_gold(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'gold')}/{name}"
    overwrite_table(df, path)
    return read_table(spark, path)


def _stored_fact(spark: SparkSession, tables_dir: str, **extra: tuple[str, ...]) -> DataFrame:
    """The fact written once to the run folder and read back, for jobs that read it
    several times (each then scans the stored columns instead of repeating the
    joins). A job with one aggregate builds it from the fact's plan directly and
    stores only the aggregate."""
    return _stored_gold(spark, Silver(spark, tables_dir).fact(**extra), "order_fact")


def order_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the gold fact table in full and return it."""
    return _stored_fact(spark, tables_dir)


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best sellers: order lines and reorder share per product, stored as a gold table."""
    return _stored_gold(spark, gold.product_sales(Silver(spark, tables_dir).fact()), "product_sales")


def demand_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak hours: order lines per hour and weekday, stored as a gold table."""
    return _stored_gold(spark, gold.demand_by_time(Silver(spark, tables_dir).fact()), "demand_by_time")


def basket_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per order, stored as a gold table."""
    return _stored_gold(spark, gold.basket_sizes(Silver(spark, tables_dir).fact()), "basket_sizes")


def user_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders per shopper, stored as a gold table."""
    return _stored_gold(spark, gold.user_order_counts(Silver(spark, tables_dir).fact()),
                        "user_order_counts")


# Analyses ----------------------------------------------------------------------------

def reorder_rate_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, orders and reorder share per department."""
    return analytics.reorder_rate_by_department(Silver(spark, tables_dir).fact())


def reorder_rate_by_aisle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and reorder share per aisle within its department."""
    return analytics.reorder_rate_by_aisle(Silver(spark, tables_dir).fact())


def top_products_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best sellers of each department, ties kept."""
    return analytics.top_products_per_department(Silver(spark, tables_dir).fact())


def sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and orders by department and aisle, with subtotals and a grand total."""
    return analytics.sales_rollup(Silver(spark, tables_dir).fact())


def demand_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-by-weekday grid of order lines."""
    return analytics.demand_heatmap(Silver(spark, tables_dir).fact())


def department_demand_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per department and hour, with the department's share of the hour."""
    return analytics.department_demand_by_hour(Silver(spark, tables_dir).fact())


def reorder_rate_by_cart_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder share by the position at which a product entered the cart."""
    return analytics.reorder_rate_by_cart_position(Silver(spark, tables_dir).order_items)


def first_vs_repeat_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket size and reorder share of first orders against later ones."""
    fact = Silver(spark, tables_dir).fact(order_cols=("is_first_order",))
    return analytics.first_vs_repeat_baskets(fact)


def days_between_orders_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per gap since the shopper's previous order, with shares."""
    return analytics.days_between_orders_histogram(Silver(spark, tables_dir).orders)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per basket size, with the cumulative share."""
    return analytics.basket_size_distribution(gold.basket_sizes(Silver(spark, tables_dir).fact()))


def user_order_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper: orders, mean and longest gap, most frequent weekday and hour."""
    return analytics.user_order_cadence(Silver(spark, tables_dir).orders)


def user_order_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's day on its shopper's own time line."""
    return analytics.user_order_timeline(Silver(spark, tables_dir).orders)


def user_product_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper and product: purchases, first and last order number, mean cart position, reorders."""
    fact = Silver(spark, tables_dir).fact(order_cols=("order_number",),
                                          item_cols=("cart_position",))
    return analytics.user_product_stats(fact)


def user_favorite_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper's three most bought products, ties kept."""
    s = Silver(spark, tables_dir)
    return analytics.user_favorite_products(s.purchases("user_id"), s.products)


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products that appear in no order line of the fact."""
    s = Silver(spark, tables_dir)
    return analytics.unsold_products(s.products, s.fact())


def product_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last landing, loads, versions and order lines per product."""
    s = Silver(spark, tables_dir)
    return analytics.product_lifecycle(s._b("product_loads"), s.order_items)


def eval_set_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, shoppers and order lines per evaluation set."""
    s = Silver(spark, tables_dir)
    return analytics.eval_set_summary(s.orders, s.order_items)


def department_basket_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of baskets holding at least one product of each department."""
    return analytics.department_basket_share(_stored_fact(spark, tables_dir))


def hourly_reorder_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder share of order lines by weekday name and hour."""
    return analytics.hourly_reorder_rate(Silver(spark, tables_dir).fact())


def order_number_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers reaching their n-th order, for every n."""
    return analytics.order_number_survival(Silver(spark, tables_dir).orders)


def peak_hour_per_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest hour of each weekday, ties kept."""
    return analytics.peak_hour_per_weekday(gold.demand_by_time(Silver(spark, tables_dir).fact()))


def product_sales_by_load_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New order lines per product and load batch against the batch a week earlier."""
    return analytics.product_sales_by_load_week(Silver(spark, tables_dir).order_items)


def reorder_rate_by_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder share by days since the shopper's previous order."""
    fact = Silver(spark, tables_dir).fact(order_cols=("is_first_order", "days_since_prior_order"))
    return analytics.reorder_rate_by_gap(fact)


def basket_size_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and basket sizes per hour of day."""
    return analytics.basket_size_by_hour(Silver(spark, tables_dir).fact())


def repeat_purchase_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders between a shopper's repeat purchases of each product."""
    return analytics.repeat_purchase_interval(
        Silver(spark, tables_dir).fact(order_cols=("order_number",)))


def invalid_product_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected product rows to a quarantine table and return it."""
    rejected = silver.invalid_product_quarantine(bronze(spark, tables_dir, "product_loads"))
    return _stored_gold(spark, rejected, "product_quarantine")


def product_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each product's attributes across loads."""
    return silver.product_change_history(bronze(spark, tables_dir, "product_loads"))


# Incremental loads against a stored table ---------------------------------------------

def _before(df: DataFrame, day: str) -> DataFrame:
    return df.filter(F.col("load_date") < F.lit(day).cast("date"))


def _on_or_after(df: DataFrame, day: str) -> DataFrame:
    return df.filter(F.col("load_date") >= F.lit(day).cast("date"))


def _on(df: DataFrame, day: str) -> DataFrame:
    return df.filter(F.col("load_date") == F.lit(day).cast("date"))


def aisle_upsert_null_safe(spark: SparkSession, tables_dir: str,
                           batch_from: str = "2026-06-01") -> DataFrame:
    """Store silver aisles built from loads before ``batch_from``, then merge the
    aisles built from the later loads with a null-safe change test."""
    loads = bronze(spark, tables_dir, "aisle_loads")
    path = f"{new_run_dir(spark, 'silver')}/silver_aisles"
    create_or_load(spark, silver.silver_aisles(_before(loads, batch_from)), path,
                   "upsert_changed", keys=["aisle_id"], cols=["aisle_name"])
    return create_or_load(spark, silver.silver_aisles(_on_or_after(loads, batch_from)), path,
                          "upsert_changed", keys=["aisle_id"], cols=["aisle_name"],
                          null_safe=True)


def orders_dynamic_partition_overwrite(spark: SparkSession, tables_dir: str,
                                       batch_date: str = "2026-06-29") -> DataFrame:
    """Store silver orders of the loads before ``batch_date`` partitioned by load
    date, then write the orders of that one load replacing only its partition."""
    loads = bronze(spark, tables_dir, "order_loads")
    path = f"{new_run_dir(spark, 'silver')}/silver_orders"
    overwrite_partitions(silver.silver_orders(_before(loads, batch_date)), path, "load_date",
                         dynamic=False)
    overwrite_partitions(silver.silver_orders(_on(loads, batch_date)), path, "load_date",
                         dynamic=True)
    return read_table(spark, path).select(*SILVER_ORDER_COLUMNS)


def product_upsert_batch(spark: SparkSession, tables_dir: str,
                         batch_date: str = "2026-06-29") -> DataFrame:
    """Store silver products of the loads before ``batch_date``, then merge that load's products in:
    matched rows replaced in full, new ones inserted. Only buckets with changed products are rewritten."""
    loads = bronze(spark, tables_dir, "product_loads")
    path = f"{new_run_dir(spark, 'silver')}/silver_products"
    upsert_buckets(silver.silver_products(_before(loads, batch_date)), path, ["product_id"])
    return upsert_buckets(silver.silver_products(_on(loads, batch_date)), path, ["product_id"])


def order_items_new_keys(spark: SparkSession, tables_dir: str,
                         batch_date: str = "2026-06-29") -> DataFrame:
    """Insert-only load of one batch of order lines into the stored silver items.

    The rows to add are written to a batch table first and appended from there, so
    the returned rows are exactly the ones appended, and a rerun of the anti-join
    against the grown table finds nothing left to add.
    """
    loads = bronze(spark, tables_dir, "order_item_loads")
    run = new_run_dir(spark, "silver")
    path = f"{run}/silver_order_items"
    create_or_load(spark, silver.silver_order_items(_before(loads, batch_date)), path,
                   "append_new_keys", keys=["order_id", "product_id"])
    batch = (_on(loads, batch_date)
             .withColumnRenamed("add_to_cart_order", "cart_position")
             .select("order_id", "product_id", "cart_position", "reordered", "load_date"))
    rows = append_new_keys(read_table(spark, path), batch, ["order_id", "product_id"],
                           ["cart_position", "reordered"])
    overwrite_table(rows, f"{run}/appended_batch")
    appended = read_table(spark, f"{run}/appended_batch")
    append_table(appended, path)
    return appended


def order_fact_changes(spark: SparkSession, tables_dir: str,
                       since: str = "2026-06-29") -> DataFrame:
    """Store the fact of the loads before ``since``, bring it up to date with the later loads and
    return the changed lines, which are stored for tables further down.

    A line can only change if its order is in the later loads or its product is described
    differently after them. Only such lines are read, deduplicated and joined again.
    """
    path = f"{new_run_dir(spark, 'gold')}/order_fact"
    earlier, s = Silver(spark, tables_dir, before=since), Silver(spark, tables_dir)
    overwrite_table(earlier.fact(), path)
    orders, items = (bronze(spark, tables_dir, name) for name in ("order_loads", "order_item_loads"))
    loaded = _stored_gold(spark, _on_or_after(orders, since).select("order_id").union(
        _on_or_after(items, since).select("order_id")).distinct(), "loaded_orders")
    was, now = (gold.product_dimension(x.products, x.departments, x.aisles) for x in (earlier, s))
    moved = _stored_gold(spark, was.exceptAll(now).union(now.exceptAll(was)).select("product_id").distinct(),
                         "moved_products")
    touched = lambda lines: gold.touched_lines(lines, loaded, moved)
    lines = _stored_gold(spark, touched(items), "touched_items")
    orders = orders.join(lines.select("order_id").distinct(), "order_id", "left_semi")
    fact = Silver(spark, tables_dir, instead={"order_loads": orders, "order_item_loads": lines}).fact()
    return refresh_fact(spark, path, fact, touched)


def refresh_fact(spark: SparkSession, path: str, fact: DataFrame,
                 touched: Callable[[DataFrame], DataFrame] = lambda lines: lines) -> DataFrame:
    """Turn the lines of the fact stored at ``path`` that ``touched`` selects (all, if not given) into
    ``fact`` and return the stored changes. Without any, the table is left alone."""
    if not table_exists(spark, path):
        raise FileNotFoundError(path)
    stored = read_table(spark, path)
    changes = _stored_gold(spark, gold.fact_changes(touched(stored), fact), "order_fact_changes")
    if not changes.isEmpty():
        replace_table(gold.apply_changes(stored, changes), path)
    return changes


def _layers(spark: SparkSession, tables_dir: str, store: str) -> dict[str, int]:
    """Build silver orders, silver order items, the fact and its aggregates from the bronze tables of
    ``store`` and replace the stored ones. Returns the rows of the first three."""
    s = Silver(spark, tables_dir, instead={
        name: read_table(spark, f"{store}/bronze/{name}") for name in ("order_loads", "order_item_loads")})
    counts = {}
    stored = lambda name: read_table(spark, f"{store}/{name}")
    for name, build in {
            "silver_orders": lambda: s.orders, "silver_order_items": lambda: s.items_by_order,
            "order_fact": lambda: gold.order_fact(stored("silver_order_items"), stored("silver_orders"),
                                                  s.products, s.departments, s.aisles)}.items():
        overwrite_table(build(), f"{store}/{name}")
        counts[name] = stored(name).count()
    fact = stored("order_fact")
    for name, build in gold.AGGREGATES.items():
        overwrite_table(build(fact), f"{store}/{name}")
    return counts


def shopper_erasure(spark: SparkSession, tables_dir: str,
                    user_ids: list[int] | None = None) -> DataFrame:
    """Erase shoppers from every layer of a copy of the tables, and report what was removed.

    Without ``user_ids``, every shopper whose id is divisible by 50 is erased.
    """
    store = new_run_dir(spark, "erasure")
    for name in erasure.TABLES:
        overwrite_table(bronze(spark, tables_dir, name), f"{store}/bronze/{name}")
    before = _layers(spark, tables_dir, store)
    if user_ids is None:
        landed = erasure.with_order_keys(read_table(spark, f"{store}/bronze/landing_files"))
        shoppers = (read_table(spark, f"{store}/bronze/order_loads").select("user_id")
                    .union(landed.select("user_id")).where("user_id % 50 = 0").distinct())
        # Stored, because the tables that they are read from are about to lose these rows.
        shoppers = replace_table(shoppers, f"{store}/erased_shoppers")
    else:
        shoppers = spark.createDataFrame([(i,) for i in user_ids], "user_id long")
    counts = erasure.erase_shoppers(spark, f"{store}/bronze", shoppers)
    if user_ids is None:
        erase_rows(spark, f"{store}/erased_shoppers", lambda ids: ids.limit(0))
    after = _layers(spark, tables_dir, store)
    return spark.createDataFrame(
        [(name, *n) for name, n in counts.items()] + [(name, n, after[name]) for name, n in before.items()],
        "table_name string, rows_before long, rows_after long")


def interrupted_rewrite_recovery(spark: SparkSession, tables_dir: str,
                                 since: str = "2026-04-01") -> DataFrame:
    """Stop each kind of table rewrite at every change to its files, and report what was lost.

    The aisles, departments and products of the loads before ``since`` are merged with the later
    loads; the order lines are compacted. Everything happens on copies in the run folder.
    """
    run = new_run_dir(spark, "interrupted")
    drills = []
    for name, strategy, keys, cols in [
            ("aisles", "upsert_changed", ["aisle_id"], ["aisle_name"]),
            ("departments", "upsert_changed", ["department_id"], ["department_name"]),
            ("products", "upsert_all", ["product_id"], None)]:
        build, table = getattr(silver, f"silver_{name}"), f"{name[:-1]}_loads"
        loads = bronze(spark, tables_dir, table)
        batch = _stored_gold(spark, build(loads.where(F.col("load_date") >= since)), f"{name}_batch")
        merge = lambda path, stop, batch=batch, strategy=strategy, keys=keys, cols=cols: create_or_load(
            spark, batch, path, strategy, keys, cols, before_change=stop)
        earlier = _stored_gold(spark, build(_before(loads, since)), f"{name}_before")
        drills.append((f"silver_{name}", earlier, merge))
    compact = lambda path, stop: compact_table(spark, path, stop)
    drills.append(("order_item_loads", bronze(spark, tables_dir, "order_item_loads"), compact))
    return spark.createDataFrame(
        [(name, *recovery.interrupt_everywhere(table, f"{run}/{name}", rewrite))
         for name, table, rewrite in drills], recovery.REPORT)


# Audits and profiles --------------------------------------------------------------------

BRONZE_NAMES = ["aisle_loads", "department_loads", "product_loads", "order_loads",
                "order_item_loads"]


def bronze_profile_report(spark: SparkSession, tables_dir: str,
                          run_at: str | None = None) -> DataFrame:
    """Profile every bronze table, stamped with ``run_at`` (now, in UTC, if not given),
    and store the report in its own folder, outside every table folder."""
    run_at = run_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    parts = [audit.profile_table(bronze(spark, tables_dir, t), t, "bronze", run_at)
             for t in BRONZE_NAMES]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return _stored_gold(spark, report, "bronze_profile_report")


def describe_columns(spark: SparkSession, tables_dir: str, table: str = "order_loads") -> DataFrame:
    """Per-column summary statistics of a bronze table."""
    return audit.describe_columns(bronze(spark, tables_dir, table))


def load_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct keys, exact repeats and null keys per bronze table and load."""
    return audit.load_batch_counts({t: bronze(spark, tables_dir, t) for t in BRONZE_NAMES})


def order_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze order rows breaking each documented rule, per load."""
    return audit.order_validation_report(bronze(spark, tables_dir, "order_loads"))


def conflicting_versions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose bronze rows disagree beyond the load date."""
    return audit.conflicting_versions_report(bronze(spark, tables_dir, "order_loads"))


def late_item_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines first landed after their order, and how late."""
    return audit.late_item_report(bronze(spark, tables_dir, "order_item_loads"),
                                  bronze(spark, tables_dir, "order_loads"))


def orphan_item_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver order lines the fact drops, with the first missing link."""
    s = Silver(spark, tables_dir)
    return audit.orphan_item_report(s.order_items, s.orders, s.products, s.departments,
                                    s.aisles)


def dictionary_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared against actual silver columns, with a status per column."""
    s = Silver(spark, tables_dir)
    tables = {"silver_aisles": s.aisles, "silver_departments": s.departments,
              "silver_products": s.products, "silver_orders": s.orders,
              "silver_order_items": s.order_items}
    return audit.dictionary_conformance(spark, bronze(spark, tables_dir, "column_dictionary"),
                                        tables)


def publish_silver_by_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each silver table as the data dictionary declares it, or refuse it as a whole."""
    s = Silver(spark, tables_dir)
    tables = {"silver_aisles": s.aisles, "silver_departments": s.departments,
              "silver_products": s.products, "silver_orders": s.orders,
              "silver_order_items": s.order_items}
    return publishing.publish_tables(spark, bronze(spark, tables_dir, "column_dictionary"), {
        declared: tables[name] for declared, name in audit.DICTIONARY_TABLES.items()},
        new_run_dir(spark, "published"))


def bronze_compaction(spark: SparkSession, tables_dir: str,
                      table: str = "order_item_loads") -> DataFrame:
    """Store the bronze table in the run folder, then compact it in place: exact
    repeated rows removed, every distinct landed row and its load date kept. (The
    input folder itself is never modified.)"""
    path = f"{new_run_dir(spark, 'bronze')}/{table}"
    append_table(bronze(spark, tables_dir, table), path)
    return compact_table(spark, path)


def gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks that the gold aggregates agree with the fact."""
    fact = _stored_fact(spark, tables_dir)
    return audit.reconciliation_checks(fact, gold.product_sales(fact), gold.demand_by_time(fact),
                                       gold.basket_sizes(fact), gold.user_order_counts(fact))


# Reference SQL (DuckDB) for the incremental loads: the silver definitions applied to
# the loads before and from the batch date, then merged as each strategy defines.
def _silver_over(cte: str, table: str, where: str, renames: dict[str, str]) -> str:
    """A silver CTE over only the bronze rows matching ``where``, its names renamed
    so that two versions can sit in one query."""
    out = cte.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {where}) {table}")
    for old, new in renames.items():
        out = out.replace(old, new)
    return out


_AISLES_BEFORE = _silver_over(silver.SILVER_AISLES_CTE, "aisle_loads",
                              "load_date < DATE '2026-06-01'", {"silver_aisles": "t"})
_AISLES_FROM = _silver_over(silver.SILVER_AISLES_CTE, "aisle_loads",
                            "load_date >= DATE '2026-06-01'", {"silver_aisles": "s"})
AISLE_UPSERT_NULL_SAFE_SQL = f"""WITH {_AISLES_BEFORE}, {_AISLES_FROM}
SELECT * FROM s UNION ALL SELECT * FROM t WHERE aisle_id NOT IN (SELECT aisle_id FROM s)"""

_PRODUCTS_BEFORE = _silver_over(silver.SILVER_PRODUCTS_CTE, "product_loads",
                                "load_date < DATE '2026-06-29'",
                                {"valid_products": "tv", "silver_products": "t"})
_PRODUCTS_ON = _silver_over(silver.SILVER_PRODUCTS_CTE, "product_loads",
                            "load_date = DATE '2026-06-29'",
                            {"valid_products": "sv", "silver_products": "s"})
PRODUCT_UPSERT_BATCH_SQL = f"""WITH {_PRODUCTS_BEFORE}, {_PRODUCTS_ON}
SELECT * FROM s UNION ALL SELECT * FROM t WHERE product_id NOT IN (SELECT product_id FROM s)"""

_ORDERS_BEFORE = _silver_over(silver.SILVER_ORDERS_CTE, "order_loads",
                              "load_date < DATE '2026-06-29'", {"silver_orders": "t"})
_ORDERS_ON = _silver_over(silver.SILVER_ORDERS_CTE, "order_loads",
                          "load_date = DATE '2026-06-29'", {"silver_orders": "s"})
ORDERS_DYNAMIC_PARTITION_OVERWRITE_SQL = f"""WITH {_ORDERS_BEFORE}, {_ORDERS_ON}
SELECT * FROM t WHERE load_date <> DATE '2026-06-29' UNION ALL SELECT * FROM s"""

_ITEMS_BEFORE = _silver_over(silver.SILVER_ORDER_ITEMS_CTE, "order_item_loads",
                             "load_date < DATE '2026-06-29'", {"silver_order_items": "t"})
ORDER_ITEMS_NEW_KEYS_SQL = f"""WITH {_ITEMS_BEFORE},
b AS (SELECT order_id, product_id, add_to_cart_order AS cart_position, reordered, load_date FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id
    ORDER BY add_to_cart_order ASC NULLS LAST, reordered ASC NULLS LAST) AS rn
  FROM order_item_loads WHERE load_date = DATE '2026-06-29'
    AND order_id IS NOT NULL AND product_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM b WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE t.order_id = b.order_id AND t.product_id = b.product_id)"""

GOLD_RECONCILIATION_SQL = f"""WITH {gold.ORDER_FACT_CTES},
n AS (SELECT count(*)::BIGINT AS rows, count(DISTINCT order_id)::BIGINT AS orders FROM order_fact),
b AS (SELECT order_id, count(*) AS c FROM order_fact GROUP BY 1),
u AS (SELECT user_id, count(DISTINCT order_id) AS c FROM order_fact GROUP BY 1),
c(check_name, expected, actual) AS (
  SELECT 'product_sales_lines', rows, rows FROM n
  UNION ALL SELECT 'demand_by_time_lines', rows, rows FROM n
  UNION ALL SELECT 'basket_sizes_lines', rows, (SELECT sum(c) FROM b)::BIGINT FROM n
  UNION ALL SELECT 'basket_sizes_orders', orders, (SELECT count(*) FROM b)::BIGINT FROM n
  UNION ALL SELECT 'user_order_counts_orders', orders, (SELECT sum(c) FROM u)::BIGINT FROM n)
SELECT check_name, expected, actual, expected = actual AS ok FROM c"""


# Approximate figures ----------------------------------------------------------------------

def approx_distinct_users_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct shoppers per product (HyperLogLog++)."""
    return approx.approx_distinct_users_per_product(Silver(spark, tables_dir).fact())


def approx_basket_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of basket size."""
    return approx.approx_basket_size_quantiles(gold.basket_sizes(Silver(spark, tables_dir).fact()))


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least 1% of all order lines."""
    return approx.heavy_hitter_products(Silver(spark, tables_dir).fact())


def approx_gap_quantiles_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the gap before an order, per department."""
    fact = Silver(spark, tables_dir).fact(order_cols=("is_first_order", "days_since_prior_order"))
    return approx.approx_gap_quantiles_by_department(fact)


def export_gold_csv(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Export product sales as CSV with a header into the run folder and return the
    rows read back from the export with the same quoting rules."""
    from basketlake.sources.tables import export_csv, read_exported_csv
    sales = gold.product_sales(Silver(spark, tables_dir).fact())
    path = f"{new_run_dir(spark, 'export')}/product_sales_csv"
    export_csv(sales, path, single_file=single_file)
    return read_exported_csv(spark, path, sales.schema)


# Basket mining and models ---------------------------------------------------------------

def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Product sets bought together in at least a share of baskets."""
    return mining.frequent_itemsets(Silver(spark, tables_dir).purchases(), min_support)


def product_pair_counts(spark: SparkSession, tables_dir: str, min_orders: int = 50) -> DataFrame:
    """Pairs of products found together in at least a number of orders."""
    return mining.product_pair_counts(Silver(spark, tables_dir).purchases(), min_orders)


def association_rules(spark: SparkSession, tables_dir: str, min_orders: int = 50,
                      min_confidence: float = 0.1) -> DataFrame:
    """Rules 'buyers of A also buy B' with support, confidence and lift."""
    return mining.association_rules(Silver(spark, tables_dir).purchases(), min_orders, min_confidence)


def reorder_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on shoppers not held out, store the fitted model in the run folder, score
    every candidate."""
    s = Silver(spark, tables_dir)
    fact = _stored_fact(spark, tables_dir, order_cols=("eval_set", "order_number"))
    model_path = f"{new_run_dir(spark, 'models')}/reorder_model"
    return learning.reorder_prediction(fact, s.orders, model_path)


def next_order_gap_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted days until each shopper's train or test order."""
    return learning.next_order_gap_prediction(Silver(spark, tables_dir).orders)


def next_order_gap_prediction_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days until the next order of each department's buyers, to time replenishment offers."""
    s = Silver(spark, tables_dir)
    return planning.next_order_gap_by_department(
        learning.next_order_gap_prediction(s.orders), s.purchases("user_id", "department_name", "eval_set"))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected order lines per product for the coming load, with a backtest over the last four."""
    return planning.product_demand_forecast(Silver(spark, tables_dir).order_items)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopper segments from order frequency, gaps, basket size, reorders and department mix."""
    fact = _stored_fact(spark, tables_dir, order_cols=("is_first_order", "days_since_prior_order"))
    return learning.customer_segments(fact)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten recommended products per shopper from implicit matrix factorisation."""
    return learning.product_recommendations(_stored_fact(spark, tables_dir))


def product_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A vector per product learned from baskets read as sentences."""
    return learning.product_embeddings(Silver(spark, tables_dir).fact(item_cols=("cart_position",)))


def product_substitutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five substitutes per product, for when it is out of stock."""
    return substitutes.product_substitutes(bronze(spark, tables_dir, "receipt_item_loads"))
