"""Each job against its reference SQL (DuckDB) over the same bronze tables, on the
small copy with nulls, repeats and repeated keys, and on the smallest scale."""

import pytest

from basketlake import jobs
from basketlake.plans import analytics, audit, gold, silver
from compare import assert_same, data_dir, duck

CASES = {
    "silver_aisles": (jobs.silver_aisles, silver.SILVER_AISLES_SQL),
    "silver_departments": (jobs.silver_departments, silver.SILVER_DEPARTMENTS_SQL),
    "silver_products": (jobs.silver_products, silver.SILVER_PRODUCTS_SQL),
    "silver_orders": (jobs.silver_orders, silver.SILVER_ORDERS_SQL),
    "silver_order_items": (jobs.silver_order_items, silver.SILVER_ORDER_ITEMS_SQL),
    "order_fact": (jobs.order_fact, gold.ORDER_FACT_SQL),
    "product_sales": (jobs.product_sales, gold.PRODUCT_SALES_SQL),
    "demand_by_time": (jobs.demand_by_time, gold.DEMAND_BY_TIME_SQL),
    "basket_sizes": (jobs.basket_sizes, gold.BASKET_SIZES_SQL),
    "user_order_counts": (jobs.user_order_counts, gold.USER_ORDER_COUNTS_SQL),
    "invalid_product_quarantine": (jobs.invalid_product_quarantine,
                                   silver.INVALID_PRODUCT_QUARANTINE_SQL),
    "product_change_history": (jobs.product_change_history, silver.PRODUCT_CHANGE_HISTORY_SQL),
    "describe_columns": (jobs.describe_columns, audit.DESCRIBE_ORDER_LOADS_SQL),
    "load_batch_counts": (jobs.load_batch_counts, audit.LOAD_BATCH_COUNTS_SQL),
    "order_validation_report": (jobs.order_validation_report, audit.ORDER_VALIDATION_REPORT_SQL),
    "conflicting_versions_report": (jobs.conflicting_versions_report,
                                    audit.CONFLICTING_VERSIONS_REPORT_SQL),
    "late_item_report": (jobs.late_item_report, audit.LATE_ITEM_REPORT_SQL),
    "orphan_item_report": (jobs.orphan_item_report, audit.ORPHAN_ITEM_REPORT_SQL),
    "dictionary_conformance": (jobs.dictionary_conformance, audit.DICTIONARY_CONFORMANCE_SQL),
    "bronze_compaction": (jobs.bronze_compaction, audit.BRONZE_COMPACTION_SQL),
    "aisle_upsert_null_safe": (jobs.aisle_upsert_null_safe, jobs.AISLE_UPSERT_NULL_SAFE_SQL),
    "product_upsert_batch": (jobs.product_upsert_batch, jobs.PRODUCT_UPSERT_BATCH_SQL),
    "orders_dynamic_partition_overwrite": (jobs.orders_dynamic_partition_overwrite,
                                           jobs.ORDERS_DYNAMIC_PARTITION_OVERWRITE_SQL),
    "order_items_new_keys": (jobs.order_items_new_keys, jobs.ORDER_ITEMS_NEW_KEYS_SQL),
    "gold_reconciliation": (jobs.gold_reconciliation, jobs.GOLD_RECONCILIATION_SQL),
    "export_gold_csv": (jobs.export_gold_csv, gold.PRODUCT_SALES_SQL),
}
for _name in ["reorder_rate_by_department", "reorder_rate_by_aisle",
              "top_products_per_department", "sales_rollup", "demand_heatmap",
              "department_demand_by_hour", "reorder_rate_by_cart_position",
              "first_vs_repeat_baskets", "days_between_orders_histogram",
              "basket_size_distribution", "user_order_cadence", "user_order_timeline",
              "user_product_stats", "user_favorite_products", "unsold_products",
              "product_lifecycle", "eval_set_summary", "department_basket_share",
              "hourly_reorder_rate", "order_number_survival", "peak_hour_per_weekday",
              "product_sales_by_load_week", "reorder_rate_by_gap", "basket_size_by_hour",
              "repeat_purchase_interval"]:
    CASES[_name] = (getattr(jobs, _name), getattr(analytics, f"{_name.upper()}_SQL"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, name):
    tables = data_dir("odd")
    job, sql = CASES[name]
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("name", ["order_fact", "product_sales", "silver_orders",
                                  "silver_products", "orphan_item_report"])
def test_smallest_scale(spark, name):
    tables = data_dir("sf0.001")
    job, sql = CASES[name]
    assert_same(job(spark, tables), duck(tables), sql)


def test_bronze_profile_report(spark):
    tables = data_dir("odd")
    df = jobs.bronze_profile_report(spark, tables, run_at="2026-07-10T00:00:00")
    assert_same(df, duck(tables), audit.BRONZE_PROFILE_REPORT_SQL)
