"""Properties of the loads and aggregates over generated rows (hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlake.operators.loads import append_new_keys, upsert_all, upsert_changed
from basketlake.plans import gold, silver

DATES = [dt.date(2026, 1, 5), dt.date(2026, 1, 12), dt.date(2026, 1, 19)]
NAMES = st.one_of(st.none(), st.sampled_from(["tea", " Tea ", "TEA", "milk", "", "  ", "unassigned"]))
KEYS = st.one_of(st.none(), st.integers(1, 6))
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda t: tuple((x is None, x) for x in t))


aisle_rows = st.lists(st.tuples(KEYS, NAMES, st.sampled_from(DATES)), max_size=12)


@SETTINGS
@given(aisle_rows, aisle_rows, st.booleans())
def test_upsert_twice_equals_once(spark, target_rows, source_rows, null_safe):
    schema = "aisle_id int, aisle string, load_date date"
    target = silver.silver_aisles(spark.createDataFrame(target_rows, schema))
    source = silver.silver_aisles(spark.createDataFrame(source_rows, schema))
    once = upsert_changed(target, source, ["aisle_id"], ["aisle_name"], null_safe)
    twice = upsert_changed(once, source, ["aisle_id"], ["aisle_name"], null_safe)
    assert _rows(once) == _rows(twice)
    full = upsert_all(target, source, ["aisle_id"])
    assert _rows(full) == _rows(upsert_all(full, source, ["aisle_id"]))


@SETTINGS
@given(aisle_rows)
def test_silver_keys_unique_and_never_null(spark, rows):
    out = silver.silver_aisles(
        spark.createDataFrame(rows, "aisle_id int, aisle string, load_date date")).collect()
    keys = [r["aisle_id"] for r in out]
    assert None not in keys and len(keys) == len(set(keys))
    assert set(keys) == {k for k, _, _ in rows if k is not None}


item_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.integers(10, 13),
                               st.one_of(st.none(), st.integers(1, 5)),
                               st.one_of(st.none(), st.integers(0, 1)),
                               st.sampled_from(DATES)), max_size=15)


@SETTINGS
@given(item_rows, item_rows)
def test_insert_only_never_changes_stored_rows(spark, stored_rows, batch_rows):
    schema = ("order_id long, product_id long, add_to_cart_order int, reordered int, "
              "load_date date")
    stored = silver.silver_order_items(spark.createDataFrame(stored_rows, schema))
    batch = (spark.createDataFrame(batch_rows, schema)
             .withColumnRenamed("add_to_cart_order", "cart_position")
             .select("order_id", "product_id", "cart_position", "reordered", "load_date"))
    new = append_new_keys(stored, batch, ["order_id", "product_id"],
                          ["load_date", "cart_position", "reordered"]).collect()
    stored_keys = {(r["order_id"], r["product_id"]) for r in stored.collect()}
    new_keys = [(r["order_id"], r["product_id"]) for r in new]
    assert not stored_keys & set(new_keys) and len(new_keys) == len(set(new_keys))
    assert all(None not in k for k in new_keys)


fact_rows = st.lists(st.tuples(st.integers(1, 5), st.one_of(st.none(), st.integers(1, 3)),
                               st.integers(10, 14), st.one_of(st.none(), st.integers(0, 23)),
                               st.one_of(st.none(), st.integers(-1, 7)),
                               st.one_of(st.none(), st.integers(0, 1))), max_size=20)


@SETTINGS
@given(fact_rows)
def test_aggregate_counts_sum_to_fact_rows(spark, rows):
    fact = spark.createDataFrame(
        [(o, u, p, f"p{p}", "d", "a", h, d, None, r) for o, u, p, h, d, r in rows],
        "order_id long, user_id long, product_id long, product_name string, "
        "department_name string, aisle_name string, hour_of_day int, day_of_week int, "
        "day_name string, reordered int")
    n = len(rows)
    assert sum(r["total_sales"] for r in gold.product_sales(fact).collect()) == n
    assert sum(r["item_count"] for r in gold.demand_by_time(fact).collect()) == n
    assert sum(r["item_count"] for r in gold.basket_sizes(fact).collect()) == n
    orders_per_user = {}
    for o, u, *_ in rows:
        orders_per_user.setdefault(u, set()).add(o)
    assert {r["user_id"]: r["total_orders"] for r in gold.user_order_counts(fact).collect()} == \
        {u: len(o) for u, o in orders_per_user.items()}
