"""Approximate figures against exact ones, and the shape of the fact's plan."""

from pyspark.sql import functions as F

from basketlake import jobs
from basketlake.operators.loads import append_new_keys
from basketlake.plans import approx, gold
from compare import data_dir


def _fact(spark, scale="odd", **kw):
    return jobs.Silver(spark, data_dir(scale)).fact(**kw)


def test_distinct_users_within_error(spark):
    fact = _fact(spark, "sf0.01")
    est = {r[0]: r[1] for r in approx.approx_distinct_users_per_product(fact).collect()}
    exact = {r[0]: r[1] for r in fact.groupBy("product_id")
             .agg(F.count_distinct("user_id")).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - v) / v for k, v in exact.items() if v > 100]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_basket_quantiles_rank_band(spark):
    baskets = gold.basket_sizes(_fact(spark))
    values = sorted(r["item_count"] for r in baskets.collect())
    n = len(values)
    for r in approx.approx_basket_size_quantiles(baskets).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r["item_count"]]
        assert ranks, "estimate is not a value of the input"
        assert min(abs(k - r["p"] * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_exact_threshold(spark):
    fact = _fact(spark)
    got = {r[0]: r[1] for r in approx.heavy_hitter_products(fact).collect()}
    counts = {r[0]: r[1] for r in fact.groupBy("product_id").count().collect()}
    total = sum(counts.values())
    assert {k for k, v in counts.items() if v >= 0.01 * total} <= got.keys()
    assert all(counts[k] >= 0.009 * total and abs(v - counts[k]) <= 0.001 * total
               for k, v in got.items())


def test_fact_plan_broadcasts_dimensions_and_prunes_columns(spark):
    fact = _fact(spark, "sf0.001")
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_product_names_are_joined_after_the_shuffle_by_order(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # orders are too large to be broadcast
    try:
        plan = _plan(jobs.Silver(spark, data_dir("sf0.001")).fact())
    finally:
        spark.conf.set(threshold, before)
    assert plan.index("BroadcastHashJoin") < plan.index("SortMergeJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregate_over_stored_fact_reads_only_its_columns(spark, scratch):
    fact = _fact(spark, "sf0.001")
    fact.write.parquet(f"{scratch}/fact")
    stored = spark.read.parquet(f"{scratch}/fact")
    plan = _plan(gold.product_sales(stored))
    assert "ReadSchema: struct<product_id:bigint,product_name:string,reordered:int>" in plan


def test_winner_per_key_is_limited_before_the_shuffle(spark):
    plan = _plan(jobs.Silver(spark, data_dir("sf0.001")).order_items)
    exchange = plan.index("Exchange")
    assert "WindowGroupLimit" in plan[exchange:] and "WindowGroupLimit" in plan[:exchange]


def test_no_python_in_table_jobs(spark):
    s = jobs.Silver(spark, data_dir("sf0.001"))
    from basketlake.plans import analytics, audit
    for df in [s.fact(), analytics.sales_rollup(s.fact()), analytics.user_order_cadence(s.orders),
               audit.order_validation_report(jobs.bronze(spark, data_dir("sf0.001"), "order_loads"))]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_rankings_are_limited_before_the_shuffle(spark):
    for name in ("top_products_per_department", "user_favorite_products"):
        plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
        top = plan.split("Exchange")[0]
        assert "rank(" in plan and plan.count("WindowGroupLimit") >= 2 and "Window [rank" in top


def test_new_keys_are_found_without_shuffling_the_stored_table(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large for Spark's own estimates
    try:
        rows = spark.range(9).select(F.col("id").alias("order_id"), F.col("id").alias("product_id"))
        plan = _plan(append_new_keys(rows, rows, ["order_id", "product_id"], ["order_id"]))
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "LeftSemi, BuildRight" in plan


def _shuffles(spark, build, key: str) -> int:
    """How often the plan of the fact's analysis shuffles rows on ``key`` first, all tables being large."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        fact = jobs.Silver(spark, data_dir("sf0.001")).fact(order_cols=("order_number",))
        return _plan(build(fact)).count(f"Exchange hashpartitioning({key}#")
    finally:
        spark.conf.set(threshold, before)


def test_lines_are_shuffled_once_to_meet_their_order(spark):
    from basketlake.plans import analytics
    # Once for the lines and once for the orders.
    assert _shuffles(spark, analytics.top_products_per_department, "order_id") == 2


def test_rollup_counts_orders_without_another_shuffle_of_lines(spark):
    from basketlake.plans import analytics
    assert _shuffles(spark, analytics.sales_rollup, "order_id") == 2
    fact = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "y"), (1, "a", "x"), (1, None, None), (2, None, None), (2, "b", "x")],
        "order_id long, department_name string, aisle_name string")
    assert sorted(map(tuple, analytics.sales_rollup(fact).collect()), key=str) == sorted([
        ("a", "x", 2, 2, 1), ("a", "y", 2, 1, 1), (None, None, 2, 2, 2), ("b", "x", 2, 1, 1),
        ("a", None, 1, 3, 1), (None, None, 1, 2, 2), ("b", None, 1, 1, 1), (None, None, 0, 6, 2)], key=str)


def test_repeat_intervals_shuffle_purchases_once_and_their_blocks_once(spark):
    from basketlake.plans import analytics
    assert _shuffles(spark, analytics.repeat_purchase_interval, "user_id") == 2


def test_lines_by_order_are_not_sorted_before_their_shuffle(spark):
    s = jobs.Silver(spark, data_dir("sf0.001"))
    plan = _plan(s.items_by_order)
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]
    assert s.items_by_order.exceptAll(s.order_items).isEmpty()
    assert s.items_by_order.count() == s.order_items.count()


def test_touched_lines_are_found_without_shuffling_all(spark):
    lines = spark.range(9).select(F.col("id").alias("order_id"), (F.col("id") % 3).alias("product_id"))
    some = lines.where("order_id = 5")
    found = gold.touched_lines(lines, some, lines.where("order_id = 7"))
    assert "hashpartitioning" not in _shuffled_plan(spark, lambda: gold.touched_lines(lines, some, some))
    assert sorted(r.order_id for r in found.collect()) == [1, 4, 5, 7]


def _shuffled_plan(spark, build) -> str:
    """The plan of a query whose tables Spark takes for large."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        return _plan(build())
    finally:
        spark.conf.set(threshold, before)


def test_pairs_shuffle_lines_by_order_only(spark):
    from basketlake.plans.mining import counted_pairs
    lines = spark.range(9).select((F.col("id") % 2).alias("order_id"), F.col("id").alias("product_id"))
    plan = _shuffled_plan(spark, lambda: counted_pairs(lines, 1))
    assert "hashpartitioning(order_id" in plan
    assert ", product_id" not in "".join(p.partition(")")[0] for p in plan.split("hashpartitioning(")[1:])


def test_rules_read_stored_baskets(spark):
    from basketlake.plans import mining
    lines = spark.range(9).select((F.col("id") % 2).alias("order_id"), F.col("id").alias("product_id"))
    for count in (mining.association_rules, mining.product_pair_counts):
        assert "hashpartitioning(order_id" not in _shuffled_plan(spark, lambda: count(lines, 1))


def test_names_of_favourite_products_are_not_shuffled(spark):
    plan = _shuffled_plan(spark, lambda: jobs.user_favorite_products(spark, data_dir("sf0.001")))
    keys = [p.partition(")")[0] for p in plan.split("hashpartitioning(user_id")[1:]]
    assert keys and "product_name" not in "".join(keys)
