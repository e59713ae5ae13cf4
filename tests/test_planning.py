"""Fact changes, demand forecasts and expected returns of buyers."""

import datetime as dt
import math

from pyspark.sql import functions as F

from basketlake import jobs
from basketlake.plans import gold
from basketlake.sources.tables import read_table
from compare import data_dir, spark_rows


def test_changes_turn_the_old_fact_into_the_new_one(spark, scratch):
    tables = data_dir("odd")
    old = jobs.Silver(spark, tables, before="2026-06-29").fact()
    new = jobs.Silver(spark, tables).fact()
    path = f"{scratch}/order_fact"
    old.write.parquet(path)
    before = {r[:1] + r[2:3]: r for r in spark_rows(old)}
    after = {r[:1] + r[2:3]: r for r in spark_rows(new)}
    want = {k: "insert" if k not in before else "delete" if k not in after else "update"
            for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    changes = jobs.refresh_fact(spark, path, new)
    assert want and {(r[0], r[1]): r[2] for r in changes.collect()} == want
    assert spark_rows(read_table(spark, path)) == spark_rows(new)
    assert jobs.refresh_fact(spark, path, new).isEmpty()


def test_changes_of_every_kind(spark):
    rows = "order_id bigint, product_id bigint, user_id bigint"
    def fact(lines):
        df = spark.createDataFrame(lines, rows)
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                           for c in gold.FACT_COLUMNS])
    old = fact([(1, 1, 5), (1, 2, None), (2, 1, 6), (3, 1, None)])
    new = fact([(1, 1, 5), (1, 2, None), (2, 1, 7), (4, 1, 8)])
    changes = gold.fact_changes(old, new)
    assert {tuple(r) for r in changes.select("order_id", "change", "user_id").collect()} == {
        (2, "update", 7), (3, "delete", None), (4, "insert", 8)}
    assert spark_rows(gold.apply_changes(old, changes)) == spark_rows(new)


def test_expected_returns_are_close_in_every_department(spark):
    rows = jobs.next_order_gap_prediction_by_department(spark, data_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert abs(r["expected_gap"] - r["actual_gap"]) <= 0.5 + 25 / math.sqrt(r["buyers"])


def test_a_load_refreshes_the_fact_by_its_own_lines(spark, monkeypatch):
    """The changes equal those between two full builds, and the lines that are built again are only
    those of orders in the load and of products that were renamed or moved."""
    folder = data_dir("sf0.001")
    rebuilt = []
    refresh = jobs.refresh_fact
    monkeypatch.setattr(jobs, "refresh_fact", lambda spark, path, fact, touched: (
        rebuilt.append((fact, path)), refresh(spark, path, fact, touched))[1])
    for since in ("2026-06-29", "2026-04-06"):
        changes = jobs.order_fact_changes(spark, folder, since)
        old, new = jobs.Silver(spark, folder, before=since).fact(), jobs.Silver(spark, folder).fact()
        columns = changes.columns
        assert sorted(map(str, changes.collect())) == sorted(map(str, gold.fact_changes(old, new).select(columns).collect()))
        fact, path = rebuilt[-1]
        stored = spark.read.parquet(path).select(new.columns)
        assert stored.exceptAll(new).isEmpty() and new.exceptAll(stored).isEmpty()
    assert rebuilt[0][0].count() < new.count() / 2


def test_purchases_are_the_lines_of_the_fact(spark):
    s = jobs.Silver(spark, data_dir("odd"))
    cols = ["order_id", "product_id", "user_id", "department_name", "eval_set"]
    found, fact = s.purchases(*cols[2:]), s.fact(order_cols=("eval_set",)).select(cols)
    assert found.columns == cols and found.exceptAll(fact).isEmpty() and fact.exceptAll(found).isEmpty()
