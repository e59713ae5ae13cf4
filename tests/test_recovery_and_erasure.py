"""Rewrites that stop half-way, and rows that must leave every stored file. All rows are made up."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from basketlake import jobs
from basketlake.plans.erasure import TABLES, erase_shoppers
from basketlake.plans.recovery import Stopped, interrupt_everywhere
from basketlake.sources.tables import append_table, compact_table, read_table, replace_table

TABLES_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_no_interruption_loses_rows(spark):
    report = {r.table_name: r for r in jobs.interrupted_rewrite_recovery(spark, TABLES_DIR).collect()}
    assert sorted(report) == ["order_item_loads", "silver_aisles", "silver_departments", "silver_products"]
    for r in report.values():
        assert r.stops == 5 and (r.broken_reads, r.wrong_reruns) == (0, 0)
    loads = spark.read.parquet(f"{TABLES_DIR}/order_item_loads.parquet")
    assert report["order_item_loads"].rows_before == loads.count()
    assert report["order_item_loads"].rows_after == loads.distinct().count()


def test_the_drill_notices_a_rewrite_that_loses_rows(spark, tmp_path):
    """A rewrite that empties the table before it writes the new rows."""
    def careless(path, before_change):
        rows = [tuple(r) for r in read_table(spark, path).collect()]
        before_change("empty")
        spark.range(0).write.mode("overwrite").parquet(path)
        before_change("write")
        spark.createDataFrame([(r[0] % 2,) for r in rows], "id long").write.mode("overwrite").parquet(path)

    assert interrupt_everywhere(spark.range(4), str(tmp_path / "drill"), careless) == (3, 4, 4, 1, 1)


def test_a_stopped_replacement_is_read_and_then_repaired(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(3), path)

    def stop(change):
        if change == "name the new table":
            raise Stopped(change)

    with pytest.raises(Stopped):
        replace_table(spark.range(5), path, stop)
    assert read_table(spark, path).count() == 3 and not os.path.exists(path)
    assert replace_table(spark.range(5), path).count() == 5


def test_a_stopped_compaction_goes_on_from_its_written_rows(spark, tmp_path):
    path, changes = str(tmp_path / "table"), []
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a"), (None, None)], "id long, name string")
    append_table(rows, path)

    def stop(change):
        if change == "move the old table away":
            raise Stopped(change)

    with pytest.raises(Stopped):
        compact_table(spark, path, stop)
    assert read_table(spark, path).count() == 4
    assert compact_table(spark, path, changes.append).count() == 3
    assert "write" not in changes and len(changes) == 3
    assert compact_table(spark, path, changes.append).count() == 3 and len(changes) == 3
    append_table(rows, path)
    assert compact_table(spark, path, changes.append).count() == 3 and changes[3] == "write"


def test_rows_written_before_an_append_are_not_taken_for_the_compacted_table(spark, tmp_path):
    path = str(tmp_path / "table")
    append_table(spark.range(3), path)

    def stop(change):
        if change == "move the old table away":
            raise Stopped(change)

    with pytest.raises(Stopped):
        compact_table(spark, path, stop)
    append_table(spark.range(5), path)
    assert sorted(r.id for r in compact_table(spark, path).collect()) == [0, 1, 2, 3, 4]


def test_the_drill_writes_an_unharmed_copy_only_once(spark, tmp_path):
    """The rewrite adds a folder beside the table and leaves the table's own files alone."""
    seen = []

    def careful(path, before_change):
        seen.append({f for f in os.listdir(path) if f.endswith(".parquet")})
        before_change("write beside")
        read_table(spark, path).write.mode("overwrite").parquet(f"{path}.beside")

    assert interrupt_everywhere(spark.range(4), str(tmp_path / "drill"), careful) == (2, 4, 4, 0, 0)
    assert all(files == seen[0] for files in seen)


ORDERS = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order"


def _store(spark, folder: str) -> None:
    orders = [(1, 7), (1, None), (2, 8), (None, 7), (3, None), (4, 9), (None, None)]
    items = [(1, 10), (2, 10), (3, 11), (4, 12), (5, 13), (None, 14)]
    day, name = "2026-07-06", "orders/2026-07-06/a.csv"
    lines = [(name, at, i, line) for at in (1, 2) for i, line in enumerate(
        [ORDERS, '3,"7",prior,1,0,1,\r', "2,8,prior,1,0,1,", "4,,prior,1,0,1,7", "", "x,7,prior,1,0,1,7", "5"], 1)]
    lines += [("order_products/2026-07-06/b.csv", 1, i, line) for i, line in enumerate(
        ["product_id,order_id", "7,1", "7,2", "1,3", "3,", "9"], 1)]
    lines += [("products/2026-07-06/c.csv", 1, 1, "product_id,product_name"), ("products/2026-07-06/c.csv", 1, 2, "1,7")]
    for table, rows, schema in [("order_loads", orders, "order_id long, user_id long"),
                                ("order_item_loads", items, "order_id long, product_id long"),
                                ("landing_files", lines, "file_name string, arrived_at int, line_no int, line string")]:
        replace_table(spark.createDataFrame(rows, schema), f"{folder}/{table}")
        # An older version is left as the spare.
        replace_table(read_table(spark, f"{folder}/{table}"), f"{folder}/{table}")


def _stored_rows(folder: str, table: str) -> list[tuple]:
    """The rows of every file whose path starts with the table's, spares included."""
    files = [os.path.join(at, f) for at, _, names in os.walk(folder) for f in names
             if at.startswith(f"{folder}/{table}") and f.endswith(".parquet")]
    return [tuple(r.values()) for f in files for r in pq.read_table(f).to_pylist()]


def test_erased_shoppers_leave_no_row_in_any_file(spark, tmp_path):
    folder = str(tmp_path)
    _store(spark, folder)
    shoppers = spark.createDataFrame([(7,), (None,), (7,)], "user_id long")
    assert erase_shoppers(spark, folder, shoppers) == {
        "order_item_loads": (6, 4), "landing_files": (22, 16), "order_loads": (7, 3)}
    assert sorted(_stored_rows(folder, "order_item_loads"), key=str) == [(2, 10), (4, 12), (5, 13), (None, 14)]
    assert sorted(_stored_rows(folder, "order_loads"), key=str) == [(2, 8), (4, 9), (None, None)]
    lines = [r[3] for r in _stored_rows(folder, "landing_files")]
    assert sorted(lines) == sorted(2 * [ORDERS, "2,8,prior,1,0,1,", "4,,prior,1,0,1,7", "", "5"] + [
        "product_id,order_id", "7,2", "3,", "9", "product_id,product_name", "1,7"])
    assert _stored_rows(folder, "orders_to_erase") == []
    again = erase_shoppers(spark, folder, shoppers)
    assert all(before == after for before, after in again.values()) and list(again) == TABLES


def test_erasure_reaches_every_layer(spark):
    report = {r.table_name: r for r in jobs.shopper_erasure(spark, TABLES_DIR).collect()}
    assert sorted(report) == ["landing_files", "order_fact", "order_item_loads", "order_loads",
                              "silver_order_items", "silver_orders"]
    assert report["silver_orders"].rows_after < report["silver_orders"].rows_before
    assert report["order_fact"].rows_before == jobs.order_fact(spark, TABLES_DIR).count()
