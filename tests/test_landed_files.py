"""Landed files with odd names, and lines that bronze cannot take whole. All content is made up."""

from __future__ import annotations

import pytest

from basketlake.plans.bronze import bronze_ingest, entity_files, quarantine_lines
from basketlake.streaming.ingest import ingest_new_files, read_ingested

NAMES = ["orders 1.csv", "50%.csv", "a+b.csv", "[x]{1}.csv", "caf\u00e9.csv", "100%25.csv"]
ORDERS = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order"


def _land(root, name: str, text: str) -> None:
    target = root / name
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(text.encode())


@pytest.fixture()
def oddly_named(tmp_path):
    for i, name in enumerate(NAMES):
        _land(tmp_path, f"landing/aisles/2026-07-06/{name}", f"aisle_id,aisle\n{i},fruit\n{i + 100},\n \n")
    return tmp_path


def test_files_land_whatever_their_name(spark, oddly_named):
    rows = bronze_ingest(spark, "aisles", entity_files(str(oddly_named / "landing"), "aisles"))
    ids = [*range(len(NAMES)), *range(100, 100 + len(NAMES))]
    assert sorted(r.aisle_id for r in rows.collect() if r.aisle_id is not None) == ids
    assert rows.count() == 3 * len(NAMES)


def test_stream_ingests_files_whatever_their_name(spark, oddly_named):
    root, store = str(oddly_named / "landing"), str(oddly_named / "bronze")
    for _ in range(2):
        log = ingest_new_files(spark, root, store, str(oddly_named / "checkpoint"))
    assert sorted((r.file_name, r.rows_appended) for r in log.collect()) == sorted(
        (f"aisles/2026-07-06/{name}", 3) for name in NAMES)
    assert read_ingested(spark, store, "aisles").count() == 3 * len(NAMES)


def test_lines_that_cannot_be_taken_whole(spark, tmp_path):
    _land(tmp_path, "orders/2026-07-06/a b.csv", "\r\n".join([
        ORDERS, "1,2,prior,1,0,10,", "", "1,2,prior", " ", "1,2,prior,1,0,10,,", "x,2,prior,1,0,10,3.5",
        "3000000000,2,prior,1,3000000000,10,1", '1,2,"prior,1,0,10,1', '1,2,"pri""or",1,0,10,1',
        '1,2,"a,b",1,0,10,"2.5"', '"1",2,,"",,,', "1,2,prior", '1,2,prior,1,0,10,"']) + "\r\n")
    _land(tmp_path, "products/2026-07-06/p.csv", "product_id,product_name,aisle_id,department_id\n"
          '1,"a ""b"", c",x,\n2,tea,1,2,500 g\n1.0,tea,1,2\n3,5" pipe,1,2\n')
    _land(tmp_path, "products/2026-07-08/p.csv", "product_id,unit_size,product_name,aisle_id,department_id\n"
          "2,500 g,tea,1,2\n2,tea,1,2\n\n")
    _land(tmp_path, "other/2026-07-08/p.csv", "a\n1,2\n")
    found = quarantine_lines(spark, str(tmp_path), str(tmp_path / "store/quarantine"))
    orders, products = "orders/2026-07-06/a b.csv", "products/2026-07-06/p.csv"
    assert sorted(map(tuple, found.collect())) == [
        (orders, 4, "1,2,prior", "too_few_fields"),
        (orders, 5, " ", "too_few_fields"),
        (orders, 6, "1,2,prior,1,0,10,,", "too_many_fields"),
        (orders, 7, "x,2,prior,1,0,10,3.5", "bad_value"),
        (orders, 8, "3000000000,2,prior,1,3000000000,10,1", "bad_value"),
        (orders, 9, '1,2,"prior,1,0,10,1', "open_quote"),
        (orders, 13, "1,2,prior", "too_few_fields"),
        (orders, 14, '1,2,prior,1,0,10,"', "open_quote"),
        (products, 3, "2,tea,1,2,500 g", "too_many_fields"),
        (products, 4, "1.0,tea,1,2", "bad_value"),
        ("products/2026-07-08/p.csv", 3, "2,tea,1,2", "too_few_fields")]


def test_line_numbers_go_on_over_the_splits_of_a_file(spark, tmp_path):
    lines = [f"{i},name {i}" if i % 50 else f"{i}" for i in range(2, 3000)]
    _land(tmp_path, "aisles/2026-07-06/a.csv", "\n".join(["aisle_id,aisle", *lines]))
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = quarantine_lines(spark, str(tmp_path), str(tmp_path / "store/quarantine")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
    assert sorted((r.line_no, r.line) for r in found) == [(i, str(i)) for i in range(50, 3000, 50)]
