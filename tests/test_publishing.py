"""Tables published by their dictionary. Rows and dictionaries are made up."""

from __future__ import annotations

import datetime as dt
import os

from basketlake import jobs
from basketlake.plans.publishing import descriptions, publish_tables
from basketlake.sources.tables import read_table, replace_table

DICTIONARY = "table_name string, column_name string, column_type string, column_description string, position int"


def test_values_take_their_declared_types(spark, tmp_path):
    table = spark.createDataFrame(
        [(1, 2.0, "7", 1, True, dt.date(2026, 1, 5)), (3_000_000_000, 2.5, " 8 ", 0, False, None),
         (None, float("nan"), "1.0", 2, None, None), (-5, 1e300, "x", None, None, None)],
        "big long, real double, text string, flag int, truth boolean, day date")
    kinds = [("day", "string"), ("big", "int"), ("real", "int"), ("text", "int"), ("flag", "boolean"),
             ("truth", "int")]
    dictionary = [("t", name, kind, f"about {name}", i) for i, (name, kind) in enumerate(kinds, 1)]
    dictionary.append(dictionary[0])
    report = publish_tables(spark, spark.createDataFrame(dictionary, DICTIONARY), {"t": table}, str(tmp_path))
    assert [tuple(r)[1:] for r in report.orderBy("position").collect()] == [
        (1, "day", "string", "written", 1, 0), (2, "big", "int", "written", 2, 1),
        (3, "real", "int", "written", 1, 3), (4, "text", "int", "written", 3, 1),
        (5, "flag", "boolean", "written", 2, 1), (6, "truth", "int", "written", 2, 0)]
    stored = read_table(spark, f"{tmp_path}/t")
    assert stored.columns == [name for name, _ in kinds]
    assert [str(f.dataType) for f in stored.schema.fields][1:] == [
        "IntegerType()", "IntegerType()", "IntegerType()", "BooleanType()", "IntegerType()"]
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(
        [("2026-01-05", 1, 2, 7, True, 1), (None, None, None, 8, False, 0), (None, None, None, 1, None, None),
         (None, -5, None, None, None, None)], key=str)
    assert descriptions(spark, f"{tmp_path}/t")["big"] == "about big"


def test_refused_tables_keep_their_stored_version(spark, tmp_path):
    replace_table(spark.range(3), f"{tmp_path}/lacks")
    files = sorted(os.listdir(tmp_path / "lacks"))
    dictionary = spark.createDataFrame(
        [("lacks", "id", "int", None, 1), ("lacks", "Name", "string", None, 2), ("odd", "id", "uuid", None, 1)],
        DICTIONARY)
    table = spark.createDataFrame([(1, "a")], "id long, name string")
    report = publish_tables(spark, dictionary, {"lacks": table, "odd": table, "unknown": table}, str(tmp_path))
    assert {(r.table_name, r.status, r.kept_values, r.lost_values) for r in report.collect()} == {
        ("lacks", "refused", None, None), ("odd", "refused", None, None)}
    assert report.count() == 3 and sorted(os.listdir(tmp_path / "lacks")) == files


def test_silver_tables_are_published(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    report = jobs.publish_silver_by_dictionary(spark, folder).collect()
    assert len(report) == spark.read.parquet(f"{folder}/column_dictionary.parquet").count()
    items = jobs.Silver(spark, folder).order_items
    flag = next(r for r in report if r.column_name == "reordered")
    assert (flag.status, flag.kept_values + flag.lost_values) == ("written", items.where("reordered IS NOT NULL").count())
    assert {r.table_name for r in report if r.status == "refused"} == {"orders"}
