"""Erase shoppers from the landed files and the bronze tables, as a privacy request demands.

An order is a shopper's if any version of it, loaded or still in a landed file, names that shopper.
The ids of these orders are written down before the first table changes and blanked after the last,
so a run that stops half-way is completed by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.joins import broadcast_if_small
from basketlake.schemas import LANDED
from basketlake.sources.csv import file_schema
from basketlake.sources.tables import erase_rows, read_table, replace_table, table_exists

#: The tables that hold rows of shoppers, in the order in which they are erased.
TABLES = ["order_item_loads", "landing_files", "order_loads"]


def with_order_keys(landed: DataFrame) -> DataFrame:
    """Lines of landed files (``file_name``, ``arrived_at``, ``line_no``, ``line``) with the ``order_id`` and
    ``user_id`` that each holds, read by its file's own header. Headers and lines of other files
    have none."""
    entity = F.substring_index("file_name", "/", 1)
    # A carriage return ends the lines of some files.
    line = F.regexp_replace("line", r"\r\z", "")
    headers = landed.where("line_no = 1").select("file_name", line.alias("header")).distinct()
    keys = F.lit(None).cast("struct<order_id: long, user_id: long>")
    for kind, header in headers.select(entity, "header").distinct().collect():
        schema = file_schema(header, LANDED.get(kind, LANDED["aisles"]))
        if "order_id" in schema.names:
            row = F.from_csv(line, schema.toDDL(), {
                "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"})
            user = row["user_id"] if "user_id" in schema.names else F.lit(None)
            keys = F.when((entity == kind) & (F.col("header") == header) & (F.col("line_no") > 1), F.struct(
                row["order_id"].cast("long").alias("order_id"), user.cast("long").alias("user_id"))
            ).otherwise(keys)
    return (landed.join(headers, "file_name", "left").withColumn("keys", keys)
            .select(*landed.columns, "keys.order_id", "keys.user_id"))


def _without(rows: DataFrame, shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows of none of these shoppers and orders; null ids match nothing."""
    if "user_id" in rows.columns:
        rows = rows.join(shoppers, "user_id", "left_anti")
    return rows.join(orders, "order_id", "left_anti")


def erase_shoppers(spark: SparkSession, bronze: str, shoppers: DataFrame) -> dict[str, tuple[int, int]]:
    """Erase the ``user_id``s in ``shoppers`` from the ``TABLES`` stored below ``bronze``. Returns the rows of
    each table before and after. All other rows stay, and a second run finds nothing to erase."""
    shoppers = shoppers.select("user_id").distinct()
    loads = read_table(spark, f"{bronze}/order_loads")
    landed = with_order_keys(read_table(spark, f"{bronze}/landing_files"))
    orders = (loads.select("order_id", "user_id").union(landed.select("order_id", "user_id"))
              .join(shoppers, "user_id", "left_semi").where("order_id IS NOT NULL").select("order_id"))
    request = f"{bronze}/orders_to_erase"
    if table_exists(spark, request):
        orders = orders.union(read_table(spark, request))
    # Few against all lines, so these need not be shuffled.
    orders = broadcast_if_small(replace_table(orders.distinct(), request))
    counts = {}
    for name in TABLES:
        def keep(table: DataFrame, name: str = name) -> DataFrame:
            rows = with_order_keys(table) if name == "landing_files" else table
            return _without(rows, shoppers, orders).select(*table.columns)

        counts[name] = erase_rows(spark, f"{bronze}/{name}", keep)
    erase_rows(spark, request, lambda table: table.limit(0))
    return counts
