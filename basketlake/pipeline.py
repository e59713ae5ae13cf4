"""One application from landed CSV files to gold.

``refresh_all`` ingests newly landed files into bronze exactly once (see
:mod:`basketlake.streaming.ingest`), loads each silver table by its own strategy,
rebuilds the fact from stored silver and the four aggregates from the stored fact.
Running it again with no new files changes no silver or gold table: no file is
ingested twice, every silver load is idempotent, and gold is rebuilt from the same
silver.

Store layout below ``store``::

    bronze/<entity>/...     append-only landed rows (one folder per ingest batch)
    silver/<table>          silver tables
    gold/<table>            the fact and the aggregates
    _checkpoints/ingest     progress of the file stream
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.cleaning import conform_to_dictionary
from basketlake.plans import gold, silver
from basketlake.schemas import ENTITIES, SILVER
from basketlake.sources.tables import (
    create_or_load, overwrite_partitions, overwrite_table, read_table,
)
from basketlake.streaming.ingest import ingest_new_files

def seed_bronze(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> None:
    """Place existing bronze history (by entity) in the store's bronze folders."""
    for entity, df in tables.items():
        df.write.mode("overwrite").parquet(f"{store.rstrip('/')}/bronze/{entity}/seed")


def read_bronze(spark: SparkSession, store: str, entity: str) -> DataFrame:
    """An entity's whole bronze history: seed and every ingest batch, with columns
    added by later files (such as ``unit_size``) read as null in older rows."""
    return (spark.read.option("recursiveFileLookup", True).option("mergeSchema", True)
            .parquet(f"{store.rstrip('/')}/bronze/{entity}"))


def _declared(name: str, loads: DataFrame, **how: bool) -> DataFrame:
    """A silver table built from its bronze history, with exactly its declared columns and types."""
    build = getattr(silver, f"silver_{name}")
    return conform_to_dictionary(build(loads, **how), SILVER[f"silver_{name}"])


def load_silver(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """Load the five silver tables from bronze, each by its strategy."""
    s = f"{store.rstrip('/')}/silver"
    b = {e: read_bronze(spark, store, e) for e in ENTITIES}
    out = {
        "silver_aisles": create_or_load(
            spark, _declared("aisles", b["aisles"]), f"{s}/silver_aisles", "upsert_changed",
            keys=["aisle_id"], cols=["aisle_name"]),
        "silver_departments": create_or_load(
            spark, _declared("departments", b["departments"]), f"{s}/silver_departments",
            "upsert_changed", keys=["department_id"], cols=["department_name"]),
        "silver_products": create_or_load(
            spark, _declared("products", b["products"]), f"{s}/silver_products", "upsert_all",
            keys=["product_id"]),
        "silver_order_items": create_or_load(
            spark, _declared("order_items", b["order_products"], by_order=True), f"{s}/silver_order_items",
            "append_new_keys", keys=["order_id", "product_id"],
            order_by=["load_date", "cart_position", "reordered"]),
    }
    overwrite_partitions(_declared("orders", b["orders"]), f"{s}/silver_orders", "load_date",
                         dynamic=False)
    out["silver_orders"] = read_table(spark, f"{s}/silver_orders")
    return out


def refresh_all(spark: SparkSession, landing_root: str, store: str) -> DataFrame:
    """Landed files → bronze → silver → fact → aggregates; returns the row count of
    each silver and gold table."""
    store = store.rstrip("/")
    ingest_new_files(spark, landing_root, f"{store}/bronze", f"{store}/_checkpoints/ingest")
    sv = load_silver(spark, store)
    fact_path = f"{store}/gold/order_fact"
    overwrite_table(gold.order_fact(sv["silver_order_items"], sv["silver_orders"],
                                    sv["silver_products"], sv["silver_departments"],
                                    sv["silver_aisles"]), fact_path)
    fact = read_table(spark, fact_path)
    tables = dict(sv)
    tables["order_fact"] = fact
    for name, build in gold.AGGREGATES.items():
        overwrite_table(build(fact), f"{store}/gold/{name}")
        tables[name] = read_table(spark, f"{store}/gold/{name}")
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
