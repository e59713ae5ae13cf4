"""Declared schemas of the landed files and of every stored table.

Landed CSV files are read with these schemas, never by inference, so a batch cannot
change a column's type. The product file keeps its two foreign keys as text: they
are validated on the way to silver, and malformed values must reach that check.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Columns of each landed CSV file, by entity (the first folder of a landed file).
LANDED = {
    "aisles": _schema(("aisle_id", IntegerType()), ("aisle", StringType())),
    "departments": _schema(("department_id", IntegerType()), ("department", StringType())),
    "products": _schema(
        ("product_id", LongType()), ("product_name", StringType()),
        ("aisle_id", StringType()), ("department_id", StringType()),
        ("unit_size", StringType())),
    "orders": _schema(
        ("order_id", LongType()), ("user_id", LongType()), ("eval_set", StringType()),
        ("order_number", IntegerType()), ("order_dow", IntegerType()),
        ("order_hour_of_day", IntegerType()), ("days_since_prior_order", DoubleType())),
    "order_products": _schema(
        ("order_id", LongType()), ("product_id", LongType()),
        ("add_to_cart_order", IntegerType()), ("reordered", IntegerType())),
}

ENTITIES = tuple(LANDED)

# Bronze = the landed columns plus the load date of the batch.
BRONZE = {name: StructType(list(s.fields) + [StructField("load_date", DateType(), True)])
          for name, s in LANDED.items()}

# Name of each bronze table as stored, by entity.
BRONZE_TABLE = {
    "aisles": "aisle_loads",
    "departments": "department_loads",
    "products": "product_loads",
    "orders": "order_loads",
    "order_products": "order_item_loads",
}

# Business key of each bronze table, used by the load audits.
BRONZE_KEYS = {
    "aisle_loads": ["aisle_id"],
    "department_loads": ["department_id"],
    "product_loads": ["product_id"],
    "order_loads": ["order_id"],
    "order_item_loads": ["order_id", "product_id"],
}

SILVER = {
    "silver_aisles": _schema(("aisle_id", IntegerType()), ("aisle_name", StringType())),
    "silver_departments": _schema(
        ("department_id", IntegerType()), ("department_name", StringType())),
    "silver_products": _schema(
        ("product_id", LongType()), ("product_name", StringType()),
        ("aisle_id", IntegerType()), ("department_id", IntegerType()),
        ("load_date", DateType()), ("aisle_id_invalid", IntegerType()),
        ("department_id_invalid", IntegerType())),
    "silver_orders": _schema(
        ("order_id", LongType()), ("user_id", LongType()), ("eval_set", StringType()),
        ("order_number", IntegerType()), ("day_of_week", IntegerType()),
        ("hour_of_day", IntegerType()), ("days_since_prior_order", DoubleType()),
        ("is_first_order", IntegerType()), ("day_name", StringType()),
        ("load_date", DateType())),
    "silver_order_items": _schema(
        ("order_id", LongType()), ("product_id", LongType()),
        ("cart_position", IntegerType()), ("reordered", IntegerType()),
        ("load_date", DateType())),
}

ORDER_FACT = _schema(
    ("order_id", LongType()), ("user_id", LongType()), ("product_id", LongType()),
    ("product_name", StringType()), ("department_name", StringType()),
    ("aisle_name", StringType()), ("hour_of_day", IntegerType()),
    ("day_of_week", IntegerType()), ("day_name", StringType()),
    ("reordered", IntegerType()))

# Weekday labels for order_dow 0 (Sunday) to 6 (Saturday), in Portuguese as the
# silver orders table stores them.
WEEKDAY_NAMES = ("domingo", "segunda", "terca", "quarta", "quinta", "sexta", "sabado")
