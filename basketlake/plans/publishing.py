"""Publish tables exactly as a data dictionary declares them.

The dictionary is itself a table, one row for each declared column: ``table_name``, ``column_name``,
``column_type``, ``column_description`` and ``position``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from basketlake.sources.tables import read_table, replace_table

REPORT = ("table_name string, position int, column_name string, column_type string, status string, "
          "kept_values long, lost_values long")


def _whole_number(value: Column, actual: DataType) -> Column:
    """``value`` as a 32-bit integer, or null if it has a fraction, is too large or is no number."""
    if isinstance(actual, BooleanType):
        return value.cast("int")
    number = value if isinstance(actual, NumericType) else F.trim(value.cast("string")).try_cast("decimal(38,10)")
    return F.when(number == F.floor(number), number.try_cast("int"))


def _truth(value: Column, actual: DataType) -> Column:
    if isinstance(actual, BooleanType):
        return value
    number = _whole_number(value, actual)
    return F.when(number == 0, False).when(number == 1, True)


#: How a value takes each type that a dictionary may declare; one that doesn't fit becomes null.
CONVERSIONS = {
    "int": _whole_number,
    "double": lambda value, actual: (value.cast("int") if isinstance(actual, BooleanType) else
                                     value if isinstance(actual, NumericType) else
                                     value.cast("string")).try_cast("double"),
    "string": lambda value, actual: value.cast("string"),
    "boolean": _truth,
}


def declared_view(table: DataFrame, columns: list[Row]) -> DataFrame | None:
    """``table`` with the declared ``columns`` only, in their order, with their types and
    descriptions; None if it lacks one of them (names are compared exactly) or a type is unknown."""
    actual = {f.name: f.dataType for f in table.schema.fields}
    if any(c["column_name"] not in actual or c["column_type"] not in CONVERSIONS for c in columns):
        return None
    return table.select(*[
        CONVERSIONS[c["column_type"]](F.col(f"`{c['column_name']}`"), actual[c["column_name"]]).alias(
            c["column_name"], metadata={"comment": c["column_description"] or ""}) for c in columns])


def publish_tables(spark: SparkSession, dictionary: DataFrame, tables: dict[str, DataFrame],
                   folder: str) -> DataFrame:
    """Replace the table ``<folder>/<name>`` of each name in the dictionary by its declared form.

    A refused table keeps its stored version. Returns a row for each declared column of ``tables``:
    ``status`` is ``written`` or ``refused``, ``kept_values`` counts the values stored and
    ``lost_values`` those that did not fit their declared type; both are null for a refused table.
    """
    declared: dict[str, list[Row]] = {}
    for column in dictionary.dropDuplicates(["table_name", "position"]).orderBy("position").collect():
        declared.setdefault(column["table_name"], []).append(column)
    report = []
    for name, table in tables.items():
        columns = declared.get(name, [])
        view = declared_view(table, columns) if columns else None
        counts: list[tuple[int | None, int | None]] = [(None, None)] * len(columns)
        if view is not None:
            names = [f"`{c['column_name']}`" for c in columns]
            had = table.agg(*[F.count(n) for n in names]).first()
            has = replace_table(view, f"{folder}/{name}").agg(*[F.count(n) for n in names]).first()
            counts = [(kept, before - kept) for before, kept in zip(had, has, strict=True)]
        report += [(name, c["position"], c["column_name"], c["column_type"],
                    "refused" if view is None else "written", *n) for c, n in zip(columns, counts, strict=True)]
    return spark.createDataFrame(report, REPORT)


def descriptions(spark: SparkSession, path: str) -> dict[str, str]:
    """The description of each column of a published table, as stored with its files."""
    return {f.name: f.metadata.get("comment", "") for f in read_table(spark, path).schema.fields}
