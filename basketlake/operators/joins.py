"""Joins with a checked broadcast.

A side is broadcast only after its size has been measured under a bound; above
the bound the join is left to Spark's shuffle strategies (sort-merge with adaptive
skew splitting), so a dimension that grows with the data never overwhelms executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

#: Largest side that is broadcast.
BROADCAST_MAX_BYTES = 256 << 20
_ROW_OVERHEAD = 32


def data_bytes(df: DataFrame) -> int:
    """Size of the rows in memory: texts by their length, other values and the
    elements of arrays as eight bytes."""
    width = F.lit(_ROW_OVERHEAD)
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            width = width + F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            width = width + 8 * F.coalesce(F.array_size(F.col(f"`{field.name}`")), F.lit(0))
        width = width + 8
    return df.agg(F.sum(width.cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its rows take at most ``max_bytes``, else ``df`` unchanged.

    The size is one aggregate over all of ``df``, summed within each partition first. Persist
    ``df`` when it is costly to compute, so the join reuses the rows that the check produced.
    """
    return F.broadcast(df) if data_bytes(df) <= max_bytes else df


def join_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join of order lines to orders on ``order_id``; both sides are large, so
    Spark shuffles both on the key (or broadcasts at run time if one is small)."""
    return items.join(orders, on="order_id", how="inner")
