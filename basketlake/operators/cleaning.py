"""Row-level cleaning: stamping, renaming, normalising, filling, flagging, labelling.

Each function maps a DataFrame to a DataFrame with narrow, built-in expressions only,
so Catalyst can push filters through them and prune unused columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlake.functions.columns import invalid_int_flag, weekday_name


def stamp_load_date(df: DataFrame, load_date: dt.date | str) -> DataFrame:
    """Add one constant load date to a batch."""
    return df.withColumn("load_date", F.lit(load_date).cast("date"))


def rename_and_select(df: DataFrame, mapping: dict[str, str],
                      keep: list[str] | None = None) -> DataFrame:
    """Rename columns in bulk, then optionally keep an ordered subset."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    out = df.withColumnsRenamed(present)
    return out.select(*keep) if keep is not None else out


def fill_missing(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace nulls in the given columns with the given values."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def flag_missing(df: DataFrame, col: str, out: str) -> DataFrame:
    """``out`` is 1 where ``col`` is null, else 0. Apply before filling ``col``."""
    return df.withColumn(out, F.col(col).isNull().cast("int"))


def label_codes(df: DataFrame, col: str, out: str) -> DataFrame:
    """Weekday names for codes 0-6; any other or null code gives null."""
    return df.withColumn(out, weekday_name(col))


def flag_invalid_ints(df: DataFrame, cols: list[str], suffix: str = "_invalid") -> DataFrame:
    """A 0/1 flag per column: 1 when the text is null or not a 32-bit integer."""
    return df.withColumns({f"{c}{suffix}": invalid_int_flag(c) for c in cols})


def drop_flagged(df: DataFrame, flags: list[str]) -> DataFrame:
    """Keep rows with no flag set; the flag columns stay, all zero."""
    cond = F.lit(True)
    for f in flags:
        cond = cond & (F.col(f) == 0)
    return df.filter(cond)


def conform_to_dictionary(df: DataFrame, schema: StructType,
                          descriptions: dict[str, str] | None = None) -> DataFrame:
    """Project a table to its declared columns and types, in declared order.

    A declared column missing from ``df`` is an error. Values that do not convert
    become null (``try_cast``). Column descriptions, when given, are stored as
    ``comment`` metadata and travel with the Parquet files.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the table: {missing}")
    descriptions = descriptions or {}
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.try_cast(f.dataType)
        meta = {"comment": descriptions[f.name]} if f.name in descriptions else None
        cols.append(c.alias(f.name, metadata=meta) if meta else c.alias(f.name))
    return df.select(*cols)
