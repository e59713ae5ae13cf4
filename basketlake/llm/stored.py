"""Intermediate tables in the shared folder, and Arrow batches with added columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from basketlake.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the whole job,
    and a table that is read twice is computed once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns called like one of ``names``, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def with_columns(df: DataFrame, fields: list[StructField],
                 make: Callable[[pa.RecordBatch], list[pa.Array]],
                 drop: list[str] | None = None, most_rows: int | None = None) -> DataFrame:
    """Add the columns that ``make`` computes from an Arrow batch of rows.

    Input columns called like a new one are replaced; ``drop`` names columns that only
    ``make`` needs. Batches are cut to ``most_rows`` where new columns can be large.
    """
    names = [f.name for f in fields]
    gone = {n.lower() for n in [*names, *(drop or [])]}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = most_rows or max(1, batch.num_rows)
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                yield pa.RecordBatch.from_arrays(
                    [part[f.name] for f in kept]
                    + make(part), names=[f.name for f in kept] + names)

    return df.mapInArrow(add, StructType([*kept, *fields]))
