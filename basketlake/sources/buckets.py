"""Tables in buckets of their key's hash, so that an upsert rewrites only the buckets it changes.

The partition column is called ``bucket_of_<n>``: each stored table tells its own number of buckets.
Changed buckets are first written in full to the folder ``<path>.pending`` and then put in place.
From the moment they are complete there, readers take them from there, so an interruption leaves
the old or the new table whole; the next upsert finishes what was begun. One writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.loads import drop_null_keys, upsert_all, upsert_changed
from basketlake.sources.tables import file_system, overwrite_partitions

_PREFIX = "bucket_of_"


def _folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the bucket folders of a completely written table; none if there is no such."""
    fs, at = file_system(spark, path)
    if not fs.exists(at(f"{path}/_SUCCESS")):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(at(path))]
    return sorted(name for name in names if name.startswith(_PREFIX))


def _with_buckets(spark: SparkSession, path: str) -> DataFrame:
    pending = _folders(spark, f"{path}.pending")
    settled = [name for name in _folders(spark, path) if name not in pending]
    places = [(base, names) for base, names in ((path, settled), (f"{path}.pending", pending)) if names]
    if not places:
        raise FileNotFoundError(path)
    return reduce(DataFrame.unionByName, [
        spark.read.option("basePath", base).parquet(*[f"{base}/{name}" for name in names])
        for base, names in places])


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table stored in buckets, without the bucket column."""
    table = _with_buckets(spark, path.rstrip("/"))
    return table.drop(*[c for c in table.columns if c.startswith(_PREFIX)])


def _bucket(keys: list[str], column: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(int(column.removeprefix(_PREFIX)))).cast("int")


def _settle(spark: SparkSession, path: str, column: str, before_change: Callable[[str], None]) -> None:
    """Put pending buckets in place and empty the pending folder."""
    pending = spark.read.parquet(f"{path}.pending")
    before_change("put the changed buckets in place")
    overwrite_partitions(pending, path, column, dynamic=True)
    before_change("empty the pending folder")
    overwrite_partitions(pending.limit(0), f"{path}.pending", column, dynamic=False)


def _touched(rows: DataFrame, column: str) -> list[int]:
    """The buckets of ``rows``, at most as many as the table has."""
    return sorted(r[0] for r in rows.select(column).distinct().collect())


def upsert_buckets(source: DataFrame, path: str, keys: list[str], cols: list[str] | None = None,
                   null_safe: bool = False, buckets: int = 64,
                   before_change: Callable[[str], None] = lambda change: None) -> DataFrame:
    """Upsert ``source`` into the table stored at ``path`` and return the table.

    The result is that of :func:`basketlake.operators.loads.upsert_changed` if ``cols`` are given and
    of :func:`~basketlake.operators.loads.upsert_all` otherwise. Only buckets that hold a key of
    ``source`` are read, and only those where a row is new or differs are written. Both sides need one
    row per key; source rows with a null key are left out. Without a table at ``path``, all of
    ``source`` is stored in ``buckets`` buckets; later the stored number counts.
    """
    spark, path = source.sparkSession, path.rstrip("/")
    pending, settled = _folders(spark, f"{path}.pending"), _folders(spark, path)
    if not settled:
        column = f"{_PREFIX}{buckets}"
        before_change("write the first rows")
        overwrite_partitions(source.withColumn(column, _bucket(keys, column)), path, column, dynamic=False)
        return read_buckets(spark, path) if _folders(spark, path) else source.limit(0)
    column = settled[0].partition("=")[0]
    if pending:
        _settle(spark, path, column, before_change)

    stored = _with_buckets(spark, path)
    kept = [c for c in stored.columns if c != column]
    # Equal keys of different types have different hashes.
    source = drop_null_keys(source.select(*[
        F.col(c).cast(stored.schema[c].dataType).alias(c) for c in kept]), keys)
    source = source.withColumn(column, _bucket(keys, column))
    near = stored.where(F.col(column).isin(_touched(source, column)))
    row = F.struct(*[c for c in kept if c not in keys])
    news = (source.select(column, *keys, row.alias("now"))
            .join(near.select(*keys, row.alias("was")), keys, "left")
            .where(F.col("was").isNull() | ~F.col("was").eqNullSafe(F.col("now"))))
    changed = _touched(news, column)
    if changed:
        old, new = (df.where(F.col(column).isin(changed)).select(*kept) for df in (stored, source))
        state = upsert_changed(old, new, keys, cols, null_safe) if cols else upsert_all(old, new, keys)
        before_change("write the changed buckets")
        overwrite_partitions(state.withColumn(column, _bucket(keys, column)), f"{path}.pending", column,
                             dynamic=False)
        _settle(spark, path, column, before_change)
    return read_buckets(spark, path)
