"""Stored tables: scans, appends, overwrites, partition overwrites and staged loads.

Tables are addressed by path (any Hadoop URI). Every layer is Parquet: bronze is
append-only, silver tables are loaded by their own strategy, gold tables are
replaced in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketlake.operators.dedup import drop_few_duplicates
from basketlake.operators.loads import append_new_keys, upsert_all, upsert_changed
from basketlake.session import new_run_dir


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               merge_schema: bool = False) -> DataFrame:
    """Scan a whole stored table. ``merge_schema`` reconciles files written before
    and after a column was added (older files read it as null).

    A table whose replacement stopped while folders were changing names is read from where it
    lies; only a writer puts the names right. A table that cannot be read is an error.
    """
    reader = spark.read.format(fmt)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    fs, at = file_system(spark, path)
    moved = f"{path.rstrip('/')}.moved"
    return reader.load(moved if not fs.exists(at(path)) and fs.exists(at(moved)) else path)


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and a function that makes its paths."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark._jsc.hadoopConfiguration()), make


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"cannot rename {source} to {target}")


def stored_files(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the data files below ``path``. It stays the same when
    the folder is renamed, and changes with any write."""
    fs, at = file_system(spark, path)
    found, files = fs.listFiles(at(path), True), []
    while found.hasNext():
        file = found.next()
        name = file.getPath().getName()
        if not name.startswith(("_", ".")):
            files.append(f"{name} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at ``path``. A replacement that was interrupted while names
    were changing is undone or completed first, so only a table's writer may ask. Errors other than
    a missing folder are raised."""
    path = path.rstrip("/")
    fs, at = file_system(spark, path)
    table, spare, moved = at(path), at(f"{path}.spare"), at(f"{path}.moved")
    if fs.exists(moved):
        _rename(fs, moved, spare if fs.exists(table) else table)
    return fs.exists(table)


def replace_table(df: DataFrame, path: str,
                  before_change: Callable[[str], None] = lambda change: None) -> DataFrame:
    """Replace a stored table, also by rows computed from itself, and return the new one.

    The rows are first written in full to the folder ``<path>.spare``; then the folders change names.
    A crash at any moment leaves the old or the new table whole; :func:`read_table` finds it, and the
    next writer puts its name right. The old table stays as the spare, which the next replacement
    overwrites. One writer at a time. ``before_change`` is called before each change to stored files.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    exists = table_exists(spark, path)
    before_change("write")
    df.write.mode("overwrite").parquet(f"{path}.spare")
    return _put_spare_in_place(spark, path, exists, before_change)


def _put_spare_in_place(spark: SparkSession, path: str, exists: bool,
                        before_change: Callable[[str], None]) -> DataFrame:
    """Let the spare and the table, if it ``exists``, change names."""
    fs, at = file_system(spark, path)
    if exists:
        before_change("move the old table away")
        _rename(fs, at(path), at(f"{path}.moved"))
    before_change("name the new table")
    _rename(fs, at(f"{path}.spare"), at(path))
    if exists:
        before_change("keep the old table as the spare")
        _rename(fs, at(f"{path}.moved"), at(f"{path}.spare"))
    return read_table(spark, path)


def erase_rows(spark: SparkSession, path: str, keep: Callable[[DataFrame], DataFrame]) -> tuple[int, int]:
    """Keep only the rows that ``keep`` returns of a stored table, and no copy of the others: the
    spare that a replacement leaves is emptied too. Returns the numbers of rows before and after.
    Without rows to erase, neither the table nor its files change."""
    if not table_exists(spark, path):
        raise FileNotFoundError(path)
    table = read_table(spark, path)
    before, after = table.count(), keep(table).count()
    if after < before:
        replace_table(keep(table), path)
    fs, at = file_system(spark, path)
    spare = f"{path.rstrip('/')}.spare"
    # An earlier run may have stopped before this step.
    if fs.exists(at(spare)) and not spark.read.schema(table.schema).parquet(spare).isEmpty():
        table.limit(0).write.mode("overwrite").parquet(spare)
    return before, after


def append_table(df: DataFrame, path: str) -> None:
    """Append rows, keeping duplicates and every earlier row."""
    df.write.mode("append").parquet(path)


def overwrite_table(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace a table, optionally spread evenly over ``files`` files."""
    if files:
        df = df.repartition(files)
    df.write.mode("overwrite").parquet(path)


def stored_once(df: DataFrame) -> DataFrame:
    """The rows written once to the work folder, for steps that each read all of them, such as fitting
    the stages of a model, and scoring."""
    path = f"{new_run_dir(df.sparkSession, 'rows')}/rows"
    overwrite_table(df, path)
    return read_table(df.sparkSession, path)


def overwrite_partitions(df: DataFrame, path: str, by: list[str] | str,
                         dynamic: bool = True) -> None:
    """Write partitioned by ``by``.

    Dynamic mode replaces only the partitions present in ``df`` and leaves every
    other stored partition untouched; static mode replaces the whole table. Rows are
    gathered by partition first, so that each has few files; adaptive execution splits
    a partition that is too large for one task.
    """
    by = [by] if isinstance(by, str) else list(by)
    (df.hint("rebalance", *by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
       .partitionBy(*by).parquet(path))


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a CSV export with a header.

    Fields holding a comma, a quote or a line break are quoted with quotes doubled;
    nulls are empty fields and empty strings are written as ``""``. Outer spaces are
    kept (Spark's writer would trim them by default).
    """
    if single_file:
        df = df.coalesce(1)
    (df.write.mode("overwrite")
       .option("header", True).option("escape", '"').option("quote", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


# Stand-in for a quoted empty field while reading, so that ``""`` (an empty string)
# and an empty field (a null) stay apart.
_EMPTY_MARK = "\u0000empty\u0000"


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back an export written by :func:`export_csv` with the same rules: an
    empty field is null, a quoted empty field is the empty string."""
    df = (spark.read.schema(schema)
          .option("header", True).option("escape", '"').option("quote", '"')
          .option("multiLine", True).option("emptyValue", _EMPTY_MARK)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])


def compact_table(spark: SparkSession, path: str,
                  before_change: Callable[[str], None] = lambda change: None) -> DataFrame:
    """Rewrite a stored table densely and without exact repeated rows (nulls equal), in place of
    its old files; every distinct row is kept, also if the rewrite is interrupted.

    Run again after an interruption, it goes on from the rows that were already written in full. A
    table whose files are still those of its last compaction is left alone.
    """
    path = path.rstrip("/")
    if not table_exists(spark, path):
        raise FileNotFoundError(path)
    fs, at = file_system(spark, path)
    spare, files = f"{path}.spare", stored_files(spark, path)

    def compacted(folder: str) -> str:
        """A folder that is there once all rows of a compacted table are written."""
        return f"{folder}/_compacted/{stored_files(spark, folder)}"

    if fs.exists(at(compacted(path))):
        return read_table(spark, path)
    if not (fs.exists(at(spare)) and fs.exists(at(f"{compacted(spare)}/{files}"))):
        before_change("write")
        rows = drop_few_duplicates(read_table(spark, path))
        rows.write.mode("overwrite").parquet(spare, compression="zstd")
        fs.mkdirs(at(f"{compacted(spare)}/{files}"))
    return _put_spare_in_place(spark, path, True, before_change)


def create_or_load(spark: SparkSession, source: DataFrame, path: str, strategy: str,
                   keys: list[str], cols: list[str] | None = None,
                   order_by: list[str] | None = None, null_safe: bool = False,
                   before_change: Callable[[str], None] = lambda change: None) -> DataFrame:
    """Store ``source`` at ``path`` by a load strategy and return the stored table.

    On first load (no table at ``path``) the source is written as the table. Later:

    * ``"upsert_changed"`` inserts new keys and updates ``cols`` where they changed;
    * ``"upsert_all"`` inserts new keys and replaces matched rows in full;
    * ``"append_new_keys"`` appends only keys not yet stored, and never rewrites.

    An upsert computes the new state from the stored one and replaces the table by it; see
    :func:`replace_table` for what an interruption leaves.
    """
    if not table_exists(spark, path):
        return replace_table(source, path, before_change)
    target = read_table(spark, path)
    if strategy == "append_new_keys":
        rows = append_new_keys(target, source, keys, order_by or [])
        append_table(rows.select(*target.columns), path)
        return read_table(spark, path)
    if strategy == "upsert_changed":
        state = upsert_changed(target, source, keys, cols or [], null_safe=null_safe)
    elif strategy == "upsert_all":
        state = upsert_all(target, source, keys)
    else:
        raise ValueError(f"unknown load strategy: {strategy}")
    return replace_table(state, path, before_change)
