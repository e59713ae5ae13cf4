"""Bronze landing: landed CSV files into append-only bronze tables.

Landed files live at ``<landing root>/<entity>/<yyyy-mm-dd>/<name>.csv``; the date
folder is the batch's load date. Bronze keeps every landed row, repeats included,
typed by the declared schema and stamped with the load date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketlake.operators.cleaning import stamp_load_date
from basketlake.operators.loads import evolve_schema
from basketlake.schemas import LANDED
from basketlake.sources.csv import (
    file_headers, file_schema, files_by_header, header_columns, landed_entity, landed_name, line_fault,
    numbered_lines, read_landed_csv, read_rows, with_line_numbers,
)
from basketlake.sources.tables import append_table, overwrite_table, read_table

_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def entity_files(landing_root: str, entity: str) -> str:
    """Glob of an entity's landed files."""
    return f"{landing_root.rstrip('/')}/{entity}/*/*.csv"


def bronze_ingest(spark: SparkSession, entity: str, files: str | list[str],
                  bronze_path: str | None = None,
                  load_date: dt.date | str | None = None) -> DataFrame:
    """Read landed files of ``entity`` with its declared schema plus ``load_date``
    and, when ``bronze_path`` is given, append them there (running the same batch
    twice appends it twice: bronze never deduplicates). Returns the batch rows.

    The load date is the date folder of each file, unless ``load_date`` stamps one
    date on the whole batch (for files kept outside the dated layout).
    """
    files = [files] if isinstance(files, str) else files
    batch = read_landed_csv(spark, files, LANDED[entity])
    if load_date is not None:
        batch = stamp_load_date(batch, load_date)
    if bronze_path:
        append_table(batch, bronze_path)
    return batch


def quarantine_lines(spark: SparkSession, landing_root: str, path: str) -> DataFrame:
    """Write every landed line that bronze cannot take whole to the table at ``path`` and return it:
    ``file_name``, ``line_no``, ``line`` and the ``reason``, see :func:`line_fault`.

    Each line is held against the header of its own file. Headers and empty lines are not judged;
    a line of spaces is.
    """
    files = [f"{landing_root.rstrip('/')}/*/*/*.csv"]
    headers = file_headers(spark, files).select("path", "header", landed_entity("path").alias("entity"))
    kinds = [r for r in headers.select("entity", "header").distinct().collect() if r["entity"] in LANDED]
    reason = F.lit(None).cast("string")
    for kind in kinds:
        schema = file_schema(kind["header"], LANDED[kind["entity"]])
        reason = F.when((F.col("entity") == kind["entity"]) & (F.col("header") == kind["header"]),
                        line_fault(F.col("value"), schema)).otherwise(reason)
    lines, splits = numbered_lines(spark, files)
    faulty = (lines.where("value <> ''").join(headers, "path").withColumn("reason", reason)
              .where("reason IS NOT NULL").drop("entity", "header"))
    overwrite_table(with_line_numbers(faulty, splits).where("line_no > 1").select(
        landed_name("path").alias("file_name"), "line_no", F.col("value").alias("line"), "reason"), path)
    return read_table(spark, path)


def with_unit_size(product_history: DataFrame, landed_products: DataFrame) -> DataFrame:
    """Product history after files with the added ``unit_size`` column: older rows
    read it as null, every landed row is kept."""
    return evolve_schema(product_history, landed_products)


def infer_landing_schema(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per entity and column name found in any header: the type a schema-less read
    would infer over all non-empty values (int, bigint, double, else string) and the
    number of files whose header has the column. Drift shows up as a type other
    than the declared one, or as a column present in only some files."""
    root = landing_root.rstrip("/")
    headers = file_headers(spark, [f"{root}/*/*/*.csv"]).withColumn(
        "entity", landed_entity(F.col("path")))
    groups = files_by_header(headers)
    values = None
    for g in groups:
        names = header_columns(g["header"])
        schema = StructType([StructField(n, StringType(), True) for n in names])
        df = read_rows(spark, g, schema)
        cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("value"))
                          for n in names])
        part = df.select(landed_entity(F.col("source_file")).alias("entity"),
                         F.inline(cells))
        values = part if values is None else values.unionByName(part)
    names_of = F.broadcast(spark.createDataFrame(
        [(g["header"], header_columns(g["header"])) for g in groups],
        "header string, names array<string>"))
    present = (headers.join(names_of, "header")
               .select("entity", "path", F.explode("names").alias("column_name"))
               .groupBy("entity", "column_name")
               .agg(F.count_distinct("path").alias("present_in_files")))
    if values is None:
        return present.withColumn("inferred_type", F.lit("string"))
    v = F.col("value")
    nonempty = v.isNotNull() & (v != "")
    is_int = v.rlike(_INT)
    kinds = (values.groupBy("entity", "column_name").agg(
        F.count_if(nonempty).alias("n"),
        F.count_if(nonempty & ~(is_int & v.try_cast("int").isNotNull())).alias("not_int"),
        F.count_if(nonempty & ~(is_int & v.try_cast("bigint").isNotNull())).alias("not_bigint"),
        F.count_if(nonempty & ~v.rlike(_DECIMAL)).alias("not_double")))
    inferred = (F.when(F.col("n") == 0, "string")
                 .when(F.col("not_int") == 0, "int")
                 .when(F.col("not_bigint") == 0, "bigint")
                 .when(F.col("not_double") == 0, "double")
                 .otherwise("string"))
    return (present.join(kinds, ["entity", "column_name"], "left")
                   .select("entity", "column_name",
                           F.coalesce(inferred, F.lit("string")).alias("inferred_type"),
                           "present_in_files"))
