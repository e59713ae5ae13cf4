"""CSV sources: plain reads and header-aware reads of landed files.

Landed files follow one set of rules: line 1 is a header naming the columns; fields
are comma-separated; a field in double quotes may hold commas and outer spaces, two
quotes inside it stand for one, and a quote left open runs to the end of its line;
empty lines are skipped and a carriage return ending a line is dropped; missing
trailing fields are null, and an empty field or a value not of the column's type is
null. Spark's own CSV reader (single-line mode, permissive) implements these rules but for
one: it skips lines of white space only, which are rows here, so files that have some are
read for them once more. Each file's header is mapped to the declared schema, so files
whose header gained a column (such as ``unit_size``) are read by name, not by position.
"""

from __future__ import annotations

import csv as _csv
import io
import re

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# ``<entity>/<yyyy-mm-dd>/<file>.csv`` at the end of a landed file's path.
_LANDED_PATH = r"([^/]+)/(\d{4}-\d{2}-\d{2})/[^/]+$"
# Lines that Spark's CSV reader takes for empty although they hold something.
_WHITE_LINE = r"\A[\x00-\x20]+\z"


_QUOTING = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}


def _reader(spark: SparkSession, sep: str = ","):
    return spark.read.options(header=True, sep=sep, multiLine=False, **_QUOTING)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | None = None,
             sep: str = ",") -> DataFrame:
    """Scan CSV with a header. With a schema, columns are typed by position; without
    one, types are inferred from the values (an extra pass over the data)."""
    reader = _reader(spark, sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def source_path() -> Column:
    """The path of the file that a row was read from, as it is spelled on disk. Spark reports it
    with spaces, percent signs and the like written as in a URL; a plus sign stands for itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def exact_path(path: str) -> str:
    """``path`` as a pattern that matches only itself."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def landed_entity(path: Column) -> Column:
    """Entity (first folder) of a landed file path."""
    return F.regexp_extract(path, _LANDED_PATH, 1)


def landed_name(path: Column) -> Column:
    """``<entity>/<yyyy-mm-dd>/<file>.csv`` of a landed file path."""
    return F.regexp_extract(path, r"([^/]+/\d{4}-\d{2}-\d{2}/[^/]+)$", 1)


def landed_date(path: Column) -> Column:
    """Load date (the date folder) of a landed file path."""
    return F.regexp_extract(path, _LANDED_PATH, 2).cast("date")


def file_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``(path, header, has_white_lines)`` of each file, in one distributed scan: its first
    line, and whether it holds lines of white space only.

    Only the split that starts at byte 0 of a file holds its first line, and within
    that split the line with the smallest row position comes first.
    """
    text = spark.read.text(paths).select(
        "value",
        source_path().alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"))
    return text.groupBy("path").agg(
        F.expr("min_by(value, pos) FILTER (WHERE block_start = 0)").alias("header"),
        F.bool_or(F.col("value").rlike(_WHITE_LINE)).alias("has_white_lines"))


def files_by_header(headers: DataFrame) -> list[Row]:
    """``header``, its ``paths`` and those among them with ``white`` lines, per distinct header."""
    return headers.groupBy("header").agg(
        F.collect_list("path").alias("paths"),
        F.collect_list(F.when(F.col("has_white_lines"), F.col("path"))).alias("white")).collect()


def read_rows(spark: SparkSession, group: Row, schema: StructType) -> DataFrame:
    """All rows of files with the same header, and the ``source_file`` of each."""
    path = source_path().alias("source_file")
    paths, white = ([exact_path(p) for p in group[name]] for name in ("paths", "white"))
    rows = _reader(spark).schema(schema).csv(paths).select("*", path)
    if white:
        first, *rest = schema.fields
        rows = rows.union(spark.read.text(white).where(F.col("value").rlike(_WHITE_LINE))
                          .select(F.col("value").try_cast(first.dataType),
                                  *[F.lit(None).cast(f.dataType) for f in rest], path))
    return rows


def numbered_lines(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """The lines of all files, and the table that :func:`with_line_numbers` needs to number any of them.

    A large file is read in several splits, so a line's number is its place in the split plus the
    lines of the splits before. Only the count of each split is gathered.
    """
    lines = spark.read.text(paths).select(
        "value", source_path().alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("path", "split").agg(F.min("row").alias("first"), F.count("*").alias("n"))
              .select("path", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first"))
                      .alias("shift")))
    return lines, splits


def with_line_numbers(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """``lines`` or a part of them with ``line_no``, from 1 in each file."""
    return (lines.join(splits, ["path", "split"])
            .withColumn("line_no", (F.col("row") + F.col("shift")).cast("int"))
            .drop("split", "row", "shift"))


# A field and the comma before it: in quotes, in quotes left open, or plain.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|\z)|[^",][^,]*+|)'
_OPEN_QUOTE = r'\A"[^"]*+(?:""[^"]*+)*+\z'


def line_fault(line: Column, schema: StructType) -> Column:
    """Why a line cannot be read whole into ``schema``, whose columns are those of its file's header:
    ``open_quote``, ``too_few_fields``, ``too_many_fields``, ``bad_value`` (a field that is not empty, but
    null once it has its column's type), or null for a sound line."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    # Columns are told apart by position here, since a header may repeat a name.
    names = [f"c{i}" for i in range(len(schema.fields))]
    texts = StructType([StructField(n, StringType()) for n in names])
    typed = StructType([StructField(n, f.dataType) for n, f in zip(names, schema.fields, strict=True)])
    as_text, as_type = (F.from_csv(line, s.toDDL(), _QUOTING)
                        for s in (texts, typed))
    lost = F.lit(False)
    for name, field in zip(names, schema.fields, strict=True):
        if not isinstance(field.dataType, StringType):
            lost = lost | ((F.coalesce(as_text[name], F.lit("")) != "") & as_type[name].isNull())
    return (F.when(F.element_at(fields, -1).rlike(_OPEN_QUOTE), "open_quote")
            .when(F.size(fields) < len(names), "too_few_fields")
            .when(F.size(fields) > len(names), "too_many_fields")
            .when(lost, "bad_value"))


def header_columns(header: str) -> list[str]:
    """Column names of a header line, parsed with the same quoting rules."""
    row = next(_csv.reader(io.StringIO(header.rstrip("\r"))), [])
    return [name.strip() for name in row]


def file_schema(header: str, declared: StructType) -> StructType:
    """The columns that a header names, with their declared types; text where none is declared."""
    types = {f.name: f for f in declared.fields}
    return StructType([types.get(n, StructField(n, StringType())) for n in header_columns(header)])


def read_landed_csv(spark: SparkSession, paths: list[str], schema: StructType,
                    with_source: bool = False) -> DataFrame:
    """Read landed CSV files into ``schema`` plus ``load_date`` from the file path.

    Files are grouped by header line; each group is read with a schema built from
    its own header (declared types for declared names, text for others), then
    projected to ``schema``, so a column absent from a file's header reads as null.
    With ``with_source`` the file path is kept as ``source_file``.
    """
    if not paths:
        raise ValueError("no files to read")
    groups = files_by_header(file_headers(spark, paths))
    parts = []
    for g in groups:
        names = header_columns(g["header"])
        df = read_rows(spark, g, file_schema(g["header"], schema))
        cols = [(F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields]
        cols.append(landed_date(F.col("source_file")).alias("load_date"))
        if with_source:
            cols.append(F.col("source_file"))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
