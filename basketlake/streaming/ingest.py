"""Incremental ingestion of landed files with Structured Streaming.

A file stream over the landing area remembers, in its checkpoint, every file it has
handed out, so each landed file reaches bronze once however often the job is
stopped and restarted. Each micro-batch:

1. takes the new file paths of the batch (the stream reads paths only, never
   contents), drops names already in the ingest log (a re-delivered file), and
2. reads them per entity with the header-aware CSV reader, then writes the rows to
   ``<bronze root>/<entity>/ingest-<batch id>`` and one log row per file to
   ``<bronze root>/_ingest_log/ingest-<batch id>``.

Both writes replace their batch folder, so a micro-batch replayed after a failure
rewrites the same folders instead of appending twice. Bronze tables written this
way are read with :func:`read_ingested`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, DateType, LongType, StringType, StructField, StructType, TimestampType,
)

from basketlake.schemas import ENTITIES, LANDED
from basketlake.sources.csv import exact_path, landed_date, read_landed_csv

LOG = "_ingest_log"

LOG_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("entity", StringType()),
    StructField("load_date", DateType()), StructField("rows_appended", LongType()),
])

# Fixed schema of Spark's binary file source; only ``path`` is ever read.
BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType()), StructField("modificationTime", TimestampType()),
    StructField("length", LongType()), StructField("content", BinaryType()),
])

# Upper bound on files handed to one micro-batch, so a backlog is worked off in
# batches of bounded size.
MAX_FILES_PER_BATCH = 1000


def read_ingested(spark: SparkSession, bronze_root: str, entity: str) -> DataFrame:
    """The bronze table an entity's ingestion has written (all batch folders)."""
    return (spark.read.option("recursiveFileLookup", True)
            .parquet(f"{bronze_root.rstrip('/')}/{entity}"))


def ingest_log(spark: SparkSession, bronze_root: str) -> DataFrame:
    """One row per ingested file: name, entity, load date and rows appended."""
    path = f"{bronze_root.rstrip('/')}/{LOG}"
    reader = spark.read.option("recursiveFileLookup", True).schema(LOG_SCHEMA)
    try:
        log = reader.parquet(path)
        log.schema
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)
    return log


def _relative(path: str, root: str) -> str:
    marker = root.rstrip("/").split("://")[-1] + "/"
    plain = path.split("://")[-1]
    return plain[plain.index(marker) + len(marker):] if marker in plain else plain


def _ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landing_root: str,
                  bronze_root: str, entities: tuple[str, ...]) -> None:
    paths = [r["path"] for r in batch.select("path").distinct().collect()]
    if not paths:
        return
    seen = {r["file_name"] for r in ingest_log(spark, bronze_root)
            .filter(F.col("file_name").isin([_relative(p, landing_root) for p in paths]))
            .select("file_name").collect()}
    fresh: dict[str, list[str]] = {}
    for p in paths:
        name = _relative(p, landing_root)
        entity = name.split("/", 1)[0]
        if name not in seen and entity in entities:
            fresh.setdefault(entity, []).append(p)
    root = bronze_root.rstrip("/")
    logs = []
    for entity, files in fresh.items():
        rows = read_landed_csv(spark, [exact_path(f) for f in files], LANDED[entity],
                               with_source=True).persist()
        rows.drop("source_file").write.mode("overwrite").parquet(
            f"{root}/{entity}/ingest-{batch_id:08d}")
        counts = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_appended"))
        listed = spark.createDataFrame([(f,) for f in files], "source_file string")
        logs.append(listed.join(counts, "source_file", "left").select(
            F.col("source_file"), F.lit(entity).alias("entity"),
            F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended")))
        rows.unpersist()
    if not logs:
        return
    log = logs[0]
    for part in logs[1:]:
        log = log.unionByName(part)
    marker = landing_root.rstrip("/").split("://")[-1].rstrip("/") + "/"
    name = F.substring_index(F.col("source_file"), marker, -1)
    (log.select(name.alias("file_name"), "entity",
                landed_date(F.col("source_file")).alias("load_date"), "rows_appended")
        .write.mode("overwrite").parquet(f"{root}/{LOG}/ingest-{batch_id:08d}"))


# A file copied with its old timestamp is new all the same. By default Spark skips files a
# week older than the newest one seen.
MAX_FILE_AGE = "36500d"


def ingest_new_files(spark: SparkSession, landing_root: str, bronze_root: str,
                        checkpoint: str, entities: tuple[str, ...] = ENTITIES) -> DataFrame:
    """Append every landed file not yet ingested to its entity's bronze table, then
    stop (an ``availableNow`` run); returns the whole ingest log."""
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
             .option("maxFileAge", MAX_FILE_AGE)
             .load(f"{landing_root.rstrip('/')}/*/*/*.csv")
             .select("path"))
    query = (files.writeStream
             .foreachBatch(lambda df, bid: _ingest_batch(spark, df, bid, landing_root,
                                                         bronze_root, entities))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return ingest_log(spark, bronze_root)
