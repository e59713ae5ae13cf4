"""From raw documents to training sequences in five stages.

    run(spark, tables_dir)

Each stage takes the documents that the one before it kept and returns them with the same
columns; the last returns packed sequences. A stage's result is written to the shared folder
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.decontaminate import benchmark_overlap
from basketlake.llm.language_id import UNKNOWN, label_languages, train_language_model
from basketlake.llm.line_dedup import drop_shared_lines
from basketlake.llm.near_dedup import near_duplicates
from basketlake.llm.packing import pack_documents
from basketlake.llm.queries import default_tokenizer
from basketlake.llm.stored import stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are written in no language; those in several stay."""
    labelled = label_languages(docs, train_language_model(docs))
    return labelled.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that three or more documents share from all but one of them."""
    return (drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    surplus = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return benchmark_overlap(docs, benchmark).where("NOT contaminated").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("lines", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
