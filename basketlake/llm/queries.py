"""Corpus jobs over a folder of tables: each applies one operator to a whole table and returns
a digest of its result for each document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.decontaminate import benchmark_overlap
from basketlake.llm.filter_audit import failure_counts, filter_steps
from basketlake.llm.html_text import extract_text, train_extractor
from basketlake.llm.language_id import label_languages, train_language_model
from basketlake.llm.line_dedup import drop_shared_lines
from basketlake.llm.near_dedup import near_duplicates
from basketlake.llm.packing import pack_documents
from basketlake.llm.substring_dedup import drop_repeated_strings
from basketlake.llm.token_files import read_token_files, write_token_files
from basketlake.llm.vector_links import similar_vectors
from basketlake.session import new_run_dir


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens, similar documents together."""
    pieces = pack_documents(_documents(spark, tables_dir).select("doc_id", "text"),
                            default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because other documents have them, and what is left."""
    docs = drop_shared_lines(_documents(spark, tables_dir).select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, train_extractor(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to binary token files and report each document as read back."""
    path = new_run_dir(spark, "token-files")
    write_token_files(_documents(spark, tables_dir), path, default_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens",
                                                F.crc32("tokens").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, and the one that stays of each group."""
    return near_duplicates(_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.where(~held_out))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def repeated_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document lie in strings that the corpus holds more than once."""
    docs = drop_repeated_strings(_documents(spark, tables_dir).select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept_bytes", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = benchmark_overlap(_documents(spark, tables_dir).select("doc_id", "text"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        "contaminated")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes in each language, in all orders of the filters,
    and how many of the documents labelled good or toxic."""
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id")
              .agg(F.bool_or(F.col("quality") == 1).alias("good"),
                   F.bool_or(F.col("toxic") == 1).alias("toxic")))
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang")
    return filter_steps(failure_counts(docs, labels))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar embeddings of each vector, and the one that stays of each group."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
