"""Token totals by source, language and tokenizer version, kept up to date by changes.

A batch of changes is summed to one signed row for each group and appended to the table
``deltas``; a row in ``commits`` then makes it count. A batch that failed half-way has no such row, and
one that is sent again counts once, so a batch may be repeated at any time. Documents are never
counted again to learn the totals.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from basketlake.llm.stored import with_columns
from basketlake.llm.tokens import in_groups, text_encoder

KEYS = ["source", "lang", "tokenizer"]
_COMMITS = "batch string, attempt string"
_DELTAS = f"{_COMMITS}, source string, lang string, tokenizer string, n_docs long, n_tokens long"


def with_token_counts(docs: DataFrame, tokenizer: str, text_col: str = "text",
                      out_col: str = "n_tokens") -> DataFrame:
    """``docs`` plus the number of tokens of each whole text; 0 for null."""
    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder, texts = text_encoder(tokenizer), batch[text_col].to_pylist()
        return [pa.array([len(ids) // encoder.dtype.itemsize for group in in_groups(texts)
                          for ids in encoder.encode([texts[i] for i in group])], pa.int64())]

    return with_columns(docs, [StructField(out_col, LongType())], count)


def signed_changes(changes: DataFrame, before: Column, after: Column) -> DataFrame:
    """One signed row for each state that a change ends or begins.

    ``before`` and ``after`` are structs with the fields of ``KEYS`` and ``n_tokens``, or null: an insert
    has no state before, a delete none after, and a revision both, also if it moves the document
    to another group.
    """
    states = F.array(F.struct(F.lit(-1).alias("sign"), before.alias("state")),
                     F.struct(F.lit(1).alias("sign"), after.alias("state")))
    return (changes.select(F.explode(states).alias("x")).where("x.state IS NOT NULL")
            .select(*(F.col(f"x.state.{k}").alias(k) for k in KEYS),
                    F.col("x.sign").cast("long").alias("n_docs"),
                    (F.col("x.sign") * F.coalesce("x.state.n_tokens", F.lit(0))).alias("n_tokens")))


class TokenTotals:
    """The totals in a folder that every executor can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        for table, schema in (("deltas", _DELTAS), ("commits", _COMMITS)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{table}")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._path}/{table}")

    def commit(self, batch: str, signed: DataFrame) -> bool:
        """Add a batch of signed rows; false if the batch was already there."""
        if not self._read("commits", _COMMITS).where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        mark = [F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")]
        sums = signed.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"),
                                         F.sum("n_tokens").alias("n_tokens"))
        sums.select(*mark, "*").write.mode("append").parquet(f"{self._path}/deltas")
        self._spark.range(1).select(*mark).write.mode("append").parquet(f"{self._path}/commits")
        return True

    def totals(self) -> DataFrame:
        """``KEYS``, ``n_docs`` and ``n_tokens`` of each group that has documents. Missing
        sources and languages are groups of their own."""
        # Two writers may commit the same batch at the same moment; one attempt counts.
        commits = self._read("commits", _COMMITS).groupBy("batch").agg(
            F.min("attempt").alias("attempt"))
        return (self._read("deltas", _DELTAS).join(commits, ["batch", "attempt"])
                .groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"),
                                    F.sum("n_tokens").alias("n_tokens"))
                .where("n_docs <> 0 OR n_tokens <> 0"))
