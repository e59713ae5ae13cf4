"""Token ids as flat binary files that a training job maps into memory.

A corpus is a folder with two sub-folders. File number k of ``kind=tokens`` holds the ids of
consecutive documents as little-endian unsigned integers, 16 bits wide if the vocabulary
fits and 32 otherwise, with id 0 behind each document. File number k of ``kind=index``
holds 16 bytes for each document: its id and the 64-bit offset, within the file, behind its
last token. ``bases`` holds, for each file, how many tokens lie in the files before it.

Spark's text writer makes the files, so its commit protocol covers them on any file system.
Its line separator, two or four zero bytes, is the id 0 behind each document, and also the
upper bytes of an offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from basketlake.llm.tokens import in_groups, text_encoder

INDEX = np.dtype([("doc_id", "<i8"), ("end", "<u8")])
_NO_ID = np.iinfo(np.int64).min


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write the ids of every whole text below ``path``, in ascending order of ``id_col``
    (nulls first, and then stored as the smallest 64-bit integer). A null text is empty."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        width = encoder.dtype.itemsize
        end = row = 0
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for group in in_groups(texts):
                tokens = encoder.encode([texts[i] for i in group])
                index = np.zeros(len(group), INDEX)
                index["doc_id"] = [_NO_ID if ids[i] is None else ids[i] for i in group]
                index["end"] = end + np.cumsum([len(t) // width + 1 for t in tokens])
                end = int(index["end"][-1])
                entries = [x.tobytes()[:-width] for x in index]
                rows = np.arange(row, row + len(group))
                row += len(group)
                yield pa.RecordBatch.from_arrays([
                    pa.array(["tokens"] * len(group) + ["index"] * len(group)),
                    pa.array(np.concatenate([rows, rows])),
                    pa.array(tokens + entries, pa.binary())], ["kind", "row", "value"])

    schema = StructType([StructField("kind", StringType()), StructField("row", LongType()),
                         StructField("value", BinaryType())])
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    (ordered.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(encode, schema)
     .sortWithinPartitions("kind", "row").select("kind", F.col("value").cast("string"))
     .write.partitionBy("kind").option("lineSep", "\0" * text_encoder(tokenizer).dtype.itemsize)
     .text(path))
    spark = docs.sparkSession
    width = text_encoder(tokenizer).dtype.itemsize
    sizes = [(r["file"], r["length"] // width) for r in
             _files(spark, path, "tokens").select("file", "length").orderBy("file").collect()]
    bases = accumulate((n for _, n in sizes), initial=0)
    spark.createDataFrame([(*size, base) for size, base in zip(sizes, bases, strict=False)],
                          "file int, n_tokens long, base long"
                          ).coalesce(1).write.parquet(f"{path}/bases")


def _files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Number, path, length and content of each file of one kind; what is not selected is
    not read."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
             .option("recursiveFileLookup", "true").load(path))
    return (files.where(F.col("path").contains(f"/kind={kind}/"))
            .withColumn("file", F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int")))


def _mapped(source: str | bytes, dtype: np.dtype | str) -> np.ndarray:
    if isinstance(source, bytes):
        return np.frombuffer(source, dtype)
    return np.memmap(unquote(source).removeprefix("file:").replace("///", "/"), dtype, "r")


def _documents(tokens: str | bytes, index: str | bytes,
               n_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of one file, and the ids and token offsets of its documents."""
    flat = _mapped(tokens, np.uint8)
    entries = _mapped(index, INDEX)
    return (flat.view(f"<u{len(flat) // n_tokens}"), entries["doc_id"],
            np.append(np.uint64(0), entries["end"]).astype(np.int64))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``tokens`` (little-endian 32-bit ids).

    Each file is read by a task of its own. Tasks map the files into memory where the folder is
    mounted; on other file systems Spark hands them the files' bytes."""
    bases = spark.read.parquet(f"{path}/bases")
    tokens, index = _files(spark, path, "tokens"), _files(spark, path, "index")
    place = tokens.select("path").first()
    column = "path" if place and place["path"].startswith("file:") else "content"
    files = (tokens.select("file", F.col(column).alias("tokens"))
             .join(index.select("file", F.col(column).alias("index")), "file")
             .join(F.broadcast(bases), "file")
             .select("tokens", "index", "n_tokens", "base").repartition(max(1, bases.count())))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                flat, ids, ends = _documents(file["tokens"], file["index"], file["n_tokens"])
                for a in range(0, len(ids), 1000):
                    ends_here = ends[a:a + 1001]
                    texts = [flat[i:j].astype("<u4").tobytes()
                             for i, j in zip(ends_here[:-1], ends_here[1:], strict=True)]
                    doc = ids[a:a + 1000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc, mask=doc == _NO_ID), pa.array(ends_here[:-1] + file["base"]),
                        pa.array(np.diff(ends_here)), pa.array(texts, pa.binary())],
                        ["doc_id", "start", "n_tokens", "tokens"])

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")


class TokenFiles:
    """A written corpus on a mounted folder, mapped into memory: ``files[i]`` is the array of
    the ids of document i, with its end id."""

    def __init__(self, folder: str):
        self._files = []
        for tokens in sorted(Path(folder, "kind=tokens").glob("part-*"), key=lambda p: p.name[:10]):
            index = next(Path(folder, "kind=index").glob(tokens.name[:10] + "*"))
            n_tokens = int(_mapped(str(index), INDEX)["end"][-1])
            self._files.append(_documents(str(tokens), str(index), n_tokens))
        self._first = np.cumsum([0, *(len(ids) for _, ids, _ in self._files)])

    def __len__(self) -> int:
        return int(self._first[-1])

    def __getitem__(self, i: int) -> np.ndarray:
        if not 0 <= i < len(self):
            raise IndexError(i)
        number = int(np.searchsorted(self._first, i, "right")) - 1
        flat, _, ends = self._files[number]
        at = i - self._first[number]
        return flat[ends[at]:ends[at + 1]]
