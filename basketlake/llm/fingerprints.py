"""Document fingerprints that compare texts of very different length.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range. Two
fingerprints are thus samples by the same rule, whatever the length of the texts: their
overlap estimates similarity and containment, and their union is the fingerprint of both
texts together. A short text has a higher limit of its own, so that about ``LEAST`` hashes are
kept; a comparison uses the lower limit of the two.

All steps are Spark column functions. Shingles are made by a generator and filtered in the
same generated code, so only the kept hashes are ever grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRACTION = 1 / 16
LEAST = 64
#: Hashes have 48 bits, twelve hexadecimal digits.
_BITS = 48


def fingerprints(docs: DataFrame, keys: list[str], text_col: str = "text", words: int = 5,
                 carry: list[str] | None = None) -> DataFrame:
    """``keys``, the columns in ``carry`` and ``fingerprint``: a struct of the ``limit`` and the sorted
    ``hashes`` below it of each text's runs of ``words`` lower-cased words.

    A text of fewer words has one run, of all its words; a text without words, or null, has no
    hash. Rows with equal keys get one fingerprint for all their texts. Rows that are already
    dealt out by some of the keys are not shuffled again.
    """
    found = F.array_remove(F.split(F.lower(F.coalesce(text_col, F.lit(""))),
                                   r"[\x20\x09-\x0D]+"), "")
    runs = F.greatest(F.size("__words") - words + 1, F.lit(1))
    share = F.least(F.lit(1.0), F.greatest(F.lit(FRACTION), LEAST / runs))
    carried = F.struct(F.lit(0), *(carry or []))
    placed = (docs.select(*keys, carried.alias("__carried"), found.alias("__words"))
              .withColumn("__limit", (share * (1 << _BITS)).cast("long"))
              .select(*keys, "__carried", "__limit", "__words",
                      F.posexplode_outer("__words").alias("__at", "__w")))
    run = [F.get("__words", F.col("__at") + i) for i in range(words)]
    hashed = F.when(F.col("__w").isNotNull(), F.shiftrightunsigned(F.xxhash64(*run), 64 - _BITS))
    first = F.coalesce("__at", F.lit(0)) == 0
    rows = (placed.where(F.coalesce("__at", F.lit(0)) < runs)
            .select(*keys, F.when(first, F.col("__carried")).alias("__carried"), "__limit",
                    hashed.alias("__hash"))
            .where((F.col("__hash") < F.col("__limit")) | F.col("__carried").isNotNull())
            .groupBy(*keys).agg(F.max("__carried").alias("__carried"), F.min("__limit").alias("__limit"),
                                F.collect_set("__hash").alias("__hashes")))
    kept = F.sort_array(F.filter("__hashes", lambda h: h < F.col("__limit")))
    return rows.select(*keys, *[F.col(f"__carried.`{c}`") for c in carry or []],
                       F.struct(F.col("__limit").alias("limit"), kept.alias("hashes")).alias("fingerprint"))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits: the limit, then the hashes."""
    digits = F.transform(fingerprint["hashes"], lambda h: F.lpad(F.hex(h), _BITS // 4, "0"))
    return F.concat_ws("", F.lpad(F.hex(fingerprint["limit"]), _BITS // 4 + 1, "0"), digits)


def _below(fingerprint: Column, other: Column) -> Column:
    """The hashes of a fingerprint below the lower limit of two."""
    lower = F.least(fingerprint["limit"], other["limit"])
    return F.filter(fingerprint["hashes"], lambda h: h < lower)


def similarity(first: Column, second: Column) -> Column:
    """The estimated Jaccard similarity of two texts from their fingerprints, from 0 to 1. Two texts
    without words are alike, a text without words and another are not."""
    both = F.size(F.array_intersect(_below(first, second), _below(second, first)))
    either = F.size(F.array_union(_below(first, second), _below(second, first)))
    return F.when(either > 0, both / either).otherwise(
        F.when(F.size(first["hashes"]) == F.size(second["hashes"]), 1.0).otherwise(0.0))


def containment(first: Column, second: Column) -> Column:
    """The estimated share of the first text's shingles that the second holds; null if the first
    keeps none below the lower limit."""
    own = _below(first, second)
    return F.size(F.array_intersect(own, second["hashes"])) / F.nullif(F.size(own), F.lit(0))
