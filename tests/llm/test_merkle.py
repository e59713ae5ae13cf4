"""Merkle manifests against trees built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from basketlake.llm.merkle import fold, manifest, proof_digest, row_digest

SCHEMA = "doc_id long, source string, text string, proof string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return _hash(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def _tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and of each leaf the joined digests of its siblings on the way there."""
    level, proofs, above = leaves, [""] * len(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for i, at in enumerate(above):
            first = at // 3 * 3
            proofs[i] += "".join(x for j, x in enumerate(level[first:first + 3], first) if j != at)
        level = [_hash(*level[i:i + 3]) for i in range(0, len(level), 3)]
        above = [at // 3 for at in above]
    return level[0], proofs


def _rows() -> list[tuple]:
    """Made-up documents: one large source, a null one, an empty one, lone documents, odd texts."""
    rng = random.Random(1)
    sources = ["web"] * 200 + [None] * 10 + [""] * 3 + ["books"] * 28 + ["é", "z", "Z"]
    texts = [None, "", "\n", "a\nb", "né 字", "x" * 5000]
    ids = rng.sample(range(-50, 10_000), len(sources))
    return [(i, s, rng.choice(texts), "own") for i, s in zip(ids, sources, strict=True)]


@pytest.mark.parametrize("rows", [_rows(), _rows()[:1], [(5, "a", None, ""), (6, "b", "t", "")]])
def test_digests_and_proofs(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    digest = row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    found = {r.doc_id: r for r in manifest(docs, digest, carry=["text"]).select(
        "*", fold(F.col("leaf"), F.col("proof")).alias("folded"),
        fold(F.sha2(F.lit("other"), 256), F.col("proof")).alias("wrong"),
        proof_digest(F.col("proof")).alias("siblings")).collect()}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        members = sorted(r for r in rows if r[1] == source)
        leaves = [_leaf(*r[:3]) for r in members]
        trees[source] = members, leaves, *_tree(leaves)
    root, upper = _tree([trees[s][2] for s in sources])
    assert len(found) == len(rows)
    for source, further in zip(sources, upper, strict=True):
        members, leaves, subroot, proofs = trees[source]
        for row, leaf, proof in zip(members, leaves, proofs, strict=True):
            r = found[row[0]]
            assert (r.leaf, r.subroot, r.root, r.folded) == (leaf, subroot, root, root)
            assert (r.siblings, r.text) == (_hash(proof + further), row[2])
            assert r.wrong != root


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a", "x", "")] * 2 + [(1, "a", "y", "")] * 3, SCHEMA)
    digest = row_digest(F.col("doc_id"), F.col("text"))
    found = manifest(docs, digest)
    leaves = [_leaf(None, "x")] * 2 + [_leaf(1, "y")] * 3
    assert sorted(r.leaf for r in found.collect()) == sorted(leaves)
    assert {r.root for r in found.collect()} == {_tree(leaves)[0]}
    assert manifest(docs.limit(0), digest).isEmpty()
