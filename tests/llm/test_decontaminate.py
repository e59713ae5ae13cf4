"""Benchmark passages in documents, compared with a plain search. All texts are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from basketlake.llm import decontaminate
from basketlake.llm.decontaminate import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain_search(text: str | None, items: list[tuple[str | None, str | None]], size: int) -> tuple:
    words, hit, ids = _words(text), set(), set()
    for item, item_text in items:
        wanted = _words(item_text)
        n = min(size, len(wanted))
        windows = {tuple(wanted[i:i + n]) for i in range(len(wanted) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                ids.add(item)
    return len(words), len(hit), sorted(ids - {None}), bool(hit) and 20 * len(hit) >= len(words)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)
    vocabulary = ["Yes", "no", "é1", "the", "The", "of", *(f"w{i}" for i in range(12))]
    items = [(f"i{n}", " ".join(rng.choices(vocabulary, k=rng.choice((1, 2, 4, 5, 9, 30)))))
             for n in range(60)]
    items += [("again", items[3][1]), (items[4][0], items[5][1]), (None, "w1 w2"), ("none", None),
              ("empty", ""), ("signs", "?!")]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", "...", *(f"before, {text}! after" for _, text in items[:20])]
    return items, texts


@pytest.mark.parametrize("block", [decontaminate.BLOCK_WINDOWS, 150])
def test_as_a_plain_search(spark, tables, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
    items, texts = tables
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated)
             for r in benchmark_overlap(docs, benchmark, window_words=5).collect()}
    assert found == {i: _plain_search(text, items, 5) for i, text in enumerate(texts)}


def test_many_equal_items(spark):
    """Ten thousand items of one common word are one window."""
    benchmark = spark.range(10_000).selectExpr("id AS item_id", "'yes' AS text")
    docs = spark.createDataFrame([(1, "yes " * 90_000), (2, "no")], "doc_id long, text string")
    found = {r.doc_id: (r.n_hit, r.n) for r in benchmark_overlap(docs, benchmark).selectExpr(
        "doc_id", "n_hit", "size(items) AS n").collect()}
    assert found == {1: (90_000, 10_000), 2: (0, 0)}
