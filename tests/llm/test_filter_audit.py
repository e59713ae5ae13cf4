"""The filter audit against running the filters one after another."""

from __future__ import annotations

import random
import re
from itertools import permutations

from basketlake.llm.filter_audit import STEP_COLUMNS, failure_counts, filter_steps

SCHEMA = "doc_id long, text string, lang string, good boolean, toxic boolean, failed string"


def _rows() -> list[tuple]:
    """Made-up documents that fail different filters, with repeated and odd texts."""
    rng = random.Random(3)
    rows = []
    for i in range(150):
        n = rng.choice([20, 99, 100, 130])
        pool = [f"word{k}" for k in range(rng.choice([20, 400]))]
        words = [rng.choice(pool).upper() if rng.random() < rng.choice([0, 0.3]) else rng.choice(pool)
                 for _ in range(n)]
        text = rng.choice([" ", "\n", "\t "]).join(words) + rng.choice(["", "", " #tag", " a|b"])
        rows.append([i, text, rng.choice(["en", "de", None]), rng.random() < 0.3, rng.random() < 0.2])
    for i in range(150, 230):
        rows.append([i, rows[rng.choice([7, 8, rng.randrange(100)])][1], rng.choice(["en", "", "fr"]),
                     None, rng.random() < 0.5])
    rows += [[230, None, None, True, None], [231, "", "en", True, True], [232, " \x0b\x0c ", "x", None, None],
             [233, "É" * 200 + "A" * 23, "x", None, None], [234, "W w " * 120, "x", None, None]]
    rng.shuffle(rows)
    return [(*row, "own") for row in rows]


def _fails(rows: list[tuple]) -> dict[int, set[str]]:
    failed, first = {}, {}
    for doc_id, text, *_ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[doc_id] = {letter for letter, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": text in first}.items() if fails}
        first.setdefault(text, doc_id)
    return failed


def test_steps_equal_running_the_filters_in_order(spark):
    rows = _rows()
    failed = _fails(rows)
    expected = {}
    for part in {row[2] or "" for row in rows}:
        docs = [(failed[r[0]], r[3], r[4]) for r in rows if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                total[letter] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in d[0] for d in docs) - len(gone),
                    sum(d[0] == {letter} for d in docs), sum(bool(d[1]) for d in gone),
                    sum(bool(d[2]) for d in gone)]
        for (name, order, step), values in expected.items():
            if name == part:
                values.append(total[order[step - 1]])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    labels = docs.where("good IS NOT NULL OR toxic").select("doc_id", "good", "toxic")
    found = filter_steps(failure_counts(docs, labels)).collect()
    assert len(found) == len(expected)
    assert {(r.part, r.filter_order, r.step): [r[c] for c in STEP_COLUMNS] for r in found} == expected


def test_an_empty_table_has_no_steps(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert filter_steps(failure_counts(docs, docs)).isEmpty()
