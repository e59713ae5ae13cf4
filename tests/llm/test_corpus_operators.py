"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlake.llm.components import connected_components
from basketlake.llm.decontaminate import benchmark_overlap
from basketlake.llm.fingerprints import containment, fingerprints, similarity
from basketlake.llm.html_text import extract_text, train_extractor
from basketlake.llm.language_id import label_languages, train_language_model
from basketlake.llm.line_dedup import drop_shared_lines
from basketlake.llm.near_dedup import near_duplicates, similarity_sketches
from basketlake.llm.packing import hilbert_key, pack_documents
from basketlake.llm.substring_dedup import drop_repeated_strings
from basketlake.llm.suffix_merge import front_code, merge_runs
from basketlake.llm.token_counts import TokenTotals, signed_changes
from basketlake.llm.token_files import TokenFiles, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")


def _texts() -> list[str | None]:
    """Random words with near copies, shared lines, and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(12)]
    texts: list[str | None] = list(base)
    for text in base[:6]:
        for _ in range(4):
            copy = text.split(" ")
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy) + "\n  A Line that many texts share  \nshort")
    return [*texts, base[0], None, "", " \n ", "one", "two words", "a  b \n\t c <|endoftext|> d ", "x" * 900]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with ids, and with columns named like some of the results."""
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(_texts())],
                                 "doc_id long, text string, n_words string").repartition(3)


def test_shared_lines_stay_once(docs):
    rows = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    holders = Counter()
    last = {}
    for i, text in enumerate(_texts()):
        for key in {x.strip(" \t\n\r\x0b\x0c").lower() for x in (text or "").split("\n")}:
            holders[key] += len(key) >= 20
            last[key] = i
    for i, text in enumerate(_texts()):
        lines = (text or "").split("\n")
        keys = [x.strip(" \t\n\r\x0b\x0c").lower() for x in lines]
        kept = [x for x, k in zip(lines, keys, strict=True) if holders[k] < 3 or last[k] == i]
        assert (rows[i].text or "", rows[i].n_dropped) == ("\n".join(kept), len(lines) - len(kept))


def test_repeated_strings_are_cut_exactly(docs):
    texts = [(t or "").encode() for t in _texts()]
    length = 40
    seen = Counter(t[s:s + length] for t in texts for s in range(len(t) - length + 1))
    for row in drop_repeated_strings(docs, length=length).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text), dtype=bool)
        for s in range(len(text) - length + 1):
            gone[s:s + length] |= seen[text[s:s + length]] > 1
        assert bytes(row.kept_bytes) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert row.n_spans == np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)


def test_near_duplicates_match_all_pairs(docs):
    sets = []
    for text in _texts():
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_large_groups_of_edited_copies_keep_every_link(spark):
    """Copies with so many changes that some are near each other, some only near a third, some near none."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(5000)]
    texts = []
    for changes in (3, 6, 9, 14):
        base = rng.choices(words, k=150)
        for _ in range(120):
            copy = list(base)
            for at in rng.sample(range(150), rng.randint(1, changes)):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == dict(enumerate(component))
    assert 4 < len(set(component)) < len(texts) / 2


def test_sketches_estimate_similarity():
    a, b = np.arange(1, 1001, dtype=np.uint64), np.arange(251, 1251, dtype=np.uint64)
    first, second, single = similarity_sketches([a, b, a[:1]], 1024)
    assert abs((first == second).mean() - 0.6) < 0.06
    assert (single != np.uint64(0xFFFFFFFFFFFFFFFF)).all()


def test_long_chain_is_one_component(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(links).collect()} == {
        (i, 0) for i in range(1, 41)}


def test_benchmark_windows(spark):
    item = " ".join(f"w{i}" for i in range(20))
    benchmark = spark.createDataFrame([("a", item), ("b", "Rare-pair"), ("c", None), (None, "q q")],
                                      "item_id string, text string")
    docs = spark.createDataFrame(
        [(1, "x " + " ".join(f"W{i}" for i in range(2, 16)) + " y"), (2, "w1 w2 w3"), (3, None),
         (4, "so rare, pair " + "z " * 100), (5, "q q")], "doc_id long, text string")
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated)
            for r in benchmark_overlap(docs, benchmark).collect()}
    assert rows == {1: (16, 14, ["a"], True), 2: (3, 0, [], False), 3: (0, 0, [], False),
                    4: (103, 2, ["b"], False), 5: (2, 2, [], True)}


def test_merge_of_front_coded_runs():
    rng = random.Random(1)
    runs = [sorted("".join(rng.choices("ab", k=rng.randint(0, 9))).encode() for _ in range(n))
            for n in (5, 0, 17, 1, 30)]
    merged = list(merge_runs([front_code(r) for r in runs]))
    strings = [m[3] for m in merged]
    assert strings == sorted(x for r in runs for x in r)
    assert [m[0] for m in merged[1:]] == [len(os.path.commonprefix(p)) for p in
                                         zip(strings, strings[1:], strict=False)]


@needs_tokenizer
def test_tokens_survive_files_and_packing(spark, docs, tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in _texts()]
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, TOKENIZER)
    read = read_token_files(spark, path).orderBy("start").collect()
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in read] == expected
    assert [r.start for r in read] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert [x.tolist() for x in TokenFiles(path)] == expected
    n_files = spark.read.parquet(f"{path}/bases").count()
    assert read_token_files(spark, path).rdd.getNumPartitions() == n_files

    pieces = pack_documents(docs, TOKENIZER, size=64).orderBy("doc_id", "start").collect()
    packed = [[] for _ in expected]
    filled = Counter()
    for piece in pieces:
        packed[piece.doc_id] += np.frombuffer(piece.tokens, "<u4").tolist()
        filled[piece.sequence_id] += piece.length
    assert packed == expected
    assert all(n & (n - 1) == 0 and n <= 64 for n in filled.values())


def test_hilbert_curve_steps_to_neighbours():
    x, y = (a.ravel() for a in np.meshgrid(np.arange(16), np.arange(16)))
    order = np.argsort(hilbert_key(x, y, 4))
    assert (np.abs(np.diff(x[order])) + np.abs(np.diff(y[order])) == 1).all()


def test_languages_of_mixed_text(spark):
    greek, latin = "αβγ δεζ ηθι κλμ " * 5, "abc def ghi jkl " * 5
    model = train_language_model(spark.createDataFrame([(greek, "el"), (latin, "la"), ("?", None)],
                                                       "text string, lang string"))
    rows = label_languages(spark.createDataFrame([(latin + greek + greek,), ("12 !",), (None,)],
                                                 "text string"), model).collect()
    assert [r.lang_pred for r in rows] == ["el", "und", "und"]
    assert [(s.lang, s.start) for s in rows[0].lang_spans] == [("la", 0), ("el", len(latin))]


def test_fingerprints_of_short_and_equal_texts(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, " A b c\td e f"), (3, "a b"), (4, None)],
                                 "doc_id long, text string")
    rows = {r.doc_id: r.fingerprint.hashes for r in fingerprints(docs, ["doc_id"]).collect()}
    assert rows[1] == rows[2] and [len(rows[i]) for i in (1, 3, 4)] == [2, 1, 0]
    named = docs.select(F.col("doc_id").alias("limit"), "text")
    assert sorted(r.limit for r in fingerprints(named, ["limit"]).collect()) == [1, 2, 3, 4]


def test_fingerprints_estimate_overlap(spark):
    """Exact for short texts, whose fingerprints keep all shingles; close for long ones."""
    rng = random.Random(8)
    words = [str(n) for n in range(2000)]
    texts = [" ".join(rng.choices(words, k=n)) for n in (40, 60, 5000)]
    texts += [" ".join(texts[0].split()[:25]), " ".join(texts[1].split()[10:] + texts[0].split()[:20]),
              texts[2][:len(texts[2]) // 2] + " " + " ".join(rng.choices(words, k=2500)), "one", ""]
    found = fingerprints(spark.createDataFrame(enumerate(texts), "id long, text string"), ["id"])
    pairs = found.alias("a").join(found.alias("b"), F.col("a.id") <= F.col("b.id"))
    first, second = F.col("a.fingerprint"), F.col("b.fingerprint")
    for i, j, near, inside in pairs.select("a.id", "b.id", similarity(first, second),
                                           containment(first, second)).collect():
        a, b = ({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := texts[n].split()) else set()
                for n in (i, j))
        exact = max(len(a), len(b)) <= 64
        expected = len(a & b) / len(a | b) if a | b else 1.0
        assert near == expected if exact else abs(near - expected) < 0.1
        if exact and a:
            assert inside == len(a & b) / len(a)


def test_token_totals_ignore_a_repeated_batch(spark, tmp_path):
    changes = spark.createDataFrame([("s", None, "v1", 5, 8)],
                                    "source string, lang string, tokenizer string, old long, new long")
    state = lambda n: F.struct("source", "lang", "tokenizer", F.col(n).alias("n_tokens"))
    none = F.when(F.lit(False), state("old"))
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.commit("insert", signed_changes(changes, none, state("old")))
    assert totals.commit("revise", signed_changes(changes, state("old"), state("new")))
    assert not totals.commit("revise", signed_changes(changes, state("old"), state("new")))
    assert [tuple(r) for r in totals.totals().collect()] == [("s", None, "v1", 1, 8)]
    totals.commit("delete", signed_changes(changes, state("new"), none))
    assert totals.totals().isEmpty()


def test_main_text_of_made_up_pages(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><article><h1>Head"
            "</h1><p>Some  text &amp; more of it.<p>And a second paragraph number {}</article>"
            "<footer>Contact us</footer></body></html>")
    pages = spark.createDataFrame([(page.format(i),) for i in range(30)] + [(None,), ("",)], "html string")
    texts = [r.text for r in extract_text(pages, train_extractor(pages)).collect()]
    assert texts[3] == "Head\nSome text & more of it.\nAnd a second paragraph number 3"
    assert texts[-2:] == ["", ""]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    for result in (drop_shared_lines(none), drop_repeated_strings(none), near_duplicates(none),
                   benchmark_overlap(none, none.withColumnRenamed("doc_id", "item_id")),
                   label_languages(none, train_language_model(none)), fingerprints(none, ["doc_id"])):
        assert result.isEmpty()
