"""Words of a text are cut at signs and where the script changes."""

from __future__ import annotations

import pytest

from basketlake.llm.language_id import label_languages, train_language_model

# Sentences made up for these tests.
RUSSIAN, CHINESE, SPANISH = "это простой текст ", "這是一個簡單的句子", "una frase sencilla "


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(spark.createDataFrame(
        [(RUSSIAN * 5, "ru"), (CHINESE * 5, "zh"), (SPANISH * 5, "es")], "text string, lang string"))


def _labels(spark, model, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    return label_languages(docs, model).collect()


def test_letters_behind_signs_count(spark, model):
    rows = _labels(spark, model, [f"\u3000{CHINESE}。", f"「{CHINESE}」", "“frase”", "¿una", "ｕｎａ"])
    assert [r.lang_pred for r in rows[:4]] == ["zh", "zh", "es", "es"]
    assert rows[4].lang_pred != "und"
    assert [(s.start, s.end) for s in rows[1].lang_spans] == [(1, 1 + len(CHINESE))]


def test_a_run_of_two_scripts_is_two_words(spark, model):
    row, = _labels(spark, model, [CHINESE * 3 + RUSSIAN * 3])
    assert [(s.start, s.lang) for s in row.lang_spans] == [(0, "zh"), (3 * len(CHINESE), "ru")]


def test_signs_and_lone_accents_are_no_letters(spark, model):
    rows = _labels(spark, model, ["una", "\u0301 ", "。「」…", "просто\u0301й", ""])
    assert [r.lang_pred for r in rows] == ["es", "und", "und", "ru", "und"]
    assert [(s.start, s.end) for s in rows[3].lang_spans] == [(0, 8)]
