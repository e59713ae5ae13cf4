"""Which documents the stages of the corpus pipeline keep."""

from __future__ import annotations

import corpus_pipeline


def test_texts_in_many_languages_stay(spark):
    # Made-up notices.
    notices = {"el": "κλείστε την πόρτα ", "ru": "закройте дверь ", "es": "cierre la puerta por favor "}
    rows = [(i, text * 5, lang) for i, (lang, text) in enumerate(notices.items())]
    rows += [(3, "".join(notices.values()), None), (4, "12 + 30 = 42", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3]
