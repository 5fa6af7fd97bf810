"""Language identification of very short texts."""

from __future__ import annotations

from stratiform.llm import language


def test_texts_of_one_short_word_are_told_apart(spark):
    known = spark.createDataFrame([("to be or so i do", "b"), ("el va un y la", "a")], "text string, lang string")
    short = spark.createDataFrame([("Be.", "b"), ("I", "b"), ("un", "a"), ("Y!", "a")], "text string, lang string")
    found = language.identify(short, language.learn_filters(known)).collect()
    assert all(r.lang_pred == r.lang and r.score > 0.9 for r in found)
