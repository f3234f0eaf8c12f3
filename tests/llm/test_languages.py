"""Language identification on held-out rows, and on odd ones."""

from __future__ import annotations

import numpy as np
from conftest import data_dir

from nightjar.llm.languages import UNKNOWN, fit_languages, held_out_languages, identify_languages, present_ngrams


def test_held_out_languages_are_found(spark):
    folder = data_dir("sf0.01")
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in held_out_languages(spark, folder).collect() if r.held_out]
    assert len(rows) > 200 and np.mean([labels[r.doc_id] == r.lang_pred for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_ngrams_end_with_their_text():
    texts = ["ab", "", "cd", "x" * 5000, "É!"]
    together = present_ngrams(texts)
    for row, text in zip(together, texts):
        assert (row == present_ngrams([text])[0]).all()
    assert not together[1].any() and (present_ngrams(["A-b"]) == present_ngrams(["a b"])).all()


def test_texts_without_letters_are_unknown(spark):
    # Made up for the test: two tiny languages, rows without label or text, a clashing column.
    rows = [(k, t, lang, "old") for k, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 20 + [(None, "en"), ("the dog", None), ("12 — 34!", "fr"), ("", None)])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = identify_languages(documents, fit_languages(documents)).collect()
    assert [r.lang_pred for r in found] == ["en", "fr"] * 20 + [UNKNOWN, "en", UNKNOWN, UNKNOWN]
    assert found[40].score == 0 and found[0].lang == "en"


def test_nothing_to_learn_leaves_all_unknown(spark):
    documents = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    for labelled in (documents, documents.limit(0)):
        assert [r.lang_pred for r in identify_languages(documents, fit_languages(labelled)).collect()] == [UNKNOWN]
