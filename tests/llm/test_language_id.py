import re
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import language_id
from holdfast.llm.language_id import LanguageModel, count_ngrams
from holdfast.llm.queries import language_predictions
from holdfast.runtime.small import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    read_stored_rows,
)

TRAINING_SAMPLES = [
    ("The cat, the hat.", "en"),
    ("that is it", "en"),
    ("Die Tür ist zu.", "de"),
    (None, "de"),
    ("qqq", None),
]


def fitted(spark, rows) -> LanguageModel:
    return LanguageModel.fit(create_small_df(spark, rows, "text string, lang string"))


def grams(text: str | None) -> Counter:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())]
    ngrams = (
        word[i : i + size]
        for word in words
        for size in (1, 2, 3)
        for i in range(len(word) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_posteriors_match_naive_bayes_without_feature_hashing(spark):
    counts = {
        lang: sum(
            (grams(text) for text, label in TRAINING_SAMPLES if label == lang),
            Counter(),
        )
        for lang in ("de", "en")
    }
    vocab = set().union(*counts.values())
    texts = ["it is", "ist", "Hut 42 qq", "zzz", "q"]
    for text, language, score in zip(
        texts, *fitted(spark, TRAINING_SAMPLES).judge(texts)
    ):
        known_ngrams = [ngram for ngram in grams(text).elements() if ngram in vocab]
        probs = [
            [
                (freqs[ngram] + 0.5) / (freqs.total() + 0.5 * len(vocab))
                for ngram in known_ngrams
            ]
            for freqs in counts.values()
        ]
        likelihoods = np.prod(probs, axis=1)
        assert (language, score) == (
            list(counts)[np.argmax(likelihoods)],
            pytest.approx(max(likelihoods) / sum(likelihoods), abs=1e-5),
        )


def test_ngram_counts_are_independent_of_adjacent_rows_and_window_size(monkeypatch):
    def count_buckets(texts, row_index):
        parts = [
            np.repeat(buckets, counts * (rows == row_index))
            for rows, buckets, counts in count_ngrams(texts, 18)
        ]
        return Counter(np.concatenate(parts))

    baseline = count_buckets(["some words here"], 0)
    monkeypatch.setattr(language_id, "_WINDOW", 4)
    assert count_buckets(["before", "some words here", "", "after"], 1) == baseline
    assert baseline.total() == grams("some words here").total()


def test_predicts_language_of_held_out_documents(spark, sample_data):
    languages = dict(read_stored_rows(sample_data, "documents", "doc_id", "lang"))
    predictions = language_predictions(spark, sample_data).collect()
    assert len(predictions) == len(languages) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.93
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "the"),
        (4, "one"),
        (50, "the hat " * 50_000 + "die tür zu " * 100_000),
    ]
    predictions = (
        fitted(spark, TRAINING_SAMPLES)
        .predict(documents(spark, rows).selectExpr("*", "'old' AS score"))
        .collect()
    )
    assert len(predictions) == len(rows) and preserves_extra_columns(predictions)
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {0, 1, 2, 3, 6}
    assert [row.lang_pred for row in predictions if row.doc_id == 50] == ["de"]


def test_handles_empty_inputs(spark):
    model = fitted(spark, [])
    assert [
        row.lang_pred
        for row in model.predict(documents(spark, [(1, "text")])).collect()
    ] == ["und"]
    assert model.predict(documents(spark, [])).collect() == []
