"""Test the language ID model's held-out accuracy, sparsity and calibration."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from fleetmart.llm.language_id import (
    Ftrl,
    fit_temperature,
    identify_language,
    keep_languages,
    train_language_id,
)
from tests.llm.corpora import row_counter, documents, edge_case_rows, random_text

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two share most of their letters.
ALPHABETS = {
    "aa": "abcdefghijklmnop",
    "bb": "defghijklmnopqrs",
    "cc": "абвгдежз",
    "dd": "日本語中文字",
}


def make_labelled_docs(seeds, length):
    return [
        (seed, random_text(seed, length, alphabet), lang)
        for seed in seeds
        for lang, alphabet in ALPHABETS.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "ee"), (2, "123 !", "ff"), (3, random_text(3, 20), None)]
    return train_language_id(
        documents(spark, make_labelled_docs(range(60), 25) + invalid_rows, SCHEMA)
    )


def test_held_out_accuracy(spark, model):
    assert model.languages == tuple(ALPHABETS)
    predictions_df = identify_language(
        documents(spark, make_labelled_docs(range(100, 200), 12), SCHEMA), model
    )
    accuracy, mean_score = predictions_df.agg(
        avg(expr("int(lang = lang_pred)")), avg("score")
    ).first()
    assert accuracy >= 0.99 and 0.9 < mean_score <= 1


def test_prediction_uses_full_text_and_ignores_case(spark, model):
    text = (
        random_text(1, 300, ALPHABETS["aa"])
        + " "
        + random_text(2, 30_000, ALPHABETS["cc"])
    )
    predictions_df = identify_language(
        documents(spark, [(1, text), (2, text.upper())]), model
    )
    (lang, _), *other_predictions = row_counter(predictions_df, "lang_pred", "score")
    assert lang == "cc" and not other_predictions


def test_handles_edge_case_rows(spark, model):
    non_alpha_texts = [None, "", " \t\r\n ", "12 + 3 = 🙂"]
    rows = edge_case_rows() + [(5, non_alpha_texts[-1])]
    docs_df = documents(spark, rows)
    predictions = row_counter(
        identify_language(docs_df, model), "doc_id", "text", "lang_pred", "score"
    )
    assert Counter(row[:2] for row in predictions.elements()) == Counter(rows)
    for _, text, lang, score in predictions:
        if text in non_alpha_texts:
            assert (lang, score) == ("und", 0)
        else:
            assert lang in ALPHABETS and score >= 0.25
    filtered_df = keep_languages(docs_df, model, ["aa"], min_score=0.9)
    assert filtered_df.dtypes == docs_df.dtypes
    assert row_counter(filtered_df, "doc_id") == {
        (9005,): 2,
        (9006,): 2,
        (9007,): 1,
        (None,): 1,
    }


def test_drops_unknown_language_and_keeps_bilingual_text(spark, model):
    bilingual_text = " ".join(
        random_text(1, 50, ALPHABETS[lang]) for lang in ("cc", "dd")
    )
    docs_df = documents(
        spark, [(1, random_text(1, 50, "αβγδεζηθ")), (2, bilingual_text)]
    )
    assert row_counter(keep_languages(docs_df, model), "doc_id") == {(2,): 1}


def test_caps_training_sample_but_computes_idf_on_all_rows(spark):
    docs_df = documents(spark, make_labelled_docs(range(40), 20), SCHEMA)
    sampled_model = train_language_id(docs_df, max_examples=12)
    full_model = train_language_id(docs_df)
    assert np.array_equal(sampled_model.idf, full_model.idf) and len(
        sampled_model.features
    ) < len(full_model.features)
    assert np.array_equal(
        train_language_id(docs_df.repartition(7)).weights, full_model.weights
    )


def test_l1_zeroes_noise_weights_and_l2_shrinks_remaining_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 600)
    examples = [
        (np.array([label, rng.integers(3, 50)]), np.ones(2), label) for label in labels
    ]
    unregularized_weights, l1_weights, l1_l2_weights = (
        Ftrl(l1=l1, l2=l2).fit(examples, 50, 3) for l1, l2 in [(0, 0), (3, 0), (3, 50)]
    )
    assert unregularized_weights.all() and not l1_weights[3:].any()
    assert (0 < np.diag(l1_l2_weights)).all() and (
        np.diag(l1_l2_weights) < np.diag(l1_weights)
    ).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.06)


def test_handles_empty_training_and_inference_input(spark, model):
    empty_model = train_language_id(documents(spark, [], SCHEMA))
    docs_df = documents(spark, [(1, "text"), (2, "7")])
    assert row_counter(
        identify_language(docs_df, empty_model), "lang_pred", "score"
    ) == {("und", 0): 2}
    assert row_counter(keep_languages(docs_df, empty_model), "doc_id") == {(1,): 1}
    assert not identify_language(documents(spark, []), model).collect()
