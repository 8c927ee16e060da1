"""Test Bloom filter scores against an exact-lookup reference model, and that unigram scores are exact."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import pytest

from fleetmart.llm import lm_scoring, unigrams
from fleetmart.llm.lm_scoring import score_texts, train_language_model
from tests.llm.corpora import row_counter, documents, edge_case_rows, words

START, END = "start", "end"


def markov_text(seed, count):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, vocabulary, state = random.Random(seed), words(0, 200), 0
    return " ".join(
        vocabulary[state := (7 * state + rng.randint(1, 3)) % 200] for _ in range(count)
    )


TRAINING_ROWS = [
    (seed, markov_text(seed, 150)) for seed in range(60)
] + edge_case_rows()[:9]
HELD_OUT_DOCS = [
    (seed, markov_text(seed, 150).upper() + " unheard of") for seed in range(100, 110)
]


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


def compute_reference_scores(rows, order):
    counts = Counter()
    for sequence in ([START, *tokens(text)] for _, text in TRAINING_ROWS):
        for length in range(1, order + 1):
            counts.update(zip(*(sequence[offset:] for offset in range(length))))
    smoothed_total = sum(
        count + 1
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (START,)
    )

    def get_quantized_count(ngram):
        return (
            (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2 if counts[ngram] else 0
        )

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (get_quantized_count(ngram) + 1) / (smoothed_total + 1)
        backoff_prob = compute_probability(ngram[1:])
        context_count = get_quantized_count(ngram[:-1])
        return (
            0.3 * get_quantized_count(ngram) / context_count + 0.7 * backoff_prob
            if context_count
            else backoff_prob
        )

    def score_sequence(sequence):
        return sum(
            log10(compute_probability(sequence[max(end - order, 0) : end]))
            for end in range(2, len(sequence) + 1)
        )

    return {text: score_sequence((START, *tokens(text))) for _, text in rows}


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS))


@pytest.mark.parametrize("order", [1, 3])
def test_oversized_bloom_filter_matches_reference_scores(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "BITS_PER_ENTRY", 10_000)
    rows = HELD_OUT_DOCS + TRAINING_ROWS[:5] + edge_case_rows()
    scored_df = score_texts(
        documents(spark, rows),
        train_language_model(documents(spark, TRAINING_ROWS), order),
    )
    assert row_counter(scored_df, "doc_id", "text") == Counter(rows)
    assert dict(row_counter(scored_df, "text", "score").keys()) == pytest.approx(
        compute_reference_scores(rows, order)
    )


def test_default_bloom_filter_approximates_reference_and_penalizes_reversed_text(
    spark, model
):
    scores = dict(
        row_counter(
            score_texts(documents(spark, HELD_OUT_DOCS), model), "text", "score"
        ).keys()
    )
    assert scores == pytest.approx(compute_reference_scores(HELD_OUT_DOCS, 3), rel=0.03)
    rows = [
        (1, markov_text(200, 300)),
        (2, " ".join(reversed(markov_text(200, 300).split()))),
    ]
    original_row, reversed_row = (
        score_texts(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert 10 * original_row.perplexity < reversed_row.perplexity
    assert original_row.perplexity == pytest.approx(10 ** (-original_row.score / 301))


@pytest.mark.parametrize("broadcasts", [20, 1], ids=["in parts", "in place"])
def test_scores_are_unchanged_when_filter_exceeds_broadcast_limit(
    spark, model, monkeypatch, broadcasts
):
    docs_df = documents(spark, HELD_OUT_DOCS + edge_case_rows())
    expected = row_counter(score_texts(docs_df, model), "doc_id", "score")
    monkeypatch.setattr(lm_scoring, "MAX_BROADCASTS", broadcasts)
    assert (
        row_counter(
            score_texts(docs_df, model, broadcast_bytes=8000), "doc_id", "score"
        )
        == expected
    )


@pytest.mark.parametrize("frequent", [1, 200, 2**22])
def test_unigram_scores_are_independent_of_broadcast_token_limit(
    spark, model, monkeypatch, frequent
):
    monkeypatch.setattr(unigrams, "MAX_FREQUENT_TOKENS", frequent)
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    assert (model.vocabulary.tokens, model.vocabulary.distinct) == (
        counts.total(),
        len(counts),
    )

    rows = HELD_OUT_DOCS + edge_case_rows()
    smoothed_total = counts.total() + len(counts) + 1
    scored_rows = score_texts(documents(spark, rows), model).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        token_counts = [counts[token] for token in tokens(row.text)]
        expected_score = sum(
            log10((count + 1) / smoothed_total) for count in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(expected_score, rel=1e-10)


@pytest.mark.parametrize("broadcasts", [1, 0])
def test_handles_empty_input(spark, model, monkeypatch, broadcasts):
    monkeypatch.setattr(lm_scoring, "MAX_BROADCASTS", broadcasts)
    empty_df = documents(spark, [])
    assert not score_texts(empty_df, model).collect()
    empty_model = train_language_model(empty_df)
    scored_df = score_texts(documents(spark, [(1, "a b")]), empty_model)
    assert row_counter(scored_df, "n_tokens", "n_known", "base_score", "score") == {
        (3, 0, 0, 0): 1
    }
