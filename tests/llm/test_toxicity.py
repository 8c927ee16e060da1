"""Test context-based clause weighting and learning new insults from labeled documents.

All abusive sentences and words here are synthetic test data.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from fleetmart.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from fleetmart.llm.transducers import Transducer
from tests.llm.corpora import row_counter, documents, edge_case_rows, random_text, words

LABELS_SCHEMA = "doc_id long, toxic int"
EXPECTED_EVIDENCE = {
    "What a lovely day.": 0,
    "What an idiot": 1,
    "You are an IDIOT!": 2,
    "You’re a stupid idiot…": 3,
    "You are right. Some idiot left it.": 1,
    "Idiot. Moron.": 2,
    "You are not an idiot.": 0.06,
    "No, moron.": 1,
    "It is not so. Idiot.": 1,
    "I will kill you.": 3,
    "Kill yourself": 3,
    "I will kill the process for you.": 0,
    "Smoking can kill you.": 0,
    "I will never hurt you.": 0.09,
    "I won't hurt you.": 0,
    "They said you are an idiot.": 0.16,
    "The word “idiot” is rude.": 0.08,
    '"Fine" is wrong, you idiot.': 2,
    "The note says I will kill you.": 0.24,
}


def test_transducer_composition_matches_sequential_application():
    rng = np.random.default_rng(0)
    first, second = (
        Transducer(*rng.integers(0, 4, (2, 4, 4)), rng.random((4, 4))) for _ in "ab"
    )
    symbols = rng.integers(0, 4, 500)
    first_output, first_weights = first.run(symbols)
    second_output, second_weights = second.run(first_output)
    composed_output, weights = first.then(second).run(symbols)
    assert np.array_equal(composed_output, second_output)
    assert np.allclose(weights, first_weights + second_weights)


def test_clauses_are_weighted_by_target_negation_and_speaker(spark):
    scored = score_toxicity(
        documents(spark, enumerate(EXPECTED_EVIDENCE)), ToxicityModel.of()
    ).collect()
    assert {row.text: row.evidence for row in scored} == pytest.approx(
        EXPECTED_EVIDENCE
    )
    assert all((row.score >= 0.5) == (row.evidence >= 1) for row in scored)
    clauses = {row.text: [tuple(clause) for clause in row.clauses] for row in scored}
    assert clauses["You are right. Some idiot left it."] == [("some idiot left it", 1)]


def test_insults_learned_from_labels_generalize_to_held_out_documents(spark):
    rng, vocabulary = random.Random(0), words(0, 300)

    def generate_text(is_toxic):
        insults = [
            rng.choice(["zyx", f"wurzt{rng.randrange(10**6)}"])
            for _ in range(2 * is_toxic)
        ]
        tokens = rng.choices(vocabulary, k=60) + insults
        return " ".join(rng.sample(tokens, len(tokens)))

    rows = [(doc_id, generate_text(doc_id % 7 == 0)) for doc_id in range(700)]
    rows += [(1001 + 7 * i, f"zyx wurzt1 {random_text(5, 40)}") for i in range(100)]
    rows += [(2000, random_text(5, 40)), (2001, "You are not zyx.")]
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id, _ in rows[300:-2]]
    labels += [(None, 1), (302, None), labels[0], (301, 0)]
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, documents(spark, labels, LABELS_SCHEMA))
    )
    assert not scored_df.filter("(score >= 0.5) != (doc_id % 7 = 0)").collect()


def test_handles_edge_case_rows_and_empty_inputs(spark):
    rows = edge_case_rows() + [(1, random_text(1, 100_000) + " you idiot")]
    docs_df = documents(spark, rows)
    model = train_toxicity(docs_df, documents(spark, [], LABELS_SCHEMA))
    actual = row_counter(score_toxicity(docs_df, model), "doc_id", "text", "score")
    assert Counter(row[:2] for row in actual.elements()) == Counter(rows)
    assert all(
        0.9 < score < 1 if doc_id == 1 else 0 < score < 0.1
        for doc_id, _, score in actual
    )
    assert not score_toxicity(documents(spark, []), model).collect()
