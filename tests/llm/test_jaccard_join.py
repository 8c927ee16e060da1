"""Test that the Chosen Path join finds the same links and clusters as an all-pairs comparison."""

from __future__ import annotations

from collections import Counter

import pytest

from fleetmart.llm import jaccard_join, links
from fleetmart.llm.jaccard_join import (
    SearchPlan,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.llm.corpora import (
    brute_force_components,
    row_counter,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    words,
)


def by_brute_force(rows, threshold=0.8):
    def extract_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap > 0 and overlap / (len(left) + len(right) - overlap) >= threshold

    return brute_force_components(
        [row[0] for row in rows], [extract_shingles(row[1]) for row in rows], is_similar
    )


def by_operator(spark, rows, **options):
    clusters_df = cluster_by_jaccard(documents(spark, rows), **options)
    return row_counter(clusters_df, "doc_id", "n_links", "class_id")


def test_handles_threshold_pairs_transitive_chains_and_edge_cases(spark):
    rows = edge_case_rows() + [
        (1, "Short  TEXT"),
        (2, "short\ntext"),
        (3, "short texts"),
        (4, ""),
    ]
    for pair in range(60):
        # Each pair shares 80 of 100 shingles (exactly the threshold) or 79 (just below it).
        tokens = words(pair, 104)
        rows += [
            (100 + pair, " ".join(tokens)),
            (200 + pair, " ".join(tokens[: 84 - pair % 2])),
        ]
    chain = words(99, 500)
    rows += [
        (400 - step, " ".join(chain[8 * step : 8 * step + 100])) for step in range(40)
    ]
    assert by_operator(spark, rows) == by_brute_force(rows)


@pytest.mark.parametrize("threshold", [0.8, 0.7])
def test_large_buckets_are_split_or_tiled(spark, monkeypatch, threshold):
    monkeypatch.setattr(jaccard_join, "SMALL_BUCKET", 12)
    monkeypatch.setattr(links, "BLOCK_NODES", 25)
    article = random_text(1, 150)
    template = random_text(2, 70)
    texts = [replace_random_words(article, seed, seed % 6) for seed in range(150)]
    texts += [
        replace_random_words(f"{template} {random_text(10 + seed // 2, 70)}", seed, 1)
        for seed in range(200)
    ]
    rows = list(enumerate(texts))
    assert by_operator(spark, rows, threshold=threshold) == by_brute_force(
        rows, threshold
    )


def test_large_dense_cluster_skips_pairwise_verification(spark, monkeypatch):
    def fail_if_called(tile, measure):
        raise AssertionError("a tile was made")

    monkeypatch.setattr(links, "_verify_tile", fail_if_called)
    page = random_text(1, 120)
    rows = [(doc_id, f"{page} served at {doc_id}") for doc_id in range(20_000)]
    assert by_operator(spark, rows) == Counter(
        (doc_id, 19_999, 0) for doc_id in range(20_000)
    )


def test_higher_recall_requires_more_runs():
    low_recall_plan, high_recall_plan = (
        SearchPlan.for_recall(0.8, recall) for recall in (0.9, 0.9999)
    )
    assert low_recall_plan.runs < high_recall_plan.runs < 25
    assert low_recall_plan.min_shared_tokens > high_recall_plan.min_shared_tokens
    assert SearchPlan.for_recall(1, 0.9999) == SearchPlan(1, 128)
    with pytest.raises(ValueError):
        SearchPlan.for_recall(0.8, 1)


def test_keeps_one_unmodified_document_per_cluster(spark):
    article = random_text(1, 200)
    other_article = random_text(2, 200)
    expected = [
        (3, replace_random_words(article, 1, 1)),
        (9, other_article),
        (20, None),
        (21, None),
        (None, random_text(3, 50)),
    ]
    docs_df = documents(
        spark,
        expected + [(5, article), (7, article), (None, article), (9, other_article)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert row_counter(deduped_df, "doc_id", "text", "class_id") == Counter(
        (*row, "extra") for row in expected
    )


def test_handles_empty_input(spark):
    assert not by_operator(spark, [])
