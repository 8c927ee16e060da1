"""Test that cross-polytope LSH finds the same links and clusters as an all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np

from fleetmart.llm import links
from fleetmart.llm.embedding_dedup import (
    cluster_by_embedding,
    hadamard_transform,
    estimate_num_tables,
)
from tests.llm.corpora import brute_force_components, row_counter, documents

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def vector_at_cosine(rng, vector, cosine):
    """Return a vector of random magnitude with the given cosine similarity to `vector`."""
    vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= vector * (orthogonal @ vector)
    result = cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )
    return (result * rng.uniform(0.1, 9)).astype(np.float32)


def by_brute_force(rows):
    def normalize_with_key(vector, label):
        if (
            label is None
            or not vector
            or None in vector
            or not np.isfinite(vector).all()
        ):
            return None
        return (
            ((label, len(vector)), vector / np.linalg.norm(vector))
            if any(vector)
            else None
        )

    def is_similar(left, right):
        return left and right and left[0] == right[0] and left[1] @ right[1] >= 0.98

    keyed_vectors = [normalize_with_key(*row[1:]) for row in rows]
    return brute_force_components([row[0] for row in rows], keyed_vectors, is_similar)


def by_operator(spark, rows, **options):
    clusters_df = cluster_by_embedding(documents(spark, rows, VECTOR_SCHEMA), **options)
    return row_counter(clusters_df, "vec_id", "n_links", "class_id")


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.allclose(hadamard_transform(np.eye(16, dtype=np.float32)), matrix / 4)


def test_lower_threshold_or_higher_recall_requires_more_hash_tables():
    baseline = estimate_num_tables(0.98, 0.999)
    assert estimate_num_tables(0.98, 0.9) < baseline < estimate_num_tables(0.9, 0.999)


def test_handles_threshold_pairs_transitive_chains_and_skewed_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(links, "BLOCK_NODES", 30)
    rng, vectors = np.random.default_rng(1), []
    for pair in range(200):
        vector = rng.standard_normal([8, 64, 64, 300][pair % 4]).astype(np.float32)
        vectors += [
            vector,
            vector_at_cosine(rng, vector, 0.9801 if pair % 5 else 0.9799),
        ]
    for _ in range(30):
        vectors.append(vector_at_cosine(rng, vectors[-1], 0.985))
    vectors += [
        vector_at_cosine(rng, vectors[2], rng.uniform(0.985, 1)) for _ in range(170)
    ] + vectors[:20]
    rows = [
        (900 - i, vector.tolist(), int(i % 50 == 0)) for i, vector in enumerate(vectors)
    ]
    assert by_operator(spark, rows, within="label") == by_brute_force(rows)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0], 1),
        (21, [1.0, 0.0], 1),
        (21, [1.0, 0.0], 1),
        (21, [0.0, 1.0], 1),
    ]
    rows += [(None, [3e38, 1.0], 1), (22, [1e-40, 0.0], 1), (23, [-1.0, 0.0], 1)]
    rows += [(24, [1.0, 0.0], None), (25, [1.0, 0.0], None), (26, [1.0, 0.0], 2)]
    assert by_operator(spark, rows, within="label") == by_brute_force(rows)
    assert by_operator(spark, rows) == by_brute_force([(*row[:2], 0) for row in rows])


def test_handles_empty_input(spark):
    assert not by_operator(spark, [], within="label")
