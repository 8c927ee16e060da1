"""Test that every prefix of a source mix stays within one block of its target weights."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmart.llm.mixing import mix_sources, build_pfair_schedule, to_integer_weights
from tests.llm.corpora import row_counter, documents, edge_case_rows

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 600 + ["books"] * 100 + ["code"] * 7 + ["spam"] * 50
ROWS = [(doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(SOURCES)]


@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
@settings(deadline=None, database=None)
def test_pfair_schedule_lag_stays_below_one_block(weights):
    schedule = build_pfair_schedule(weights)
    for source, weight in enumerate(weights):
        lag = (
            np.cumsum(schedule == source) * sum(weights)
            - np.arange(1, len(schedule) + 1) * weight
        )
        assert np.abs(lag).max() < sum(weights) and lag[-1] == 0


def test_integer_weights_preserve_simple_ratios_and_keep_tiny_weights_nonzero():
    assert list(to_integer_weights([0.5, 0.35, 0.15])) == [10, 7, 3]
    assert list(to_integer_weights([1, 2, 4])) == [1, 2, 4]
    assert to_integer_weights([1, 1e-12])[1] == 1


@pytest.mark.parametrize("block_rows", [1, 8])
def test_mix_matches_target_weights(spark, block_rows):
    weights = {"web": 0.5, "books": 0.35, "code": 0.15}
    input_weights = weights | {"spam": 0, "absent": 3}
    mixed_df = mix_sources(
        documents(spark, ROWS, SCHEMA), input_weights, 1003, block_rows
    )
    rows = mixed_df.orderBy("position").collect()
    source_counts = Counter()
    doc_counts = Counter()
    assert [row.position for row in rows] == list(range(1003))
    for row in rows:
        assert row.release <= row.slot == row.position // block_rows < row.deadline
        assert (
            row.epoch
            == doc_counts[row.doc_id]
            == source_counts[row.source] // SOURCES.count(row.source)
        )
        assert (
            ROWS[row.doc_id] == (row.doc_id, row.text, row.source)
            and row.row == "extra"
        )
        source_counts[row.source] += 1
        doc_counts[row.doc_id] += 1
        for source, weight in weights.items():
            assert abs(source_counts[source] - weight * (row.position + 1)) < block_rows


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, ROWS, SCHEMA)
    baseline, repartitioned, reseeded = (
        row_counter(
            mix_sources(docs_df.repartition(num_partitions), seed=seed),
            "position",
            "doc_id",
        )
        for num_partitions, seed in [(1, 0), (7, 0), (7, 1)]
    )
    assert baseline == repartitioned != reseeded and len(baseline) == len(ROWS)


def test_edge_case_rows_appear_once_when_weights_match_source_sizes(spark):
    rows = [(*row, None) for row in edge_case_rows()] + ROWS[:5]
    mixed_df = mix_sources(
        documents(spark, rows, SCHEMA), {None: len(rows) - 5, "web": 5}, block_rows=1
    )
    assert row_counter(mixed_df, "doc_id", "text", "source") == Counter(rows)


def test_handles_empty_sources_and_rejects_negative_weights(spark):
    assert not mix_sources(documents(spark, [], SCHEMA)).collect()
    assert not mix_sources(
        documents(spark, ROWS, SCHEMA), {"absent": 1}, rows=5
    ).collect()
    with pytest.raises(ValueError):
        mix_sources(documents(spark, ROWS, SCHEMA), {"web": -1})
