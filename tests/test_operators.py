"""Tests for skew-safe operators against brute-force Python implementations."""

from __future__ import annotations

import datetime as dt
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from fleetmart.functions.times import MINUTE
from fleetmart.operators.components import connected_components, with_component_label
from fleetmart.operators.joins import lookup, lookup_as_of
from fleetmart.operators.percentiles import exact_percentiles
from fleetmart.operators.ranking import (
    first_per_key,
    top_n_with_row_number,
    rank_descending,
)
from fleetmart.operators.sequences import (
    RangePartitionedSequence,
    running_total,
    rolling_total,
)
from tests.support import at, frame, to_sorted_tuples

SKEWED_KEYS = ["hot"] * 5 + ["cold", "", None]
EPOCH = at("1970-01-01")


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so small tables still span multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def minute_to_timestamp(minutes):
    return EPOCH + minutes * MINUTE


def test_lookup_matches_null_keys(spark):
    df = frame(spark, "k string", [("a",), ("b",), (None,)])
    lookup_df = frame(spark, "k string, v int", [("a", 1), (None, 2)])
    assert to_sorted_tuples(lookup(df, lookup_df, ["k"])) == [
        (None, 2),
        ("a", 1),
        ("b", None),
    ]


def test_lookup_as_of_matches_latest_row_even_if_value_is_null(spark):
    history_rows = [
        ("a", 2, "old"),
        ("a", 5, None),
        ("a", 7, "new"),
        (None, 1, "nobody's"),
    ]
    query_rows = [
        (None, 9),
        ("a", None),
        ("a", 1),
        ("a", 2),
        ("a", 2),
        ("a", 6),
        ("a", 9),
        ("b", 9),
    ]
    result_df = lookup_as_of(
        frame(spark, "k string, step int", query_rows),
        frame(spark, "k string, step int, v string", history_rows),
        ["k"],
        "step",
    )
    expected = [None, None, None, "old", "old", None, "new", None]
    assert to_sorted_tuples(result_df) == [
        (*row, value) for row, value in zip(query_rows, expected)
    ]


def test_first_per_key_and_top_n_with_row_number(spark):
    df = frame(
        spark,
        "k string, v int",
        [("a", 1), ("a", 3), ("a", 3), (None, 2), (None, None)],
    )
    assert to_sorted_tuples(first_per_key(df, ["k"], [desc("v")])) == [
        (None, 2),
        ("a", 3),
    ]
    top_rows = top_n_with_row_number(df, [desc("v")], 3).collect()
    assert top_rows == [(1, "a", 3), (2, "a", 3), (3, None, 2)]


def test_rank_descending(spark, many_slices):
    rng = Random(1)
    scores = [0.0, -0.0, -3.0, 50.0, 50.001, *(rng.uniform(-1, 100) for _ in range(40))]
    rows = [(n, rng.choice(SKEWED_KEYS), rng.choice(scores)) for n in range(300)]
    df = frame(spark, "n int, k string, v double", rows)
    ranked_df = rank_descending(df, ["k"], col("v"), "r")
    assert [row[-1] for row in to_sorted_tuples(ranked_df)] == [
        1 + sum(key == k and value > v for _, key, value in rows) for _, k, v in rows
    ]


def test_running_total(spark, many_slices):
    rng = Random(2)
    rows = [(n, rng.choice(SKEWED_KEYS), rng.randint(-5, 5)) for n in range(-150, 150)]
    df = frame(spark, "n int, k string, v int", rows)
    totals_df = running_total(df, ["k"], "n", "v", "total")
    assert [row[-1] for row in to_sorted_tuples(totals_df)] == [
        sum(value for position, key, value in rows if key == k and position <= n)
        for n, k, _ in rows
    ]


def test_accumulate_backwards_ignores_nulls(spark, many_slices):
    rows = [(n, "only", 300 - n if n % 90 == 0 else None) for n in range(300)]
    sequence = RangePartitionedSequence(
        frame(spark, "n int, k string, v int", rows), ["k"], ["n"]
    )
    assert [
        row[-1]
        for row in to_sorted_tuples(sequence.accumulate({"v": F.max}, backwards=True))
    ] == [
        max((value for _, _, value in rows[n:] if value), default=None)
        for n, _, _ in rows
    ]


def test_rolling_total(spark):
    rng = Random(3)
    timestamps = [EPOCH + dt.timedelta(seconds=10 * n) for n in range(-200, 200)]
    rows = [(ts, rng.choice(SKEWED_KEYS), rng.randint(1, 9)) for ts in timestamps]
    df = frame(spark, "t timestamp_ntz, k string, v int", rows)
    assert [
        row[-1]
        for row in to_sorted_tuples(rolling_total(df, ["k"], "t", MINUTE, "v", "total"))
    ] == [
        sum(
            value
            for ts, key, value in rows
            if key == k and window_end - MINUTE < ts <= window_end
        )
        for window_end, k, _ in rows
    ]


def test_exact_percentiles(spark, many_slices):
    rng = Random(4)
    groups = {
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 30) for _ in range(500)],
        "one bin": [50 + rng.random() / 1e6 for _ in range(500)],
        "ties": [float(rng.randint(0, 3)) for _ in range(500)],
        "far apart": [-1e9, 1e9],
        None: [7.0],
    }
    quantiles = {"least": 0.0, "half": 0.5, "high": 0.95, "most": 1.0}
    df = frame(
        spark, "k string, v double", [(k, v) for k, vs in groups.items() for v in vs]
    )
    actual = to_sorted_tuples(exact_percentiles(df, ["k"], "v", quantiles))
    assert len(actual) == len(groups)
    for key, *values in actual:
        expected = np.quantile(groups[key], list(quantiles.values()))
        assert values == pytest.approx(expected, rel=1e-12)


def test_exact_percentiles_with_weights(spark):
    df = frame(
        spark, "k int, v long, n long", [(1, 10, 5_000_000_000), (1, 20, 5_000_000_000)]
    )
    assert to_sorted_tuples(
        exact_percentiles(df, ["k"], "v", {"p": 0.5}, weight="n")
    ) == [(1, 15.0)]


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, n) for n in range(1001, 1200)] * 2
    edges_df = frame(spark, "x long, y long", [*chain, *star, (5000, 5000), (7, 6)])
    nodes_by_component = {}
    for node, component in to_sorted_tuples(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    assert list(nodes_by_component.values()) == [
        list(range(201)),
        list(range(1000, 1200)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_with_component_label_groups_transitively_linked_rows(spark):
    df = frame(spark, "id string", [(name,) for name in "abcde"])
    links_df = frame(
        spark, "id string, link int", [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3)]
    )
    labels = dict(to_sorted_tuples(with_component_label(df, "id", links_df, "label")))
    assert labels["a"] == labels["b"] == labels["c"]
    assert (labels["d"], labels["e"]) == ("d", "e")
