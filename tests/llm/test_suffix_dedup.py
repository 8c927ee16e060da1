"""Test BWT merging against a full suffix sort, and deduplication against a brute-force search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from fleetmart.llm import suffix_dedup
from fleetmart.llm.bwt import BwtShards, transform
from fleetmart.llm.texts import Texts
from tests.llm.corpora import (
    row_counter,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)

BYTE_STRING_LISTS = st.lists(
    st.text("ab\0é", max_size=40).map(str.encode), min_size=1, max_size=5
)


@given(st.lists(BYTE_STRING_LISTS, min_size=1, max_size=4))
@settings(deadline=None, database=None)
def test_bwt_merge_matches_naive_suffix_and_lcp_arrays(shard_inputs):
    shards = BwtShards.of(
        [transform(Texts.of(pa.array(strings))) for strings in shard_inputs]
    )
    interleave, lcp = shards.merge()
    string_ids, suffix_lengths = shards.locate()

    strings = [string for strings in shard_inputs for string in strings]
    suffixes = sorted(
        (string[pos:], string_id)
        for string_id, string in enumerate(strings)
        for pos in range(len(string) + 1)
    )
    assert list(zip(string_ids[interleave], suffix_lengths[interleave])) == [
        (string_id, len(suffix)) for suffix, string_id in suffixes
    ]
    assert list(lcp[1:]) == [
        len(commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)
    ]
    assert list(shards.symbols[interleave]) == list(
        transform(Texts.of(pa.array(strings)))
    )


def by_brute_force(rows, width):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in rows:
        for pos in range(len(data) - width + 1 if doc_id is not None else 0):
            window = data[pos : pos + width]
            first_seen[window] = min(
                first_seen.get(window, (doc_id, pos)), (doc_id, pos)
            )
    results = Counter()
    for doc_id, data in rows:
        removed = set()
        for pos in range(len(data) - width + 1 if doc_id is not None else 0):
            if first_seen[data[pos : pos + width]] < (doc_id, pos):
                removed.update(range(pos, pos + width))
        kept_bytes = bytes(
            value for pos, value in enumerate(data) if pos not in removed
        )
        span_count = sum(pos - 1 not in removed for pos in removed)
        results[doc_id, len(data), len(removed), span_count, kept_bytes] += 1
    return results


def by_operator(spark, rows, **options):
    deduped_df = suffix_dedup.remove_repeated_bytes(documents(spark, rows), **options)
    return row_counter(
        deduped_df, "doc_id", "n_bytes", "n_removed", size("removed"), "kept_bytes"
    )


def test_matches_brute_force_on_near_duplicates_periodic_text_and_edge_cases(spark):
    article = random_text(1, 300)
    line = random_text(2, 30)
    rows = edge_case_rows() + [
        (399 - seed, replace_random_words(article, seed, seed % 5))
        for seed in range(30)
    ]
    rows += [(length, f"{length}{line[:length]}{length}") for length in range(97, 104)]
    rows += [
        (500 + length, chr(65 + length % 26) * length)
        for length in (99, 100, 101, 160, 221)
    ]
    rows += [
        (800 + period, random_text(period, 30)[:period] * 9)
        for period in (12, 13, 40, 61, 62, 150)
    ]
    rows += [(1000, line[:60]), (1001, line[60:]), (1002, f"{line} and again {line}")]
    assert by_operator(spark, rows) == by_brute_force(rows, 100)


@pytest.mark.parametrize("width", [8, 14, 30])
def test_matches_brute_force_with_many_groups_and_skewed_minimizers(
    spark, monkeypatch, width
):
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 2000)
    monkeypatch.setattr(suffix_dedup, "CROWDED_SEGMENTS", 12)
    rng = random.Random(width)
    texts = [
        "".join(rng.choices(["a", "b", "aaaé"], k=rng.randrange(150)))
        for _ in range(90)
    ]
    rows = [(rng.randrange(70), text) for text in texts]
    assert by_operator(spark, rows, min_bytes=width) == by_brute_force(rows, width)


def test_empty_input_returns_no_rows(spark):
    assert not by_operator(spark, [])
