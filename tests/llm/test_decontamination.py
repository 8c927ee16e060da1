"""Test that the prefix-filtered join matches the same words as a brute-force sliding-window search."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array_join

from fleetmart.llm import decontamination
from fleetmart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import row_counter, documents, edge_case_rows, words

ITEM_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def by_brute_force(rows, items, window_words=13, containment=1):
    def is_match(window, candidate):
        if containment == 1:
            return window == candidate
        offsets = range(max(len(window) - 2, 1))
        num_matches = sum(window[i : i + 3] == candidate[i : i + 3] for i in offsets)
        return num_matches >= containment * len(offsets)

    windows = [
        (item_id, tokens[i : i + window_words])
        for item_id, tokens in ((item_id, split(text)) for item_id, text in items)
        for i in range(max(len(tokens) - window_words + 1, bool(tokens)))
    ]
    results = Counter()
    for doc_id, text in rows:
        tokens, hit_positions, matched_ids = split(text), set(), set()
        for item_id, window in windows:
            for i in range(len(tokens) - len(window) + 1):
                if is_match(window, tokens[i : i + len(window)]):
                    hit_positions.update(range(i, i + len(window)))
                    matched_ids.add(item_id)
        item_ids_csv = ",".join(sorted(map(str, matched_ids - {None})))
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        results[
            doc_id, len(tokens), len(hit_positions), item_ids_csv, contaminated
        ] += 1
    return results


def by_operator(spark, rows, items, **options):
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA), **options
    )
    return row_counter(
        result_df,
        "doc_id",
        "n_words",
        "n_hit",
        array_join("items", ","),
        "contaminated",
    )


def test_handles_full_and_partial_matches_short_items_and_edge_cases(spark):
    item = words(1, 20)
    items = [
        (9, " ".join(item)),
        (10, " ".join(item[5:])),
        (10, "X"),
        (None, "Größe, naïve"),
    ]
    items += [
        (11, None),
        (12, "?!"),
        (13, "one two three four"),
        (13, "one two three four"),
    ]
    rows = edge_case_rows() + [
        (1, ",\n".join(item).upper()),
        (2, " ".join(item[:12] + ["other"] + item[13:])),
        (3, " ".join(item[:13] + words(2, 247))),
        (4, " ".join(words(2, 248) + item[7:])),
        (5, "one two three"),
        (6, "four one_two-three.four GRÖSSE NAÏVE"),
    ]
    assert by_operator(spark, rows, items) == by_brute_force(rows, items)
    docs_df = documents(spark, rows[-6:])
    clean_df = drop_contaminated(docs_df, documents(spark, items, ITEM_SCHEMA))
    assert clean_df.dtypes == docs_df.dtypes
    assert row_counter(clean_df, "doc_id", "n_words") == Counter(
        (doc_id, "extra") for doc_id in (2, 4, 5)
    )


@pytest.mark.parametrize(
    "options", [{"window_words": 7}, {"window_words": 2}, {"containment": 0.6}]
)
def test_handles_frequent_shingles_with_saturated_filter(spark, monkeypatch, options):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("aabc", k=rng.randrange(80))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("aabc", k=rng.randrange(5, 22))))
        for item_id in range(14)
    ]
    assert by_operator(spark, rows, items, **options) == by_brute_force(
        rows, items, **options
    )


def test_handles_empty_input(spark):
    assert by_operator(spark, [(1, "a b")], []) == {(1, 2, 0, "", False): 1}
    assert not by_operator(spark, [], [(1, "a b")])
