"""Test difference-cover substring deduplication against a brute-force comparison of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetmart.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.corpora import (
    row_counter,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
)


def split(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def by_brute_force(rows, width):
    def sliding_windows(tokens):
        return [
            tuple(tokens[pos : pos + width]) for pos in range(len(tokens) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in sliding_windows(split(text)) if doc_id is not None else []:
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    results = Counter()
    for doc_id, text in rows:
        tokens, removed = split(text), set()
        for pos, window in enumerate(sliding_windows(tokens)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed.update(range(pos, pos + width))
        kept_tokens = tuple(
            token for pos, token in enumerate(tokens) if pos not in removed
        )
        results[doc_id, len(tokens), len(removed), kept_tokens] += 1
    return results


def by_operator(spark, rows, **options):
    deduped_df = remove_repeated_passages(documents(spark, rows), **options)
    row_counts = row_counter(deduped_df, "doc_id", "n_words", "n_removed", "kept_text")
    return Counter((*row[:3], tuple(split(row[3]))) for row in row_counts.elements())


@pytest.mark.parametrize("period", [1, 2, 3, 7, 13, 31, 40, 50, 99])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 2
    assert period != 31 or len(cover) == 6


def test_matches_brute_force_on_all_offsets_near_duplicates_and_edge_cases(spark):
    at_threshold = random_text(1, 50)
    below_threshold = random_text(2, 49)
    article = random_text(3, 400)
    rows = edge_case_rows()
    for offset in range(35):
        rows.append(
            (
                100 + offset,
                f"{random_text(100 + offset, offset)}\n{at_threshold} {random_text(offset, 9)}",
            )
        )
        rows.append(
            (
                200 + offset,
                f"{random_text(200 + offset, offset)} {below_threshold} end{offset}",
            )
        )
        rows.append((399 - offset, replace_random_words(article, offset, offset % 4)))
    assert by_operator(spark, rows) == by_brute_force(rows, 50)


@pytest.mark.parametrize("width, period", [(12, 7), (9, 9), (8, 1)])
def test_matches_brute_force_on_two_word_vocabulary(spark, width, period):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    texts += ["a " * 99] * 2
    rows = [(rng.randrange(70), text) for text in texts]
    assert by_operator(spark, rows, min_words=width, period=period) == by_brute_force(
        rows, width
    )


def test_preserves_remaining_whitespace_and_input_columns(spark):
    texts = [
        "a b c",
        "x\n\ny a  b\tc z\n",
        "v\tw a b c\n",
        " a b c ",
        "a b c x y",
        None,
    ]
    docs_df = documents(spark, enumerate(texts), "id int, body string")
    results = (
        remove_repeated_passages(docs_df, 3, 3, id_col="id", text_col="body")
        .orderBy("id")
        .collect()
    )
    assert [row.kept_text for row in results] == [
        "a b c",
        "x\n\ny z\n",
        "v\tw",
        "",
        "x y",
        None,
    ]
    assert [[tuple(span) for span in row.removed] for row in results[:3]] == [
        [],
        [(2, 5)],
        [(2, 5)],
    ]
    assert [(row.body, row.variant) for row in results] == [
        (text, "extra") for text in texts
    ]


def test_empty_input_returns_no_rows(spark):
    assert not by_operator(spark, [])
