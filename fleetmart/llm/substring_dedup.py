"""Cross-document deduplication of long passages using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences take every value
(Burkhardt and Kärkkäinen, CPM 2003). Regardless of their offsets, two copies of a passage reach a
cover position at the same word within one period. Anchors therefore only need to be hashed at cover
positions: six of every 31 words by default. Matching anchors are extended by a period on each side.
If the extended segments are equal, the whole segment is a match; otherwise the match is extended
word by word, comparing only the windows around that anchor.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, count
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from fleetmart.llm.arrays import RangeHasher, ragged_indices
from fleetmart.llm.frames import (
    DOC_KEY_COLS,
    attach,
    document_key,
    select_keyed_texts,
    stored,
    sanitize_text,
    total,
    with_computed_columns,
    wrap_rows,
)
from fleetmart.llm.stretches import (
    SPANS_TYPE,
    classify_segments,
    span_column,
    collect_spans_by_document,
    build_segment_records,
    merge_row_spans,
)
from fleetmart.llm.texts import Words

_TYPICAL_WORD_BYTES = 6
_MAX_SEARCH_PERIOD = 39


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    period: int = 31,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, using 128-bit
    fingerprints. Matches are computed on the original input, and repeats within a document are kept.
    All rows are returned, with these columns added or replaced: ``n_words``, ``n_removed``,
    ``removed`` (half-open word index ranges) and ``kept_text``, which preserves the spacing of the
    remaining words.

    Null text has no words and stays null. Rows with a null id are excluded from matching, so they
    neither lose text nor cause removals. Rows with the same id are not deduplicated against each
    other.
    """
    if not 1 <= period <= min_words:
        raise ValueError("period must be between 1 and min_words")
    cover = difference_cover(period)
    texts = select_keyed_texts(docs, id_col, text_col).filter(col("doc_id").isNotNull())
    estimated_words = total(docs, octet_length(text_col)) / _TYPICAL_WORD_BYTES

    extract_segments = partial(
        _extract_anchor_segments, cover=cover, period=period, min_words=min_words
    )
    segments = stored(
        classify_segments(
            texts,
            extract_segments,
            estimated_words * len(cover) / period,
            within_documents=False,
        )
    )
    ambiguous_segments = segments.filter(~col("repeat"))
    windows = classify_segments(
        texts.join(
            collect_spans_by_document(ambiguous_segments, "spans"), DOC_KEY_COLS
        ),
        partial(_extract_span_windows, min_words=min_words),
        min(estimated_words, ambiguous_segments.count() * period),
        within_documents=False,
    )
    duplicate_spans = stored(
        collect_spans_by_document(segments.union(windows).filter("repeat"), "removed")
    )
    return with_computed_columns(
        attach(docs, duplicate_spans, document_key(id_col, text_col)),
        _remove_word_spans,
        f"n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string",
        sanitize_text(text_col),
        col("removed"),
    )


def without_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **dedup_options: int,
) -> DataFrame:
    """Replace ``text_col`` with the deduplicated text from ``remove_repeated_passages``.

    Documents with all their words removed are dropped; those that had no words are kept.
    """
    return (
        remove_repeated_passages(wrap_rows(docs, id_col, text_col), **dedup_options)
        .filter((col("n_removed") == 0) | (col("n_removed") < col("n_words")))
        .select(col("row").withField(text_col, col("kept_text")).alias("row"))
        .select("row.*")
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return residues whose pairwise differences take every value modulo ``period``.

    Short periods use exhaustive search to find a minimum cover. Longer periods use about
    ``2 * sqrt(period)`` residues: a consecutive range plus the multiples of that range's length.
    """
    if period > _MAX_SEARCH_PERIOD or period < 3:
        step = isqrt(period)
        return tuple(
            sorted(
                {pos % period for pos in (*range(step), *range(0, period + step, step))}
            )
        )
    candidates = (
        (0, 1, *rest)
        for size in count()
        for rest in combinations(range(2, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _extract_anchor_segments(
    chunk: pa.RecordBatch, cover: tuple[int, ...], period: int, min_words: int
) -> np.ndarray:
    """Extract the segment around each difference-cover anchor.

    An anchor is short enough to fit in a window that starts up to a period before it.
    """
    anchor_words = min_words - period + 1
    words = Words.of(chunk["text"])
    counts = words.counts
    row_idx, period_idx = ragged_indices(
        np.where(counts >= min_words, (counts - anchor_words) // period + 1, 0)
    )
    row_idx = np.repeat(row_idx, len(cover))
    anchor_pos = np.add.outer(period_idx * period, cover).ravel()
    in_bounds = anchor_pos + anchor_words <= counts[row_idx]
    row_idx = row_idx[in_bounds]
    anchor_pos = anchor_pos[in_bounds]

    start = np.maximum(anchor_pos - period + 1, 0)
    stop = np.minimum(anchor_pos + min_words, counts[row_idx])
    row_offsets = words.bounds[row_idx]
    hasher = RangeHasher(words.hashes())
    return build_segment_records(
        chunk,
        row_idx,
        anchor=hasher(
            row_offsets + anchor_pos, row_offsets + anchor_pos + anchor_words
        ),
        content=hasher(row_offsets + start, row_offsets + stop),
        start=start,
        length=stop - start,
    )


def _extract_span_windows(chunk: pa.RecordBatch, min_words: int) -> np.ndarray:
    """Emit each window of the ambiguous segments once, using the whole window as its anchor."""
    words = Words.of(chunk["text"])
    row_idx, starts, stops = merge_row_spans(chunk["spans"], shorten=min_words - 1)
    span_idx, offsets = ragged_indices(stops - starts)
    row_idx = row_idx[span_idx]
    window_starts = starts[span_idx] + offsets
    start_word = words.bounds[row_idx] + window_starts
    word_hashes = words.hashes()
    return build_segment_records(
        chunk,
        row_idx,
        anchor=RangeHasher(word_hashes, seed=0)(start_word, start_word + min_words),
        content=RangeHasher(word_hashes, seed=1)(start_word, start_word + min_words),
        start=window_starts,
        length=min_words,
    )


def _remove_word_spans(text: pa.Array, spans: pa.Array) -> list:
    """Remove word spans and their trailing whitespace (leading whitespace at the end of a text)."""
    words = Words.of(text)
    row_idx, starts, stops = merge_row_spans(spans)
    start_word = words.bounds[row_idx] + starts
    stop_word = words.bounds[row_idx] + stops
    at_end = stop_word == words.bounds[row_idx + 1]
    prev_word_end = np.where(
        starts == 0, words.texts.bounds[row_idx], words.stops[start_word - 1]
    )
    kept_texts = words.texts.without(
        np.where(at_end, prev_word_end, words.starts[start_word]),
        np.where(
            at_end, words.texts.bounds[row_idx + 1], words.starts[stop_word - at_end]
        ),
    )
    return [
        words.counts,
        np.bincount(row_idx, stops - starts, len(text)),
        span_column(len(text), row_idx, starts, stops),
        pc.if_else(text.is_valid(), kept_texts.column().view(pa.string()), None),
    ]
