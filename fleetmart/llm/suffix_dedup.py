"""Byte-level substring deduplication by merging sharded Burrows-Wheeler transforms (BWTs).

A global suffix sort would shuffle the entire corpus once per symbol of depth. Instead, the text is
first partitioned so that equal windows are always co-located. Each window is keyed by its
*minimizer*, the substring with the smallest hash, and adjacent windows with the same minimizer form
a segment. A segment with a unique minimizer contains no duplicates, and identical segments are
deduplicated to their earliest occurrence.

The remaining segments are grouped by minimizer, and each group is sharded by document. One task
builds a shard's BWT. Another merges a group's BWTs and finds repeated intervals from the longest
common prefixes (LCP) of the merged suffix order. To keep each group small enough for one task,
segments of a skewed minimizer (one with very many distinct segments) are split into single windows,
which are deduplicated by exact match like any other segments.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod

from fleetmart.llm.arrays import (
    hash_byte_spans,
    combine,
    read_uint64_windows,
    ragged_indices,
    merge_spans,
    mix64,
    run_starts,
)
from fleetmart.llm.buckets import group_by_bucket
from fleetmart.llm.bwt import BwtShards, transform
from fleetmart.llm.frames import (
    DOC_KEY_COLS,
    attach,
    document_key,
    select_keyed_texts,
    stored,
    sanitize_text,
    total,
    with_computed_columns,
)
from fleetmart.llm.stretches import (
    SPANS_TYPE,
    classify_segments,
    span_column,
    collect_spans_by_document,
    build_segment_records,
    merge_row_spans,
)
from fleetmart.llm.texts import Texts, iter_text_chunks, ragged_column
from fleetmart.operators.joins import lookup, union_by_name

GROUP_BYTES = 256 * 1024
SHARDS_PER_GROUP = 4
CROWDED_SEGMENTS = 256

_MINIMIZER_SHARE = 0.4
_SEGMENT_SCHEMA = "doc_id long, variant long, offset int, anchor long, text binary"
_SEGMENT_ENDS_TYPE = "array<struct<doc_id: long, variant: long, stop: int>>"
_BWT_SCHEMA = f"bucket int, shard int, symbols binary, ends {_SEGMENT_ENDS_TYPE}"
_REPEAT_SCHEMA = "doc_id long, variant long, start int, stop int"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every window of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it has a smaller id, or the same id and a smaller offset. Occurrences
    may overlap, never span documents, and are matched on the original input. All rows are returned,
    with these columns added or replaced: ``n_bytes``, ``n_removed``, ``removed`` (maximal half-open
    byte ranges) and ``kept_bytes``, which is binary because a removal may split a character.

    Null text is treated as empty. Rows with a null id are excluded from matching. Identical rows
    are not deduplicated against each other, so they all get the same result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = select_keyed_texts(docs, id_col, text_col).filter(col("doc_id").isNotNull())
    total_bytes = total(docs, octet_length(text_col))
    anchor_bytes = max(8, round(min_bytes * _MINIMIZER_SHARE))
    full_texts = texts.withColumn("offset", lit(0))
    classified = stored(
        _classify_minimizer_segments(full_texts, total_bytes, anchor_bytes, min_bytes)
    )

    segments = stored(_with_segment_text(classified.filter(~col("repeat")), texts))
    bytes_by_skew = dict(
        segments.groupBy("crowded").agg(F.sum(octet_length("text"))).collect()
    )
    skewed_segments = segments.filter("crowded").select(full_texts.columns)
    all_classified = classified.union(
        _classify_minimizer_segments(
            skewed_segments, bytes_by_skew.get(True, 0), min_bytes, min_bytes
        )
    )
    span_dfs = [
        _find_repeated_spans(
            segments.filter(~col("crowded")), bytes_by_skew.get(False, 0), min_bytes
        ),
        all_classified.filter("repeat").select(*DOC_KEY_COLS, "start", "stop"),
    ]
    duplicate_spans = stored(
        collect_spans_by_document(union_by_name(span_dfs), "removed")
    )
    return with_computed_columns(
        attach(docs, duplicate_spans, document_key(id_col, text_col)),
        _remove_byte_spans,
        f"n_bytes long, n_removed long, removed {SPANS_TYPE}, kept_bytes binary",
        sanitize_text(text_col),
        col("removed"),
    )


def _classify_minimizer_segments(
    fragments: DataFrame, size: int, anchor_bytes: int, min_bytes: int
) -> DataFrame:
    """Find duplicate and ambiguous segments in document fragments totalling ``size`` bytes."""
    extract_segments = partial(
        _extract_minimizer_segments, anchor_bytes=anchor_bytes, min_bytes=min_bytes
    )
    return classify_segments(
        fragments,
        extract_segments,
        2 * size / (min_bytes - anchor_bytes + 2),
        within_documents=True,
    )


def _extract_minimizer_segments(
    chunk: pa.RecordBatch, anchor_bytes: int, min_bytes: int
) -> np.ndarray:
    """Extract segments of consecutive windows that share a minimizer."""
    texts = Texts.of(chunk["text"])
    anchors_per_window = min_bytes - anchor_bytes + 1
    hashes = _sliding_window_reduce(
        mix64(read_uint64_windows(texts.data)), 8, anchor_bytes, combine
    )
    sort_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    minimizer_pos = _sliding_window_reduce(
        sort_keys, 1, anchors_per_window, np.minimum
    ).astype(np.uint32)
    pos_changes = np.flatnonzero(run_starts(minimizer_pos))

    # Windows that cross a text boundary form separate runs, which are dropped.
    window_limits = np.maximum(texts.bounds[1:] - min_bytes + 1, texts.bounds[:-1])
    hash_changes = pos_changes[run_starts(hashes[minimizer_pos[pos_changes]])]
    run_bounds = np.sort(np.concatenate((hash_changes, texts.bounds, window_limits)))
    run_bounds = run_bounds[run_starts(run_bounds)]
    row_idx = np.searchsorted(texts.bounds, run_bounds[:-1], "right") - 1
    in_bounds = run_bounds[:-1] < window_limits[row_idx]
    row_idx = row_idx[in_bounds]
    start_window = run_bounds[:-1][in_bounds]
    stop_window = run_bounds[1:][in_bounds]

    # In periodic text a minimizer recurs within its run, so the run may be long and self-repeating.
    # Split it into a single window followed by fixed-size parts, which are compared to each other.
    split_origin = start_window - (
        minimizer_pos[start_window] != minimizer_pos[stop_window - 1]
    ) * (anchors_per_window - 1)
    run_idx, part_idx = ragged_indices(
        (stop_window - split_origin + anchors_per_window - 1) // anchors_per_window
    )
    row_idx = row_idx[run_idx]
    part_starts = split_origin[run_idx] + part_idx * anchors_per_window
    starts = np.maximum(part_starts, start_window[run_idx])
    stops = (
        np.minimum(part_starts + anchors_per_window, stop_window[run_idx])
        + min_bytes
        - 1
    )
    return build_segment_records(
        chunk,
        row_idx,
        anchor=hashes[minimizer_pos[starts]],
        content=hash_byte_spans(texts.data, starts, stops),
        start=starts - texts.bounds[row_idx] + chunk["offset"].to_numpy()[row_idx],
        length=stops - starts,
    )


def _sliding_window_reduce(
    values: np.ndarray, width: int, target_width: int, reduce_fn: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = reduce_fn(values[:-step], values[step:])
        width = width + step
    return values


def _with_segment_text(ambiguous_segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes and a ``crowded`` flag that marks skewed minimizers."""
    is_skewed = (count("*") > CROWDED_SEGMENTS).alias("crowded")
    flagged_segments = lookup(
        ambiguous_segments,
        ambiguous_segments.groupBy("anchor").agg(is_skewed),
        ["anchor"],
    )
    spans_by_doc = collect_spans_by_document(
        flagged_segments, "spans", "anchor", "crowded"
    )
    return texts.join(spans_by_doc, DOC_KEY_COLS).mapInArrow(
        _copy_spans, f"{_SEGMENT_SCHEMA}, crowded boolean"
    )


def _copy_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts, spans = Texts.of(chunk["text"]), chunk["spans"].flatten()
        row_idx = pc.list_parent_indices(chunk["spans"]).to_numpy()
        starts, stops = (spans.field(name).to_numpy() for name in ("start", "stop"))
        yield pa.record_batch(
            {
                **{name: chunk[name].take(row_idx) for name in DOC_KEY_COLS},
                "offset": starts,
                "anchor": spans.field("anchor"),
                "text": texts.cut(
                    texts.bounds[row_idx] + starts, texts.bounds[row_idx] + stops
                ).column(),
                "crowded": spans.field("crowded"),
            }
        )


def _find_repeated_spans(segments: DataFrame, size: int, min_bytes: int) -> DataFrame:
    """Find the spans covered by duplicate windows in segments totalling ``size`` bytes."""

    def merge_shards(shard_bwts: pa.Table) -> pa.Table:
        return _find_repeated_intervals(shard_bwts, min_bytes)

    num_groups = math.ceil(size / GROUP_BYTES) or 1
    shard_bwts = (
        segments.withColumn("bucket", pmod("anchor", lit(num_groups)).cast("int"))
        .withColumn("shard", pmod(F.hash(*DOC_KEY_COLS), lit(SHARDS_PER_GROUP)))
        .drop("anchor", "crowded")
        .groupBy("bucket", "shard")
        .applyInArrow(_build_shard_bwt, _BWT_SCHEMA)
    )
    return group_by_bucket(shard_bwts, num_groups).applyInArrow(
        merge_shards, _REPEAT_SCHEMA
    )


def _build_shard_bwt(segments: pa.Table) -> pa.Table:
    """Return one row with the shard's BWT and each segment's document key and end offset."""
    texts = Texts.of(segments["text"].combine_chunks())
    stops = segments["offset"].to_numpy() + np.diff(texts.bounds).astype(np.int32)
    ends = (
        segments.select(DOC_KEY_COLS)
        .append_column("stop", [stops])
        .to_struct_array()
        .combine_chunks()
    )
    return pa.table(
        {
            "bucket": segments["bucket"][:1],
            "shard": segments["shard"][:1],
            "symbols": [transform(texts).tobytes()],
            "ends": ragged_column(np.array([0, len(ends)]), ends),
        }
    )


def _find_repeated_intervals(shard_bwts: pa.Table, min_bytes: int) -> pa.Table:
    """Merge shard BWTs and return the duplicate spans.

    In each interval of suffixes sharing a ``min_bytes`` prefix, all but the earliest are duplicates.
    """
    shards = BwtShards.of(
        [np.frombuffer(row.as_py(), np.uint8) for row in shard_bwts["symbols"]]
    )
    interleave, lcp = shards.merge()
    matches_previous = lcp >= min_bytes
    match_idx = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    is_interval_start = ~matches_previous[match_idx]
    interval_idx = np.cumsum(is_interval_start) - 1
    interval_starts = np.flatnonzero(is_interval_start)

    ends = shard_bwts["ends"].combine_chunks().flatten()
    doc_ids, variants, stops = (field.to_numpy() for field in ends.flatten())
    segment_idx, suffix_lengths = (
        column[interleave[match_idx]] for column in shards.locate()
    )
    doc_rank = np.unique(doc_ids, return_inverse=True)[1]
    suffix_starts = stops[segment_idx] - suffix_lengths
    positions = doc_rank[segment_idx] << 32 | suffix_starts
    is_duplicate = (
        positions > np.minimum.reduceat(positions, interval_starts)[interval_idx]
    )

    packed_starts = (
        segment_idx[is_duplicate].astype(np.int64) << 32 | suffix_starts[is_duplicate]
    )
    starts, stops = merge_spans(packed_starts, packed_starts + min_bytes)
    return pa.table(
        {
            "doc_id": doc_ids[starts >> 32],
            "variant": variants[starts >> 32],
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
        }
    )


def _remove_byte_spans(text: pa.Array, spans: pa.Array) -> list:
    texts = Texts.of(text)
    row_idx, starts, stops = merge_row_spans(spans)
    return [
        np.diff(texts.bounds),
        np.bincount(row_idx, stops - starts, len(text)),
        span_column(len(text), row_idx, starts, stops),
        texts.without(
            texts.bounds[row_idx] + starts, texts.bounds[row_idx] + stops
        ).column(),
    ]
