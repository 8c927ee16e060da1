"""Anchor-based classification of text segments, shared by the two substring deduplicators.

A segment is the text around one anchor: all windows that use that anchor as their match key.
Grouping segments by anchor gives three cases:

- a *duplicate* segment exactly matches an earlier one, so all its windows occur earlier;
- an *ambiguous* segment (``_CONTESTED``) shares its anchor with different content, so it may match
  only partially and needs a window-level comparison;
- any other segment has no window that occurs earlier with that anchor, and is filtered out.

To limit skew, each chunk is classified map-side, leaving at most two distinct contents per anchor
unresolved (``_OPEN``) before the shuffle. Tasks therefore stay balanced even if a passage appears
in a third of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, struct

from fleetmart.llm.arrays import sizes_to_offsets, combine, merge_spans, run_starts
from fleetmart.llm.buckets import (
    PACKED_SCHEMA,
    bucket_count,
    assign_buckets,
    group_by_bucket,
    pack_records,
    iter_record_chunks,
)
from fleetmart.llm.frames import DOC_KEY_COLS
from fleetmart.llm.texts import iter_text_chunks, ragged_column

SPANS_TYPE = "array<struct<start: int, stop: int>>"

_OPEN, _REPEAT, _CONTESTED = range(3)
_SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("content", "<u8"),
        ("variant", "<i8"),
        ("doc_id", "<i8"),
        ("verdict", "u1"),
        ("length", "<i4"),
        ("start", "<i4"),
    ]
)
_VERDICT_SCHEMA = (
    "doc_id long, variant long, start int, stop int, anchor long, repeat boolean"
)


def build_segment_records(
    chunk: pa.RecordBatch, row_idx: np.ndarray, **fields: np.ndarray
) -> np.ndarray:
    """Build a chunk's segment records from ``anchor``, ``content``, ``start`` and ``length``."""
    records = np.zeros(len(row_idx), _SEGMENT_DTYPE)
    for name in DOC_KEY_COLS:
        records[name] = chunk[name].to_numpy()[row_idx]
    for name, values in fields.items():
        records[name] = values
    return records


def classify_segments(
    texts: DataFrame,
    extract_segments: Callable[[pa.RecordBatch], np.ndarray],
    estimated_count: float,
    within_documents: bool,
) -> DataFrame:
    """Apply ``extract_segments`` to each chunk and return the duplicate and ambiguous segments.

    A segment is earlier if it has a smaller document id or, with ``within_documents``, the same id
    and a smaller start offset. ``estimated_count`` is the approximate number of segments.
    """
    num_buckets = bucket_count(estimated_count)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            records = _assign_verdicts(
                extract_segments(chunk), within_documents, open_texts=2
            )
            doc_hashes = combine(
                records["variant"].view(np.uint64), records["doc_id"].view(np.uint64)
            )
            shuffle_keys = np.where(
                records["verdict"] == _OPEN, records["anchor"], doc_hashes
            )
            yield pack_records(records, assign_buckets(shuffle_keys, num_buckets))

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unresolved = np.empty(0, _SEGMENT_DTYPE)
        for chunk in iter_record_chunks(batches, _SEGMENT_DTYPE):
            records = np.concatenate(
                (_assign_verdicts(unresolved, within_documents, open_texts=2), chunk)
            )
            yield _to_verdict_batch(records)
            unresolved = records.compress(records["verdict"] == _OPEN)
        yield _to_verdict_batch(
            _assign_verdicts(unresolved, within_documents, open_texts=0)
        )

    return group_by_bucket(
        texts.mapInArrow(map_partition, PACKED_SCHEMA), num_buckets
    ).applyInArrow(reduce_bucket, _VERDICT_SCHEMA)


def collect_spans_by_document(
    df: DataFrame, output_col: str, *extra_cols: str
) -> DataFrame:
    """Collect each document's distinct spans into an array, bounded in size by document length."""
    return df.groupBy(*DOC_KEY_COLS).agg(
        collect_set(struct("start", "stop", *extra_cols)).alias(output_col)
    )


def merge_row_spans(
    column: pa.Array, shorten: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's spans into maximal ranges; return sorted row indices, starts and stops."""
    spans = column.flatten()
    # Pack the row index into the high 32 bits so that all rows can be merged in one pass.
    row_offsets = pc.list_parent_indices(column).to_numpy() << 32
    starts, stops = merge_spans(
        row_offsets + spans.field("start").to_numpy(),
        row_offsets + spans.field("stop").to_numpy() - shorten,
    )
    return starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF


def span_column(
    num_rows: int, row_idx: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Build a ``SPANS_TYPE`` column from spans sorted by row index."""
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return ragged_column(
        sizes_to_offsets(np.bincount(row_idx, minlength=num_rows)), spans
    )


def _assign_verdicts(
    records: np.ndarray, within_documents: bool, open_texts: int
) -> np.ndarray:
    """Mark unresolved records that are duplicate or ambiguous.

    The earliest occurrences of each anchor's first ``open_texts`` distinct contents stay unresolved.
    """
    anchor_order = np.argsort(records["anchor"])
    is_group_start = run_starts(records["anchor"][anchor_order])
    is_singleton = is_group_start & np.roll(is_group_start, -1)
    candidates = records.take(anchor_order[~is_singleton])
    sort_keys = ("anchor", "content", "doc_id", "start")
    candidates = candidates.take(
        np.lexsort([candidates[name] for name in reversed(sort_keys)])
    )

    is_new_anchor = run_starts(candidates["anchor"])
    is_new_content = run_starts(candidates["anchor"], candidates["content"])
    anchor_idx = np.cumsum(is_new_anchor) - 1
    content_idx = np.cumsum(is_new_content) - 1
    is_ambiguous = np.bincount(anchor_idx[is_new_content])[anchor_idx] > 1
    content_rank = content_idx - content_idx[is_new_anchor][anchor_idx]
    is_duplicate = (
        candidates["doc_id"] > candidates["doc_id"][is_new_content][content_idx]
    )
    if within_documents:
        is_duplicate |= (
            candidates["start"] > candidates["start"][is_new_content][content_idx]
        )
    candidates["verdict"][is_ambiguous & (content_rank >= open_texts)] = _CONTESTED
    candidates["verdict"][is_duplicate] = _REPEAT
    return np.concatenate((records.take(anchor_order[is_singleton]), candidates))


def _to_verdict_batch(records: np.ndarray) -> pa.RecordBatch:
    classified = records.compress(records["verdict"] != _OPEN)
    is_duplicate = classified["verdict"] == _REPEAT
    return pa.record_batch(
        {
            "doc_id": classified["doc_id"].copy(),
            "variant": classified["variant"].copy(),
            "start": classified["start"].copy(),
            "stop": classified["start"] + classified["length"],
            "anchor": pa.array(
                classified["anchor"].astype(np.int64), mask=is_duplicate
            ),
            "repeat": is_duplicate,
        }
    )
