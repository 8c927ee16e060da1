"""Benchmark decontamination using a prefix-filtered containment join.

Each window of a benchmark item is a set of three-word shingles with their offsets. A document that
contains ``needed`` of a window's ``n`` shingles must contain one of any ``n - needed + 1`` of them
(Chaudhuri, Ganti and Kaushik, ICDE 2006). Shingles are therefore sorted by ascending corpus
frequency and only that prefix of each window is joined: for full containment, its rarest shingle.
Length and position filters drop candidates where the window cannot fit in the document. The rest
are verified word by word against a document span of the same length as the window.

The benchmark itself is never broadcast. Instead, a size-capped Bloom filter of its shingles is
broadcast, which keeps nearly all of the corpus out of the shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
)

from fleetmart.llm import bloom
from fleetmart.llm.arrays import RangeHasher, sizes_to_offsets, ragged_indices
from fleetmart.llm.frames import (
    DOC_KEY_COLS,
    attach,
    document_key,
    select_keyed_texts,
    stored,
    sanitize_text,
    wrap_rows,
)
from fleetmart.llm.texts import ALPHANUMERIC, Words, iter_text_chunks, ragged_column
from fleetmart.operators.joins import lookup

SHINGLE_WORDS = 3
MAX_FILTER_WORDS = 2**22

_MAX_BATCH_ROWS = 10_000
_WINDOW_SCHEMA = "item_id string, words array<string>, shingles array<long>"
_SHINGLE_HIT_SCHEMA = (
    "doc_id long, variant long, n_words long, "
    "shingle long, position long, context_start long, context array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    min_hit_share: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find document spans that match word windows from ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A to Z lowercased. A
    non-empty item with fewer than ``window_words`` words is treated as a single window. A window
    matches where at least a ``containment`` fraction of its shingles appear at the same offsets;
    1 requires the exact word sequence. Returns all rows, with these columns added or replaced:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``hits``: the matches, as half-open ranges of word indices;
    - ``items``: the ids of the matching benchmark items, as sorted strings;
    - ``contaminated``: true if ``n_hit > 0`` and ``n_hit / n_words >= min_hit_share``.

    Null text in either table is treated as empty. Duplicate rows and rows with null ids get the
    result for their text. Item ids are deduplicated; items with null ids match but are not listed.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be in (0, 1]")
    texts = select_keyed_texts(docs, id_col, text_col)
    items = benchmark.select(col("item_id").cast("string"), sanitize_text("text"))
    windows = stored(
        items.mapInArrow(
            partial(_extract_windows, length=window_words), _WINDOW_SCHEMA
        ).distinct()
    )
    widths = [row[0] for row in windows.select(_shingle_width()).distinct().collect()]

    prefixes = stored(_select_prefix_shingles(windows, texts, widths, containment))
    find_hits = partial(
        _find_shingle_hits,
        sieve=_broadcast_bloom_filter(prefixes),
        widths=widths,
        window_words=window_words,
    )
    shingle_hits = stored(texts.mapInArrow(find_hits, _SHINGLE_HIT_SCHEMA))

    matches = (
        _match_windows(shingle_hits, prefixes)
        .join(windows.select("words", "item_id"), "words")
        .groupBy(*DOC_KEY_COLS)
        .agg(
            sort_array(collect_set(struct("start", "stop"))).alias("hits"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )
    n_hit = col("n_hit")
    results = (
        shingle_hits.filter(col("shingle").isNull())
        .select(*DOC_KEY_COLS, "n_words")
        .distinct()
        .transform(lookup, matches, DOC_KEY_COLS)
        .withColumns({name: coalesce(name, array()) for name in ("hits", "items")})
        .withColumn("n_hit", _count_covered_words(col("hits")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (try_divide(n_hit, "n_words") >= min_hit_share),
        )
    )
    return attach(docs, results, document_key(id_col, text_col))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **match_options: float,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    labeled_docs = find_contamination(
        wrap_rows(docs, id_col, text_col), benchmark, **match_options
    )
    return labeled_docs.filter(~col("contaminated")).select("row.*")


def _shingle_width() -> Column:
    return least(F.size("words"), lit(SHINGLE_WORDS))


def _extract_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"], ALPHANUMERIC, lower=True)
        hasher = RangeHasher(words.hashes())
        for row_idx, starts, ends in _iter_column_batches(*words.windows(length)):
            width = np.minimum(ends - starts, SHINGLE_WORDS)
            counts = ends - starts - width + 1
            window_idx, offset = ragged_indices(counts)
            shingles = hasher(
                starts[window_idx] + offset, (starts + width)[window_idx] + offset
            )
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"].take(row_idx),
                    "words": words.spelled(starts, ends),
                    "shingles": ragged_column(
                        sizes_to_offsets(counts), shingles.view(np.int64)
                    ),
                }
            )


def _iter_column_batches(*columns: np.ndarray) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(columns[0]), _MAX_BATCH_ROWS):
        yield [column[start : start + _MAX_BATCH_ROWS] for column in columns]


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int], containment: float
) -> DataFrame:
    """Return each distinct window's prefix shingles and offsets. A match needs at least one."""
    n_shingles = F.size("shingles")
    shingles = (
        windows.select("words", "shingles")
        .distinct()
        .withColumn(
            "needed", greatest(ceil(F.round(n_shingles * containment, 9)), lit(1))
        )
        .withColumn("prefix", n_shingles - col("needed") + 1)
        .select(
            "words",
            "needed",
            "prefix",
            posexplode("shingles").alias("offset", "shingle"),
        )
    )
    count_shingles = partial(
        _count_shingles, sieve=_broadcast_bloom_filter(shingles), widths=widths
    )
    frequencies = (
        texts.select("text")
        .mapInArrow(count_shingles, "shingle long, frequency long")
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
    )
    by_frequency = Window.partitionBy("words").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    return (
        lookup(shingles, frequencies, ["shingle"])
        .withColumn("rank", row_number().over(by_frequency))
        .filter((col("rank") <= col("prefix")) & col("frequency").isNotNull())
        .select("shingle", "offset", "words", "needed")
    )


def _broadcast_bloom_filter(rows: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of ``shingle``. Exceeding the size cap only adds false positives."""
    size = min(max(rows.count(), 1024), MAX_FILTER_WORDS)

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["shingle"].to_numpy().view(np.uint64)
            bits = bloom.bit_masks(keys).view(np.int64)
            yield pa.record_batch(
                {"word": bloom.word_indices(keys, size), "bits": bits}
            )

    masks = rows.select("shingle").mapInArrow(compute_bit_masks, "word long, bits long")
    word_idx, bits = masks.groupBy("word").agg(bit_or("bits")).toArrow().columns
    bloom_filter = np.zeros(size, np.uint64)
    bloom_filter[word_idx.to_numpy()] = bits.to_numpy().view(np.uint64)
    return rows.sparkSession.sparkContext.broadcast(bloom_filter)


def _filter_shingles(
    words: Words, sieve: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each width with the row indices, start positions and hashes of Bloom filter hits."""
    hasher = RangeHasher(words.hashes())
    for width in widths:
        starts = np.arange(len(words.starts) - width + 1)
        shingles = hasher(starts, starts + width)
        starts = starts[
            bloom.might_contain(
                sieve[bloom.word_indices(shingles, len(sieve))], shingles
            )
        ]
        row_idx = np.searchsorted(words.bounds, starts, "right") - 1
        in_bounds = starts + width <= words.bounds[row_idx + 1]
        yield width, row_idx[in_bounds], starts[in_bounds], shingles[
            starts[in_bounds]
        ].view(np.int64)


def _count_shingles(
    batches: Iterator[pa.RecordBatch], sieve: Broadcast, widths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"], ALPHANUMERIC, lower=True)
        for *_, shingles in _filter_shingles(words, sieve.value, widths):
            shingle, frequency = np.unique(shingles, return_counts=True)
            yield pa.record_batch({"shingle": shingle, "frequency": frequency})


def _find_shingle_hits(
    batches: Iterator[pa.RecordBatch],
    sieve: Broadcast,
    widths: Sequence[int],
    window_words: int,
) -> Iterator[pa.RecordBatch]:
    """Yield Bloom filter hits with their context words, plus one null-shingle row per document."""
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"], ALPHANUMERIC, lower=True)
        doc_stats = chunk.select(DOC_KEY_COLS).append_column(
            "n_words", pa.array(words.counts)
        )
        names = [
            *doc_stats.schema.names,
            "shingle",
            "position",
            "context_start",
            "context",
        ]
        dtypes = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string())]
        null_cols = [pa.nulls(len(chunk), dtype) for dtype in dtypes]
        yield pa.record_batch([*doc_stats.columns, *null_cols], names)
        for width, *hits in _filter_shingles(words, sieve.value, widths):
            # A shingle shorter than SHINGLE_WORDS is an entire item, so it needs no context.
            context_size = window_words - width if width == SHINGLE_WORDS else 0
            for row_idx, position, shingles in _iter_column_batches(*hits):
                doc_start = words.bounds[row_idx]
                start = np.maximum(position - context_size, doc_start)
                stop = np.minimum(
                    position + width + context_size, words.bounds[row_idx + 1]
                )
                hit_cols = [
                    shingles,
                    position - doc_start,
                    start - doc_start,
                    words.spelled(start, stop),
                ]
                yield pa.record_batch(
                    [*doc_stats.take(row_idx).columns, *hit_cols], names
                )


def _match_windows(shingle_hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on prefix shingles, then filter by length, position and number of matching shingles."""
    start = col("position") - col("offset")
    length = F.size("words")
    width = _shingle_width()
    in_bounds = (
        (length <= col("n_words")) & (start >= 0) & (start + length <= col("n_words"))
    )
    context_offset = greatest(start - col("context_start"), lit(0)).cast("int")
    matching_positions = F.filter(
        sequence(lit(1), length - width + 1),
        lambda pos: F.slice("words", pos, width)
        == F.slice("context", context_offset + pos, width),
    )
    return (
        shingle_hits.join(prefixes, "shingle")
        .filter(in_bounds & (F.size(matching_positions) >= col("needed")))
        .select(
            *DOC_KEY_COLS, "words", start.alias("start"), (start + length).alias("stop")
        )
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. ``spans`` must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        covered = acc["covered"] + max_stop - greatest(acc["reach"], span["start"])
        return struct(covered.alias("covered"), max_stop.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("covered"), zero.alias("reach")), merge_span
    )["covered"]
