"""An n-gram language model backed by a log-frequency Bloom filter.

Follows Talbot and Osborne, "Smoothed Bloom filter language models" (EMNLP 2007). A count ``c`` is
quantised to the level ``1 + floor(log2(c))``, and the n-gram is inserted once for each level up to
that. A lookup probes successive levels until one is absent. It can only overestimate, by ``d``
levels with a probability of about ``0.02 ** d``, and an n-gram's estimated frequency is capped at
that of its sub-n-grams.

Every training n-gram is counted and stored, in under two bytes each. N-grams are hashed to buckets,
and the task that aggregates a bucket's counts builds that bucket's slice of the filter. For
scoring, the filter is broadcast in up to four parts of bounded size. A larger filter stays
partitioned, and the n-grams are shuffled to its slices instead. Both strategies give the same
scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    col,
    collect_set,
    concat,
    length,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from fleetmart.llm import bloom
from fleetmart.llm.arrays import sizes_to_offsets, combine, ragged_indices, run_offsets
from fleetmart.llm.buckets import (
    PACKED_SCHEMA,
    bucket_count,
    assign_buckets,
    group_by_bucket,
    pack_records,
    iter_record_chunks,
)
from fleetmart.llm.frames import (
    DOC_KEY_COLS,
    attach,
    digest,
    document_key,
    select_keyed_texts,
    stored,
    sanitize_text,
    with_computed_columns,
)
from fleetmart.llm.texts import Texts, iter_text_chunks, ragged_column
from fleetmart.llm.unigrams import Vocabulary, count_tokens, tokenize, unigram_scores
from fleetmart.operators.joins import lookup, union_by_name

BITS_PER_ENTRY = 10
BROADCAST_BYTES = 128 * 1024**2
MAX_BROADCASTS = 4

# Arbitrary hash for the start-of-text token, which is used only as context and is never scored.
_START_TOKEN_HASH = np.uint64(0xBB67AE8584CAA73B)
# The upper 32 bits of an n-gram's hash select its bucket; the lower 32 are its fingerprint ("name").
_COUNT_DTYPE = np.dtype([("name", "<u4"), ("count", "u1")])
_MAX_COUNT = 255


@dataclass(frozen=True)
class BloomLanguageModel:
    """The Bloom filter as a table of ``bucket`` and ``words``, plus the training vocabulary."""

    slices: DataFrame
    buckets: int
    order: int
    vocabulary: Vocabulary


def train_language_model(
    docs: DataFrame, order: int = 3, text_col: str = "text"
) -> BloomLanguageModel:
    """Train a model by counting n-grams of up to ``order`` tokens in all rows, including duplicates.

    Tokenisation follows ``unigrams``, and null texts are treated as empty. An empty table gives a
    model that maps every token to the single unknown token, so every text has probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    vocabulary = count_tokens(docs, text_col)
    num_buckets = bucket_count(vocabulary.tokens * order)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ngrams, is_valid, _ = _hash_ngrams(chunk["text"], order)
            unique_ngrams, counts = np.unique(ngrams[is_valid], return_counts=True)
            # Nearly all counts fit in one byte, so the few larger ones are split across records.
            ngram_idx, part_idx = ragged_indices(
                (counts + _MAX_COUNT - 1) // _MAX_COUNT
            )
            records = np.empty(len(ngram_idx), _COUNT_DTYPE)
            records["name"] = unique_ngrams[ngram_idx]
            records["count"] = np.minimum(
                counts[ngram_idx] - part_idx * _MAX_COUNT, _MAX_COUNT
            )
            yield pack_records(
                records, assign_buckets(unique_ngrams[ngram_idx], num_buckets)
            )

    partial_counts = docs.select(sanitize_text(text_col)).mapInArrow(
        count_ngrams, PACKED_SCHEMA
    )
    slices = group_by_bucket(partial_counts, num_buckets).applyInArrow(
        _build_filter_slice, "bucket int, words binary"
    )
    return BloomLanguageModel(stored(slices), num_buckets, order, vocabulary)


def score_texts(
    docs: DataFrame,
    model: BloomLanguageModel,
    context_weight: float = 0.3,
    broadcast_bytes: int = BROADCAST_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``score`` (log10 probability) and ``perplexity`` for each full text.

    Uses Jelinek-Mercer smoothing: starting from add-one unigrams, each longer context seen in
    training is interpolated with weight ``context_weight``. As an exact-count baseline, also adds
    ``n_tokens``, ``n_known`` and ``base_score`` from ``unigram_scores``.

    A null text is treated as empty, so it has only the end token. Rows with null ids and duplicate
    rows are scored by their text like any other.
    """
    if not 0 <= context_weight < 1:
        raise ValueError("context_weight must be in [0, 1)")
    texts = select_keyed_texts(docs, id_col, text_col)
    max_slice_bytes = model.slices.agg(F.max(length("words"))).first()[0] or 8
    num_parts = math.ceil(model.buckets / max(broadcast_bytes // max_slice_bytes, 1))
    if num_parts > MAX_BROADCASTS:
        levels = _probe_partitioned(texts, model)
    else:
        step = math.ceil(model.buckets / num_parts)
        levels = union_by_name(
            _probe_broadcast(
                texts, model, range(start, start + step), max_slice_bytes // 8
            )
            for start in range(0, model.buckets, step)
        )

    compute_scores = partial(
        _log_probabilities,
        order=model.order,
        outcomes=model.vocabulary.tokens + model.vocabulary.distinct + 1,
        context_weight=context_weight,
    )
    levels_by_doc = levels.groupBy(*DOC_KEY_COLS).agg(
        collect_set("levels").alias("parts")
    )
    concatenated = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part))
    scores = with_computed_columns(
        levels_by_doc,
        compute_scores,
        "score double, perplexity double",
        concatenated,
        F.size("parts"),
    )
    all_scores = lookup(
        stored(scores.drop("parts")),
        unigram_scores(texts, model.vocabulary),
        DOC_KEY_COLS,
    )
    return attach(docs, all_scores, document_key(id_col, text_col))


def _hash_ngrams(
    text: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams ending at each position, a validity mask and text offsets.

    The hashes and mask have one row per token, including each text's start token, and one column
    per n-gram length.
    """
    tokens, offsets = tokenize(text)
    tokens = np.insert(tokens, offsets[:-1], _START_TOKEN_HASH)
    offsets = offsets + np.arange(len(offsets))
    columns = [tokens]
    while len(columns) < order:
        columns.append(combine(np.roll(columns[-1], 1), tokens))
    is_valid = ragged_indices(np.diff(offsets))[1][:, None] >= np.arange(order)
    return np.column_stack(columns), is_valid, offsets


def _entries(names: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return the Bloom filter key for each pair of n-gram fingerprint and level."""
    return combine(levels.astype(np.uint64), names.astype(np.uint64))


def _build_filter_slice(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fingerprints = np.empty(0, np.uint32)
    counts = np.empty(0, np.int64)
    for chunk in iter_record_chunks(batches, _COUNT_DTYPE):
        fingerprints = np.append(fingerprints, chunk["name"])
        counts = np.append(counts, chunk["count"])
        sort_idx = np.argsort(fingerprints)
        starts = run_offsets(fingerprints[sort_idx])[:-1]
        fingerprints = fingerprints[sort_idx[starts]]
        counts = np.add.reduceat(counts[sort_idx], starts)
    ngram_idx, level_idx = ragged_indices(np.frexp(counts)[1])
    entries = _entries(fingerprints[ngram_idx], level_idx + 1)
    words = bloom.build_filter(entries, len(entries) * BITS_PER_ENTRY // 64 + 1)
    yield pa.record_batch({"bucket": [key[0]], "words": [words.tobytes()]})


def _probe_broadcast(
    texts: DataFrame, model: BloomLanguageModel, buckets: range, max_words: int
) -> DataFrame:
    """Broadcast and probe the slices for a range of buckets, materialising each text's ``levels``."""
    words = np.zeros((len(buckets), max_words), np.uint64)
    sizes = np.zeros(len(buckets), np.uint64)
    slices = model.slices.filter(col("bucket").between(buckets[0], buckets[-1]))
    for bucket, data in slices.toLocalIterator():
        sizes[bucket - buckets[0]] = len(data) // 8
        words[bucket - buckets[0], : len(data) // 8] = np.frombuffer(data, np.uint64)
    broadcast_slices = texts.sparkSession.sparkContext.broadcast((words, sizes))
    num_buckets, order = model.buckets, model.order

    def probe(text: pa.Array) -> list:
        ngrams, is_valid, offsets = _hash_ngrams(text, order)
        bucket = assign_buckets(ngrams, num_buckets)
        probe_idx = np.flatnonzero(
            is_valid & (bucket >= buckets.start) & (bucket < buckets.stop)
        )
        unique_ngrams, inverse = np.unique(ngrams.take(probe_idx), return_inverse=True)
        levels = np.zeros(ngrams.size, np.uint8)
        slice_idx = assign_buckets(unique_ngrams, num_buckets) - buckets.start
        levels[probe_idx] = _probe_levels(
            unique_ngrams.astype(np.uint32), slice_idx, *broadcast_slices.value
        )[inverse]
        return [Texts(levels, offsets * order).column()]

    text_levels = stored(
        with_computed_columns(texts, probe, "levels binary", col("text")).drop("text")
    )
    broadcast_slices.destroy()
    return text_levels


def _probe_partitioned(texts: DataFrame, model: BloomLanguageModel) -> DataFrame:
    """Look up each text's ``levels`` by shuffling each chunk's distinct n-grams to their slices."""
    num_buckets, order = model.buckets, model.order

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            chunk_texts = ragged_column(
                np.array([0, len(chunk)]), chunk.to_struct_array()
            )
            yield pa.record_batch({"texts": chunk_texts})

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _unpack_chunks(batches):
            ngrams, is_valid, _ = _hash_ngrams(chunk["text"], order)
            unique_ngrams = np.unique(ngrams[is_valid])
            packed = pack_records(
                unique_ngrams.astype(np.uint32),
                assign_buckets(unique_ngrams, num_buckets),
            )
            yield packed.append_column("chunk", pa.repeat(row["chunk"], len(packed)))

    def scatter_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _unpack_chunks(batches):
            ngrams, is_valid, offsets = _hash_ngrams(chunk["text"], order)
            ngram_levels = Texts.of(row["answers"].values.field("records")).data
            levels = np.zeros(ngrams.shape, np.uint8)
            levels[is_valid] = ngram_levels[
                np.unique(ngrams[is_valid], return_inverse=True)[1]
            ]
            text_levels = Texts(levels.ravel(), offsets * order).column()
            yield chunk.select(DOC_KEY_COLS).append_column("levels", text_levels)

    chunks = texts.mapInArrow(
        pack_chunks, StructType().add("texts", ArrayType(texts.schema))
    )
    chunks = stored(chunks.withColumn("chunk", digest("texts").cast("string")))
    requests = chunks.mapInArrow(build_requests, f"{PACKED_SCHEMA}, chunk string")
    responses = (
        union_by_name([requests, model.slices.withColumnRenamed("words", "records")])
        .repartition("bucket")
        .sortWithinPartitions("bucket", asc_nulls_first("chunk"))
        .mapInArrow(_lookup_levels, requests.schema)
        .groupBy("chunk")
        .agg(sort_array(collect_set(struct("bucket", "records"))).alias("answers"))
    )
    probed_chunks = chunks.join(stored(responses), "chunk")
    return probed_chunks.mapInArrow(
        scatter_levels, "doc_id long, variant long, levels binary"
    )


def _unpack_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        yield row, pa.RecordBatch.from_struct_array(row["texts"].values)


def _lookup_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace n-gram fingerprints with their levels.

    Each bucket's filter slice, if it has one, must be its first row and have a null ``chunk``.
    """
    bucket = None
    for batch in batches:
        for start, stop in pairwise(run_offsets(batch["bucket"].to_numpy()).tolist()):
            rows = batch[start:stop]
            if rows["bucket"][0] != bucket:
                bucket = rows["bucket"][0]
                words = np.zeros(1, np.uint64)
            if not rows["chunk"][0].is_valid:
                words = np.frombuffer(rows["records"][0].as_py(), np.uint64)
                rows = rows[1:]
            requests = Texts.of(rows["records"])
            fingerprints = requests.data.view(np.uint32)
            levels = _probe_levels(
                fingerprints,
                np.zeros_like(fingerprints),
                words[None],
                np.array([len(words)]),
            )
            yield rows.set_column(
                1, "records", Texts(levels, requests.bounds // 4).column()
            )


def _probe_levels(
    names: np.ndarray, slice_idx: np.ndarray, words: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each n-gram's level by probing successive levels until the first filter miss."""
    levels, active = np.zeros(len(names), np.uint8), np.arange(len(names))
    offset, size, level = (
        slice_idx * words.shape[1],
        sizes.take(slice_idx),
        np.ones(1, np.uint8),
    )
    while len(active):
        entries = _entries(names, level)
        entry_words = words.take(offset + bloom.word_indices(entries, size))
        hits = np.flatnonzero(bloom.might_contain(entry_words, entries))
        active, names, offset, size = (
            array.take(hits) for array in (active, names, offset, size)
        )
        levels[active] = level
        level += 1
    return levels


def _log_probabilities(
    parts: pa.Array,
    part_counts: pa.Array,
    order: int,
    outcomes: int,
    context_weight: float,
) -> list:
    """Compute each text's smoothed log10 probability and perplexity from its n-gram levels.

    The levels arrive as concatenated parts of equal length, each with zeros for the n-grams outside
    its bucket range.
    """
    text_levels = [
        np.frombuffer(data, np.uint8).reshape(count, -1, order).max(axis=0)
        for data, count in zip(parts.to_pylist(), part_counts.to_pylist())
    ]
    levels = np.concatenate(text_levels).T
    offsets = sizes_to_offsets([len(text) for text in text_levels])
    # Dequantise each level to the midpoint of its count range.
    level_to_count = np.concatenate(([0], (3 * 2.0 ** np.arange(255) - 1) / 2))

    level = levels[0]
    probs = np.minimum((level_to_count[level] + 1) / outcomes, 1)
    for higher_order_level in levels[1:]:
        context_level = np.roll(level, 1)
        level = np.minimum(higher_order_level, np.minimum(level, context_level))
        conditional_probs = level_to_count[level] / np.maximum(
            level_to_count[context_level], 1
        )
        probs += context_weight * (context_level > 0) * (conditional_probs - probs)
    probs[offsets[:-1]] = 1
    scores = np.add.reduceat(np.log10(probs), offsets[:-1])
    return [scores, 10 ** (-scores / (np.diff(offsets) - 1))]
