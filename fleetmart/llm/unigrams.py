"""Tokenization, exact token counts and add-one smoothed unigram scores for language modelling.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Tokens are
identified by their 64-bit hashes. The vocabulary grows with the corpus, so it stays in a DataFrame.
Only the bounded set of frequent tokens is broadcast; rare tokens are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log10, when

from fleetmart.llm.arrays import ragged_indices, find_sorted, run_offsets
from fleetmart.llm.frames import DOC_KEY_COLS, stored, sanitize_text
from fleetmart.llm.texts import Words, iter_text_chunks
from fleetmart.operators.joins import lookup

MAX_FREQUENT_TOKENS = 2**22

# Arbitrary sentinel used as the hash of the end token.
_END_TOKEN_HASH = np.uint64(0x6A09E667F3BCC909)


@dataclass(frozen=True)
class Vocabulary:
    """A DataFrame of ``token`` and ``count``, with the total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct: int


def tokenize(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a chunk of texts into a flat array of token hashes and per-text offsets."""
    words = Words.of(text, lower=True)
    offsets = words.bounds + np.arange(len(words.bounds))
    return np.insert(words.hashes(), words.bounds[1:], _END_TOKEN_HASH), offsets


def count_tokens(docs: DataFrame, text_col: str = "text") -> Vocabulary:
    """Count tokens in all rows, including duplicates. Null text contributes only an end token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = tokenize(chunk["text"])[0].view(np.int64)
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "count"]
            )

    partial_counts = docs.select(sanitize_text(text_col)).mapInArrow(
        count_partition, "token long, count long"
    )
    counts = stored(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))
    total_tokens, vocab_size = counts.agg(F.sum("count"), count("*")).first()
    return Vocabulary(counts, total_tokens or 0, vocab_size)


def unigram_scores(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` per document key.

    The score is the sum of ``log10((count + 1) / (tokens + distinct + 1))`` over a text's tokens.
    """
    is_frequent = col("count") > vocabulary.tokens / MAX_FREQUENT_TOKENS
    frequent_counts = vocabulary.counts.filter(is_frequent).toArrow().sort_by("token")
    columns = [column.to_numpy() for column in frequent_counts.columns]
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(columns)

    def split_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield from _split_by_token_frequency(chunk, *broadcast_counts.value)

    partial_aggregates = texts.mapInArrow(
        split_tokens,
        "doc_id long, variant long, token long, times long, frequent_sum double",
    )
    is_subtotal = col("frequent_sum").isNotNull()
    log_sum = coalesce("frequent_sum", col("times") * log10(col("count") + 1))
    known_count = when(log_sum.isNotNull(), col("times"))
    # Duplicate rows share a key, and each emits one subtotal row and the same rare tokens.
    num_copies = count_if(is_subtotal)
    doc_totals = (
        lookup(partial_aggregates, vocabulary.counts.filter(~is_frequent), ["token"])
        .groupBy(*DOC_KEY_COLS)
        .agg(
            (F.sum("times") / num_copies).cast("long").alias("n_tokens"),
            (F.sum(known_count) / num_copies).cast("long").alias("n_known"),
            (F.sum(log_sum.cast("decimal(28,12)")).cast("double") / num_copies).alias(
                "base_score"
            ),
        )
    )
    log_normalizer = col("n_tokens") * log10(
        lit(vocabulary.tokens + vocabulary.distinct + 1)
    )
    scores = stored(
        doc_totals.withColumn("base_score", col("base_score") - log_normalizer)
    )
    broadcast_counts.destroy()
    return scores


def _split_by_token_frequency(
    chunk: pa.RecordBatch, frequent_tokens: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each text, emit one frequent-token subtotal row and one row per distinct other token."""
    tokens, offsets = tokenize(chunk["text"])
    unique_tokens, inverse_idx = np.unique(tokens.view(np.int64), return_inverse=True)
    found, frequent_idx = find_sorted(frequent_tokens, unique_tokens)
    log_counts = np.zeros(len(unique_tokens))
    log_counts[found] = np.log10(counts[frequent_idx] + 1)
    log_counts, keys = log_counts[inverse_idx], chunk.select(DOC_KEY_COLS)
    column_names = [*DOC_KEY_COLS, "token", "times", "frequent_sum"]

    # Subtotal rows need no join match, so give them arbitrary, well-distributed keys to avoid skew.
    salt = keys["variant"].to_numpy() ^ keys["doc_id"].fill_null(0).to_numpy()
    num_frequent, log_sums = (
        np.add.reduceat(values, offsets[:-1])
        for values in (1 * (log_counts > 0), log_counts)
    )
    yield pa.record_batch([*keys.columns, salt, num_frequent, log_sums], column_names)

    pairs = np.sort(
        (ragged_indices(np.diff(offsets))[0] << 32 | inverse_idx)[log_counts == 0]
    )
    pair_offsets = run_offsets(pairs)
    row_idx, token_idx = np.divmod(pairs[pair_offsets[:-1]], 2**32)
    rare_columns = [
        unique_tokens[token_idx],
        np.diff(pair_offsets),
        pa.nulls(len(row_idx), pa.float64()),
    ]
    yield pa.record_batch([*keys.take(row_idx).columns, *rare_columns], column_names)
