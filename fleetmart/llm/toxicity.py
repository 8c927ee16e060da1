"""Toxicity scoring based on a weighted finite-state grammar of abusive clauses.

A lexicon maps each text to a symbol sequence, and the composed transducer from ``toxic_grammar``
assigns a strength to each clause that contains an attack. A text's *evidence* is the sum of those
strengths, which logistic calibration converts to a probability. Labels are used both to extend the
lexicon with insults (words or stems) in the corpus's languages and to fit the calibration.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    dense_rank,
    desc,
    exp,
    log1p,
    when,
    xxhash64,
)

from fleetmart.llm.arrays import (
    sizes_to_offsets,
    hash_byte_spans,
    find_sorted,
    mix64,
    run_offsets,
    run_starts,
)
from fleetmart.llm.frames import stored, sanitize_text, with_computed_columns
from fleetmart.llm.texts import Words, byte_class, iter_text_chunks, ragged_column
from fleetmart.llm.toxic_grammar import (
    ATTACK,
    END,
    ENGLISH,
    INSULT,
    PAUSE,
    QUOTE,
    VIOLENCE,
    WORD,
    clause_grammar,
)
from fleetmart.llm.transducers import Transducer
from fleetmart.operators.joins import lookup

STEM_BYTES = (4, 5)
MIN_TOXIC_TEXTS = 3
SUSPECT_SHARE, CERTAIN_SHARE = 0.7, 0.83
TERMS_PER_TEXT = 10

_CLAUSES_TYPE = "array<struct<text: string, strength: double>>"
_TERM_SCHEMA = "term long, doc_id long, family long"
_WORD_BYTES = byte_class(rb"[0-9a-z'\x80-\xff]")
_PUNCTUATION_REPLACEMENTS = {
    "[“”„«»]": '"',
    "’": "'",
    r"[^\x00-\x7f\pL\pM\pN]|\B'|'\B": " ",
}
_PUNCTUATION_SYMBOLS = {'"': QUOTE, ",:": PAUSE, ".!?;\n": END}
_BYTE_TO_SYMBOL = bytes(
    next(
        (
            symbol
            for characters, symbol in _PUNCTUATION_SYMBOLS.items()
            if chr(byte) in characters
        ),
        0,
    )
    for byte in range(256)
)
# The low bits of a term hash are reserved for the row index within a chunk.
_ROW_BITS = 13


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon (sorted word and stem hashes with their symbols) and calibration coefficients.

    With the default coefficients, the score reaches 0.5 at about half a bare insult's strength.
    """

    terms: np.ndarray
    symbols: np.ndarray
    intercept: float = -3.0
    slope: float = 8.0

    @classmethod
    def of(cls, lexicon: Mapping[int, Sequence[str]] = ENGLISH) -> ToxicityModel:
        """Build an uncalibrated model from a mapping of symbols to lowercase words."""
        model = cls(np.empty(0, np.uint64), np.empty(0, np.uint8))
        for symbol, words in lexicon.items():
            model = model.knowing(
                _hash_terms(_tokenize(pa.array(words, pa.string())))[-1][1], symbol
            )
        return model

    def knowing(self, terms: np.ndarray, symbol: int) -> ToxicityModel:
        """Return a copy with ``terms`` added under ``symbol``. Existing terms keep their symbol."""
        terms, first_idx = np.unique(
            np.concatenate((self.terms, terms)), return_index=True
        )
        symbols = np.append(self.symbols, np.uint8(symbol))[
            np.minimum(first_idx, len(self.symbols))
        ]
        return replace(self, terms=terms, symbols=symbols)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 500_000,
    lexicon: Mapping[int, Sequence[str]] = ENGLISH,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Learn insult terms and calibration from at most ``max_labels`` labelled ids, sampled by hash.

    A word or stem is a candidate if it occurs in at least three toxic texts and few clean ones.
    Near-duplicates of a toxic text count once; otherwise all its rare words would be candidates.
    Each toxic text contributes its top-ranked candidate as an insult, plus up to nine more
    high-confidence ones, so the number of labels bounds the lexicon size.

    Rows with a null label or id are ignored. An id with conflicting labels is treated as toxic.
    With no labels, the model uses only ``lexicon``.
    """
    doc_id = col(id_col).cast("long").alias("doc_id")
    sampled_labels = stored(
        labels.select(doc_id, col(label_col).cast("boolean").alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    examples = docs.select(doc_id, sanitize_text(text_col)).join(
        broadcast(sampled_labels), "doc_id"
    )
    model = ToxicityModel.of(lexicon).knowing(_learn_insults(examples), INSULT)

    evidence_bin = F.round(log1p("evidence"), 2)
    histogram = (
        score_toxicity(examples, model).groupBy(evidence_bin, "toxic").count().collect()
    )
    return _calibrate(model, *np.array(sorted(histogram), float).reshape(-1, 3).T)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Score each full text, adding or replacing ``clauses``, ``evidence`` and ``score``.

    ``clauses`` holds the lowercased text and strength of each clause that contains an attack. The
    score is between 0 and 1. Null or empty text has no clauses and gets the minimum score.
    """
    tables = model.terms, model.symbols, vars(clause_grammar())
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)

    def match_clauses(text: pa.Array) -> list:
        terms, symbols, transducer_fields = broadcast_tables.value
        return _match_candidate_clauses(
            text, terms, symbols, Transducer(**transducer_fields)
        )

    matched = with_computed_columns(
        docs,
        match_clauses,
        f"clauses {_CLAUSES_TYPE}, evidence double",
        sanitize_text(text_col),
    )
    logit = model.intercept + model.slope * log1p("evidence")
    return matched.withColumn("score", 1 / (1 + exp(-logit)))


def _tokenize(text: pa.Array) -> Words:
    text = pc.utf8_lower(text)
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS.items():
        text = pc.replace_substring_regex(text, pattern, replacement)
    return Words.of(text, _WORD_BYTES)


def _hash_terms(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word indices, hashes) for each stem length, followed by the same for whole words."""
    terms = []
    for length in STEM_BYTES:
        word_idx = np.flatnonzero(words.stops - words.starts > length)
        stem_hashes = hash_byte_spans(
            words.texts.data, words.starts[word_idx], words.starts[word_idx] + length
        )
        terms.append((word_idx, mix64(stem_hashes) << _ROW_BITS))
    return [*terms, (np.arange(len(words.starts)), words.hashes() << _ROW_BITS)]


def _distinct_terms(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (term, row index) pairs as two arrays, sorted by term."""
    words = _tokenize(text)
    word_rows = words.owners().view(np.uint64)
    pairs = np.sort(
        np.concatenate(
            [hashes | word_rows[word_idx] for word_idx, hashes in _hash_terms(words)]
        )
    )
    pairs = pairs[run_starts(pairs)].view(np.int64)
    row_idx = pairs & (2**_ROW_BITS - 1)
    return pairs - row_idx, row_idx


def _learn_insults(examples: DataFrame) -> np.ndarray:
    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            terms, row_idx = _distinct_terms(chunk["text"])
            offsets = run_offsets(terms)
            toxic_cumsum = sizes_to_offsets(
                chunk["toxic"].to_numpy(zero_copy_only=False)[row_idx]
            )[offsets]
            yield pa.record_batch(
                {
                    "term": terms[offsets[:-1]],
                    "texts": np.diff(offsets),
                    "toxic": np.diff(toxic_cumsum),
                }
            )

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            terms, row_idx = _distinct_terms(chunk["text"])
            # Near-duplicates usually share the same maximum shingle hash.
            fingerprints = np.zeros(len(chunk), np.uint64)
            np.maximum.at(fingerprints, *Words.of(chunk["text"]).shingles(3))
            columns = [
                terms,
                chunk["doc_id"].take(row_idx),
                fingerprints.view(np.int64)[row_idx],
            ]
            yield pa.record_batch(columns, ["term", "doc_id", "family"])

    toxic_share = col("toxic") / (col("toxic") + col("clean") + 1)
    is_candidate = (col("toxic") >= MIN_TOXIC_TEXTS) & (toxic_share >= SUSPECT_SHARE)
    initial_candidates = (
        examples.mapInArrow(count_docs_per_term, "term long, texts long, toxic long")
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum(col("texts") - col("toxic")).alias("clean"),
        )
        .filter(is_candidate)
    )
    toxic_doc_terms = examples.filter("toxic").mapInArrow(explode_terms, _TERM_SCHEMA)
    occurrences = stored(
        lookup(toxic_doc_terms, stored(initial_candidates), ["term"], "inner")
    )
    candidates = (
        occurrences.groupBy("term", "clean")
        .agg(count_distinct("family").alias("toxic"))
        .filter(is_candidate)
        .select("term", toxic_share.alias("share"))
    )
    rank = dense_rank().over(
        Window.partitionBy("doc_id").orderBy(desc("share"), "term")
    )
    max_rank = when(col("share") >= CERTAIN_SHARE, TERMS_PER_TEXT).otherwise(1)
    ranked = lookup(occurrences, candidates, ["term"], "inner").withColumn(
        "place", rank
    )
    selected = ranked.filter(col("place") <= max_rank)
    return (
        selected.select("term").distinct().toArrow()["term"].to_numpy().view(np.uint64)
    )


def _calibrate(
    model: ToxicityModel,
    log_evidence: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
) -> ToxicityModel:
    """Fit the coefficients by damped Newton steps, with a Gaussian prior at the current values."""
    features = np.column_stack((np.ones(len(log_evidence)), log_evidence))
    prior = coefs = np.array([model.intercept, model.slope])
    for _ in range(200):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = features.T @ (counts * (probs - labels)) + coefs - prior
        hessian = features.T * (counts * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs - step / max(1, 4 * np.abs(step).max())
    return replace(model, intercept=float(coefs[0]), slope=float(coefs[1]))


def _read_symbols(
    words: Words, terms: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbol, row index and byte offset of every word and punctuation mark.

    An ``END`` symbol is appended to each text.
    """
    word_symbols = np.full(len(words.starts), WORD, np.uint8)
    for word_idx, hashes in _hash_terms(words):
        found, lexicon_idx = find_sorted(terms, hashes)
        word_symbols[word_idx[found]] = symbols[lexicon_idx]
    byte_symbols = np.frombuffer(
        words.texts.data.tobytes().translate(_BYTE_TO_SYMBOL), np.uint8
    )
    punct_offsets = np.flatnonzero(byte_symbols)
    insert_idx = np.searchsorted(words.starts, punct_offsets)
    input_symbols = np.insert(word_symbols, insert_idx, byte_symbols[punct_offsets])
    byte_offsets = np.insert(words.starts, insert_idx, punct_offsets)

    row_offsets = np.searchsorted(byte_offsets, words.texts.bounds)
    row_idx = np.repeat(np.arange(len(row_offsets) - 1), np.diff(row_offsets) + 1)
    input_symbols = np.insert(input_symbols, row_offsets[1:], END)
    return (
        input_symbols,
        row_idx,
        np.insert(byte_offsets, row_offsets[1:], words.texts.bounds[1:]),
    )


def _match_candidate_clauses(
    text: pa.Array, terms: np.ndarray, symbols: np.ndarray, transducer: Transducer
) -> list:
    """Return the matched clauses and total evidence for each text.

    Only clauses with an insult or a violent verb can match, so the transducer runs only on those.
    """
    words = _tokenize(text)
    input_symbols, row_idx, byte_offsets = _read_symbols(words, terms, symbols)
    ends = np.flatnonzero(input_symbols == END)
    starts = np.concatenate(([0], ends[:-1] + 1))
    is_candidate = np.logical_or.reduceat(
        (input_symbols == INSULT) | (input_symbols == VIOLENCE), starts
    )
    output_symbols, weights = transducer.run(
        input_symbols[np.repeat(is_candidate, ends - starts + 1)]
    )

    starts = starts[is_candidate]
    ends = ends[is_candidate]
    output_offsets = sizes_to_offsets(ends - starts + 1)[:-1]
    is_match = np.logical_or.reduceat(output_symbols >= ATTACK, output_offsets)
    strengths = np.exp(np.add.reduceat(weights, output_offsets))[is_match]
    starts, ends = starts[is_match], ends[is_match]
    clause_texts = (
        words.texts.cut(byte_offsets[starts], byte_offsets[ends])
        .column()
        .view(pa.string())
    )
    clauses = pa.StructArray.from_arrays(
        [clause_texts, strengths], ["text", "strength"]
    )
    return [
        ragged_column(
            sizes_to_offsets(np.bincount(row_idx[ends], minlength=len(text))), clauses
        ),
        np.bincount(row_idx[ends], strengths, len(text)),
    ]
