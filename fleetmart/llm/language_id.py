"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is encoded as an L2-normalised TF-IDF vector of its character 1- to 3-grams, hashed to a
fixed number of features. Document frequencies are computed over all training texts. The weights are
trained on a bounded sample with FTRL-Proximal (McMahan et al., KDD 2013), whose L1 penalty leaves
most of them exactly zero. Part of the sample is held out to calibrate the probabilities by
temperature scaling (Guo et al., ICML 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, octet_length

from fleetmart.llm.arrays import run_offsets
from fleetmart.llm.frames import (
    temp_column_name,
    sanitize_text,
    uniform,
    with_computed_columns,
)
from fleetmart.llm.texts import Texts, chunk_slices, iter_text_chunks

UNDETERMINED = "und"
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
MAX_NGRAM_LENGTH = 3
MAX_LANGUAGES = 500

_CALIBRATION_STRIDE = 5
_HASH_FACTOR = np.uint32(0x9E3779B1)
# Map ASCII digits, punctuation and control characters to spaces; they carry little language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with elastic net and per-coordinate learning rates."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Fit softmax weights, one row per feature, on (feature indices, values, label) examples."""
        z = np.zeros((num_features, num_classes), np.float32)
        grad_sq_sum = np.zeros_like(z)
        for _ in range(self.epochs):
            for indices, values, label in examples:
                active_z = z[indices]
                active_sq_sum = grad_sq_sum[indices]
                weights = self._weights(active_z, active_sq_sum)
                error = _softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                grad_sq_sum[indices] = new_sq_sum = active_sq_sum + gradient**2
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(active_sq_sum)) / self.alpha
                z[indices] = active_z + gradient - sigma * weights
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageIdModel:
    """A sparse linear language classifier.

    ``weights`` has one column per language and one row per entry of ``features``. ``NUM_FEATURES``
    and ``MAX_LANGUAGES`` bound the model size, so it can always be broadcast.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: pa.Array) -> np.ndarray:
        """Return one row of logits per text in a chunk, before temperature scaling."""
        row, feature, value = _tf_idf(text, self.idf)
        feature_to_idx = np.full(NUM_FEATURES, -1, np.int32)
        feature_to_idx[self.features] = np.arange(len(self.features))
        in_model = np.flatnonzero(feature_to_idx[feature] >= 0)
        row, idx, value = (
            row[in_model],
            feature_to_idx[feature[in_model]],
            value[in_model],
        )
        sums = [
            np.bincount(row, value * column[idx], len(text))
            for column in self.weights.T
        ]
        return np.column_stack(sums)


def train_language_id(
    docs: DataFrame,
    max_examples: int = 5000,
    max_sample_bytes: int = 32 * 1024**2,
    learner: Ftrl = Ftrl(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdModel:
    """Train a model on the rows that have a language label and at least one letter in their text.

    The weights are fitted on a hash-based sample of distinct, untruncated texts, stratified equally
    by language. The sample has at most ``max_examples`` rows and is downsampled further to stay
    within roughly ``max_sample_bytes``. If no rows qualify, the model has no languages.
    """
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"), sanitize_text(text_col)
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    by_language = labelled.groupBy("lang").agg(
        F.count("*"), F.sum(octet_length("text"))
    )
    stats = sorted(by_language.take(MAX_LANGUAGES + 1))
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    languages = tuple(lang for lang, _, _ in stats)
    idf = _compute_idf(labelled, sum(rows for _, rows, _ in stats))
    if not languages:
        return LanguageIdModel(
            (), idf, np.empty(0, np.int64), np.empty((0, 0), np.float32)
        )

    rates = [
        min(max_examples / rows, max_sample_bytes / size) / len(stats)
        for _, rows, size in stats
    ]
    sample_rate = map_from_arrays(lit(list(languages)), lit(rates))[col("lang")]
    sample_key = uniform("text") / sample_rate
    sample = (
        labelled.filter(sample_key < 1)
        .distinct()
        .orderBy(sample_key, "lang")
        .limit(max_examples)
        .toArrow()
    )
    sample = sample.take(np.random.default_rng(0).permutation(len(sample)))
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    return _fit(sample["text"].combine_chunks(), labels, languages, idf, learner)


def identify_language(
    docs: DataFrame,
    model: LanguageIdModel,
    text_col: str = "text",
    output_cols: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add or replace columns for the predicted language of each full text and its probability.

    Null texts and texts without letters get ``und`` with probability 0, as do all texts if the
    model has no languages. Ties go to the language that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(text: pa.Array) -> list:
        return _predict(LanguageIdModel(**broadcast_model.value), text)

    schema = "{} string, {} double".format(*output_cols)
    return with_computed_columns(docs, predict, schema, sanitize_text(text_col))


def keep_languages(
    docs: DataFrame,
    model: LanguageIdModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows predicted as one of ``languages`` with probability at least ``min_score``.

    Rows are returned unchanged. By default all of the model's languages are allowed, and the
    threshold is low enough to keep a text split evenly between two languages. A model with no
    languages cannot classify, so it drops only null texts and texts without letters.
    """
    if not model.languages:
        return docs.filter(col(text_col).rlike(r"\p{L}"))
    lang_col = temp_column_name()
    score_col = temp_column_name()
    is_allowed = col(lang_col).isin(
        *(model.languages if languages is None else languages)
    )
    predictions = identify_language(docs, model, text_col, (lang_col, score_col))
    return predictions.filter(is_allowed & (col(score_col) >= min_score)).drop(
        lang_col, score_col
    )


def _ngram_counts(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams in a chunk of texts, returning sorted (row, feature, count) arrays."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(text.cast(pa.string())), " ", ""
    )
    letters = Texts.of(padded).data.tobytes().translate(_LETTERS_ONLY)
    code_points = np.frombuffer(letters.decode().encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(padded).fill_null(0).to_numpy()
    row_bits = np.repeat(np.arange(len(text), dtype=np.uint32) << FEATURE_BITS, lengths)

    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] ^ hashes[:-1] >> 15) + code_points[shift:]
        ) * _HASH_FACTOR
        same_row = row_bits[shift:] == row_bits[: len(hashes)]
        keys.append((row_bits[shift:] | hashes >> (32 - FEATURE_BITS))[same_row])
    keys = np.sort(np.concatenate(keys))
    offsets = run_offsets(keys)
    unique_keys = keys[offsets[:-1]].astype(np.int64)
    return (
        unique_keys >> FEATURE_BITS,
        unique_keys & (NUM_FEATURES - 1),
        np.diff(offsets),
    )


def _tf_idf(
    text: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute L2-normalised TF-IDF vectors as (row, feature, value) arrays.

    Term frequencies use square-root scaling. Unlike log scaling, it keeps the normalised vector
    independent of text length.
    """
    row, feature, count = _ngram_counts(text)
    value = np.sqrt(count) * idf[feature]
    return (
        row,
        feature,
        (value / np.sqrt(np.bincount(row, value**2))[row]).astype(np.float32),
    )


def _compute_idf(labelled: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES, np.int64)
        for chunk in iter_text_chunks(batches):
            counts += np.bincount(
                _ngram_counts(chunk["text"])[1], minlength=NUM_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.arange(NUM_FEATURES), "texts": counts}
        ).filter(counts > 0)

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    features, counts = partial_counts.groupBy("feature").sum("texts").toArrow().columns
    doc_freqs = np.bincount(features.to_numpy(), counts.to_numpy(), NUM_FEATURES)
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _fit(
    text: pa.Array,
    labels: np.ndarray,
    languages: tuple[str, ...],
    idf: np.ndarray,
    learner: Ftrl,
) -> LanguageIdModel:
    """Fit the model, holding out every fifth text per language to calibrate the temperature."""
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        rows = np.flatnonzero(labels == label)
        is_holdout[rows[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True

    features, examples = _build_examples(
        text.filter(~is_holdout), labels[~is_holdout], idf
    )
    weights = learner.fit(examples, len(features), len(languages))
    is_nonzero = weights.any(axis=1)
    model = LanguageIdModel(languages, idf, features[is_nonzero], weights[is_nonzero])
    if not is_holdout.any():
        return model
    holdout = text.filter(is_holdout)
    logits = np.concatenate(
        [model.logits(holdout[chunk]) for chunk in chunk_slices(holdout)]
    )
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))


def _build_examples(
    text: pa.Array, labels: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, list[Example]]:
    """Return the observed features, and the texts as labelled sparse vectors over them."""
    is_observed = np.zeros(NUM_FEATURES, bool)
    features = []
    values = []
    for chunk in chunk_slices(text):
        row, feature, value = _tf_idf(text[chunk], idf)
        is_observed[feature] = True
        features += np.split(feature.astype(np.int32), run_offsets(row)[1:-1])
        values += np.split(value, run_offsets(row)[1:-1])
    feature_to_idx = np.cumsum(is_observed, dtype=np.int32) - 1
    return np.flatnonzero(is_observed), list(
        zip(map(feature_to_idx.take, features), values, labels)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the softmax temperature that minimises log loss.

    As in Platt scaling, the labels are smoothed with one pseudo-example, so that a perfectly
    classified sample does not push the probabilities to 0 and 1.
    """
    num_examples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_examples + 1 / num_classes) / (
        num_examples + 1
    )

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.02, 20, 200), key=log_loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _predict(model: LanguageIdModel, text: pa.Array) -> list:
    if not model.languages:
        return [pa.repeat(UNDETERMINED, len(text)), np.zeros(len(text))]
    has_letter = pc.match_substring_regex(text, r"\pL").fill_null(False)
    probs = _softmax(model.logits(text) / model.temperature)
    predictions = pa.array(model.languages).take(probs.argmax(axis=1))
    return [
        pc.if_else(has_letter, predictions, UNDETERMINED),
        pc.if_else(has_letter, probs.max(axis=1), 0.0),
    ]
