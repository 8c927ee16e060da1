"""Executor-side helpers for Arrow text columns: chunking, byte access, tokenization, shingling."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetmart.llm.arrays import (
    RangeHasher,
    sizes_to_offsets,
    hash_byte_spans,
    ragged_indices,
    slices_by_weight,
)

CHUNK_BYTES = 1024**2

# Per-row overhead added to the text size, which also limits a chunk to 4,096 rows.
_ROW_BYTES = 256


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^ \t-\r]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")


def chunk_slices(column: pa.Array) -> Iterator[slice]:
    """Split a column into row slices of about ``CHUNK_BYTES``, without splitting any text."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return slices_by_weight(sizes + _ROW_BYTES, CHUNK_BYTES)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in chunks sized by the ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice]


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as a ragged byte array. Null text is treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def column(self) -> pa.Array:
        """Return the texts as an Arrow binary column."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> Texts:
        """Extract each span of ``data`` as a separate text."""
        span_idx, offsets = ragged_indices(stops - starts)
        return Texts(
            self.data[starts[span_idx] + offsets], sizes_to_offsets(stops - starts)
        )

    def without(self, starts: np.ndarray, stops: np.ndarray) -> Texts:
        """Return a copy without the given spans, which must be sorted, disjoint and each in one text."""
        boundaries = np.concatenate(
            ([0], np.column_stack((starts, stops)).ravel(), [len(self.data)])
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_before = sizes_to_offsets(stops - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return Texts(self.data[keep_mask], self.bounds - removed_before)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts stored as a ragged array of word byte spans."""

    texts: Texts
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
    ) -> Words:
        """Tokenize into maximal runs of ``word_bytes``. If ``lower``, lowercase ASCII first."""
        texts = Texts.of(pc.ascii_lower(column) if lower else column)
        is_word_byte = np.frombuffer(texts.data.tobytes().translate(word_bytes), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(texts, starts, stops, np.searchsorted(starts, texts.bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_byte_spans(self.texts.data, self.starts, self.stops)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index and start and stop word indices of each ``width``-word window.

        A non-empty text with fewer than ``width`` words yields one window; one with no words, none.
        """
        counts = self.counts
        row_idx, offsets = ragged_indices(np.maximum(counts - width + 1, counts > 0))
        start_word = self.bounds[row_idx] + offsets
        return row_idx, start_word, start_word + np.minimum(counts, width)[row_idx]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every window, including duplicates."""
        row_idx, start_word, stop_word = self.windows(width)
        return row_idx, RangeHasher(self.hashes())(start_word, stop_word)

    def spelled(self, start_word: np.ndarray, stop_word: np.ndarray) -> pa.Array:
        """Return each word range as a list of strings."""
        range_idx, offsets = ragged_indices(stop_word - start_word)
        word_idx = start_word[range_idx] + offsets
        strings = (
            self.texts.cut(self.starts[word_idx], self.stops[word_idx])
            .column()
            .view(pa.string())
        )
        return ragged_column(sizes_to_offsets(stop_word - start_word), strings)


def ragged_column(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
