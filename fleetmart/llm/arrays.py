"""NumPy building blocks for work inside a task: ragged arrays, hashes and small graphs.

A ragged array is a flat array together with ``bounds``: part ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive parts of the given sizes."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of parts of the given sizes: its part, and its place in that part."""
    part = np.repeat(np.arange(len(sizes)), sizes)
    return part, np.arange(len(part)) - sizes_to_offsets(sizes)[part]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and every row that differs from the one before it in some column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh less than ``limit`` without their last element."""
    for start, stop in pairwise(
        run_offsets(sizes_to_offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite half-open spans that overlap or touch, and return them in order."""
    starts, stops = np.sort(starts), np.sort(stops)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > stops[:-1]
    return starts[opens], stops[np.roll(opens, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of hashes."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """The little-endian number that starts at each byte; bytes beyond the end count as zero."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_byte_spans(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes."""
    lengths = stops - starts
    pieces = (lengths + 7) >> 3
    span, place = ragged_indices(pieces)
    values = read_uint64_windows(data)[starts[span] + (place << 3)]
    last = np.cumsum(pieces) - 1
    values[last] <<= ((-lengths & 7) << 3).astype(np.uint64)
    sums = np.cumsum(combine((place + 1).view(np.uint64), values))[last]
    return combine(lengths.astype(np.uint64), np.diff(sums, prepend=np.uint64(0)))


class RangeHasher:
    """Hashes any short range of a sequence of hashes in constant time, as a polynomial."""

    def __init__(self, values: np.ndarray, seed: int = 0) -> None:
        base = int(mix64(np.array([seed + 1], np.uint64))[0]) & ~7 | 5
        powers = np.cumprod(np.full(len(values), base, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(values), pow(base, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(values * powers))
        )

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The hashes of non-empty half-open ranges."""
        return mix64((self._sums[stops] - self._sums[starts]) * self._inverses[starts])


def label_connected_components(
    size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For nodes ``0 .. size - 1`` and undirected edges, the smallest node that each can reach."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(higher := roots[roots], roots):
            roots = higher
        left, right = roots[left], roots[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return roots


def find_sorted(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which elements of ``wanted`` are in the sorted array ``known``, and where in it."""
    if not len(known):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    found = np.flatnonzero(known[places] == wanted)
    return found, places[found]
