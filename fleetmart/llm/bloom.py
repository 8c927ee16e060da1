"""Register-blocked Bloom filters: each key maps to one 64-bit word, so a probe is a single read.

See Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters" (WEA 2007). Keys
must be well-mixed 64-bit hashes. The upper 32 bits select the word, and the lower 32 the bit mask.
"""

from __future__ import annotations

import numpy as np

_BITS_PER_KEY = 5


def word_indices(keys: np.ndarray, num_words: int | np.ndarray) -> np.ndarray:
    """Return each key's word index in a filter of ``num_words`` words."""
    return ((keys >> 32) * np.uint64(num_words) >> 32).view(np.int64)


def bit_masks(keys: np.ndarray) -> np.ndarray:
    """Return the mask of bits that each key sets in its word."""
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * _BITS_PER_KEY, 6):
        masks |= np.uint64(1) << (keys >> shift & 63)
    return masks


def build_filter(keys: np.ndarray, num_words: int) -> np.ndarray:
    """Build a Bloom filter containing the given keys."""
    bloom_filter = np.zeros(num_words, np.uint64)
    np.bitwise_or.at(bloom_filter, word_indices(keys, num_words), bit_masks(keys))
    return bloom_filter


def might_contain(probed_words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return whether each key's bits are all set in its corresponding filter word."""
    masks = bit_masks(keys)
    return probed_words & masks == masks
