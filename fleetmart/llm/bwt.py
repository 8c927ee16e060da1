"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting.

Each string ends in its own terminator, which sorts before all bytes and after the terminators of
earlier strings. A BWT encodes terminators as 0 and each byte as its value plus one, which still
fits in a byte because UTF-8 never uses 255.

The merge uses Holt and McMillan's interleave refinement (Bioinformatics 2014). As in Egidi and
Manzini's variant (SPIRE 2017), the pass that separates two adjacent suffixes gives their longest
common prefix (LCP) length, and blocks that cannot change are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetmart.llm.arrays import sizes_to_offsets, run_starts
from fleetmart.llm.texts import Texts

TERMINATOR = 0


def transform(strings: Texts) -> np.ndarray:
    """Compute the BWT (the symbol preceding each sorted suffix) using prefix doubling."""
    symbols = np.insert(strings.data + 1, strings.bounds[1:], TERMINATOR)
    is_end = symbols == TERMINATOR
    ranks = np.where(is_end, np.cumsum(is_end), symbols + np.int64(len(strings.bounds)))
    prefix_len = 1
    while True:
        # Pack as many consecutive ranks as fit in one sort key. Unique terminators break all ties.
        rank_bits = int(ranks.max(initial=1)).bit_length()
        sort_keys = ranks.copy()
        for offset in range(prefix_len, prefix_len * (63 // rank_bits), prefix_len):
            sort_keys <<= rank_bits
            sort_keys[:-offset] |= ranks[offset:]
        prefix_len *= 63 // rank_bits
        suffix_array = np.argsort(sort_keys)
        is_new_rank = run_starts(sort_keys[suffix_array])
        if is_new_rank.all():
            return symbols[suffix_array - 1]
        ranks[suffix_array] = np.cumsum(is_new_rank)


@dataclass(frozen=True)
class BwtShards:
    """Concatenated BWT shards. A *row* is an index into the concatenation, one per suffix."""

    symbols: np.ndarray
    first_symbols: np.ndarray
    longer: np.ndarray

    @classmethod
    def of(cls, shards: Sequence[np.ndarray]) -> BwtShards:
        """Concatenate the shards and compute each row's first symbol and LF mapping.

        The last-to-first (LF) mapping gives the row of the suffix that is one symbol longer.
        """
        symbols = np.concatenate(shards)
        offsets = sizes_to_offsets([len(shard) for shard in shards])
        inverse_lf = np.concatenate(
            [
                np.argsort(shard, kind="stable") + offset
                for shard, offset in zip(shards, offsets)
            ]
        )
        lf_mapping = np.empty(len(symbols), np.int32)
        lf_mapping[inverse_lf] = np.arange(len(symbols))
        return cls(symbols, symbols[inverse_lf], lf_mapping)

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in global suffix order and each row's LCP length with the previous row.

        After pass ``h``, the interleave is sorted by the first ``h`` symbols, and rows sharing that
        prefix form a block. A stable sort by preceding symbol extends the order by one symbol. A
        block can only split if the block of its successors has just split, so each pass processes
        only those rows.
        """
        interleave = np.argsort(self.first_symbols, kind="stable").astype(np.int32)
        first_col = self.first_symbols[interleave]
        idx = np.arange(len(interleave), dtype=np.int32)
        lcp = np.zeros(len(interleave), np.int32)
        rows = interleave.copy()
        blocks = np.maximum.accumulate(
            idx * (run_starts(first_col) | (first_col == TERMINATOR))
        )
        block_by_row = np.empty_like(blocks)
        block_by_row[rows] = blocks

        depth = 0
        while len(rows):
            depth += 1
            prev_symbols = self.symbols.take(rows)
            num_terminators = np.count_nonzero(prev_symbols == TERMINATOR)
            order = np.argsort(prev_symbols, kind="stable")[num_terminators:]
            rows = self.longer.take(rows.take(order))
            old_blocks = block_by_row.take(rows)
            was_block_start = run_starts(old_blocks)
            is_block_start = was_block_start | run_starts(blocks.take(order))
            old_start_idx = np.maximum.accumulate(idx[: len(rows)] * was_block_start)
            new_positions = old_blocks + idx[: len(rows)] - old_start_idx

            split_idx = np.flatnonzero(is_block_start & ~was_block_start)
            lcp[new_positions.take(split_idx)] = depth
            has_split = np.zeros(len(rows), bool)
            has_split[old_start_idx.take(split_idx)] = True
            active_idx = np.flatnonzero(has_split.take(old_start_idx))
            rows = rows.take(active_idx)
            new_positions = new_positions.take(active_idx)
            blocks = np.maximum.accumulate(
                new_positions * is_block_start.take(active_idx)
            )
            interleave[new_positions] = rows
            block_by_row[rows] = blocks
        return interleave, lcp

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's string ID (numbered across all shards) and suffix length."""
        string_ids = np.empty_like(self.longer)
        suffix_lengths = np.empty_like(self.longer)
        rows = np.flatnonzero(self.first_symbols == TERMINATOR)
        active_ids, length = np.arange(len(rows)), 0
        while len(rows):
            string_ids[rows], suffix_lengths[rows] = active_ids, length
            has_prev = self.symbols[rows] != TERMINATOR
            rows = self.longer[rows[has_prev]]
            active_ids = active_ids[has_prev]
            length = length + 1
        return string_ids, suffix_lengths
