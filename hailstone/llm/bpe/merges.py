"""Vectorized BPE merges over batches of short fragments."""

import numpy as np

from hailstone.llm.support.ragged import RaggedArray, lengths_to_offsets, ranges

_POSITION_BITS = 6
MAX_FRAGMENT_LENGTH = 1 << _POSITION_BITS

_SLOT_BITS = 20
_SLOT_COLLISION = -1


class MergeTable:
    """A vocabulary's BPE merge rules, given as (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.T.astype(np.int32)
        self._none = len(merges)
        self._pairs = np.append(_pack_pair(left, right), np.iinfo(np.int64).max)
        self._by_pair = np.argsort(self._pairs).astype(np.int32)
        slots = _hash_to_slot(self._pairs[:-1])
        self._slots = np.full(1 << _SLOT_BITS, self._none, np.int32)
        self._slots[slots] = np.where(
            np.bincount(slots)[slots] > 1, _SLOT_COLLISION, range(self._none)
        )

    def apply(self, fragments: RaggedArray) -> RaggedArray:
        """Merge each fragment's symbols into tokens. Lengths must not exceed ``MAX_FRAGMENT_LENGTH``.

        Fragments of equal length form the columns of a matrix, processed longest first. Each
        iteration applies the lowest-rank merge in every column (leftmost on ties), then batches the
        results with the fragments that started one symbol shorter.
        """
        starts = fragments.offsets[:-1]
        lengths = fragments.lengths.astype(np.int8)
        tokens = fragments.values.copy()
        token_counts = fragments.lengths
        max_length = int(lengths.max(initial=1))
        active = np.empty(0, np.int64)
        symbols = np.empty((max_length, 0), np.int32)
        ranks = np.empty((max_length - 1, 0), np.int32)
        for length in range(max_length, 1, -1):
            positions = np.arange(length, dtype=np.int32)[:, None]
            new_indices = np.flatnonzero(lengths == length)
            new_symbols = fragments.values.take(starts[new_indices] + positions)
            active = np.append(active, new_indices)
            symbols = np.hstack([symbols, new_symbols])
            ranks = np.hstack([ranks, self._rank(new_symbols[:-1], new_symbols[1:])])

            best_merges = (ranks << _POSITION_BITS | positions[:-1]).min(axis=0)
            done = best_merges >> _POSITION_BITS == self._none
            tokens[starts[active[done]] + positions] = symbols.compress(done, axis=1)
            token_counts[active[done]] = length

            active = active[~done]
            symbols, ranks = self._merge(
                symbols.compress(~done, axis=1),
                ranks.compress(~done, axis=1),
                best_merges[~done],
            )
        tokens[starts[active]], token_counts[active] = symbols[0], 1
        return RaggedArray(
            tokens.take(ranges(starts, token_counts)), lengths_to_offsets(token_counts)
        )

    def _merge(
        self, symbols: np.ndarray, ranks: np.ndarray, best_merges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one merge per column and update the ranks of the adjacent pairs."""
        pos = best_merges % MAX_FRAGMENT_LENGTH
        merged_ids = self._merged.take(best_merges >> _POSITION_BITS)
        before_merge = np.arange(len(ranks), dtype=np.int32)[:, None] < pos
        symbols = np.where(before_merge, symbols[:-1], symbols[1:])
        ranks = np.where(before_merge[:-1], ranks[:-1], ranks[1:])
        symbols[pos, np.arange(len(pos))] = merged_ids
        left = np.flatnonzero(pos > 0)
        right = np.flatnonzero(pos < len(ranks))
        ranks[pos[left] - 1, left] = self._rank(
            symbols[pos[left] - 1, left], merged_ids[left]
        )
        ranks[pos[right], right] = self._rank(
            merged_ids[right], symbols[pos[right] + 1, right]
        )
        return symbols, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up merge ranks in the hash table, falling back to binary search on collisions."""
        pairs = _pack_pair(left, right)
        ranks = self._slots.take(_hash_to_slot(pairs))
        is_collision = ranks == _SLOT_COLLISION
        sorted_positions = np.searchsorted(
            self._pairs, pairs[is_collision], sorter=self._by_pair
        )
        ranks[is_collision] = self._by_pair[sorted_positions]
        return np.where(self._pairs.take(ranks) == pairs, ranks, self._none)


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _hash_to_slot(pairs: np.ndarray) -> np.ndarray:
    """Map pairs to slots by Fibonacci hashing: multiply by 2**64 / golden ratio, keep the top bits."""
    return (pairs.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - _SLOT_BITS).view(
        np.int64
    )
