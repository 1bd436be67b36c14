"""Set similarity join within a single tile.

The method is from Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017),
which skips work at two levels:

- Index level. Each prefix item's posting list is split into blocks by set size, and each block is
  sorted by the item's position. Once an entry fails the position filter, so does the rest of its
  block.
- Answer level. A set similar to one already processed reuses that set's overlap counts, and
  updates them using only the posting lists of the items in which the two differ.
"""

import numpy as np

from hailstone.llm.support.linking import InvertedIndex
from hailstone.llm.support.ragged import RaggedArray, ranges


class SkippingJoin:
    """Finds matches among sets whose items are sorted in the same global order.

    ``items`` may omit the leading items that are unique to a set; ``sizes`` still includes them.
    """

    def __init__(self, sizes: np.ndarray, items: RaggedArray, percent: int):
        self._sizes, self._percent = sizes, percent
        self._lists = InvertedIndex(items)
        self._overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
        self._done: list[int] = []

        positions = RaggedArray(
            ranges(sizes - items.lengths, items.lengths), items.offsets
        )
        in_prefix = positions.values <= np.repeat(
            sizes * (100 - percent) // 100, items.lengths
        )
        self._prefixes = self._lists.sets.where(in_prefix)
        self._positions = positions.where(in_prefix)

        rows = self._prefixes.owners
        block_keys = _pack_sort_key(self._prefixes.values, sizes[rows])
        self._blocks, block_ids = np.unique(block_keys, return_inverse=True)
        entry_keys = _pack_sort_key(block_ids, self._positions.values)
        order = np.argsort(entry_keys)
        self._entries = entry_keys[order]
        self._entry_rows = rows[order]

    def partners(self, row: int, eligible_mask: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self.candidates(row) & eligible_mask)
        if not len(candidates):
            return candidates
        min_overlaps = self._needed(row, self._sizes[candidates])
        return candidates[self.overlaps(row)[candidates] >= min_overlaps]

    def candidates(self, row: int) -> np.ndarray:
        """Return a mask of the sets that pass the prefix, length and position filters."""
        size = self._sizes[row]
        prefix_items = self._prefixes[row]
        min_size = -(-size * self._percent // 100)
        max_size = size * 100 // self._percent
        block_starts = self._blocks.searchsorted(_pack_sort_key(prefix_items, min_size))
        block_counts = (
            self._blocks.searchsorted(_pack_sort_key(prefix_items, max_size), "right")
            - block_starts
        )
        blocks = ranges(block_starts, block_counts)

        other_sizes = self._blocks[blocks] & 2**32 - 1
        min_overlaps = self._needed(row, other_sizes)
        can_match = size - np.repeat(self._positions[row], block_counts) >= min_overlaps
        blocks = blocks[can_match]
        max_positions = (other_sizes - min_overlaps)[can_match]
        starts = self._entries.searchsorted(_pack_sort_key(blocks, 0))
        stops = self._entries.searchsorted(
            _pack_sort_key(blocks, max_positions), "right"
        )

        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[self._entry_rows[ranges(starts, stops - starts)]] = True
        return is_candidate

    def overlaps(self, row: int) -> np.ndarray:
        """Return this set's overlap with every set, reusing a similar set's counts if possible."""
        sets = self._lists.sets
        savings = 2 * self._overlaps[self._done, row] - sets.lengths[self._done]
        if savings.max(initial=0) > 0:
            base_row = self._done[savings.argmax()]
            added = np.setdiff1d(sets[row], sets[base_row], assume_unique=True)
            removed = np.setdiff1d(sets[base_row], sets[row], assume_unique=True)
            overlap_counts = (
                self._overlaps[base_row]
                + self._lists.count(added)
                - self._lists.count(removed)
            )
        else:
            overlap_counts = self._lists.count(sets[row])
        self._overlaps[row] = overlap_counts
        self._done.append(row)
        return overlap_counts

    def _needed(self, row: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for this set to match sets of the given sizes."""
        return -(
            -(self._sizes[row] + other_sizes) * self._percent // (100 + self._percent)
        )


def _pack_sort_key(high: np.ndarray, low: np.ndarray | int) -> np.ndarray:
    """Pack ``(high, low)`` into a single int64 that preserves the pair's sort order."""
    return (high.astype(np.int64) << 32) + low
