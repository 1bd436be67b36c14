"""LSH collision counting within a single shard.

Each hash table sorts the shard's vectors by one projection and splits them into equal-frequency
bins, called strips. A window is a range of strips, computed as the difference of two prefix
bitmaps. The counters are bit-sliced, with one bitmap per binary digit, so each machine word
operation covers 64 vectors. When a window widens, only the newly covered vectors are counted.
"""

import math
from statistics import NormalDist

import numpy as np

from hailstone.llm.neighbours.vectors import (
    NO_NEIGHBOURS,
    TopNeighbours,
    Vectors,
    directions,
)

NUM_STRIPS = 64

# Window half-width, in standard deviations of the projected offset of a vector at the search radius.
# Collision counts discriminate best between distances at about this width.
_HALF_WINDOW = 1.4

# Search radius schedule. Steps are smaller near the distance where unrelated vectors start to appear.
_RADII = np.array([0.4, 0.85, 1.05, 1.15, 1.25, 1.4, 2, math.inf])

# Keeps windows wide enough that rounding errors cannot exclude an identical vector.
MIN_RADIUS = 1e-3

# Bytes of window bitmaps processed per batch, sized to fit in the CPU cache.
_WINDOW_BYTES = 2 << 20


def build_hash_tables(
    unit_vectors: np.ndarray, tables: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each table, the projections at the strip edges and each vector's strip index."""
    projections = directions(unit_vectors.shape[1], tables) @ unit_vectors.T
    num_vectors = len(unit_vectors)
    order = np.argsort(projections, axis=1)
    strip_by_rank = np.arange(num_vectors) * NUM_STRIPS // num_vectors
    strips = np.empty(order.shape, np.uint8)
    np.put_along_axis(strips, order, strip_by_rank, axis=1)
    edge_ranks = np.minimum(
        strip_by_rank.searchsorted(np.arange(NUM_STRIPS + 1)), num_vectors - 1
    )
    return np.take_along_axis(projections, order[:, edge_ranks], axis=1), strips


class CollisionCounters:
    """Bit-sliced collision counts for each query and vector, supporting counts up to ``most``."""

    def __init__(self, queries: int, words: int, most: int, threshold: int):
        # Bias the counters so that the top bit is set exactly when the threshold is reached.
        bias = (1 << most.bit_length()) - threshold
        self._digits = np.zeros((most.bit_length() + 1, queries, words), np.uint64)
        self._digits[[bool(bias >> bit & 1) for bit in range(len(self._digits))]] -= 1

    @property
    def frequent(self) -> np.ndarray:
        """One bitmap per query, marking the vectors that have reached the threshold."""
        return self._digits[-1]

    def add(self, bitmaps: np.ndarray) -> None:
        """Accumulate one bitmap per table and query with carry-save adders. Overwrites ``bitmaps``."""
        for digit in self._digits:
            carries = np.empty(((len(bitmaps) + 1) // 2, *digit.shape), np.uint64)
            num_carries = 0
            while num_triples := len(bitmaps) // 3:
                operands = (
                    bitmaps[:num_triples],
                    bitmaps[-2 * num_triples : -num_triples],
                    bitmaps[-num_triples:],
                )
                _carry_save_add(
                    *operands, carries[num_carries : num_carries + num_triples]
                )
                bitmaps = bitmaps[: -2 * num_triples]
                num_carries = num_carries + num_triples
            last_operand = bitmaps[1] if len(bitmaps) == 2 else np.uint64(0)
            _carry_save_add(digit, bitmaps[0], last_operand, carries[num_carries])
            bitmaps = carries

    def keep(self, queries: np.ndarray) -> None:
        self._digits = self._digits[:, queries]


def _carry_save_add(
    total: np.ndarray, second: np.ndarray, third: np.ndarray, carry: np.ndarray
) -> None:
    np.bitwise_and(total, second, out=carry)
    total ^= second
    carry |= np.bitwise_and(total, third, out=second)
    total ^= third


class CollisionSearch:
    """Search a shard using the output of :func:`build_hash_tables`.

    ``verified`` counts the exact comparisons performed.
    """

    def __init__(
        self,
        shard: Vectors,
        edges: np.ndarray,
        strips: np.ndarray,
        k: int,
        miss_rate: float,
    ):
        self._shard, self._k, self.verified = shard, k, 0
        self._tables = np.arange(len(edges))[:, None]
        self._before = np.stack(
            [_pack_bitmaps(strips < strip) for strip in range(NUM_STRIPS + 1)], axis=1
        )
        # Shift each table into a disjoint range so that one binary search covers all tables.
        self._extent = np.abs(edges).max() + 1
        self._shifts = 3 * self._extent * self._tables
        shifted_edges = edges + self._shifts
        self._lows = shifted_edges[:, :-1].ravel()
        self._highs = shifted_edges[:, 1:].ravel()
        # Skip excess duplicates of a vector, since only those with the smallest ids can make the top k.
        self._needless = _pack_bitmaps(shard.earlier_copies() > k)

        # A vector at the search radius falls below the threshold with probability ``miss_rate``.
        tables = len(edges)
        p_collision = math.erf(_HALF_WINDOW / math.sqrt(2))
        count_dist = NormalDist(
            tables * p_collision, math.sqrt(tables * p_collision * (1 - p_collision))
        )
        self._threshold = min(max(math.ceil(count_dist.inv_cdf(miss_rate)), 1), tables)

    def search(self, queries: Vectors, max_radii: np.ndarray) -> list[TopNeighbours]:
        """Widen each query's windows until they cover its top ``k`` or reach its maximum radius.

        A finite maximum means another shard already returned enough neighbours within that radius,
        so the search starts there.
        """
        batch_size = max(_WINDOW_BYTES // self._before[:, 0].nbytes, 1)
        batches = np.split(
            np.arange(len(max_radii)), range(batch_size, len(max_radii), batch_size)
        )
        return [
            top_k
            for batch in batches
            for top_k in self._widened(queries, batch, max_radii[batch])
        ]

    def _widened(
        self, queries: Vectors, active: np.ndarray, max_radii: np.ndarray
    ) -> list[TopNeighbours]:
        results = dict.fromkeys(active, NO_NEIGHBOURS)
        centres = (
            directions(queries.units.shape[1], len(self._tables))
            @ queries.units[active].T
        )
        radii = np.where(
            np.isfinite(max_radii), np.maximum(max_radii, MIN_RADIUS), _RADII[0]
        )
        counters = CollisionCounters(
            len(active), len(self._needless), len(self._tables), self._threshold
        )
        seen = self._needless
        new_collisions = self._windows(centres, radii)
        while len(active):
            counters.add(new_collisions)
            new_candidates = counters.frequent & ~seen
            seen = counters.frequent | seen
            for query_index, bitmap in zip(active, new_candidates):
                results[query_index] = self._verified(
                    bitmap, queries, query_index, results[query_index]
                )
            target_radii = np.minimum(
                max_radii,
                [self._radius_of(results[query_index]) for query_index in active],
            )
            pending = target_radii > radii
            counters.keep(pending)
            active, max_radii, seen, radii = (
                active[pending],
                max_radii[pending],
                seen[pending],
                radii[pending],
            )
            next_radii = np.minimum(
                _RADII[_RADII.searchsorted(radii, "right")], target_radii[pending]
            )
            centres = centres[:, pending]
            new_collisions = self._windows(centres, next_radii) ^ self._windows(
                centres, radii
            )
            radii = next_radii
        return list(results.values())

    def _windows(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return, per table and query, a bitmap of the vectors in strips that overlap the window."""
        low, high = (
            np.clip(centres + offset * radii, -self._extent, self._extent)
            + self._shifts
            for offset in (-_HALF_WINDOW, _HALF_WINDOW)
        )
        prefix_bitmaps = self._before.reshape(-1, self._before.shape[-1])
        in_window = prefix_bitmaps.take(
            self._lows.searchsorted(high, "right") + self._tables, axis=0
        )
        in_window ^= prefix_bitmaps.take(
            self._highs.searchsorted(low) + self._tables, axis=0
        )
        return in_window

    def _verified(
        self,
        bitmap: np.ndarray,
        queries: Vectors,
        query_index: int,
        top_k: TopNeighbours,
    ) -> TopNeighbours:
        rows = np.flatnonzero(np.unpackbits(bitmap.view(np.uint8)).view(bool))
        self.verified += len(rows)
        return (
            self._shard.best(rows, queries, query_index, self._k, top_k)
            if len(rows)
            else top_k
        )

    def _radius_of(self, top_k: TopNeighbours) -> float:
        if len(top_k.rows) < self._k:
            return math.inf
        return math.sqrt(max(2 - 2 * top_k.cosines[-1], 0))


def _pack_bitmaps(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    packed = np.packbits(mask, axis=-1)
    words = np.zeros((*packed.shape[:-1], math.ceil(packed.shape[-1] / 8)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words
