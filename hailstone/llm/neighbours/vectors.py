"""Per-task vector storage, exact cosine similarity and random projection directions."""

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class TopNeighbours(NamedTuple):
    """Row indices and cosine similarities of a query's current top neighbours, nearest first."""

    rows: np.ndarray
    cosines: np.ndarray


NO_NEIGHBOURS = TopNeighbours(np.empty(0, np.int64), np.empty(0))


class Vectors:
    """The ``id`` and ``vector`` columns of one task, sorted by id."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("id")
        values = (
            rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self._values = np.ldexp(values.astype(np.float64), -exponents)
        self._norms = np.sqrt((self._values**2).sum(axis=1))
        self.ids = rows["id"].to_numpy()
        self.units = self._values / self._norms[:, None]

    def best(
        self,
        rows: np.ndarray,
        queries: "Vectors",
        query_index: int,
        k: int,
        top_k: TopNeighbours = NO_NEIGHBOURS,
    ) -> TopNeighbours:
        """Merge ``rows`` into a query's ``top_k`` by exact cosine similarity, excluding its own id."""
        rows = rows[self.ids[rows] != queries.ids[query_index]]
        dot_products = (self._values[rows] * queries._values[query_index]).sum(axis=1)
        cosines = np.append(
            top_k.cosines,
            dot_products / (self._norms[rows] * queries._norms[query_index]),
        )
        rows = np.append(top_k.rows, rows)
        nearest = np.lexsort((rows, -cosines))[:k]
        return TopNeighbours(rows[nearest], cosines[nearest])

    def earlier_copies(self) -> np.ndarray:
        """Return, for each row, the number of rows with the same vector and a smaller id."""
        binary_type = pa.binary(self._values[0].nbytes)
        buffer = pa.py_buffer(self._values)
        encoded = pa.Array.from_buffers(
            binary_type, len(self.ids), [None, buffer]
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        duplicate_counts = np.empty(len(order), np.int64)
        duplicate_counts[order] = np.arange(len(order)) - codes[order].searchsorted(
            codes[order]
        )
        return duplicate_counts


@lru_cache(maxsize=8)
def directions(size: int, count: int) -> np.ndarray:
    """Return random directions, scaled so that a unit vector's projection has variance 1.

    Directions are orthogonal within each block, which gives collision counts a lower variance than
    independent directions would.
    """
    rng = np.random.default_rng(0)
    block_size = max(min(size, count), 1)
    samples = [
        rng.standard_normal((size, block_size))
        for _ in range(0, max(count, 1), block_size)
    ]
    bases = [np.linalg.qr(sample)[0].T for sample in samples]
    return np.vstack(bases)[:count] * math.sqrt(size)
