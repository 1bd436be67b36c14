"""Exact nearest-centroid search on Walsh-Hadamard coefficients.

The transform uses only addition and subtraction, and scales every squared distance by the number
of components. The squared differences over any subset of coefficients therefore give a lower bound
on the distance, as used by Hel-Or and Hel-Or in "Real-Time Pattern Matching Using Projection
Kernels" (2005). All arithmetic is on integers.
"""

from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class NearestCentroidResult(NamedTuple):
    """Each vector's nearest centroid and squared distance, plus the total coefficients compared."""

    clusters: np.ndarray
    distances: np.ndarray
    compared: int


def hadamard_transform(rows: np.ndarray) -> np.ndarray:
    """Return each row's Walsh-Hadamard coefficients in sequency order (coarse to fine).

    Applying the transform twice multiplies the input by its width.
    """
    return _apply_butterflies(rows)[:, _sequency_order(rows.shape[1])]


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> NearestCentroidResult:
    """Find each vector's nearest centroid. Both inputs must already be transformed.

    The coarsest coefficients select an initial candidate, whose full distance is the upper bound.
    The other centroids accumulate progressively finer coefficients and are pruned as soon as their
    partial distance strictly exceeds that bound. Any that remain have been compared on all
    coefficients. Ties go to the lowest centroid index.
    """
    num_vectors, width = vectors.shape
    vectors, centroids = _widen_to_avoid_overflow(vectors, centroids)
    band_edges = sorted(
        {0, *(max(width * eighths // 8, 1) for eighths in (1, 2, 4, 6, 7, 8))}
    )

    def sum_squared_diffs(
        vector_idx: np.ndarray, centroid_idx: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        differences = (
            vectors[vector_idx, start:stop] - centroids[centroid_idx, start:stop]
        )
        return (differences * differences).sum(axis=1)

    all_vector_idx = np.arange(num_vectors)
    vector_idx, centroid_idx = np.divmod(
        np.arange(num_vectors * len(centroids)), len(centroids)
    )
    partial_sums = sum_squared_diffs(vector_idx, centroid_idx, 0, band_edges[1])
    initial_best = partial_sums.reshape(num_vectors, len(centroids)).argmin(axis=1)
    active = centroid_idx != initial_best[vector_idx]
    upper_bounds = partial_sums[~active] + sum_squared_diffs(
        all_vector_idx, initial_best, band_edges[1], width
    )
    num_compared = len(vector_idx) * band_edges[1] + num_vectors * (
        width - band_edges[1]
    )
    for start, stop in pairwise(band_edges[1:]):
        active &= partial_sums <= upper_bounds[vector_idx]
        vector_idx, centroid_idx, partial_sums, active = (
            vector_idx[active],
            centroid_idx[active],
            partial_sums[active],
            active[active],
        )
        partial_sums += sum_squared_diffs(vector_idx, centroid_idx, start, stop)
        num_compared += len(vector_idx) * (stop - start)

    distances = np.repeat(upper_bounds[:, None] + 1, len(centroids), axis=1)
    distances[vector_idx, centroid_idx] = partial_sums
    distances[all_vector_idx, initial_best] = upper_bounds
    return NearestCentroidResult(
        distances.argmin(axis=1), distances.min(axis=1) // width, num_compared
    )


def _widen_to_avoid_overflow(
    vectors: np.ndarray, centroids: np.ndarray
) -> list[np.ndarray]:
    """Cast both arrays to arbitrary-precision integers if a sum of squares could overflow int64."""
    max_difference = sum(
        int(np.abs(array).max(initial=0)) for array in (vectors, centroids)
    )
    dtype = np.int64 if max_difference**2 * vectors.shape[1] < 2**63 - 1 else object
    return [array.astype(dtype, copy=False) for array in (vectors, centroids)]


def _apply_butterflies(rows: np.ndarray) -> np.ndarray:
    num_rows, width = rows.shape
    columns = rows.T
    for level in range(width.bit_length() - 1):
        first, second = columns.reshape(
            1 << level, 2, width >> level + 1, num_rows
        ).swapaxes(0, 1)
        columns = np.stack([first + second, first - second], axis=1)
    return columns.reshape(width, num_rows).T


@cache
def _sequency_order(width: int) -> np.ndarray:
    basis = _apply_butterflies(np.eye(width, dtype=np.int8))
    return np.argsort((basis[1:] != basis[:-1]).sum(axis=0))
