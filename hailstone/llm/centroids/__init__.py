"""K-means over quantized embeddings, using a progressive Walsh-Hadamard nearest-centroid search.

Vectors and centroids are scaled and floored to integers. Sums are therefore exact in any order, so
the clusters do not depend on partitioning or task retries. The vectors are transformed once and
materialized. In each iteration, every task assigns its own vectors (see ``hadamard``) and
pre-aggregates them by cluster. Only those partial sums are shuffled, regardless of cluster size,
and only the centroids are collected to the driver.

A vector is excluded if it is null, has the wrong dimension, or contains a null or non-finite
value. All other rows are used, including duplicates and rows with null ids. Components are clipped
in magnitude to 2^62 divided by the padded width, and a distance or sum of distances that overflows
64 bits is null. If there are fewer vectors than clusters, the number of clusters is reduced to
match. Empty input produces empty output.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.llm.centroids.hadamard import (
    NearestCentroidResult,
    find_nearest_centroids,
    hadamard_transform,
)
from hailstone.llm.support.corpus import Workspace
from hailstone.llm.support.ragged import RaggedArray
from hailstone.llm.support.weights import load_weights, save_weights
from hailstone.llm.support.workers import map_batches

# Approximate limit on the coefficient differences a search holds in memory at once.
_DIFFERENCES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Centroids:
    """Quantized centroids: one integer row of ``points`` per cluster, in units of 1 / ``scale``."""

    points: np.ndarray
    scale: int

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return the ``vec_id``, nearest ``cluster`` and squared ``distance`` of each valid row."""
        return self._assigned(
            self._spectra(_filter_valid_vectors(vectors, self.points.shape[1]))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the centroids to a new file so later vectors can be assigned to these clusters."""
        save_weights(spark, path, {"points": self.points, "scale": self.scale})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        weights = load_weights(spark, path)
        return cls(weights["points"], int(weights["scale"]))

    @property
    def _width(self) -> int:
        """The vector length after zero-padding to a power of two."""
        return 1 << (self.points.shape[1] - 1).bit_length()

    def _integers(self, embeddings: pa.Array) -> np.ndarray:
        values = embeddings.flatten().to_numpy().astype(np.float64)
        limit = 2.0**62 / self._width / self.scale
        scaled = np.floor(np.clip(values, -limit, limit) * self.scale)
        return scaled.astype(np.int64).reshape(-1, self.points.shape[1])

    def _transformed(self, rows: np.ndarray) -> np.ndarray:
        return hadamard_transform(
            np.pad(rows, [(0, 0), (0, self._width - rows.shape[1])])
        )

    def _spectra(self, vectors: DataFrame) -> DataFrame:
        def transform_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for batch in batches:
                coefficients = self._transformed(self._integers(batch["embedding"]))
                offsets = np.arange(len(batch) + 1) * self._width
                yield batch["vec_id"], RaggedArray(
                    coefficients.ravel(), offsets
                ).to_binary()

        return map_batches(vectors, transform_batches, "vec_id long, spectrum binary")

    def _searched(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, NearestCentroidResult]]:
        """Yield the ids, coefficients and nearest centroids for each size-limited batch slice."""
        centroids = self._transformed(self.points)
        rows_per_slice = max(_DIFFERENCES_PER_BATCH // max(centroids.size, 1), 1)
        for batch in batches if len(centroids) else ():
            for start in range(0, len(batch), rows_per_slice):
                chunk = batch.slice(start, rows_per_slice)
                coefficients = RaggedArray.of_bytes(
                    chunk["spectrum"], np.int64
                ).values.reshape(len(chunk), -1)
                yield chunk["vec_id"], coefficients, find_nearest_centroids(
                    coefficients, centroids
                )

    def _assigned(self, spectra: DataFrame) -> DataFrame:
        def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for ids, _, nearest in self._searched(batches):
                overflow_mask = nearest.distances >= 2**63
                distances = np.where(overflow_mask, 0, nearest.distances).astype(
                    np.int64
                )
                yield ids, nearest.clusters, pa.array(distances, mask=overflow_mask)

        return map_batches(
            spectra, assign_batches, "vec_id long, cluster int, distance long"
        )

    def _moved(self, spectra: DataFrame) -> Self:
        """Return the centroids after one k-means iteration. Empty clusters keep their centroid."""
        num_clusters = len(self.points)
        width = self._width

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Sequence]:
            # One row per cluster: the coefficient sums, followed by the member count.
            sums = np.zeros((num_clusters, width + 1), object)
            for _, coefficients, nearest in self._searched(batches):
                fits_int64 = int(np.abs(coefficients).max()) * len(coefficients) < 2**63
                for cluster in np.unique(nearest.clusters):
                    members = coefficients[nearest.clusters == cluster]
                    total = members.sum(
                        axis=0, dtype=np.int64 if fits_int64 else object
                    )
                    sums[cluster] += np.array([*total.tolist(), len(members)], object)
            flat_indices = np.flatnonzero(sums)
            yield flat_indices, pa.array(
                map(Decimal, sums.flat[flat_indices]), pa.decimal128(38, 0)
            )

        partial_sums = map_batches(
            spectra, compute_partial_sums, "cell long, total decimal(38, 0)"
        )
        sums = np.zeros((num_clusters, width + 1), object)
        for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
            sums.flat[flat_index] = int(total)
        non_empty = np.flatnonzero(sums[:, width])
        points = self.points.copy()
        means = hadamard_transform(sums[non_empty, :width]) // (
            width * sums[non_empty, width:]
        )
        points[non_empty] = means[:, : points.shape[1]]
        return replace(self, points=points)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    dimensions: int,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
) -> tuple[Centroids, DataFrame]:
    """Fit k-means to ``vec_id`` and ``embedding`` rows; return the centroids and assignments.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash
    order with null ids last. Distance ties go to the lowest cluster index. Iteration stops early
    once the centroids have converged, since further rounds would not change them.
    """
    if clusters < 1 or dimensions < 1:
        raise ValueError("there must be at least one cluster and one dimension")
    valid_vectors = _filter_valid_vectors(vectors, dimensions)
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    hash_ordered = valid_vectors.withColumn("draw", sample_key).orderBy(
        F.asc_nulls_last("draw"), "embedding"
    )
    initial_embeddings = (
        hash_ordered.limit(clusters).toArrow()["embedding"].combine_chunks()
    )
    centroids = Centroids(np.empty((0, dimensions), np.int64), scale)
    centroids = replace(centroids, points=centroids._integers(initial_embeddings))
    with Workspace(vectors.sparkSession) as workspace:
        spectra = workspace.keep(centroids._spectra(valid_vectors))
        for _ in range(rounds):
            previous, centroids = centroids, centroids._moved(spectra)
            if np.array_equal(previous.points, centroids.points):
                break
        return centroids, workspace.result(centroids._assigned(spectra), "clusters")


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    all_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.where(
        (F.array_size("embedding") == dimensions) & all_finite
    )
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding")
