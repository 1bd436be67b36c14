"""Partition the vector space into cells so that a query probes only the shards within its radius."""

import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hailstone.llm.neighbours.vectors import Vectors, directions
from hailstone.llm.support.ragged import RaggedArray
from hailstone.llm.support.workers import map_batches

# Maximum fraction of the vectors at a query's radius that fall in cells it does not probe.
_CELL_MISS_RATE = 0.02

_CELLS_PER_BATCH = 1 << 20


def add_probe_cells(df: DataFrame, depth: int) -> DataFrame:
    """Add a ``cells`` column listing the cells within each row's ``radius``.

    ``df`` must have ``id``, ``size``, ``vector`` and ``radius`` columns.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for size in batch["size"].unique():
                same_size_rows = (
                    pa.table(batch).filter(pc.field("size") == size).sort_by("id")
                )
                for chunk in same_size_rows.to_batches(
                    max(_CELLS_PER_BATCH >> depth, 1)
                ):
                    unit_vectors = Vectors(pa.table(chunk)).units
                    radii = chunk["radius"].to_numpy()
                    yield *chunk.columns, find_probe_cells(
                        unit_vectors, radii, depth
                    ).to_lists()

    schema = StructType([*df.schema, *StructType.fromDDL("cells array<long>")])
    return map_batches(df, process_batches, schema)


def find_probe_cells(
    unit_vectors: np.ndarray, radii: np.ndarray, depth: int
) -> RaggedArray:
    """Return each vector's own cell and the cells likely to contain a neighbour within its radius.

    A cell id is the sign bits of ``depth`` projections. To reach another cell, an offset must move
    some of those projections to zero. The offset's squared projections sum to the squared distance
    times a chi-square variable.
    """
    row_indices = np.arange(len(unit_vectors))
    cells = np.zeros(len(unit_vectors), np.int64)
    budget = radii**2 * _chi_square_quantile(max(depth, 1), 1 - _CELL_MISS_RATE)
    for projections in directions(unit_vectors.shape[1], depth) @ unit_vectors.T:
        margins = projections[row_indices]
        cells = cells << 1 | (margins > 0)
        can_flip = margins**2 < budget
        row_indices = np.append(row_indices, row_indices[can_flip])
        cells = np.append(cells, cells[can_flip] ^ 1)
        budget = np.append(budget, (budget - margins**2)[can_flip])
    order = np.argsort(row_indices, kind="stable")
    return RaggedArray(
        cells[order], row_indices[order].searchsorted(np.arange(len(unit_vectors) + 1))
    )


def _chi_square_quantile(degrees_of_freedom: int, probability: float) -> float:
    """Return the chi-square quantile, using the Wilson-Hilferty approximation (1931)."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3
    )
