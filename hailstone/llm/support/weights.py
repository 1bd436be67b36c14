"""Save and load model weights as one NumPy archive, on any file system that Spark can access."""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from hailstone.sources.files import SharedPath


def save_weights(
    spark: SparkSession, path: str, weights: Mapping[str, ArrayLike]
) -> None:
    """Save the weights in a single write. ``path`` must not already exist."""
    archive = io.BytesIO()
    np.savez_compressed(archive, **weights)
    SharedPath(spark, path).create_bytes(archive.getvalue())


def load_weights(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(SharedPath(spark, path).read_bytes())) as archive:
        return dict(archive)
