"""Run vectorized Python functions over the texts of a DataFrame."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import hailstone
from hailstone.llm.support.ragged import RaggedArray
from hailstone.sources.files import SharedPath
from hailstone.sources.scratch import shared_folder

# Intermediate arrays are many times larger than the text, and are fastest when they fit in CPU cache.
SLICE_BYTES = 1 << 20

_SHIP_LOCK = threading.Lock()
_SHIPPED_APPLICATIONS: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they can import it without installing it."""
    spark_context = spark.sparkContext
    with _SHIP_LOCK:
        if spark_context.applicationId not in _SHIPPED_APPLICATIONS:
            path = f"{shared_folder(spark)}/hailstone-{uuid.uuid4().hex}.zip"
            SharedPath(spark, path).create_bytes(_build_library_archive())
            spark_context.addPyFile(SharedPath(spark, path).uri())
            _SHIPPED_APPLICATIONS.add(spark_context.applicationId)


def _build_library_archive() -> bytes:
    package_dir = Path(hailstone.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``text``. A longer text gets its own slice."""
    for batch in batches:
        offsets = RaggedArray.of_bytes(batch["text"]).offsets
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields plain columns, which are cast to ``schema``."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                arrow_schema
            )

    return df.mapInArrow(apply_and_cast, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the non-null ``text`` column with the ``output_ddl`` columns computed by ``func``.

    ``func`` receives a slice of texts and returns one array of the same length per output column.
    """
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield [*batch.drop_columns("text").columns, *func(batch["text"])]

    return map_batches(df, apply_to_slices, schema)
