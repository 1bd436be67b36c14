"""Group Parquet files by schema, reading their footers on the executors.

Spark fills missing columns with nulls and detects a type mismatch only when a query reads the
affected file. Files with the same schema are either all valid or all invalid, so only one file per
group needs to be validated.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.operators.facts import union_by_name
from hailstone.sources.scratch import Scratch

INVALID_PARQUET_MESSAGE = "it is not a whole Parquet file"


def scan_file_schemas(
    spark: SparkSession,
    columns_by_folder: Mapping[str, Collection[str]],
    scratch: Scratch,
) -> DataFrame:
    """Return a file count (``files``) and an ``example`` path per ``folder`` and ``layout``.

    The ``layout`` is the physical schema of the requested columns, or ``INVALID_PARQUET_MESSAGE``
    for corrupt files. Executors fetch only the footers. If PyArrow cannot access a file system,
    Spark reads the whole files instead and passes on their footers.
    """

    def load_binary_files(paths: Collection[str]) -> DataFrame:
        return union_by_name(
            spark.read.load(p, "binaryFile").withColumn("folder", F.lit(p))
            for p in paths
        )

    def group_by_layout(files_df: DataFrame) -> DataFrame:
        return (
            files_df.mapInArrow(
                _make_footer_reader(columns_by_folder),
                "folder string, path string, layout string",
            )
            .groupBy("folder", "layout")
            .agg(F.count("*").alias("files"), F.min("path").alias("example"))
        )

    layouts_df = scratch.keep(
        group_by_layout(load_binary_files(columns_by_folder).select("folder", "path"))
    )
    inaccessible_folders = [
        row.folder for row in layouts_df.where(F.isnull("layout")).collect()
    ]
    if not inaccessible_folders:
        return layouts_df
    # A Parquet file ends with the footer, its 4-byte little-endian length, and the magic bytes.
    footer_length = F.concat(
        *[F.substring("content", -offset, 1) for offset in range(5, 9)]
    )
    tail_length = F.least(
        F.conv(F.hex(footer_length), 16, 10).cast("long") + 12, "length"
    ).cast("int")
    footer = F.substring("content", -tail_length, tail_length).alias("footer")
    fallback_df = group_by_layout(
        load_binary_files(inaccessible_folders).select("folder", "path", footer)
    )
    return layouts_df.where(~F.col("folder").isin(inaccessible_folders)).union(
        fallback_df
    )


def _make_footer_reader(columns_by_folder: Mapping[str, Collection[str]]) -> Callable:
    """Build the ``mapInArrow`` function. It is nested so executors need not import this library."""

    def read_layout(folder: str, path: str, footer: bytes | None = None) -> str | None:
        try:
            if footer is None:
                fs, fs_path = FileSystem.from_uri(quote(path, safe=":/@"))
            input_file = (
                fs.open_input_file(fs_path)
                if footer is None
                else pa.BufferReader(footer)
            )
        except (OSError, pa.ArrowException):
            return None
        try:
            with input_file:
                parquet_schema = pq.read_metadata(input_file).schema
        except (OSError, pa.ArrowException):
            return INVALID_PARQUET_MESSAGE
        columns = [
            (
                leaf.path,
                leaf.physical_type,
                leaf.logical_type,
                leaf.max_repetition_level,
            )
            for leaf in parquet_schema
        ]
        columns += [
            segment.split("=")[:1] for segment in path.split("/") if "=" in segment
        ]
        selected_columns = [
            column
            for column in columns
            if column[0].split(".")[0] in columns_by_folder[folder]
        ]
        return "; ".join(" ".join(map(str, column)) for column in selected_columns)

    def add_layout_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts = pa.array(
                [read_layout(**row) for row in batch.to_pylist()], batch["path"].type
            )
            yield batch.select(["folder", "path"]).append_column("layout", layouts)

    return add_layout_column
