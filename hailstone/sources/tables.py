"""Resolve input tables on a search path and read them with their declared schemas."""

import copy
import json
import os
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from functools import lru_cache, reduce
from itertools import islice
from typing import NamedTuple, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hailstone.sources.files import FileVersion, SharedPath
from hailstone.sources.footers import INVALID_PARQUET_MESSAGE, scan_file_schemas
from hailstone.sources.schemas import (
    SCHEMAS,
    SchemaError,
    check_schema,
    format_schema_error,
    find_schema_problems,
)
from hailstone.sources.scratch import Scratch
from hailstone.sources.stored import StoredTable

FILES_PER_BATCH_SETTING = "spark.hailstone.filesPerBatch"

_MAX_REPORTED_ERRORS = 20


class TableNotFoundError(FileNotFoundError):
    """Raised when no location on the search path contains the table."""


class ResolvedTable(NamedTuple):
    """The search path entry that contains a table, and the table's paths or qualified name."""

    location: str
    paths: list[str]


class RideTables:
    """The ten input tables, loaded lazily and accessed by name, as in ``tables["request"]``.

    Each table is read entirely from the first location in ``search_path`` that contains it, even if
    it is empty there. It is looked up as ``<name>.parquet`` or ``<name>`` and may be a Parquet file,
    a Parquet directory, or a transactional table such as the ingest job writes. ``frames`` take
    precedence over the search path and can supply tables from any other Spark source.
    """

    def __init__(
        self,
        spark: SparkSession,
        search_path: Sequence[str | os.PathLike] = (),
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = self._checking_session = spark
        self.search_path = [os.fspath(location) for location in search_path]
        self.assembled_rides: DataFrame | None = None
        self._given = set(frames or ())
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            check_schema(name, df.schema)
            self._frames[name] = _select_declared_columns(name, df)

    def __getitem__(self, name: str) -> DataFrame:
        self._open(name)
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        with suppress(TableNotFoundError):
            self._open(name)
        return name in self._frames

    def comes_first(self, name: str) -> bool:
        """Return whether a table is in ``frames`` or, if none were given, in the first location."""
        if self._given:
            return name in self._given
        return name in self and self.locate(name).location == self.search_path[0]

    def open_all(self) -> Self:
        """Open all ten tables and validate every file, so that long-running jobs fail fast."""
        for name in SCHEMAS:
            self._open(name)
        self.check_files()
        return self

    def check_files(self, names: Iterable[str] = SCHEMAS) -> None:
        """Raise :class:`SchemaError` listing files that do not match their declared schema.

        Opening a table validates only one of its files. This reads every footer on the executors.
        """
        table_by_folder = {
            folder: name
            for name in names
            if name not in self._given
            for folder in self._parquet_folders(name)
        }

        def get_schema_error(row: Row) -> str | None:
            name = table_by_folder[row.folder]
            problems = [INVALID_PARQUET_MESSAGE]
            if row.layout != INVALID_PARQUET_MESSAGE:
                reader = self.spark.read.option("basePath", row.folder)
                problems = find_schema_problems(
                    name, reader.parquet(row.example).schema
                )
            file_summary = row.example + (
                f" and {row.files - 1} more" if row.files > 1 else ""
            )
            return (
                format_schema_error(name, problems, file_summary) if problems else None
            )

        if table_by_folder:
            with Scratch(self.spark) as scratch:
                columns_by_folder = {
                    folder: SCHEMAS[name].names
                    for folder, name in table_by_folder.items()
                }
                layouts = scan_file_schemas(
                    self.spark, columns_by_folder, scratch
                ).toLocalIterator()
                if errors := sorted(
                    islice(
                        filter(None, map(get_schema_error, layouts)),
                        _MAX_REPORTED_ERRORS,
                    )
                ):
                    raise SchemaError("\n".join(errors))

    def with_assembled_rides(self, rides_df: DataFrame) -> Self:
        """Return a copy that provides ``rides_df``, the pre-joined stage tables, to queries."""
        tables = copy.copy(self)
        tables.assembled_rides = rides_df
        return tables

    def in_session(self, spark: SparkSession) -> Self:
        """Return a copy that uses the settings of ``spark``, a clone of the original session."""

        def bind_to_session(df: DataFrame) -> DataFrame:
            # A union inherits the session of its left operand.
            return (
                spark.range(0)
                .limit(0)
                .select()
                .unionByName(df, allowMissingColumns=True)
            )

        tables = copy.copy(self)
        tables.spark = spark
        tables._frames = {
            name: bind_to_session(self._frames[name]) for name in self._given
        }
        if self.assembled_rides is not None:
            tables.assembled_rides = bind_to_session(self.assembled_rides)
        return tables

    def fingerprint(self, names: Iterable[str] = SCHEMAS) -> str:
        """Return a hash that changes when a file of these tables is added, removed or rewritten.

        Tables passed as DataFrames have no files to track and are always treated as changed.
        """
        if self._given:
            return uuid.uuid4().hex
        paths = [path for name in names for path in self.locate(name).paths]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        file_hash = F.xxhash64("path", "length", "modificationTime")
        return str(files_df.agg(F.bit_xor(file_hash)).first()[0])

    def locate(self, name: str) -> ResolvedTable:
        """Resolve a table and validate its schema without reading any rows."""
        for location in self.search_path:
            for entry in (f"{name}.parquet", name):
                if paths := self._content(f"{location.rstrip('/')}/{entry}"):
                    self._check(name, paths[0])
                    return ResolvedTable(location, paths)
        raise TableNotFoundError(f"table '{name}' is in none of {self.search_path}")

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        (path,) = self.locate(name).paths
        if not SharedPath(self.spark, path).is_folder():
            # The streaming file source accepts a single file only as a glob pattern.
            folder, _, file = path.rpartition("/")
            path = f"{folder}/{{{file}}}"
        return _select_declared_columns(
            name, self._stream_reader().schema(SCHEMAS[name]).parquet(path)
        )

    def _stream_reader(self) -> DataStreamReader:
        # By default, Spark ignores files more than a week older than the newest file.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch := self.spark.conf.get(FILES_PER_BATCH_SETTING, None):
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader

    def _content(self, path: str) -> list[str]:
        if not SharedPath(self.spark, path).exists():
            return []
        table = StoredTable(self.spark, path)
        if not table.begun():
            return [path]
        return table.folders() if table.exists() else []

    def _parquet_folders(self, name: str) -> list[str]:
        return [
            p for p in self.locate(name).paths if SharedPath(self.spark, p).is_folder()
        ]

    def _open(self, name: str) -> None:
        if name not in self._frames:
            self._frames[name] = _select_declared_columns(name, self._read(name))

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(*self.locate(name).paths)

    def _check(self, name: str, path: str) -> None:
        table_path = SharedPath(self.spark, path)
        file = table_path.first_data_file()
        if file:
            folder = path if table_path.is_folder() else None
            schema = _read_file_schema(self._checking_session, file, folder)
            check_schema(name, schema, folder and file.path)


class CatalogTables(RideTables):
    """Input tables whose ``search_path`` lists namespaces in the session's catalog."""

    def locate(self, name: str) -> ResolvedTable:
        for namespace in self.search_path:
            qualified_name = f"{namespace}.{name}"
            if self.spark.catalog.tableExists(qualified_name):
                self.spark.catalog.refreshTable(qualified_name)
                check_schema(name, self.spark.table(qualified_name).schema)
                return ResolvedTable(namespace, [qualified_name])
        raise TableNotFoundError(f"table '{name}' is in none of {self.search_path}")

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream. If its format cannot stream, Spark raises an error naming it."""
        return _select_declared_columns(
            name, self._stream_reader().table(*self.locate(name).paths)
        )

    def fingerprint(self, names: Iterable[str] = SCHEMAS) -> str:
        """Return a checksum of each table's file metadata, or of its rows if it is not file-based."""

        def compute_hashes(name: str) -> DataFrame:
            df = self._read(name)
            with suppress(AnalysisException):
                metadata = df.metadataColumn("_metadata")
                df = df.select(
                    metadata.file_path,
                    metadata.file_size,
                    metadata.file_modification_time,
                )
            return df.select(
                F.xxhash64(F.lit(name), "*").cast("decimal(38, 0)").alias("hash")
            )

        return str(
            reduce(DataFrame.union, map(compute_hashes, names))
            .agg(F.sum("hash"))
            .first()[0]
        )

    def _parquet_folders(self, name: str) -> list[str]:
        (table,) = self.locate(name).paths
        details = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )
        return (
            [details["location"]]
            if details.get("provider", "").lower() == "parquet"
            else []
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.table(*self.locate(name).paths)


def _select_declared_columns(name: str, df: DataFrame) -> DataFrame:
    declared_columns = SCHEMAS[name].names
    return df if df.columns == declared_columns else df.select(*declared_columns)


@lru_cache(maxsize=256)
def _read_file_schema(
    spark: SparkSession, file: FileVersion, folder: str | None
) -> StructType:
    """Return a file's schema, including partition columns discovered under ``folder``."""
    reader = spark.read.option("basePath", folder) if folder else spark.read
    return reader.parquet(file.path).schema


Source = str | os.PathLike | Sequence[str | os.PathLike] | RideTables


def load_tables(spark: SparkSession, source: Source) -> RideTables:
    """Load tables from a location or search path. A :class:`RideTables` is returned unchanged."""
    if isinstance(source, RideTables):
        return source
    return RideTables(
        spark, [source] if isinstance(source, str | os.PathLike) else source
    )


def tables_in_catalog(spark: SparkSession, namespaces: Sequence[str]) -> RideTables:
    """Lazily load each table from the first of the catalog ``namespaces`` that contains it."""
    return CatalogTables(spark, namespaces)


def table_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the resolved search path location and row count of each table."""
    tables = load_tables(spark, source)
    summary_dfs = (
        tables[name].select(
            F.lit(name).alias("table_name"),
            F.lit(tables.locate(name).location).alias("found_in"),
            F.count("*").alias("row_count"),
        )
        for name in SCHEMAS
    )
    return reduce(DataFrame.union, summary_dfs)
