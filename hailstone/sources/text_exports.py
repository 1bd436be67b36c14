"""Read CSV database exports losslessly.

Files are UTF-8 with a header row. An unquoted empty field is null, and ``""`` is an empty string.
Booleans are ``t`` and ``f``, and a point is ``(lon,lat)`` with null coordinates left blank. Each
file may have its own column order, extra columns, and either LF or CRLF line endings.

Quoted fields can contain newlines, so files are not splittable: export large tables as many files.
"""

import csv
import uuid
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from hailstone.operators.facts import union_by_name
from hailstone.sources.files import SharedPath, literal_path
from hailstone.sources.schemas import SCHEMAS
from hailstone.sources.tables import TableNotFoundError

_COORDINATE_PATTERN = r"(?:[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|Infinity)|NaN)?"

# Header reads are latency-bound on object stores, so run them concurrently.
_MAX_CONCURRENT_HEADER_READS = 16


class CsvExport:
    """A table's ``<name>.csv`` file or ``<name>`` directory, from the first location with either."""

    def __init__(self, spark: SparkSession, locations: Sequence[str], name: str):
        entries = (f"{name}.csv", name)
        paths = (
            f"{folder.rstrip('/')}/{entry}" for folder in locations for entry in entries
        )
        self._path = next(
            (path for path in paths if SharedPath(spark, path).exists()), None
        )
        if self._path is None:
            raise TableNotFoundError(f"table '{name}' is in none of {list(locations)}")
        self._spark, self._declared = spark, SCHEMAS[name]
        self._files_by_header = self._read_headers()

    def rejected_files(self) -> list[tuple[str, str]]:
        """Return the path and missing column names of each file that lacks declared columns."""
        return [
            (file, ", ".join(missing_columns))
            for header, files in self._files_by_header.items()
            if (missing_columns := self._missing(header))
            for file in files
        ]

    def rows(self) -> DataFrame:
        """Return the typed rows of all files with a valid header.

        Rows with an unparseable value or the wrong number of fields also carry the source ``file``,
        the rejection ``reason`` and the raw ``record``. These columns are null for valid rows.
        """
        valid_headers = [
            header for header in self._files_by_header if not self._missing(header)
        ]
        columns = [*self._declared.names, "_bad", "file"]
        null_columns = [F.lit(None).cast("string").alias(name) for name in columns]
        raw_df = union_by_name(
            [
                *map(self._texts, valid_headers),
                self._spark.range(0).select(*null_columns),
            ]
        )
        typed_columns, reasons = [], []
        for field in self._declared:
            raw_value = F.col(field.name)
            parsed_value = parse_strict(F.col(field.name), field.dataType)
            reason = f"{field.name} is not a {field.dataType.simpleString()}"
            typed_columns.append(parsed_value.alias(field.name))
            reasons.append(
                F.when(raw_value.isNotNull() & parsed_value.isNull(), reason)
            )
        reason = F.when(F.isnotnull("_bad"), "wrong number of fields").otherwise(
            F.nullif(F.concat_ws("; ", *reasons), F.lit(""))
        )
        record = F.coalesce("_bad", F.to_json(F.struct(*self._declared.names)))
        is_rejected = F.isnotnull("reason")
        return raw_df.withColumn("reason", reason).select(
            *typed_columns,
            F.when(is_rejected, F.col("file")).alias("file"),
            "reason",
            F.when(is_rejected, record).alias("record"),
        )

    def _read_headers(self) -> dict[str, list[str]]:
        """Group files by header line. Like Spark, this keeps every file path in driver memory."""
        input_files = sorted(self._spark.read.text(self._path).inputFiles())
        files_by_header = defaultdict(list)
        for file, header in zip(
            input_files, _read_header_lines(self._spark, input_files)
        ):
            files_by_header[header].append(file)
        return files_by_header

    def _missing(self, header: str) -> list[str]:
        return [
            name for name in self._declared.names if name not in _parse_header(header)
        ]

    def _texts(self, header: str) -> DataFrame:
        """Read declared columns as strings from files with this header; corrupt records go in ``_bad``."""
        header_columns = _parse_header(header)
        reader = self._spark.read.options(
            header=True,
            multiLine=True,
            escape='"',
            lineSep="\r\n" if header.endswith("\r") else "\n",
            # Spark distinguishes empty strings from nulls only with a sentinel that never occurs.
            nullValue=uuid.uuid4().hex,
            columnNameOfCorruptRecord="_bad",
        )
        fields = [f"field_{index}" for index in range(len(header_columns))]
        schema = ", ".join(f"{name} string" for name in [*fields, "_bad"])
        df = reader.csv(list(map(literal_path, self._files_by_header[header])), schema)
        declared_columns = [
            F.col(fields[header_columns.index(name)]).alias(name)
            for name in self._declared.names
        ]
        return df.select(
            *declared_columns, "_bad", F.col("_metadata.file_path").alias("file")
        )


def parse_strict(raw_value: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null where a cast would fail, round or coerce."""
    match data_type:
        case StringType():
            return raw_value
        case BooleanType():
            pattern = "[tf]"
        case IntegralType():
            pattern = r"[+-]?\d+"
        case DecimalType(scale=scale):
            pattern = rf"[+-]?(?=\.?\d)\d*(?:\.\d{{0,{scale}}}0*)?"
        case TimestampNTZType():
            pattern = r"[+-]?\d{4,}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6}0*)?"
        case StructType():
            coordinates = F.split(
                F.substr(raw_value, F.lit(2), F.length(raw_value) - 2), ","
            )
            axes = enumerate(data_type.names)
            point = [
                F.get(coordinates, index).try_cast("double").alias(axis)
                for index, axis in axes
            ]
            return F.when(
                raw_value.rlike(rf"^\({_COORDINATE_PATTERN},{_COORDINATE_PATTERN}\)\z"),
                F.struct(*point),
            )
        case _:
            raise TypeError(f"exports have no form for {data_type.simpleString()}")
    return F.when(raw_value.rlike(rf"^{pattern}\z"), raw_value.try_cast(data_type))


def _read_header_lines(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Return each file's text up to the first line feed, decompressing it as a Spark scan would.

    A scan cannot stop early in each file, so the files are opened directly.
    """
    hadoop = spark._jvm.org.apache.hadoop
    as_uri = spark._jvm.java.net.URI
    new_path = hadoop.fs.Path
    new_text = hadoop.io.Text
    new_reader = hadoop.util.LineReader
    open_file = (
        spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def read_first_line(uri: str) -> str:
        line = new_text()
        with closing(open_file(hadoop_conf, new_path(as_uri(uri)))) as stream:
            new_reader(stream, b"\n").readLine(line)
        return bytes(line.copyBytes()).decode("utf-8-sig", "replace")

    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        return list(pool.map(read_first_line, uris))


def _parse_header(header: str) -> list[str]:
    return next(csv.reader(header.splitlines()[:1]), [])
