"""Compute exact row, null and distinct counts for many columns in one query."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StructType,
    TimestampNTZType,
)

from hailstone.functions.clock import epoch_micros
from hailstone.functions.values import fill_nulls_with_zero
from hailstone.operators.facts import union_by_name
from hailstone.sources.literal import create_literal_df


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``distinct_count`` for every column of ``tables``.

    Results are keyed by ``table_name`` and ``column_name``, and struct fields are profiled as
    separate columns. All columns share the same two shuffles. Integers are packed into bitmaps of
    64 consecutive values, so a column of dense ids shuffles very little data.
    """
    column_labels, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        encoded_cols = []
        for column_name, data_type in _iter_leaf_fields(df.schema):
            encoded_cols.append(
                _encode_value(len(column_labels), F.col(column_name), data_type)
            )
            column_labels.append((len(column_labels), table_name, column_name))
        unpivoted_dfs.append(df.select(F.inline(F.array(*encoded_cols))))
    counts_df = (
        union_by_name(unpivoted_dfs)
        .groupBy("column", "text", F.shiftright("number", 6).alias("word"))
        .agg(
            F.count("*").alias("rows"),
            F.expr("bit_or(shiftleft(1L, number & 63)) AS bits"),
        )
        .groupBy("column")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.isnull("word"), F.col("rows"))).alias("null_count"),
            F.sum(F.bit_count("bits")).alias("distinct_count"),
        )
    )
    label_schema = "column int, table_name string, column_name string"
    measures = fill_nulls_with_zero("row_count", "null_count", "distinct_count")
    profile_df = create_literal_df(
        counts_df.sparkSession, column_labels, label_schema
    ).join(counts_df, "column", "left")
    return profile_df.select("table_name", "column_name", *measures)


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field.dataType


def _encode_value(column_index: int, value: Column, data_type: DataType) -> Column:
    """Encode a value as a ``number`` (null only for null input) plus ``text`` where needed."""
    text = F.lit(None).cast("string")
    if isinstance(data_type, IntegralType):
        number = value.cast("long")
    elif isinstance(data_type, TimestampNTZType):
        number = epoch_micros(value)
    else:
        number = F.when(value.isNotNull(), 0).cast("long")
        # Adding zero normalizes -0.0 to 0.0.
        text = (value + 0.0 if isinstance(data_type, DoubleType) else value).cast(
            "string"
        )
    return F.struct(
        F.lit(column_index).alias("column"), number.alias("number"), text.alias("text")
    )
