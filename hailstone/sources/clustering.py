"""Cluster rows by key to enable data skipping in Parquet table lookups."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.sources.id_ranges import IdBucket, IdRanges

DAY_COLUMN = "_day"


def cluster_by_range(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``key_columns``. List the most selective lookup column first."""
    return df.repartitionByRange(*key_columns).sortWithinPartitions(*key_columns)


def with_day(df: DataFrame, column: str) -> DataFrame:
    """Add the date of ``column`` if it is ``timestamp_ntz``, which Spark cannot use to skip data."""
    is_timestamp_ntz = dict(df.dtypes)[column] == "timestamp_ntz"
    return (
        df.withColumn(DAY_COLUMN, F.col(column).cast("date"))
        if is_timestamp_ntz
        else df
    )


def build_bounds_filter(keys_df: DataFrame) -> Column:
    """Build a scan filter requiring each column to be null or within its min/max in ``keys_df``.

    Date columns have low cardinality and get multiple ranges, so that one late-arriving row does
    not force a scan of every period since.
    """

    def aggregate_bounds(name: str, data_type: str) -> Column:
        if data_type == "date":
            return F.collect_set(F.unix_date(name))
        # Collect the bounds as strings to avoid time zone conversion.
        return F.array(F.min(name), F.max(name)).cast("array<string>")

    def build_predicate(name: str, data_type: str, values: list) -> Column:
        if data_type == "date":
            day_ranges = IdRanges.of_cells(
                [IdBucket(day, day, 1) for day in sorted(values)]
            ).ranges
            ranges = [
                [F.date_from_unix_date(F.lit(day)) for day in bounds]
                for bounds in day_ranges
            ]
        else:
            ranges = [[F.lit(bound).cast(data_type) for bound in values]]
        return reduce(
            operator.or_,
            [F.col(name).between(*bounds) for bounds in ranges],
            F.isnull(name),
        )

    bounds_row = keys_df.agg(
        *[aggregate_bounds(*field) for field in keys_df.dtypes]
    ).first()
    predicates = [
        build_predicate(*field, values)
        for field, values in zip(keys_df.dtypes, bounds_row, strict=True)
    ]
    return reduce(operator.and_, predicates)
