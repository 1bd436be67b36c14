"""Scalable prefix sums and previous-value lookups over a global row ordering.

Rows are range-partitioned into roughly equal ranges, and each range combines a local window with
an aggregate of the preceding ranges. Only these aggregates, one per shuffle partition, are
processed in a single task and broadcast. The ranges are materialized because Spark resamples their
boundaries in every job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hailstone.sources.scratch import Scratch

RANGE_ID_COLUMN = "_range"


def with_range_id(
    df: DataFrame, order_cols: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Range-partition the rows and add ``RANGE_ID_COLUMN``. ``order_cols`` must have no ties."""
    return scratch.keep(
        df.repartitionByRange(*order_cols).withColumn(
            RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_cols: Sequence[str],
    amount: Column,
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add the sum of ``amount`` over all preceding rows. ``order_cols`` must have no ties."""
    ranged_df = with_range_id(df, order_cols, scratch)
    totals_df = ranged_df.groupBy(RANGE_ID_COLUMN).agg(F.sum(amount).alias("_total"))
    range_offset = F.sum("_total").over(Window.orderBy(RANGE_ID_COLUMN)) - F.col(
        "_total"
    )
    local_sum = (
        F.sum(amount).over(Window.partitionBy(RANGE_ID_COLUMN).orderBy(*order_cols))
        - amount
    )
    joined_df = ranged_df.join(
        F.broadcast(totals_df.select(RANGE_ID_COLUMN, range_offset.alias("_earlier"))),
        RANGE_ID_COLUMN,
    )
    return joined_df.select(
        *df.columns, (F.col("_earlier") + local_sum).alias(output_col)
    )


def with_previous_non_null(
    ranged_df: DataFrame, order_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the previous non-null ``value`` to each row of a :func:`with_range_id` result."""

    def previous_non_null(column: Column, window: WindowSpec) -> Column:
        return F.last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    last_value = F.max_by(value, F.when(value.isNotNull(), F.struct(*order_cols)))
    last_values_df = ranged_df.groupBy(RANGE_ID_COLUMN).agg(last_value.alias("_last"))
    carried_value = previous_non_null(F.col("_last"), Window.orderBy(RANGE_ID_COLUMN))
    local_value = previous_non_null(
        value, Window.partitionBy(RANGE_ID_COLUMN).orderBy(*order_cols)
    )
    joined_df = ranged_df.join(
        F.broadcast(
            last_values_df.select(RANGE_ID_COLUMN, carried_value.alias("_earlier"))
        ),
        RANGE_ID_COLUMN,
    )
    return joined_df.select(
        *ranged_df.columns, F.coalesce(local_value, "_earlier").alias(output_col)
    )
