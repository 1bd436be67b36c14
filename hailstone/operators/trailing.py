"""Trailing-window sums for point-in-time correct features."""

from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions.clock import epoch_micros, to_micros
from hailstone.operators.timeline import ExplodedTimeline

# Each row emits a lookup event, a window entry event and a window exit event.
EVENTS_PER_ROW = 3


class TrailingColumns(NamedTuple):
    """Column names for a row's id, as-of time (``asked``) and event time (``happened``)."""

    id: str
    asked: str
    happened: str


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    columns: TrailingColumns,
    measures: Mapping[str, Column],
    lookback: timedelta,
    hot_keys: Collection,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the named trailing sums of ``measures`` over the other rows with the same ``keys``.

    A row's window covers event times strictly before its as-of time, by at most ``lookback``. Rows
    with a null event time contribute to no window, and an empty window sums to zero. Rows whose
    first key is null belong to no group and get null sums.

    A row's measures are added to a running sum at its event time and subtracted after ``lookback``.
    This costs three events per row regardless of window size, and ``hot_keys`` are sorted in
    slices. Rows with other keys are shuffled once, into ``num_partitions`` partitions.
    """
    as_of_time = epoch_micros(columns.asked)
    event_time = epoch_micros(columns.happened)
    sign = F.col("_sign")
    expiry_time = event_time + to_micros(lookback)
    timestamp = (
        F.when(sign == 0, as_of_time).when(sign == 1, event_time).otherwise(expiry_time)
    )
    signs = F.when(event_time.isNull(), F.lit([0])).otherwise(F.lit([0, 1, -1]))
    has_key = F.isnotnull(keys[0])
    partition_cols = [*keys, "_alone"]
    passthrough_cols = [name for name in df.columns if name not in (*keys, columns.id)]

    def apply_sign(value: Column) -> Column:
        return F.when(sign > 0, value).when(sign < 0, -value)

    def explode_events(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_sign", F.explode(signs)).select(
            *partition_cols,
            columns.id,
            timestamp.alias("_moment"),
            # At equal timestamps, lookups sort before window entries and exits.
            F.pmod(sign, F.lit(EVENTS_PER_ROW)).alias("_turn"),
            *[apply_sign(value).alias(f"_step_{m}") for m, value in measures.items()],
            *[F.when(sign == 0, F.col(name)).alias(name) for name in passthrough_cols],
        )

    def sum_excluding_self(name: str) -> Column:
        own_value = F.when(
            (event_time < as_of_time) & (as_of_time <= expiry_time), measures[name]
        )
        return F.when(has_key, F.col(f"_sum_{name}") - F.zeroifnull(own_value)).alias(
            name
        )

    # Salt null keys with the row id, or those rows would all land in one partition.
    salted = df.withColumn("_alone", F.when(~has_key, F.col(columns.id)))
    order_by = ["_moment", "_turn", columns.id]
    return (
        ExplodedTimeline(
            salted, explode_events, partition_cols, order_by, hot_keys, num_partitions
        )
        .with_running_sums({f"_step_{m}": f"_sum_{m}" for m in measures})
        .where(F.col("_turn") == 0)
        .select(*df.columns, *map(sum_excluding_self, measures))
    )
