"""Compute gaps, overlaps, sessions, coverage and concurrency of time intervals.

``hot_keys`` lists the owners with too many intervals for a single task; see :class:`Timeline`.
"""

from collections.abc import Collection
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import (
    MICROSECOND,
    to_calendar_date,
    elapsed_micros,
    epoch_micros,
    to_micros,
    time_bucket,
)
from hailstone.operators.skew import explode_range
from hailstone.operators.timeline import Timeline
from hailstone.sources.scratch import materialize


class IntervalColumns(NamedTuple):
    """Column names for an interval's unique id, owner, and wall-clock start and end times."""

    id: str
    owner: str
    start: str
    end: str


def gaps_to_next_start(
    df: DataFrame, columns: IntervalColumns, hot_keys: Collection
) -> DataFrame:
    """Compute the gap from each interval's end to the start of the owner's next one that day.

    Returns id, owner, ``day`` and ``gap``. Intervals with no such next start are dropped.
    """
    return (
        lengths_and_gaps(df, columns, hot_keys).where(F.isnotnull("gap")).drop("length")
    )


def lengths_and_gaps(
    df: DataFrame, columns: IntervalColumns, hot_keys: Collection
) -> DataFrame:
    """Return every interval's ``length`` and nullable ``gap``; see :func:`gaps_to_next_start`.

    This is a forward as-of join: start and end events are sorted together by descending time, and
    each end looks up the preceding starts. Two are fetched in case the nearest belongs to the
    interval itself.
    """
    events_df = _explode_endpoints(df, columns).selectExpr(
        columns.id,
        columns.owner,
        "is_end",
        "date(time) AS day",
        "-instant AS position",
        "-start_instant AS own_start",
        "if(is_end, NULL, -instant) AS start",
    )
    timeline = Timeline(
        events_df, [columns.owner, "day"], ["position", "is_end", columns.id], hot_keys
    )
    return (
        timeline.with_previous("start", "nearest", "second_nearest")
        .where("is_end")
        .selectExpr(
            columns.id,
            columns.owner,
            "day",
            "own_start - position AS length",
            "position - if(nearest = own_start, second_nearest, nearest) AS gap",
        )
    )


def overlapping_pairs(
    df: DataFrame, columns: IntervalColumns, hot_keys: Collection
) -> DataFrame:
    """Return each owner's overlapping pairs as owner, id, ``other_<id>`` and ``overlap``.

    The smaller id comes first. With an owner's intervals ranked by start time, an interval
    overlaps exactly those later ranks that start before it ends. That rank range is exploded and
    equi-joined, so only matching pairs are generated, however long or dense the intervals are.
    """
    non_empty_df = df.where(F.col(columns.end) > F.col(columns.start))
    ranked_df = materialize(
        _rank_starts(non_empty_df, columns, hot_keys), "ranked-intervals"
    )
    rank_ranges_df = ranked_df.select(
        columns.owner,
        F.col("id").alias("earlier_id"),
        F.col("end").alias("earlier_end"),
        (F.col("rank") + 1).alias("first"),
        "reach",
    )
    pairs_df = explode_range(rank_ranges_df, "first", "reach", "rank").join(
        ranked_df.drop("reach"), [columns.owner, "rank"]
    )
    return pairs_df.select(
        columns.owner,
        F.least("earlier_id", "id").alias(columns.id),
        F.greatest("earlier_id", "id").alias(f"other_{columns.id}"),
        (F.least("earlier_end", "end") - F.col("start")).alias("overlap"),
    )


def _rank_starts(
    df: DataFrame, columns: IntervalColumns, hot_keys: Collection
) -> DataFrame:
    """Count the owner's starts up to each interval's start (``rank``) and end (``reach``)."""
    events_df = _explode_endpoints(df, columns).select(
        columns.owner,
        F.col(columns.id).alias("id"),
        "instant",
        (~F.col("is_end")).cast("long").alias("starts"),
    )
    timeline = Timeline(
        events_df, [columns.owner], ["instant", "starts", "id"], hot_keys
    )
    return (
        timeline.with_running_sum("starts", "started")
        .groupBy(columns.owner, "id")
        .agg(
            F.min("instant").alias("start"),
            F.max("instant").alias("end"),
            F.min("started").alias("rank"),
            F.max("started").alias("reach"),
        )
    )


def sessionize_intervals(
    df: DataFrame, columns: IntervalColumns, max_gap: timedelta
) -> DataFrame:
    """Merge each owner's intervals into sessions wherever they are at most ``max_gap`` apart.

    Returns owner, ``start_ts``, ``end_ts``, ``intervals`` and their total ``length``. Intervals
    that start within ``max_gap`` of each other always merge, so they are pre-aggregated in buckets
    of that width. The size of any owner's window partition is then bounded by the time range.
    """
    buckets_df = (
        df.where(F.col(columns.end) >= F.col(columns.start))
        .groupBy(columns.owner, time_bucket(columns.start, max_gap + MICROSECOND))
        .agg(
            F.min(columns.start).alias("start_ts"),
            F.max(columns.end).alias("end_ts"),
            F.count("*").alias("intervals"),
            F.sum(elapsed_micros(columns.start, columns.end)).alias("length"),
        )
    )
    owner_window = Window.partitionBy(columns.owner).orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = owner_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        buckets_df.withColumn(
            "opens", elapsed_micros(prev_max_end, "start_ts") > to_micros(max_gap)
        )
        .withColumn("stretch", F.count_if("opens").over(running_window))
        .groupBy(columns.owner, "stretch")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("intervals").alias("intervals"),
            F.sum("length").alias("length"),
        )
        .drop("stretch")
    )


def incremental_coverage(
    df: DataFrame, columns: IntervalColumns, hot_keys: Collection
) -> DataFrame:
    """Compute the time each interval covers beyond its owner's earlier intervals.

    Returns owner, start, the newly ``covered`` time, and the ``idle`` time since all earlier
    intervals ended (null for the owner's first interval). Overlapping time is counted once.
    """
    start = F.col("_start")
    end = F.col("_end")
    max_end = F.col("_reached")
    events_df = df.select(
        columns.owner,
        columns.id,
        columns.start,
        epoch_micros(columns.start).alias("_start"),
        epoch_micros(columns.end).alias("_end"),
    ).where(end >= start)
    timeline = Timeline(events_df, [columns.owner], ["_start", columns.id], hot_keys)
    effective_start = F.greatest(start, max_end)
    return timeline.with_running_max("_end", "_reached").select(
        columns.owner,
        columns.start,
        (F.greatest(end, effective_start) - effective_start).alias("covered"),
        (effective_start - max_end).alias("idle"),
    )


def daily_peak_load(
    df: DataFrame, columns: IntervalColumns, lookback: timedelta, hot_keys: Collection
) -> DataFrame:
    """Compute the maximum ``load`` per owner and ``day``, evaluated at that day's interval ends.

    The load is the time covered by the owner's intervals in a trailing window of length
    ``lookback``, with overlaps counted once. Its maximum always occurs at an interval's end. It is
    computed as the difference between cumulative coverage at the two window bounds, so the cost
    does not depend on the number of intervals in a window.
    """
    start = epoch_micros(columns.start)
    end = epoch_micros(columns.end)
    sign = F.col("_sign")
    event_time = F.col("_now")
    max_end = F.col("_reached")
    event_time_expr = (
        F.when(sign == 0, start)
        .when(sign == 1, end)
        .otherwise(end - to_micros(lookback))
    )
    events_df = (
        df.where(end > start)
        .withColumn("_sign", F.explode(F.lit([-1, 0, 1])))
        .select(
            columns.owner,
            columns.id,
            sign,
            to_calendar_date(columns.end).alias("day"),
            event_time_expr.alias("_now"),
            F.when(sign == 0, end).alias("_end"),
        )
    )

    def build_timeline(input_df: DataFrame) -> Timeline:
        return Timeline(
            input_df, [columns.owner], ["_now", "_sign", columns.id], hot_keys
        )

    covered_until = F.greatest(event_time, max_end)
    added_coverage = F.greatest("_end", covered_until) - covered_until
    increments_df = (
        build_timeline(events_df)
        .with_running_max("_end", "_reached")
        .withColumn("_added", added_coverage)
    )
    cumulative_coverage = F.col("_covered") - (covered_until - event_time)
    return (
        build_timeline(increments_df)
        .with_running_sum("_added", "_covered")
        .groupBy(columns.owner, "day", columns.id)
        .agg(F.sum(sign * cumulative_coverage).alias("load"))
        .groupBy(columns.owner, "day")
        .agg(F.max("load").alias("load"))
    )


def daily_peak_concurrency(df: DataFrame, columns: IntervalColumns) -> DataFrame:
    """Compute each day's maximum number of concurrent intervals, evaluated at interval starts.

    Returns ``day``, ``starts``, ``peak`` and ``peak_at``. Intervals are half-open and owners are
    ignored. To avoid a global running count over all events, timestamps are rolled up into minutes
    and minutes into days, so the unpartitioned window only sees one row per day.
    """
    is_start = ~F.col("is_end")
    deltas_df = (
        _explode_endpoints(df.where(F.col(columns.end) > F.col(columns.start)), columns)
        .groupBy("time")
        .agg(
            F.count_if(is_start).alias("starts"),
            F.sum(F.when(is_start, 1).otherwise(-1)).alias("change"),
        )
        .withColumns(
            {
                "peak": F.when(F.col("starts") > 0, F.col("change")),
                "peak_at": F.col("time"),
            }
        )
    )
    minutes_df = _roll_up_peaks(deltas_df, time_bucket("time", timedelta(minutes=1)))
    days_df = _roll_up_peaks(minutes_df, to_calendar_date("time"))
    return (
        _add_peak_offsets(days_df)
        .where(F.col("starts") > 0)
        .select(to_calendar_date("time").alias("day"), "starts", "peak", "peak_at")
    )


def _add_peak_offsets(buckets_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Offset each time bucket's local peak by the net change of all preceding buckets."""
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("change").over(preceding_window), F.lit(0))
    return buckets_df.withColumn("peak", F.col("peak") + offset)


def _roll_up_peaks(buckets_df: DataFrame, period: Column) -> DataFrame:
    """Aggregate time buckets by ``period``, keeping the highest peak (the earliest on ties)."""
    peak_sort_key = F.when(F.col("starts") > 0, F.struct(-F.col("peak"), "peak_at"))
    return (
        _add_peak_offsets(buckets_df.withColumn("period", period), "period")
        .groupBy("period")
        .agg(
            F.min("time").alias("time"),
            F.sum("starts").alias("starts"),
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            F.min_by("peak_at", peak_sort_key).alias("peak_at"),
        )
    )


def _explode_endpoints(df: DataFrame, columns: IntervalColumns) -> DataFrame:
    """Explode each interval into start and end events with ``is_end``, ``time`` and ``instant``."""
    epoch_cols = {
        "start_instant": epoch_micros(columns.start),
        "end_instant": epoch_micros(columns.end),
    }
    return (
        df.withColumns(epoch_cols)
        .selectExpr("*", "explode(array(false, true)) AS is_end")
        .selectExpr(
            "*",
            f"if(is_end, `{columns.end}`, `{columns.start}`) AS time",
            "if(is_end, end_instant, start_instant) AS instant",
        )
    )
