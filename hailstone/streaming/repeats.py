"""Streaming deduplication that emits each key once, however often or late it is redelivered.

``dropDuplicates`` on a stream shuffles every duplicate, so a heavily duplicated row skews a single
task. These operators use aggregations, which combine duplicates before the shuffle. They tell first
deliveries from duplicates by the micro-batch timestamp, which Spark persists and reuses on replay.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.operators.facts import merge_facts


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of ``stream_df`` only in the first micro-batch that contains it."""
    return (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(_single_batch_stamp("_batch").alias("_batch"))
        .where(F.isnotnull("_batch"))
        .drop("_batch")
    )


def join_streams_when_complete(
    streams: Mapping[str, DataFrame], join_key: str
) -> DataFrame:
    """Join ``streams`` on ``join_key``, emitting each key in the micro-batch that completes it."""
    batch_ts_cols = {name: f"_batch_of_{name}" for name in streams}
    timestamped_streams = {
        name: stream_df.withColumn(batch_ts_cols[name], F.current_timestamp())
        for name, stream_df in streams.items()
    }
    batch_ts_aggs = {
        ts_col: _single_batch_stamp(ts_col) for ts_col in batch_ts_cols.values()
    }
    return (
        merge_facts(
            timestamped_streams,
            join_key,
            required=list(streams),
            aggregates=batch_ts_aggs,
        )
        .where(F.array_contains(F.array(*batch_ts_aggs), F.current_timestamp()))
        .drop(*batch_ts_aggs)
    )


def _single_batch_stamp(ts_col: str) -> Column:
    """Aggregate a group to its micro-batch timestamp, or null if it spans multiple batches."""
    return F.when(F.min(ts_col) == F.max(ts_col), F.min(ts_col))
