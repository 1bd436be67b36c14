"""Utilities for detecting and mitigating data skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if its row count exceeds both this setting and a quarter of an average partition.
HOT_KEY_ROWS_SETTING = "spark.hailstone.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
HOT_KEYS_PER_TASK = 4

EXPANSION_CHUNK_SIZE = 10_000

# Spark reports a size of several exabytes for a source without statistics.
_UNKNOWN_SIZE_THRESHOLD = 1 << 56


def find_hot_keys(
    rows: DataFrame, key: str, *period_cols: Column | str, weight: str | None = None
) -> list:
    """Return the ``key`` values with too many rows to sort in one task, per ``period_cols`` if given.

    The list only affects partitioning, never query results. Each hot key holds a minimum share of
    the rows, so there are fewer than ``HOT_KEYS_PER_TASK`` per shuffle partition. For
    pre-aggregated input, ``weight`` names the column that holds the row counts.
    """
    row_threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    max_hot_keys = HOT_KEYS_PER_TASK * get_shuffle_partitions(rows)
    row_count = (F.sum(weight) if weight else F.count("*")).alias("count")
    key_counts = (
        rows.groupBy(key, *period_cols).agg(row_count).where(f"count > {row_threshold}")
    )
    candidates = key_counts.orderBy(F.desc("count")).limit(max_hot_keys).collect()
    total_rows = rows.agg(row_count).first()["count"] if candidates else 0
    return list(
        {row[key] for row in candidates if row["count"] * max_hot_keys > total_rows}
    )


def estimated_bytes(rows: DataFrame) -> int | None:
    """Return the optimizer's size estimate in bytes, or ``None`` if unknown. Reads no data."""
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes if size_bytes < _UNKNOWN_SIZE_THRESHOLD else None


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the auto-broadcast threshold, so a join needs no shuffle.

    Reads no data. Returns ``False`` if the size is unknown.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = estimated_bytes(rows)
    return size_bytes is not None and size_bytes <= threshold


def skew_join_totals(
    rows: DataFrame, totals: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``join_key``, with ``totals`` aggregated by that key.

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its key and would not be shuffled again, so it is explicitly
    repartitioned. This uses a hash of the key rather than round-robin: floating-point sums can
    differ in their last digits when a task is retried, which would move rows between partitions
    and drop or duplicate them.
    """
    key_cols = [join_key] if isinstance(join_key, str) else join_key
    return rows.join(totals.repartition(F.xxhash64(*key_cols)), join_key, how)


def spread(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into ``tasks`` partitions ahead of a fan-out.

    ``tasks`` defaults to the session's shuffle partition count. Without an explicit count, AQE
    would size the partitions by their small input rather than by their output.
    """
    return rows.repartition(tasks or get_shuffle_partitions(rows), *keys)


def explode_range(
    rows: DataFrame, start_col: str, stop_col: str, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer in ``[start_col, stop_col)``, as ``output_col``.

    Ranges are split into chunks and repartitioned before they are expanded, so a row with a huge
    range does not overload a single task.
    """
    range_end = F.col(stop_col) - 1
    chunks = rows.where(F.col(start_col) <= range_end).withColumn(
        "_chunk",
        F.explode(F.sequence(start_col, range_end, F.lit(EXPANSION_CHUNK_SIZE))),
    )
    chunk_end = F.least(F.col("_chunk") + (EXPANSION_CHUNK_SIZE - 1), range_end)
    return spread(chunks, *chunks.columns).select(
        *rows.columns, F.explode(F.sequence("_chunk", chunk_end)).alias(output_col)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return ``spark.sql.shuffle.partitions`` for the session that ``rows`` belongs to."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
