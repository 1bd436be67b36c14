"""Top-k and bottom-k filters that keep ties, and exact percentiles."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.sources.scratch import Scratch, materialize

# Values are microseconds, so a bucket of 2**20 values is about a second.
BUCKET_BITS = 20


def filter_top_k_values(
    df: DataFrame, value_col: str, k: int, *period_cols: str
) -> DataFrame:
    """Keep rows with the top ``k`` distinct values per period; ``level`` is their dense rank."""
    return _join_ranked_values(
        df,
        _rank_distinct_values(df, value_col, F.desc(value_col), k, period_cols),
        "inner",
    )


def filter_extreme_k_values(
    df: DataFrame,
    value_col: str,
    k: int,
    *period_cols: str,
    values: DataFrame | None = None
) -> DataFrame:
    """Keep rows with the top or bottom ``k`` distinct values per period, each row at most once.

    Pass a cheaper DataFrame with the same periods and values as ``values`` to scan ``df`` once.
    """
    values = df if values is None else values
    top_df = _rank_distinct_values(values, value_col, F.desc(value_col), k, period_cols)
    bottom_df = _rank_distinct_values(
        values, value_col, F.asc(value_col), k, period_cols
    )
    return _join_ranked_values(df, top_df.union(bottom_df), "left_semi").select(
        *df.columns
    )


def _rank_distinct_values(
    df: DataFrame,
    value_col: str,
    sort_order: Column,
    k: int,
    partition_cols: Sequence[str],
) -> DataFrame:
    """Rank distinct values instead of rows, to avoid skew when most rows share one value.

    Spark pushes the rank limit down into each task before the shuffle.
    """
    distinct_df = (
        df.select(*partition_cols, value_col)
        .where(F.col(value_col).isNotNull())
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(sort_order))
    return distinct_df.withColumn("level", rank).where(F.col("level") <= k)


def _join_ranked_values(df: DataFrame, ranked_df: DataFrame, how: str) -> DataFrame:
    """Broadcast-join the ranked values (at most ``2 * k`` per period) to avoid shuffling ``df``."""
    return df.join(F.broadcast(ranked_df), ranked_df.drop("level").columns, how)


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return the ``count`` and exact ``quantiles`` of the bigint ``value_col`` per ``key``.

    Uses the nearest-rank method: quantile ``q`` is the value at rank ``ceil(q * n)``. To avoid a
    full sort per key, a histogram locates the bucket containing each target rank, and only the
    distinct values in those buckets are ranked.
    """
    pivot_exprs = [
        F.max(F.when(F.col("wanted") == name, F.col(value_col))).alias(name)
        for name in quantiles
    ]
    with Scratch(df.sparkSession) as scratch:
        values_df = scratch.keep(df.select(key, value_col))
        bucketed_df = values_df.withColumn(
            "bucket", F.shiftright(value_col, BUCKET_BITS)
        )
        candidates_df = (
            bucketed_df.join(
                scratch.keep(_find_percentile_buckets(bucketed_df, key, quantiles)),
                [key, "bucket"],
            )
            .groupBy(key, "count", "wanted", "position", value_col)
            .agg(F.count("*").alias("rows"))
        )
        percentiles_df = (
            _select_target_positions(candidates_df, key, value_col)
            .groupBy(key, "count")
            .agg(*pivot_exprs)
        )
        return materialize(percentiles_df, "percentiles")


def _find_percentile_buckets(
    bucketed_df: DataFrame, key: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Find the ``bucket`` and in-bucket ``position`` for each key and quantile (``wanted``)."""
    target_positions = [
        F.struct(
            F.lit(name).alias("wanted"),
            _position(quantile, F.col("count")).alias("position"),
        )
        for name, quantile in quantiles.items()
    ]
    histogram_df = (
        bucketed_df.groupBy(key, "bucket")
        .agg(F.count("*").alias("rows"))
        .withColumn("count", F.sum("rows").over(Window.partitionBy(key)))
        .select("*", F.inline(F.array(*target_positions)))
    )
    return _select_target_positions(histogram_df, key, "bucket")


def _position(quantile: Fraction, count: Column) -> Column:
    """Compute ``ceil(quantile * count)`` using integer arithmetic, with a minimum of 1."""
    scaled = count * quantile.numerator + (quantile.denominator - 1)
    return F.greatest(
        F.call_function("div", scaled, F.lit(quantile.denominator)), F.lit(1)
    )


def _select_target_positions(
    counts_df: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Keep the bin containing each target ``position`` and make the position relative to it."""
    window = Window.partitionBy(key, "wanted").orderBy(order_col)
    preceding_count = F.sum("rows").over(window) - F.col("rows")
    return (
        counts_df.withColumn("position", F.col("position") - preceding_count)
        .where(F.col("position").between(1, F.col("rows")))
        .drop("rows")
    )
