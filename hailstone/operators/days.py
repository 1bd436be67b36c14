"""Operators on DataFrames with one row per key and date.

Window partitions are bounded by the number of dates, regardless of how many events a key has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_day_windows(
    df: DataFrame, key: str, date_col: str, value_col: str, days: int
) -> DataFrame:
    """Find every sliding window of ``days`` consecutive dates with no gaps; windows may overlap.

    Returns ``key``, the ``start`` date, the window's ``values`` in date order and their ``total``.
    """
    if days < 1:
        raise ValueError(f"a window needs at least one day, not {days}")
    date_window = Window.partitionBy(key).orderBy(date_col)
    values = [F.lead(value_col, offset).over(date_window) for offset in range(days)]
    windows = df.select(
        key,
        F.col(date_col).alias("start"),
        F.array(*values).alias("values"),
        sum(values).alias("total"),
        F.lead(date_col, days - 1).over(date_window).alias("_end"),
    )
    return windows.where(F.datediff("_end", "start") == days - 1).drop("_end")


def day_streaks(df: DataFrame, key: str, date_col: str, value_col: str) -> DataFrame:
    """Return each streak's ``key``, date range, ``days`` and summed ``value_col`` (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(date_col))
    return (
        df.withColumn("_streak", F.unix_date(date_col) - row_number)
        .groupBy(key, "_streak")
        .agg(
            F.min(date_col).alias("first_day"),
            F.max(date_col).alias("last_day"),
            F.count("*").alias("days"),
            F.sum(value_col).alias(value_col),
        )
        .drop("_streak")
    )


def lag_by_days(key: str, date_col: str, value_col: str, days: int) -> Column:
    """Return the key's ``value_col`` exactly ``days`` calendar days earlier, or null if missing."""
    lag_window = (
        Window.partitionBy(key)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-days, -days)
    )
    return F.max(value_col).over(lag_window)
