"""Daily driving time and overwork reports.

A trip's full duration is attributed to its drop-off date. Durations are in microseconds.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import to_calendar_date, to_micros
from hailstone.operators.days import consecutive_day_windows, day_streaks, lag_by_days
from hailstone.operators.intervals import lengths_and_gaps
from hailstone.operators.products import expand_cartesian_tiles, max_tile_side
from hailstone.operators.timeline import Timeline
from hailstone.plans.drivers.trips import (
    TRIP_COLUMNS,
    find_hot_drivers,
    driver_trips,
    is_short_break,
)
from hailstone.sources.scratch import materialize
from hailstone.sources.tables import Source, load_tables

DRIVER_DAY_KEYS = ["driver_id", "day"]

_RUN_COLUMNS = ["driver_id AS driver", "string(start) AS start", "driving"]


def aggregate_daily_driving(trips: DataFrame) -> DataFrame:
    """Sum batch or streaming trip durations into ``driving`` per ``driver_id`` and ``day``."""
    by_driver_day = trips.groupBy(
        "driver_id", to_calendar_date("dropoff_ts").alias("day")
    )
    return by_driver_day.agg(F.sum("duration").alias("driving"))


def is_long_day(hours: float) -> Column:
    """Return a predicate that is true when a day's ``driving`` strictly exceeds ``hours``."""
    return F.col("driving") > to_micros(timedelta(hours=hours))


def daily_driving(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each driver's trip time by day."""
    return aggregate_daily_driving(driver_trips(spark, source))


def day_over_day_driving(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each driver's daily driving with the previous day and the same day a week earlier."""
    lag_columns = {
        "day_before": lag_by_days("driver_id", "day", "driving", 1),
        "week_before": lag_by_days("driver_id", "day", "driving", 7),
    }
    daily_with_lags = daily_driving(spark, source).withColumns(lag_columns)
    return daily_with_lags.withColumn(
        "increase", F.col("driving") - F.col("day_before")
    )


def long_day_windows(
    spark: SparkSession, source: Source, *, hours: float = 12
) -> DataFrame:
    """List every window of three consecutive days, each with more than ``hours`` of driving."""
    column_names = ["first_driving", "second_driving", "third_driving"]
    windows = _find_long_day_windows(
        daily_driving(spark, source), len(column_names), hours
    )
    totals = [
        F.col("values")[index].alias(name) for index, name in enumerate(column_names)
    ]
    return windows.select("driver_id", "start", *totals)


def long_day_streaks(
    spark: SparkSession, source: Source, *, hours: float = 12
) -> DataFrame:
    """Return one row per streak of consecutive days with more than ``hours`` of driving."""
    long_days = daily_driving(spark, source).where(is_long_day(hours))
    return day_streaks(long_days, "driver_id", "day", "driving")


def overworked_drivers(
    spark: SparkSession,
    source: Source,
    *,
    days: int = 3,
    hours: float = 12,
    break_minutes: float = 15,
) -> DataFrame:
    """List windows of long days with every combination of breaks, for drivers with short breaks.

    Each window expands to the Cartesian product of its days' breaks. ``breaks`` is the sum of a
    combination, or null if any day has no break. Each row is repeated once per short break in the
    driver's history, so the output grows much faster than the input. Use
    :func:`overworked_drivers_summary` to avoid this fan-out.

    Each day's gaps are chunked into small arrays, and a window gets one tile per combination of
    one chunk per day. Only the tiles are shuffled; each is expanded by the task that receives it.
    """
    tables = load_tables(spark, source)
    hot_drivers = find_hot_drivers(tables)
    trips = lengths_and_gaps(driver_trips(spark, tables), TRIP_COLUMNS, hot_drivers)
    flagged_trips = trips.selectExpr("*", "nvl2(gap, 1, 0) AS one")
    chunks = materialize(
        Timeline(flagged_trips, DRIVER_DAY_KEYS, [TRIP_COLUMNS.id], hot_drivers)
        .with_running_sum("one", "earlier")
        .groupBy(
            *DRIVER_DAY_KEYS,
            F.expr(f"nvl2(gap, earlier div {max_tile_side(days)}, 0) AS number"),
        )
        .agg(*_daily_aggregates(break_minutes), F.expr("collect_list(gap) AS gaps")),
        "gaps",
    )
    totals = [
        F.expr(f"sum({name}) AS {name}") for name in ("driving", "rest", "short_breaks")
    ]
    tiles = _find_overworked_windows(
        chunks.groupBy(*DRIVER_DAY_KEYS).agg(*totals), days, hours
    )
    gap_chunks = chunks.select(*DRIVER_DAY_KEYS, "number", "gaps")
    chunk_columns, gap_columns = (
        [f"{name}_{offset}" for offset in range(days)] for name in ("number", "gap")
    )
    for offset in range(days):
        tiles = tiles.withColumn("day", F.expr(f"start + {offset}")).join(
            gap_chunks.toDF(
                *DRIVER_DAY_KEYS, chunk_columns[offset], gap_columns[offset]
            ),
            DRIVER_DAY_KEYS,
        )
    tiles = tiles.selectExpr(
        *_RUN_COLUMNS, "short_breaks", *chunk_columns, *gap_columns
    )
    combinations = expand_cartesian_tiles(
        tiles, ["driver", "start", *chunk_columns], gap_columns, "short_breaks"
    )
    return combinations.selectExpr(
        "driver", "start", "driving", f"{' + '.join(gap_columns)} AS breaks"
    )


def overworked_drivers_summary(
    spark: SparkSession,
    source: Source,
    *,
    days: int = 3,
    hours: float = 12,
    break_minutes: float = 15,
) -> DataFrame:
    """Return one row per window of consecutive long days, with total driving and break time.

    Only drivers with at least one short break are included, even if it falls outside the window.
    """
    tables = load_tables(spark, source)
    trips = lengths_and_gaps(
        driver_trips(spark, tables), TRIP_COLUMNS, find_hot_drivers(tables)
    )
    daily_totals = trips.groupBy(*DRIVER_DAY_KEYS).agg(
        *_daily_aggregates(break_minutes)
    )
    return _find_overworked_windows(daily_totals, days, hours).selectExpr(
        *_RUN_COLUMNS, "breaks"
    )


def _find_long_day_windows(
    daily_totals: DataFrame, days: int, hours: float
) -> DataFrame:
    long_days = daily_totals.where(is_long_day(hours))
    return consecutive_day_windows(long_days, "driver_id", "day", "driving", days)


def _daily_aggregates(break_minutes: float) -> list[Column]:
    return [
        F.sum("length").alias("driving"),
        F.sum("gap").alias("rest"),
        F.count_if(is_short_break(break_minutes)).alias("short_breaks"),
    ]


def _find_overworked_windows(
    daily_totals: DataFrame, days: int, hours: float
) -> DataFrame:
    """Return windows of consecutive long days with totals, for drivers with any short break."""
    if days < 1:
        raise ValueError(f"a run needs at least one day, not {days}")
    window_spec = (
        "(PARTITION BY driver_id ORDER BY unix_date(day)"
        f" RANGE BETWEEN CURRENT ROW AND {days - 1} FOLLOWING)"
    )
    is_long = is_long_day(hours)
    has_short_break = F.expr("short_breaks > 0")
    return (
        daily_totals.where(is_long | has_short_break)
        .withColumn(
            "short_breaks", F.expr("sum(short_breaks) OVER (PARTITION BY driver_id)")
        )
        .where(is_long & has_short_break)
        .selectExpr(
            "driver_id",
            "short_breaks",
            "day AS start",
            f"count(*) OVER {window_spec} AS long_days",
            f"sum(driving) OVER {window_spec} AS driving",
            f"zeroifnull(sum(rest) OVER {window_spec}) AS breaks",
        )
        .where(f"long_days = {days}")
    )
