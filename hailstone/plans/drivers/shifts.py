"""Driver shift and rest reports that span calendar days. Durations are in microseconds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import elapsed_micros, to_micros, truncate_to_month
from hailstone.functions.values import safe_divide
from hailstone.operators.intervals import (
    daily_peak_load,
    sessionize_intervals,
    incremental_coverage,
)
from hailstone.plans.drivers.trips import TRIP_COLUMNS, find_hot_drivers, driver_trips
from hailstone.plans.drivers.workload import is_long_day
from hailstone.sources.tables import Source, load_tables


def short_rests(
    spark: SparkSession,
    source: Source,
    *,
    shift_gap_hours: float = 4,
    rest_hours: float = 8
) -> DataFrame:
    """List the shifts that leave a driver less than ``rest_hours`` of rest.

    Trips are sessionized into shifts, split at gaps longer than ``shift_gap_hours``. ``rest`` is
    the gap before the shift, or null for a driver's first shift. ``reason`` is ``'short_rest'`` if
    that gap was too short. Otherwise it is ``'long_shift'``: the shift and the required rest do
    not fit within 24 hours. This catches overnight rests that were too short to end the shift.
    """
    max_gap = timedelta(hours=shift_gap_hours)
    min_rest = timedelta(hours=rest_hours)
    previous_end = F.lag("end_ts").over(
        Window.partitionBy("driver_id").orderBy("start_ts")
    )
    is_long_shift = elapsed_micros("start_ts", "end_ts") > to_micros(
        timedelta(days=1) - min_rest
    )
    reason = F.when(F.col("rest") < to_micros(min_rest), "short_rest").when(
        is_long_shift, "long_shift"
    )
    return (
        sessionize_intervals(driver_trips(spark, source), TRIP_COLUMNS, max_gap)
        .select(
            "driver_id",
            "start_ts",
            "end_ts",
            elapsed_micros(previous_end, "start_ts").alias("rest"),
        )
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )


def long_rolling_days(
    spark: SparkSession, source: Source, *, hours: float = 12
) -> DataFrame:
    """List the days on which a driver exceeded ``hours`` of driving in a rolling 24-hour window.

    ``driving`` is the maximum occupied time over the windows ending at each of the day's
    drop-offs. Trips are clipped to the window, and overlapping time is counted once. Trips with
    zero or negative duration are ignored.
    """
    tables = load_tables(spark, source)
    trips = driver_trips(spark, tables)
    hot_drivers = find_hot_drivers(tables)
    peaks = daily_peak_load(trips, TRIP_COLUMNS, timedelta(days=1), hot_drivers)
    return peaks.withColumnRenamed("load", "driving").where(is_long_day(hours))


def driver_utilization(
    spark: SparkSession, source: Source, *, shift_gap_hours: float = 4
) -> DataFrame:
    """Compute the fraction of shift time spent with a passenger, per driver and pickup month.

    Overlapping time counts once toward ``occupied``. A gap of up to ``shift_gap_hours`` counts as
    ``waiting``, and a longer one starts a new shift. Trips with negative duration are ignored.
    """
    tables = load_tables(spark, source)
    is_shift_start = F.isnull("idle") | (
        F.col("idle") > to_micros(timedelta(hours=shift_gap_hours))
    )
    return (
        incremental_coverage(
            driver_trips(spark, tables), TRIP_COLUMNS, find_hot_drivers(tables)
        )
        .groupBy("driver_id", truncate_to_month("pickup_ts").alias("month"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_shift_start).alias("shifts"),
            F.sum("covered").alias("occupied"),
            F.sum(F.when(is_shift_start, 0).otherwise(F.col("idle"))).alias("waiting"),
        )
        .withColumn(
            "utilization", safe_divide("occupied", F.col("occupied") + F.col("waiting"))
        )
    )
