"""Trip durations, breaks between trips and trip overlaps.

A trip is a ride with a dispatch, a pickup and a drop-off. Durations are in microseconds.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import elapsed_micros, to_micros
from hailstone.operators.intervals import (
    IntervalColumns,
    daily_peak_concurrency,
    gaps_to_next_start,
    sessionize_intervals,
    overlapping_pairs,
)
from hailstone.operators.skew import find_hot_keys
from hailstone.plans.rides import TIMED_STAGES, rides
from hailstone.sources.tables import RideTables, Source, load_tables

TRIP_COLUMNS = IntervalColumns(
    id="request_id", owner="driver_id", start="pickup_ts", end="dropoff_ts"
)


def select_trip_columns(timed_rides: DataFrame) -> DataFrame:
    """Select the trip columns from rides that have a driver, a pickup time and a drop-off time."""
    duration = elapsed_micros("pickup_ts", "dropoff_ts").alias("duration")
    return timed_rides.select(
        "driver_id", "request_id", "pickup_ts", "dropoff_ts", duration
    )


def find_hot_drivers(tables: RideTables) -> list[int]:
    """Return the IDs of drivers, such as fleet accounts, with too many trips to sort in one task."""
    return find_hot_keys(tables["dispatch"], "driver_id")


def is_short_break(minutes: float) -> Column:
    """Return a predicate that is true when a break's ``gap`` is at most ``minutes`` long."""
    return F.col("gap") <= to_micros(timedelta(minutes=minutes))


def driver_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Combine dispatch, pickup and drop-off into one row per trip, with its duration."""
    tables = load_tables(spark, source)
    return select_trip_columns(
        rides(tables, "driver_id", "pickup_ts", "dropoff_ts", having=TIMED_STAGES)
    )


def driver_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the time from each drop-off to the driver's next pickup on the same day.

    Trips can overlap, so that pickup does not necessarily belong to the next trip in sequence.
    """
    tables = load_tables(spark, source)
    return gaps_to_next_start(
        driver_trips(spark, tables), TRIP_COLUMNS, find_hot_drivers(tables)
    )


def short_breaks(
    spark: SparkSession, source: Source, *, minutes: float = 15
) -> DataFrame:
    """List the breaks of at most ``minutes`` that drivers took between trips."""
    return (
        driver_breaks(spark, source).where(is_short_break(minutes)).drop("request_id")
    )


def overlapping_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of trips by the same driver that overlap in time."""
    tables = load_tables(spark, source)
    return overlapping_pairs(
        driver_trips(spark, tables), TRIP_COLUMNS, find_hot_drivers(tables)
    )


def unbroken_driving_stretches(
    spark: SparkSession, source: Source, *, minutes: float = 15
) -> DataFrame:
    """Sessionize each driver's trips, splitting at breaks longer than ``minutes``."""
    sessions = sessionize_intervals(
        driver_trips(spark, source), TRIP_COLUMNS, timedelta(minutes=minutes)
    )
    return sessions.withColumnsRenamed({"intervals": "trips", "length": "driving"})


def peak_concurrent_rides(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the peak number of concurrent rides per day, for fleet sizing."""
    tables = load_tables(spark, source)
    timed_rides = rides(tables, "pickup_ts", "dropoff_ts", having=["pickup", "dropoff"])
    return daily_peak_concurrency(timed_rides, TRIP_COLUMNS).withColumnRenamed(
        "starts", "rides"
    )
