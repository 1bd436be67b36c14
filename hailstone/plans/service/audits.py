"""Audits for rides whose records are well formed but implausible."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import (
    elapsed_micros,
    epoch_micros,
    is_midnight,
    to_micros,
)
from hailstone.functions.values import safe_divide
from hailstone.operators.skew import find_hot_keys
from hailstone.operators.timeline import Timeline
from hailstone.plans.rides import (
    COMPLETED_STAGES,
    REQUESTED_STAGES,
    rides_with_miles,
    rides,
)
from hailstone.sources.tables import Source, load_tables


def double_bookings(
    spark: SparkSession, source: Source, *, minutes: float = 15
) -> DataFrame:
    """Find requests made within ``minutes`` of the client's previous request for the same route.

    Unlike duplicate rows, these have distinct ids, so both may have been billed. Each row includes
    the earlier request, the gap in microseconds and both amounts. Phone bookings have only a date,
    so their pickup time is used instead; those without a pickup are excluded.
    """
    tables = load_tables(spark, source)
    booking_keys = ["client_id", "source", "destination"]
    event_time = F.when(is_midnight("requested_at"), F.col("pickup_ts")).otherwise(
        F.col("requested_at")
    )
    requests_df = (
        rides(
            tables,
            *booking_keys,
            "requested_at",
            "pickup_ts",
            "amount",
            having=REQUESTED_STAGES,
        )
        .withColumn("position", epoch_micros(event_time))
        .dropna(subset=[*booking_keys, "position"])
        .withColumn("booked", F.struct("request_id", "position", "amount"))
    )
    hot_clients = find_hot_keys(tables["request"], "client_id")
    return (
        Timeline(requests_df, booking_keys, ["position", "request_id"], hot_clients)
        .with_previous("booked", "earlier")
        .select(
            "request_id",
            F.col("earlier.request_id").alias("earlier_request_id"),
            *booking_keys,
            (F.col("position") - F.col("earlier.position")).alias("gap"),
            "amount",
            F.col("earlier.amount").alias("earlier_amount"),
        )
        .where(F.col("gap") <= to_micros(timedelta(minutes=minutes)))
    )


def implausible_speeds(
    spark: SparkSession, source: Source, *, max_mph: float = 100
) -> DataFrame:
    """Find rides whose implied straight-line speed exceeds ``max_mph``.

    These rides have an incorrect timestamp or place, which distorts driving time and mileage.
    Rides with a positive distance and zero duration are returned with a null ``mph``. Rides with a
    negative duration have no speed and are reported by ``ride_integrity_check`` instead.
    """
    columns = ["driver_id", "pickup_ts", "dropoff_ts"]
    rides_df = rides_with_miles(
        load_tables(spark, source), *columns, having=[*COMPLETED_STAGES, "pickup"]
    )
    duration = elapsed_micros("pickup_ts", "dropoff_ts").alias("duration")
    scaled_miles = F.col("miles") * to_micros(timedelta(hours=1))
    return (
        rides_df.select("request_id", "driver_id", "miles", duration)
        .withColumn("mph", safe_divide(scaled_miles, "duration"))
        .where(
            (F.col("duration") >= 0)
            & (scaled_miles > float(max_mph) * F.col("duration"))
        )
    )
