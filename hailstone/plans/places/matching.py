"""Spatiotemporal matching of undispatched requests to idle drivers, and of poolable rides."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import MICROSECOND, epoch_micros, to_micros
from hailstone.functions.geo import has_finite_coordinates
from hailstone.functions.values import fill_nulls_with_zero
from hailstone.operators.proximity import (
    match_nearby_events,
    find_nearby_places,
    with_nearby_open_intervals,
)
from hailstone.operators.sizing import with_small_task_session
from hailstone.operators.skew import skew_join_totals
from hailstone.operators.timeline import Timeline
from hailstone.plans.drivers.trips import find_hot_drivers
from hailstone.plans.places.routes import ROUTE_KEYS
from hailstone.plans.rides import (
    COMPLETED_STAGES,
    REQUESTED_STAGES,
    TIMED_STAGES,
    rides,
)
from hailstone.sources.scratch import Scratch, materialize
from hailstone.sources.tables import RideTables, Source, load_tables


def nearest_idle_driver(
    spark: SparkSession, source: Source, *, minutes: float = 30, miles: float = 5
) -> DataFrame:
    """For each undispatched request, count the nearby idle drivers and return the nearest one.

    This distinguishes missed dispatches from supply shortages. A driver is idle at their last
    destination for ``minutes`` after the drop-off, unless another trip is in progress. Requests
    from places without coordinates are excluded. Distance ties are broken by lowest driver ID.
    """
    tables = with_small_task_session(
        load_tables(spark, source), *REQUESTED_STAGES, *TIMED_STAGES
    )
    idle_timeout = timedelta(minutes=minutes)
    requests = rides(
        tables, "source", "requested_at", "has_dispatch", having=REQUESTED_STAGES
    )
    undispatched = _filter_geocoded(
        requests.where("NOT has_dispatch"), tables, "source"
    ).select(
        "request_id",
        F.struct("source", epoch_micros("requested_at").alias("instant")).alias(
            "moment"
        ),
    )
    with Scratch(tables.spark) as scratch:
        undispatched, idle_intervals = scratch.keep(undispatched), scratch.keep(
            _get_idle_intervals(tables, idle_timeout)
        )
        nearby_places = scratch.keep(find_nearby_places(tables["place"], miles))
        probes = scratch.keep(
            undispatched.select("moment.*").toDF("place", "instant").distinct()
        )
        matches = with_nearby_open_intervals(
            probes, idle_intervals, nearby_places, idle_timeout + MICROSECOND, scratch
        ).select(
            F.struct(F.col("place").alias("source"), "instant").alias("moment"),
            F.col("spells").alias("idle_drivers"),
            F.col("id").alias("driver_id"),
            "miles",
        )
        result = skew_join_totals(undispatched, matches, "moment", "left").select(
            "request_id", *fill_nulls_with_zero("idle_drivers"), "driver_id", "miles"
        )
        return materialize(result, "idle-drivers", spark)


def _get_idle_intervals(tables: RideTables, idle_timeout: timedelta) -> DataFrame:
    """Return each driver's idle intervals and their places, capped by ``idle_timeout``.

    An interval runs from a drop-off to the earliest pickup of any trip that ends later.
    """
    trips = rides(
        tables,
        "driver_id",
        "destination",
        "pickup_ts",
        "dropoff_ts",
        having=TIMED_STAGES,
    )
    reversed_trips = trips.where("dropoff_ts >= pickup_ts").select(
        "driver_id",
        "destination",
        (-epoch_micros("dropoff_ts")).alias("end"),
        (-epoch_micros("pickup_ts")).alias("start"),
        F.bitwise_not("request_id").alias("tie"),
    )
    idle_start = -F.col("end")
    idle_end = F.least(
        -F.col("next_start"), idle_start + to_micros(idle_timeout + MICROSECOND)
    )
    return (
        Timeline(
            reversed_trips, ["driver_id"], ["end", "tie"], find_hot_drivers(tables)
        )
        .with_running_max("start", "next_start")
        .select("driver_id", "destination", idle_start, idle_end)
        .toDF("id", "place", "since", "until")
        .where("since < until AND place IS NOT NULL")
    )


def poolable_rides(
    spark: SparkSession, source: Source, *, minutes: float = 15, miles: float = 1
) -> DataFrame:
    """For each ride, count the rides it could be pooled with and return the nearest in time.

    Two rides match if their pickups are within ``minutes``, and both their sources and their
    destinations are within ``miles``. ``gap`` is the time to the partner's pickup in microseconds,
    with ties broken by lowest ID. Rides from or to a place without coordinates are excluded.

    Rides are shuffled by time rather than replicated to each nearby route, and ride pairs are
    never shuffled.
    """
    tables = with_small_task_session(
        load_tables(spark, source), *COMPLETED_STAGES, "pickup"
    )
    completed_rides = rides(
        tables, *ROUTE_KEYS, "pickup_ts", having=[*COMPLETED_STAGES, "pickup"]
    )
    eligible_rides = _filter_geocoded(
        completed_rides.dropna(subset="pickup_ts"), tables, *ROUTE_KEYS
    )
    events = eligible_rides.select(
        "request_id", *ROUTE_KEYS, epoch_micros("pickup_ts")
    ).toDF("id", *ROUTE_KEYS, "instant")
    with Scratch(tables.spark) as scratch:
        nearby_places = scratch.keep(find_nearby_places(tables["place"], miles))
        matches = match_nearby_events(
            scratch.keep(events), nearby_places, timedelta(minutes=minutes), scratch
        )
        return materialize(
            matches.withColumnRenamed("id", "request_id"), "poolable-rides", spark
        )


def _filter_geocoded(
    requests: DataFrame, tables: RideTables, *place_columns: str
) -> DataFrame:
    """Keep rows where each of ``place_columns`` exactly matches a place with coordinates."""
    geocoded_names = (
        tables["place"].where(has_finite_coordinates("location")).select("name")
    )
    for column in place_columns:
        requests = requests.join(geocoded_names.toDF(column), column, "left_semi")
    return requests
