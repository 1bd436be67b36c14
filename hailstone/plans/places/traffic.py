"""Demand and wait times by place. Place names are matched byte for byte."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import (
    elapsed_micros,
    format_iso_month,
    truncate_to_month,
    month_series,
)
from hailstone.functions.values import fill_nulls_with_zero
from hailstone.operators.periods import densify_periods
from hailstone.operators.ranking import exact_percentiles
from hailstone.operators.skew import skew_join_totals
from hailstone.plans.rides import COMPLETED_STAGES, REQUESTED_STAGES, rides
from hailstone.sources.tables import RideTables, Source, load_tables

WAIT_QUANTILES = {
    "median_wait": Fraction(1, 2),
    "p90_wait": Fraction(9, 10),
    "max_wait": Fraction(1),
}


def monthly_departures(tables: RideTables) -> DataFrame:
    """Count ``requests`` per source ``name`` and ``month``, omitting months with no requests."""
    return (
        rides(tables, "source", "requested_at", having=REQUESTED_STAGES)
        .groupBy(
            F.col("source").alias("name"),
            truncate_to_month("requested_at").alias("month"),
        )
        .agg(F.count("*").alias("requests"))
    )


def place_month_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Count departures for every place and month, filling missing months with zero."""
    tables = load_tables(spark, source)
    date_range = tables["request"].agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last")
    )
    months = date_range.select(month_series("first", "last")).scalar()
    places = tables["place"].select("name")
    grid = densify_periods(places, "name", months, monthly_departures(tables), "month")
    return grid.select(
        "name",
        format_iso_month("month").alias("month"),
        *fill_nulls_with_zero("requests")
    )


def place_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests and distinct clients for each place, as either source or destination."""
    tables = load_tables(spark, source)
    visits_by_place = _explode_place_visits(tables).groupBy("name")
    traffic = visits_by_place.agg(
        F.count_if("departs").alias("departures"),
        F.count_if("arrives").alias("arrivals"),
        F.count("*").alias("requests"),
        F.count_distinct("client_id").alias("clients"),
    )
    all_places = traffic.join(tables["place"], "name", "right")
    return all_places.select(
        "name", *fill_nulls_with_zero("departures", "arrivals", "requests", "clients")
    )


def one_way_origins(spark: SparkSession, source: Source) -> DataFrame:
    """Find the places that a client has requested as a source but never as a destination.

    A null destination could be any place, so clients with one are excluded entirely.
    """
    tables = load_tables(spark, source)
    excluded_clients = (
        tables["request"].where(F.isnull("destination")).select("client_id").distinct()
    )
    origins = (
        _explode_place_visits(tables)
        .groupBy("client_id", F.col("name").alias("source"))
        .agg(
            F.count_if("departs").alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .where(F.col("arrivals") == 0)
        .drop("arrivals")
    )
    return skew_join_totals(origins, excluded_clients, "client_id", "left_anti")


def unmatched_place_names(spark: SparkSession, source: Source) -> DataFrame:
    """List the names in requests that are not in the place table, with suggested corrections.

    Rides with these names are missing from every mileage report. ``candidates`` counts the places
    that match after normalizing case and whitespace. ``suggestion`` is set if exactly one matches.
    """
    tables = load_tables(spark, source)
    normalized_name = F.lower(F.trim(F.regexp_replace("name", r"\s+", " ")))
    candidates = (
        tables["place"]
        .groupBy(normalized_name.alias("spelling"))
        .agg(F.count("*").alias("candidates"), F.min("name").alias("place"))
    )
    unmatched = (
        _explode_place_visits(tables)
        .groupBy("name")
        .agg(F.count("*").alias("requests"))
        .join(tables["place"], "name", "left_anti")
        .withColumn("spelling", normalized_name)
    )
    suggestion = F.when(F.col("candidates") == 1, F.col("place")).alias("suggestion")
    return skew_join_totals(unmatched, candidates, "spelling", "left").select(
        "name", "requests", *fill_nulls_with_zero("candidates"), suggestion
    )


def _explode_place_visits(tables: RideTables) -> DataFrame:
    """Return a row per request and distinct endpoint ``name``, flagged ``departs``/``arrives``."""
    origin = F.col("source")
    destination = F.col("destination")
    is_same_place = origin.eqNullSafe(destination)

    def build_visit(name: Column, departs: Column, arrives: Column) -> Column:
        return F.struct(
            name.alias("name"), departs.alias("departs"), arrives.alias("arrives")
        )

    visits = F.array(
        build_visit(origin, F.lit(True), is_same_place),
        build_visit(F.when(~is_same_place, destination), is_same_place, F.lit(True)),
    )
    return (
        rides(tables, "client_id", "source", "destination", having=REQUESTED_STAGES)
        .select("client_id", F.inline(visits))
        .where(F.col("name").isNotNull())
    )


def place_hourly_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the net flow of cars per place and hour of day, for repositioning idle cars.

    A ride removes a car from its source in the pickup hour and adds one to its destination in the
    drop-off hour. A negative ``surplus`` is a shortfall covered by cars arriving empty.
    """
    tables = load_tables(spark, source)

    def build_movement(place_column: str, time_column: str, car_delta: int) -> Column:
        name = F.col(place_column).alias("name")
        hour = F.hour(time_column).alias("hour")
        return F.struct(name, hour, F.lit(car_delta).alias("cars"))

    movements = F.array(
        build_movement("source", "pickup_ts", -1),
        build_movement("destination", "dropoff_ts", 1),
    )
    columns = ["source", "destination", "pickup_ts", "dropoff_ts"]
    return (
        rides(tables, *columns, having=[*COMPLETED_STAGES, "pickup"])
        .select(F.inline(movements))
        .groupBy("name", "hour")
        .agg(
            F.count_if(F.col("cars") < 0).alias("departures"),
            F.count_if(F.col("cars") > 0).alias("arrivals"),
            F.sum("cars").alias("surplus"),
        )
        .join(tables["place"].select("name"), "name")
    )


def pickup_wait_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum pickup wait time for each place.

    Wait times are measured in microseconds from request to pickup. Negative values are ignored.
    """
    tables = load_tables(spark, source)
    waits = (
        rides(
            tables, "source", "requested_at", "pickup_ts", having=["request", "pickup"]
        )
        .select(
            F.col("source").alias("name"),
            elapsed_micros("requested_at", "pickup_ts").alias("wait"),
        )
        .where(F.col("wait") >= 0)
        .join(tables["place"].select("name"), "name")
    )
    return exact_percentiles(waits, "name", "wait", WAIT_QUANTILES).withColumnRenamed(
        "count", "waits"
    )
