"""Driver mileage and billing reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import (
    to_calendar_date,
    elapsed_micros,
    is_in_year,
    epoch_micros,
    month_numbers,
    truncate_to_month,
    zero_pad,
)
from hailstone.functions.geo import great_circle_miles
from hailstone.functions.values import MONEY_TOTAL_TYPE, fill_nulls_with_zero
from hailstone.operators.periods import densify_periods, period_deltas
from hailstone.operators.ranking import filter_top_k_values
from hailstone.operators.timeline import Timeline
from hailstone.plans.drivers.trips import find_hot_drivers
from hailstone.plans.rides import (
    DRIVEN_STAGES,
    TIMED_STAGES,
    rides_with_miles,
    rides,
    with_locations,
)
from hailstone.sources.tables import RideTables, Source, load_tables


def driver_month_totals(
    spark: SparkSession, source: Source, *, year: int = 2014
) -> DataFrame:
    """Sum mileage and billings per driver and month of ``year``, for rides between known places."""
    return (
        _rides_with_month(load_tables(spark, source), is_in_year("requested_at", year))
        .groupBy("driver_id", "month")
        .agg(F.sum("miles").alias("mileage"), F.sum("amount").alias("billings"))
        .withColumn("month", zero_pad("month", 2))
    )


def driver_year_over_year(
    spark: SparkSession, source: Source, *, base: int = 2014, other: int = 2015
) -> DataFrame:
    """Compare two years of mileage and billings for every driver and month.

    Every driver has twelve rows, including inactive drivers. Unbilled rides count toward mileage
    only, and rides to or from an unknown place are excluded from both measures.
    """
    tables = load_tables(spark, source)
    deltas = period_deltas(
        _rides_with_month(
            tables, is_in_year("requested_at", base) | is_in_year("requested_at", other)
        ),
        keys=["driver_id", "month"],
        period=F.year("requested_at"),
        periods=(base, other),
        measures={"mileage": F.col("miles"), "billings": F.col("amount")},
    ).withColumn("billings_increase", F.col("billings_increase").cast(MONEY_TOTAL_TYPE))
    yearly_columns = [
        f"{name}_{year}" for year in (base, other) for name in ("mileage", "billings")
    ]
    measures = fill_nulls_with_zero(
        *yearly_columns, "billings_increase", "mileage_increase"
    )
    drivers = tables["driver"].select("driver_id")
    return (
        densify_periods(drivers, "driver_id", month_numbers(), deltas, "month")
        .select("driver_id", zero_pad("month", 2).alias("month"), *measures)
        .orderBy("driver_id", "month")
    )


def _rides_with_month(tables: RideTables, request_filter: Column) -> DataFrame:
    """Return driven rides between known places that match ``request_filter``, with their month."""
    columns = ["driver_id", "requested_at", "amount"]
    driven_rides = rides_with_miles(
        tables, *columns, having=DRIVEN_STAGES, requested=request_filter
    )
    return driven_rides.withColumn("month", F.month("requested_at"))


def top_earning_drivers(
    spark: SparkSession, source: Source, *, k: int = 3
) -> DataFrame:
    """List the drivers with the top ``k`` billing totals in each month, including ties."""
    totals = (
        rides(
            load_tables(spark, source),
            "driver_id",
            "requested_at",
            "amount",
            having=DRIVEN_STAGES,
        )
        .groupBy(truncate_to_month("requested_at").alias("month"), "driver_id")
        .agg(F.sum("amount").alias("billings"))
    )
    return filter_top_k_values(totals, "billings", k, "month").select(
        *totals.columns, "level"
    )


def driver_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per driver with workload, billing and rating metrics."""
    tables = load_tables(spark, source)
    columns = ["driver_id", "pickup_ts", "dropoff_ts", "amount", "driver_rating"]
    totals = (
        rides(tables, *columns, having=["dispatch"])
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("dispatched"),
            F.count("dropoff_ts").alias("completed"),
            F.count_distinct(to_calendar_date("dropoff_ts")).alias("active_days"),
            F.sum(elapsed_micros("pickup_ts", "dropoff_ts")).alias("driving"),
            F.sum(F.when(F.col("dropoff_ts").isNotNull(), F.col("amount"))).alias(
                "billings"
            ),
            F.avg("driver_rating").alias("mean_rating"),
        )
    )
    measures = fill_nulls_with_zero(
        "dispatched", "completed", "active_days", "driving", "billings"
    )
    return (
        tables["driver"]
        .join(totals, "driver_id", "left")
        .select("driver_id", "trained", *measures, "mean_rating")
    )


def empty_miles_between_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the miles each driver travels without a passenger between trips on the same day.

    A move is the leg from one trip's destination to the next trip's source. Its distance is
    measured only if both are known places with coordinates.
    """
    tables = load_tables(spark, source)
    columns = ["driver_id", "pickup_ts", "source", "destination"]
    trips = rides(tables, *columns, having=["request", *TIMED_STAGES])
    events = with_locations(trips, tables, "left").select(
        "driver_id",
        "request_id",
        "source_location",
        to_calendar_date("pickup_ts").alias("day"),
        epoch_micros("pickup_ts").alias("position"),
        # Wrap in a struct so that a trip to an unknown place is not skipped as a null.
        F.struct("destination_location").alias("arrival"),
    )
    timeline = Timeline(
        events,
        ["driver_id", "day"],
        ["position", "request_id"],
        find_hot_drivers(tables),
    )
    return (
        timeline.with_previous("arrival", "before")
        .withColumn(
            "miles",
            great_circle_miles("before.destination_location", "source_location"),
        )
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("trips"),
            F.count("before").alias("moves"),
            F.count("miles").alias("measured_moves"),
            F.zeroifnull(F.sum("miles")).alias("empty_miles"),
        )
    )
