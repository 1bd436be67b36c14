"""Route reports. A route is an ordered (source, destination) pair, compared exactly as stored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import is_in_year
from hailstone.functions.values import MONEY_TOTAL_TYPE, mean_amount, safe_divide
from hailstone.operators.periods import period_deltas
from hailstone.plans.rides import (
    COMPLETED_STAGES,
    DRIVEN_STAGES,
    REQUESTED_STAGES,
    rides,
    with_locations,
    with_miles,
)
from hailstone.sources.tables import Source, load_tables

ROUTE_KEYS = ["source", "destination"]


def ride_endpoints(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich the driven rides between known places with coordinates, the driver and the fare."""
    tables = load_tables(spark, source)
    driven_rides = rides(
        tables, "requested_at", *ROUTE_KEYS, "driver_id", "amount", having=DRIVEN_STAGES
    )
    return with_locations(driven_rides, tables).select(
        "request_id",
        F.col("requested_at").alias("datetime"),
        *_name_and_coordinates("source"),
        *_name_and_coordinates("destination"),
        "driver_id",
        "amount",
    )


def _name_and_coordinates(endpoint: str) -> list[Column]:
    location = F.col(f"{endpoint}_location")
    return [
        F.col(endpoint),
        location["lon"].alias(f"{endpoint}_lon"),
        location["lat"].alias(f"{endpoint}_lat"),
    ]


def route_mileage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute great-circle distance, ride count and mean fare per route between known places."""
    tables = load_tables(spark, source)
    routes = (
        rides(tables, *ROUTE_KEYS, "amount", having=COMPLETED_STAGES)
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("rides"), mean_amount("amount").alias("avg_fare"))
    )
    total_miles = (F.col("miles") * F.col("rides")).alias("total_miles")
    return with_miles(routes, tables).select(
        *ROUTE_KEYS, "miles", "rides", total_miles, "avg_fare"
    )


def route_year_deltas(
    spark: SparkSession, source: Source, *, base: int = 2014, other: int = 2015
) -> DataFrame:
    """Compare two years of rides and billings for every route, treating a missing year as zero."""
    completed_rides = rides(
        load_tables(spark, source),
        *ROUTE_KEYS,
        "requested_at",
        "amount",
        having=COMPLETED_STAGES,
        requested=is_in_year("requested_at", base) | is_in_year("requested_at", other),
    )
    return period_deltas(
        completed_rides,
        keys=ROUTE_KEYS,
        period=F.year("requested_at"),
        periods=(base, other),
        measures={"rides": F.lit(1), "billings": F.col("amount")},
    ).withColumn("billings_increase", F.col("billings_increase").cast(MONEY_TOTAL_TYPE))


def billings_bridge(
    spark: SparkSession, source: Source, *, base: int = 2014, other: int = 2015
) -> DataFrame:
    """Decompose each origin's change in billings between two years into its components.

    ``increase`` is the sum of new routes, lost routes and, for routes active in both years, the
    change in ride count at the base-year mean fare (``volume``) and the remainder (``price``).
    """
    base_rides = F.col(f"rides_{base}")
    base_billings = F.col(f"billings_{base}")
    is_new = base_rides == 0
    is_lost = F.col(f"rides_{other}") == 0
    increase = F.col("billings_increase")
    volume_effect = F.col("rides_increase") * safe_divide(base_billings, base_rides)

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return (
        route_year_deltas(spark, source, base=base, other=other)
        .groupBy("source")
        .agg(
            F.sum(increase).cast(MONEY_TOTAL_TYPE).alias("increase"),
            sum_if(is_new, increase).cast(MONEY_TOTAL_TYPE).alias("new_routes"),
            sum_if(is_lost, increase).cast(MONEY_TOTAL_TYPE).alias("lost_routes"),
            sum_if(~is_new & ~is_lost, volume_effect).alias("volume"),
            sum_if(~is_new & ~is_lost, increase - volume_effect).alias("price"),
        )
    )


def approx_heavy_routes(
    spark: SparkSession, source: Source, *, one_in: int = 1000
) -> DataFrame:
    """Find the routes that account for at least ``1 / one_in`` of all requests that have a route.

    Approximate counts would suffice, but these are exact: deduplicating requests already requires
    a full shuffle, so a sketch would save little over partial aggregation.
    """
    routed_requests = rides(
        load_tables(spark, source),
        *ROUTE_KEYS,
        having=REQUESTED_STAGES,
        prepare=lambda requests: requests.dropna(subset=ROUTE_KEYS),
    )
    route_counts = routed_requests.groupBy(*ROUTE_KEYS).agg(
        F.count("*").alias("requests")
    )
    return route_counts.where(
        F.col("requests") * one_in >= route_counts.agg(F.sum("requests")).scalar()
    )
