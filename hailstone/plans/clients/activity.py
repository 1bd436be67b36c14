"""Queries on client ride frequency and regularity.

Rides are aggregated before they are joined to the client table, so an account with a large share
of all rides contributes only a few rows to each join and window.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import (
    MONTHS_IN_YEAR,
    truncate_to_month,
    zero_pad,
    timestamp_ntz_literal,
)
from hailstone.functions.values import fill_nulls_with_zero
from hailstone.operators.periods import distinct_periods, densify_periods
from hailstone.operators.ranking import filter_extreme_k_values
from hailstone.plans.clients.contacts import get_client_contacts
from hailstone.plans.rides import COMPLETED_STAGES, rides
from hailstone.sources.scratch import materialize
from hailstone.sources.tables import RideTables, Source, load_tables


def client_active_months(spark: SparkSession, source: Source) -> DataFrame:
    """Count the calendar months in which each client completed a ride, most active first.

    Drop-offs with no matching client are reported as the single row ``(null, null, 0)``.
    """
    tables = load_tables(spark, source)
    active_months = _active_months(
        rides(tables, "client_id", "requested_at", having=["dropoff"])
    )
    is_known_client = F.col("known")
    return (
        active_months.join(
            tables["client"].withColumn("known", F.lit(True)), "client_id", "left"
        )
        .select(
            F.when(is_known_client, F.col("client_id")).alias("client_id"),
            "email",
            F.when(is_known_client, F.col("months")).otherwise(0).alias("months"),
        )
        .distinct()
        .orderBy(F.desc("months"), "client_id")
    )


def client_active_months_all(spark: SparkSession, source: Source) -> DataFrame:
    """Count the months with a completed ride for every client, with zero for inactive clients."""
    tables = load_tables(spark, source)
    active_months = _active_months(
        rides(tables, "client_id", "requested_at", having=COMPLETED_STAGES)
    )
    return (
        tables["client"]
        .join(active_months, "client_id", "left")
        .select("client_id", "email", *fill_nulls_with_zero("months"))
        .orderBy(F.desc("months"), "client_id")
    )


def _active_months(completed_rides: DataFrame) -> DataFrame:
    month_count = F.count_distinct(truncate_to_month("requested_at"))
    return completed_rides.groupBy("client_id").agg(month_count.alias("months"))


def client_year_rides(spark: SparkSession, source: Source) -> DataFrame:
    """Count completed rides for every client and year, filling gaps with zero.

    The result covers the years with at least one drop-off, but each ride counts toward the year of
    its request.
    """
    tables = load_tables(spark, source)
    return _client_year_grid(tables, _count_rides_by_client_year(tables))


def frequent_riders(spark: SparkSession, source: Source, *, k: int = 3) -> DataFrame:
    """List the client-years with the ``k`` highest and ``k`` lowest ride counts across all years."""
    return _top_and_bottom_clients(load_tables(spark, source), k)


def frequent_riders_per_year(
    spark: SparkSession, source: Source, *, k: int = 3
) -> DataFrame:
    """List the clients with the ``k`` highest and ``k`` lowest ride counts within each year."""
    return _top_and_bottom_clients(load_tables(spark, source), k, "year")


def _count_rides_by_client_year(tables: RideTables) -> DataFrame:
    return (
        rides(tables, "client_id", "requested_at", having=COMPLETED_STAGES)
        .groupBy("client_id", F.year("requested_at").alias("year"))
        .agg(F.count("*").alias("rides"))
    )


def _distinct_years(tables: RideTables) -> Column:
    return distinct_periods(tables["dropoff"], F.year("datetime"))


def _client_year_grid(tables: RideTables, ride_counts: DataFrame) -> DataFrame:
    clients = tables["client"].select("client_id")
    grid = densify_periods(
        clients, "client_id", _distinct_years(tables), ride_counts, "year"
    )
    return grid.select(
        "client_id", zero_pad("year", 4).alias("year"), *fill_nulls_with_zero("rides")
    )


def _top_and_bottom_clients(tables: RideTables, k: int, *period_cols: str) -> DataFrame:
    """Return the client-years with the ``k`` highest and ``k`` lowest distinct ride counts.

    The distinct counts come from the sparse aggregate, plus zero for any year in which some client
    has no rides. A year with ``n`` rides has at most ``sqrt(2 n)`` distinct counts, so they fit in
    one array.
    """
    known_client_counts = _count_rides_by_client_year(tables).join(
        tables["client"], "client_id", "left_semi"
    )
    ride_counts = materialize(known_client_counts, "client-years")
    year_stats = ride_counts.groupBy("year").agg(
        F.count("*").alias("cells"), F.collect_set("rides").alias("values")
    )
    observed_counts = F.coalesce("values", F.array())
    counts_with_zero = F.when(
        F.zeroifnull("cells") < F.col("clients"), F.concat(observed_counts, F.lit([0]))
    )
    distinct_counts = (
        tables["client"]
        .agg(F.count("*").alias("clients"))
        .withColumn("year", F.explode(_distinct_years(tables)))
        .join(year_stats, "year", "left")
        .select(
            zero_pad("year", 4), F.explode(counts_with_zero.otherwise(observed_counts))
        )
        .toDF("year", "rides")
    )
    grid = _client_year_grid(tables, ride_counts)
    extremes = filter_extreme_k_values(
        grid, "rides", k, *period_cols, values=distinct_counts
    )
    return extremes.orderBy(F.desc("rides"), "year", "client_id")


def year_round_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Find the clients who completed a ride in every month of a year."""
    return (
        rides(
            load_tables(spark, source),
            "client_id",
            "requested_at",
            having=COMPLETED_STAGES,
        )
        .groupBy("client_id", truncate_to_month("requested_at").alias("month"))
        .count()
        .groupBy("client_id", F.year("month").alias("year"))
        .agg(
            F.sum("count").alias("rides"),
            F.min("count").alias("fewest_in_a_month"),
            F.count("*").alias("months"),
        )
        .where(F.col("months") == MONTHS_IN_YEAR)
        .drop("months")
    )


def dormant_clients(
    spark: SparkSession, source: Source, *, since: date = date(2015, 1, 1)
) -> DataFrame:
    """List the clients with no requests on or after ``since``, with their contact details."""
    tables = load_tables(spark, source)
    latest_requests = (
        tables["request"]
        .groupBy("client_id")
        .agg(F.max("datetime").alias("last_request"))
    )
    last_request = F.col("last_request")
    return (
        get_client_contacts(tables)
        .join(latest_requests, "client_id", "left")
        .where(last_request.isNull() | (last_request < timestamp_ntz_literal(since)))
    )
