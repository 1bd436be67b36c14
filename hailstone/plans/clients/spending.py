"""Queries on client spending and declining activity."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import (
    is_before_year,
    is_in_year,
    truncate_to_month,
    format_report_month,
)
from hailstone.functions.values import (
    MONEY_TOTAL_TYPE,
    mean_amount,
    money_sort_keys,
    safe_divide,
    compare_to_mean,
    fill_nulls_with_zero,
)
from hailstone.operators.periods import distinct_periods, densify_periods
from hailstone.operators.sizing import with_small_task_session
from hailstone.operators.skew import find_hot_keys, get_shuffle_partitions, spread
from hailstone.operators.timeline import Timeline
from hailstone.plans.clients.contacts import get_client_contacts
from hailstone.plans.rides import COMPLETED_STAGES, REQUESTED_STAGES, rides
from hailstone.sources.scratch import materialize
from hailstone.sources.tables import RideTables, Source, load_tables

# Labels for a client's monthly spend relative to that month's mean fare.
AT_OR_ABOVE = "at or above"
BELOW = "below"

DECILES = 10

# Target client-month rows per task. These rows compress too well to size partitions by bytes.
GRID_TASK_ROWS = 750_000


def client_period_totals(
    spark: SparkSession, source: Source, *, year: int = 2014
) -> DataFrame:
    """Return each client's spend before ``year`` and billed ride counts for that year and the next.

    A period with no billed rides is null, not zero.
    """
    tables = load_tables(spark, source)
    clients = tables["client"].select("client_id")
    return clients.join(_period_totals(tables, year), "client_id", "left")


def declining_clients(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2014,
    min_billed: int = 500,
    max_rides: int = 10,
) -> DataFrame:
    """Find former high spenders who still ride but less often, as win-back candidates.

    These clients were billed more than ``min_billed`` before ``year``, had at most ``max_rides``
    billed rides in that year, and had fewer, but at least one, in the following year.
    """
    tables = load_tables(spark, source)
    active_client_totals = _period_totals(tables, year).where(
        F.col("rides_next").isNotNull()
    )
    return _find_declining_clients(tables, active_client_totals, min_billed, max_rides)


def declining_clients_with_lapsed(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2014,
    min_billed: int = 500,
    max_rides: int = 10,
) -> DataFrame:
    """Find former high spenders who now ride less often, including those who have churned."""
    tables = load_tables(spark, source)
    return _find_declining_clients(
        tables, _period_totals(tables, year), min_billed, max_rides
    )


def _period_totals(tables: RideTables, year: int) -> DataFrame:
    billed_rides = rides(
        tables,
        "client_id",
        "requested_at",
        "amount",
        having=["request", "billed"],
        # This keeps nearly all history, so id-range pruning would not be worth the extra scan.
        prepare=lambda requests: requests.where(
            is_before_year("requested_at", year + 2)
        ),
    )
    return billed_rides.groupBy("client_id").agg(
        F.sum(F.when(is_before_year("requested_at", year), F.col("amount"))).alias(
            "billed_before"
        ),
        F.sum(F.when(is_in_year("requested_at", year), 1)).alias("rides_year"),
        F.sum(F.when(is_in_year("requested_at", year + 1), 1)).alias("rides_next"),
    )


def _find_declining_clients(
    tables: RideTables, totals: DataFrame, min_billed: int, max_rides: int
) -> DataFrame:
    decline = F.col("rides_year") - F.zeroifnull("rides_next")
    declining = totals.where(
        (F.col("billed_before") > min_billed)
        & (F.col("rides_year") <= max_rides)
        & (decline > 0)
    ).select(
        "client_id", F.col("billed_before").alias("billed"), decline.alias("decline")
    )
    return get_client_contacts(tables).join(declining, "client_id")


def monthly_average_fare(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean fare of completed rides for each month."""
    return (
        rides(load_tables(spark, source), "requested_at", "amount", having=["dropoff"])
        .groupBy(truncate_to_month("requested_at").alias("month"))
        .agg(mean_amount("amount").alias("avg_fare"))
        .withColumn("month", format_report_month("month"))
    )


def client_monthly_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the spend of each active client-month with that month's mean fare per ride."""
    tables = load_tables(spark, source)
    spend = _monthly_spend(
        rides(tables, "client_id", "requested_at", "amount", having=["dropoff"])
    )
    return spend.select("client_id", "month", "total", "avg_fare", _comparison_label())


def monthly_spend_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare every client's spend in every month with that month's mean fare per ride.

    The result covers the months with at least one request. Rows are sorted lexicographically by
    month label, so ``'2014 10'`` comes before ``'2014 2'``.
    """
    tables = load_tables(spark, source)
    small_task_tables = with_small_task_session(tables, *COMPLETED_STAGES, "billed")
    spend = _monthly_spend(
        rides(
            small_task_tables,
            "client_id",
            "requested_at",
            "amount",
            having=COMPLETED_STAGES,
        )
    )
    request_months = (
        small_task_tables["request"]
        .select(truncate_to_month("datetime").alias("month"))
        .distinct()
    )
    request_months = materialize(request_months, "requested-months")
    month_labels = distinct_periods(request_months, format_report_month("month"))
    clients = tables["client"].select("client_id")
    num_grid_rows = clients.count() * request_months.count()
    num_partitions = max(
        math.ceil(num_grid_rows / GRID_TASK_ROWS), get_shuffle_partitions(clients)
    )
    spend = spread(spend.drop("avg_fare"), "client_id", tasks=num_partitions)
    total_sort_keys = money_sort_keys("total")
    order_by = ["month", *total_sort_keys, "client_id"]
    return (
        densify_periods(
            clients, "client_id", month_labels, spend, "month", num_partitions
        )
        .select(
            "client_id", "month", *fill_nulls_with_zero("total"), _comparison_label()
        )
        .withColumns(total_sort_keys)
        .repartitionByRange(num_partitions, *order_by)
        .orderBy(*order_by)
        .drop(*total_sort_keys)
    )


def _monthly_spend(completed_rides: DataFrame) -> DataFrame:
    """Return each client-month's ``total``, the month's ``avg_fare`` and a ``reaches_mean`` flag."""
    by_client_month = completed_rides.groupBy(
        "client_id", truncate_to_month("requested_at").alias("month")
    )
    spend = materialize(
        by_client_month.agg(
            F.sum("amount").alias("total"), F.count("amount").alias("fares")
        ),
        "monthly-spend",
    )
    month_totals = spend.groupBy(F.col("month").alias("whole_month")).agg(
        F.sum("total").alias("month_total"), F.sum("fares").alias("month_fares")
    )
    reaches_mean = compare_to_mean("total", "month_total", "month_fares") >= 0
    # Safe to broadcast: the totals have only one row per month.
    return spend.join(
        F.broadcast(month_totals), F.col("month").eqNullSafe(F.col("whole_month"))
    ).select(
        "client_id",
        format_report_month("month").alias("month"),
        "total",
        safe_divide("month_total", "month_fares").alias("avg_fare"),
        reaches_mean.alias("reaches_mean"),
    )


def _comparison_label() -> Column:
    return (
        F.when(F.col("reaches_mean"), AT_OR_ABOVE).otherwise(BELOW).alias("comparison")
    )


def client_lifetime_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per client with lifetime activity, spend and most frequent destination."""
    tables = load_tables(spark, source)
    columns = ["client_id", "requested_at", "destination", "amount", "has_dropoff"]
    is_completed = F.col("has_dropoff")
    by_destination = (
        rides(tables, *columns, having=REQUESTED_STAGES)
        .groupBy("client_id", "destination")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_completed).alias("rides"),
            F.sum(F.when(is_completed, F.col("amount"))).alias("spend"),
            F.min(F.when(is_completed, F.col("requested_at"))).alias("first_ride"),
            F.max(F.when(is_completed, F.col("requested_at"))).alias("last_ride"),
        )
    )
    is_visited = (F.col("rides") > 0) & F.col("destination").isNotNull()
    most_visited = F.min(F.when(is_visited, F.struct(-F.col("rides"), "destination")))
    totals = by_destination.groupBy("client_id").agg(
        F.sum("requests").alias("requests"),
        F.sum("rides").alias("rides"),
        F.sum("spend").cast(MONEY_TOTAL_TYPE).alias("spend"),
        F.min("first_ride").alias("first_ride"),
        F.max("last_ride").alias("last_ride"),
        most_visited["destination"].alias("top_destination"),
    )
    zero_filled_cols = fill_nulls_with_zero("requests", "rides", "spend")
    return (
        tables["client"]
        .join(totals, "client_id", "left")
        .select(
            "client_id", *zero_filled_cols, "first_ride", "last_ride", "top_destination"
        )
    )


def client_spend_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each year's billings that comes from each decile of paying clients.

    Decile 1 has the lowest spend. Clients with equal spend share a decile, so decile sizes can be
    uneven. The ranking is exact, but avoids sorting a large year in a single task.
    """
    spend_distribution = materialize(
        rides(
            load_tables(spark, source),
            "client_id",
            "requested_at",
            "amount",
            having=COMPLETED_STAGES,
        )
        .groupBy("client_id", F.year("requested_at").alias("year"))
        .agg(F.sum("amount").alias("total"))
        .where(F.col("total") > 0)
        .groupBy("year", "total")
        .agg(F.count("*").alias("clients"), F.sum("total").alias("spend")),
        "spend-levels",
    )
    clients_per_year = spend_distribution.groupBy("year").agg(
        F.sum("clients").alias("all_clients")
    )
    decile = F.call_function("div", F.col("below") * DECILES, F.col("all_clients")) + 1
    return (
        Timeline(
            spend_distribution,
            ["year"],
            ["total"],
            find_hot_keys(spend_distribution, "year"),
        )
        .with_running_sum("clients", "below")
        .join(F.broadcast(clients_per_year), "year")
        .groupBy("year", decile.cast("int").alias("decile"))
        .agg(
            F.sum("clients").alias("clients"),
            F.min("total").alias("least_total"),
            F.sum("spend").cast(MONEY_TOTAL_TYPE).alias("spend"),
        )
        .withColumn(
            "share",
            safe_divide("spend", F.sum("spend").over(Window.partitionBy("year"))),
        )
    )
