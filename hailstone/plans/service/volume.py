"""Service-wide request, ride and billing volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import (
    to_calendar_date,
    format_iso_month,
    truncate_to_month,
    zero_pad,
)
from hailstone.functions.values import mean_amount, safe_divide, compare_to_mean
from hailstone.operators.sizing import with_small_task_session
from hailstone.plans.rides import COMPLETED_STAGES, REQUESTED_STAGES, rides
from hailstone.sources.scratch import materialize
from hailstone.sources.tables import Source, load_tables
from hailstone.sources.views import NamedViews

# Maps each funnel step to the flag column it counts.
FUNNEL_STEPS = {
    "dispatched": "has_dispatch",
    "picked_up": "has_pickup",
    "completed": "has_dropoff",
    "billed": "has_billed",
    "driver_rated": "has_driverrating",
    "client_rated": "has_clientrating",
}

COMPLETED_RIDES_SQL = """
    SELECT request_id, client_id, requested_at, amount
    FROM (
        SELECT request_id, any_value(client_id) AS client_id, any_value(datetime) AS requested_at
        FROM {request}
        GROUP BY request_id
    )
    JOIN (SELECT DISTINCT request_id FROM {dropoff}) USING (request_id)
    LEFT JOIN (
        SELECT request_id, any_value(amount) AS amount FROM {billed} GROUP BY request_id
    ) USING (request_id)
"""

YEARLY_TOTALS_SQL = """
    SELECT year(requested_at) AS year,
           count(*) AS rides,
           count(DISTINCT client_id) AS clients,
           sum(amount) AS billings
    FROM {completed_rides}
    GROUP BY ALL
"""


def service_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize all completed rides in one row."""
    tables = load_tables(spark, source)
    return rides(
        tables, "client_id", "requested_at", "amount", having=COMPLETED_STAGES
    ).agg(
        F.count("*").alias("rides"),
        F.count_distinct("client_id").alias("clients"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
        F.count("amount").alias("fares"),
        F.sum("amount").alias("billings"),
        F.min("amount").alias("min_fare"),
        F.max("amount").alias("max_fare"),
        mean_amount("amount").alias("avg_fare"),
    )


def named_view_session(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate completed rides by year, using SQL over temp views that are dropped afterwards."""
    tables = load_tables(spark, source)
    with NamedViews(spark) as views:
        for name in ("request", "dropoff", "billed"):
            views.publish(name, tables[name])
        views.publish("completed_rides", COMPLETED_RIDES_SQL)
        return views.sql(YEARLY_TOTALS_SQL)


def requests_by_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests and distinct clients by year, month, day and month of the year."""
    periods = {
        "year": F.year("requested_at"),
        "month": truncate_to_month("requested_at"),
        "day": to_calendar_date("requested_at"),
        "month_of_year": F.month("requested_at"),
    }
    grain = F.coalesce(*[F.when(F.isnotnull(name), name) for name in periods])
    period_label = F.coalesce(
        zero_pad("year", 4),
        format_iso_month("month"),
        F.col("day").cast("string"),
        zero_pad("month_of_year", 2),
    )
    # The distinct count holds one entry per client and period in each task, so keep tasks small.
    tables = with_small_task_session(
        load_tables(spark, source), *REQUESTED_STAGES, fan_out=len(periods)
    )
    counts_df = (
        rides(tables, "client_id", "requested_at", having=REQUESTED_STAGES)
        .withColumns(periods)
        .groupingSets([[name] for name in periods], *periods)
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("client_id").alias("clients"),
            F.min("requested_at").alias("first_request"),
            F.max("requested_at").alias("last_request"),
        )
        .select(grain.alias("grain"), period_label.alias("period"), "*")
        .drop(*periods)
    )
    return materialize(counts_df, "calendar-counts", spark)


def ride_funnel_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Count how many of each month's requests reach each stage, from dispatch to rating."""
    step_counts = [F.count_if(flag).alias(step) for step, flag in FUNNEL_STEPS.items()]
    return (
        rides(
            load_tables(spark, source),
            "requested_at",
            *FUNNEL_STEPS.values(),
            having=REQUESTED_STAGES
        )
        .groupBy(truncate_to_month("requested_at").alias("month"))
        .agg(F.count("*").alias("requests"), *step_counts)
        .withColumn("completion_rate", safe_divide("completed", "requests"))
    )


def fares_above_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return bills whose amount exceeds the exact mean of all bills."""
    bills_df = (
        load_tables(spark, source)["billed"].where(F.isnotnull("amount")).distinct()
    )
    totals = F.struct(F.sum("amount").alias("total"), F.count("*").alias("bills"))
    return (
        bills_df.withColumn("all", bills_df.agg(totals).scalar())
        .where(compare_to_mean("amount", "all.total", "all.bills") > 0)
        .select(
            "request_id",
            "amount",
            safe_divide("all.total", "all.bills").alias("mean_amount"),
        )
    )
