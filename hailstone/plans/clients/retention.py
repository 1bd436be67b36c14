"""Queries on client retention, churn and reactivation.

Windows run over one row per client and day or month, or over daily or monthly totals, so every
window partition is bounded by the number of calendar periods.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import to_calendar_date, truncate_to_month, month_diff
from hailstone.functions.values import fill_nulls_with_zero
from hailstone.operators.periods import densify_periods
from hailstone.plans.rides import COMPLETED_STAGES, rides
from hailstone.sources.scratch import materialize
from hailstone.sources.tables import RideTables, Source, load_tables


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for each cohort of clients, grouped by month of first ride."""
    cohort_activity = materialize(
        _client_months(load_tables(spark, source))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("client_id")))
        .groupBy("cohort", month_diff("cohort", "month").alias("months_since"))
        .agg(F.count("*").alias("active_clients")),
        "cohort-months",
    )
    last_month = cohort_activity.agg(
        F.max(F.add_months("cohort", "months_since"))
    ).scalar()
    cohorts = cohort_activity.where(F.col("months_since") == 0).select(
        "cohort",
        F.col("active_clients").alias("cohort_size"),
        last_month.alias("last_month"),
    )
    month_offsets = F.sequence(F.lit(0), month_diff("cohort", "last_month"))
    return (
        densify_periods(
            cohorts, "cohort", month_offsets, cohort_activity, "months_since"
        )
        .select(
            "cohort",
            "months_since",
            "cohort_size",
            *fill_nulls_with_zero("active_clients")
        )
        .withColumn("retention", F.col("active_clients") / F.col("cohort_size"))
    )


def client_growth_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Split each month's active clients into new, retained and returned, and count churned clients.

    A client counts as ``lost`` in the first inactive month after an active one, so the
    month-over-month change in ``active`` is ``new + returned - lost``. The month of the latest
    request is incomplete, so its ``lost`` is null and its other counts are month-to-date.
    """
    tables = load_tables(spark, source)
    client_window = Window.partitionBy("client_id").orderBy("month")
    months_since_prev = F.col("since")
    months_until_next = F.col("until")
    by_month = (
        _client_months(tables)
        .withColumns(
            {
                "since": month_diff(F.lag("month").over(client_window), "month"),
                "until": month_diff("month", F.lead("month").over(client_window)),
            }
        )
        .withColumn(
            "offset",
            F.explode(
                F.when(months_until_next == 1, F.lit([0])).otherwise(F.lit([0, 1]))
            ),
        )
        .groupBy(F.add_months("month", "offset").alias("month"))
    )
    is_active = F.col("offset") == 0
    totals = by_month.agg(
        F.count_if(is_active).alias("active"),
        F.count_if(is_active & months_since_prev.isNull()).alias("new"),
        F.count_if(is_active & (months_since_prev == 1)).alias("retained"),
        F.count_if(is_active & (months_since_prev > 1)).alias("returned"),
        F.count_if(~is_active).alias("lost"),
    )
    current_month = tables["request"].agg(truncate_to_month(F.max("datetime"))).scalar()
    lost_count = F.when(F.col("month") < current_month, F.col("lost"))
    return totals.where(F.col("month") <= current_month).withColumn("lost", lost_count)


def client_return_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the share of clients who ride again within ``idle_days``, to time win-back offers.

    Each day with a ride starts an idle period. ``pauses`` counts the periods lasting at least
    ``idle_days``, and ``returned`` those that ended at exactly that length. Periods still open at
    the end of the data are right-censored (the Kaplan-Meier estimator); dropping them would
    overstate the return rate.
    """
    completed_rides = rides(
        load_tables(spark, source), "client_id", "requested_at", having=COMPLETED_STAGES
    )
    next_ride_day = F.lead("day").over(Window.partitionBy("client_id").orderBy("day"))
    last_observed_day = F.max("open_since").over(Window.partitionBy())
    survival_probability = F.product(1 - F.col("returned") / F.col("pauses"))
    return (
        completed_rides.select(
            "client_id", to_calendar_date("requested_at").alias("day")
        )
        .distinct()
        .withColumn("length", F.datediff(next_ride_day, "day"))
        .groupBy("length", F.when(F.isnull("length"), F.col("day")).alias("open_since"))
        .count()
        .withColumn(
            "idle_days",
            F.coalesce("length", F.datediff(last_observed_day, "open_since")),
        )
        .groupBy("idle_days")
        .agg(
            F.sum("count").alias("pauses"),
            F.sum(F.when(F.isnull("length"), 0).otherwise(F.col("count"))).alias(
                "returned"
            ),
        )
        .withColumn("pauses", F.sum("pauses").over(Window.orderBy(F.desc("idle_days"))))
        .where(F.col("returned") > 0)
        .withColumn(
            "returned_share", 1 - survival_probability.over(Window.orderBy("idle_days"))
        )
    )


def _client_months(tables: RideTables) -> DataFrame:
    completed_rides = rides(
        tables, "client_id", "requested_at", having=COMPLETED_STAGES
    )
    return completed_rides.select(
        "client_id", truncate_to_month("requested_at").alias("month")
    ).distinct()
