"""Driver ratings and how they change with experience."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import (
    to_calendar_date,
    elapsed_micros,
    is_midnight,
    to_micros,
)
from hailstone.functions.ratings import (
    MAX_RATING,
    RATING_BUCKETS,
    is_valid_rating,
    rating_counts,
)
from hailstone.functions.values import safe_divide
from hailstone.plans.rides import DRIVEN_STAGES, rides
from hailstone.sources.tables import RideTables, Source, load_tables

DAYS_IN_WEEK = 7

# Lower bounds of the wait-time bands, in minutes.
WAIT_BANDS = [0, 5, 10, 15, 20, 30, 60]


def ratings_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Count each driver's ratings by value, for drivers with at least one top rating."""
    histogram_df = ratings_histogram_all_drivers(spark, source)
    return histogram_df.where(F.col(f"r{MAX_RATING}").isNotNull())


def ratings_histogram_all_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Count ratings by value for every driver. An empty bucket is null and sorts first."""
    tables = load_tables(spark, source)
    counts_df = (
        rides(tables, "driver_id", "driver_rating", having=["dispatch", "driverrating"])
        .groupBy("driver_id")
        .agg(*rating_counts("driver_rating"))
    )
    histogram_df = (
        tables["driver"].select("driver_id").join(counts_df, "driver_id", "left")
    )
    return histogram_df.orderBy(*map(F.desc_nulls_first, RATING_BUCKETS), "driver_id")


def driver_cutoffs(
    spark: SparkSession, source: Source, *, early_days: int = 4, min_days: int = 2
) -> DataFrame:
    """Return the early-period cutoff date for each driver active on at least ``min_days`` days."""
    return (
        rides(
            load_tables(spark, source),
            "driver_id",
            "requested_at",
            having=DRIVEN_STAGES,
        )
        .withColumn("day", to_calendar_date("requested_at"))
        .groupBy("driver_id")
        .agg(F.min("day").alias("first_day"), F.count_distinct("day").alias("days"))
        .where(F.col("days") >= min_days)
        .select("driver_id", F.date_add("first_day", early_days).alias("cutoff"))
    )


def early_late_ratings(
    spark: SparkSession, source: Source, *, early_days: int = 4, min_days: int = 2
) -> DataFrame:
    """Return each driver's mean rating during and after their first ``early_days`` calendar days.

    A ride requested exactly at midnight on the cutoff date is excluded from both periods. Drivers
    are included if they drove on at least ``min_days`` days and have a rating row in either period.
    """
    tenure = F.col("tenure")
    is_at_cutoff = (tenure == early_days) & F.col("at_midnight")
    return (
        _ratings_by_tenure(load_tables(spark, source))
        .groupBy("driver_id")
        .agg(
            _mean_rating(tenure < early_days).alias("early"),
            _mean_rating((tenure >= early_days) & ~is_at_cutoff).alias("late"),
            F.bool_or(F.col("rated") & ~is_at_cutoff).alias("rated"),
            F.count_distinct("day").alias("days"),
        )
        .where(F.col("rated") & (F.col("days") >= min_days))
        .select("driver_id", "early", "late")
    )


def driver_improvement(
    spark: SparkSession, source: Source, *, early_days: int = 4, min_days: int = 2
) -> DataFrame:
    """Compare the early and late ratings of trained and untrained drivers.

    Drivers are weighted equally. Those missing from the driver table are grouped under the null
    type and contribute to its means, but not to its count.
    """
    tables = load_tables(spark, source)
    return (
        early_late_ratings(spark, tables, early_days=early_days, min_days=min_days)
        .join(tables["driver"].withColumn("known", F.lit(True)), "driver_id", "left")
        .groupBy(F.col("trained").alias("type"))
        .agg(
            F.count("known").alias("count"),
            F.avg("early").alias("early"),
            F.avg("late").alias("late"),
        )
        .orderBy(F.asc_nulls_last("type"))
    )


def training_effect(
    spark: SparkSession, source: Source, *, early_days: int = 4
) -> DataFrame:
    """Estimate how much more trained drivers improve than untrained ones, with a standard error.

    A driver's gain is their late mean rating minus their early one. ``effect`` is the difference
    between the two groups' mean gains; within twice its ``standard_error`` it may be due to chance.
    Drivers self-select into training, so even a significant effect does not establish causation.
    """
    tables = load_tables(spark, source)
    gain = F.col("late") - F.col("early")
    gain_by_group = {
        "trained": F.when(F.col("trained"), gain),
        "untrained": F.when(~F.col("trained"), gain),
    }
    variance = sum(
        safe_divide(F.var_samp(col), F.count(col)) for col in gain_by_group.values()
    )
    return (
        early_late_ratings(spark, tables, early_days=early_days)
        .join(tables["driver"], "driver_id")
        .agg(
            *[
                F.count(col).alias(f"{group}_drivers")
                for group, col in gain_by_group.items()
            ],
            *[
                F.avg(col).alias(f"{group}_gain")
                for group, col in gain_by_group.items()
            ],
            (F.avg(gain_by_group["trained"]) - F.avg(gain_by_group["untrained"])).alias(
                "effect"
            ),
            F.sqrt(variance).alias("standard_error"),
        )
    )


def driver_learning_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean rating of trained and untrained drivers by week since their first ride.

    Within a week, drivers are weighted equally regardless of ride count.
    """
    tables = load_tables(spark, source)
    weekly_totals_df = (
        _ratings_by_tenure(tables)
        .where(F.col("ratings") > 0)
        .groupBy(
            "driver_id",
            F.floor(F.col("tenure") / DAYS_IN_WEEK).cast("int").alias("week"),
        )
        .agg(F.sum("points").alias("points"), F.sum("ratings").alias("ratings"))
    )
    return (
        weekly_totals_df.join(tables["driver"], "driver_id", "left")
        .groupBy("trained", "week")
        .agg(
            F.count("*").alias("drivers"),
            F.sum("ratings").alias("ratings"),
            F.avg(safe_divide("points", "ratings")).alias("mean_rating"),
        )
    )


def ratings_by_wait(
    spark: SparkSession, source: Source, *, advance_hours: float = 6
) -> DataFrame:
    """Aggregate driver ratings by booking type and pickup wait time, in bands of minutes.

    Wait time applies only when ``booking`` is ``'immediate'``. ``'phone'`` bookings (a date but no
    time) and ``'advance'`` bookings (at least ``advance_hours`` ahead) get one row each, with a
    null band. Out-of-range ratings and pickups that precede their request are ignored.
    """
    columns = ["requested_at", "pickup_ts", "driver_rating"]
    wait_minutes = elapsed_micros("requested_at", "pickup_ts") / to_micros(
        timedelta(minutes=1)
    )
    band = F.greatest(
        *[F.when(F.col("minutes") >= start, start) for start in WAIT_BANDS]
    )
    booking_type = (
        F.when(is_midnight("requested_at"), "phone")
        .when(F.col("minutes") >= 60 * advance_hours, "advance")
        .otherwise("immediate")
    )
    return (
        rides(
            load_tables(spark, source),
            *columns,
            having=["request", "pickup", "driverrating"],
        )
        .withColumn("minutes", wait_minutes)
        .where(is_valid_rating("driver_rating") & (F.col("minutes") >= 0))
        .withColumn("booking", booking_type)
        .groupBy(
            "booking",
            F.when(F.col("booking") == "immediate", band).alias("from_minutes"),
        )
        .agg(
            F.count("*").alias("ratings"),
            F.avg("driver_rating").alias("mean_rating"),
            F.avg((F.col("driver_rating") == MAX_RATING).cast("int")).alias(
                "top_share"
            ),
        )
    )


def _ratings_by_tenure(tables: RideTables) -> DataFrame:
    """Return rating totals per driver and day, with ``tenure`` in days since their first ride.

    Rides requested exactly at midnight are grouped separately. Pre-aggregating to at most two rows
    per day bounds each window partition and avoids rescanning the rides after finding the first day.
    """
    day = to_calendar_date("requested_at")
    at_midnight = F.col("requested_at") == day.cast("timestamp_ntz")
    columns = ["driver_id", "requested_at", "driver_rating", "has_driverrating"]
    return (
        rides(tables, *columns, having=DRIVEN_STAGES)
        .groupBy("driver_id", day.alias("day"), at_midnight.alias("at_midnight"))
        .agg(
            F.sum("driver_rating").alias("points"),
            F.count("driver_rating").alias("ratings"),
            F.bool_or("has_driverrating").alias("rated"),
        )
        .withColumn(
            "tenure",
            F.datediff("day", F.min("day").over(Window.partitionBy("driver_id"))),
        )
    )


def _mean_rating(in_period: Column) -> Column:
    return safe_divide(
        F.sum(F.when(in_period, F.col("points"))),
        F.sum(F.when(in_period, F.col("ratings"))),
    )
