"""Approximate monthly metrics from bounded-size sketches, merged map-side before the shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import MONTHS_IN_YEAR, truncate_to_month
from hailstone.plans.rides import COMPLETED_STAGES, rides
from hailstone.sources.scratch import new_scratch_path
from hailstone.sources.stored import StoredTable
from hailstone.sources.tables import Source, load_tables

# 2**15 HyperLogLog buckets: a standard error of about 0.6%, in at most 33 kB per sketch.
HLL_LG_CONFIG_K = 15

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
FARE_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_monthly_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many distinct clients and drivers completed a ride in each month."""
    tables = load_tables(spark, source)
    return (
        rides(tables, "requested_at", "client_id", "driver_id", having=COMPLETED_STAGES)
        .groupBy(truncate_to_month("requested_at").alias("month"))
        .agg(
            F.hll_sketch_estimate(_distinct_sketch("client_id")).alias("clients"),
            F.hll_sketch_estimate(_distinct_sketch("driver_id")).alias("drivers"),
        )
    )


def approx_trailing_year_clients(
    spark: SparkSession, source: Source, *, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate trailing twelve-month and cumulative distinct clients for each month.

    One sketch per month is written to ``sketch_dir``, and the estimates use only those sketches.
    """
    sketch_table = StoredTable(
        spark, sketch_dir or new_scratch_path(spark, "client-sketches")
    )
    sketch_table.replace(
        rides(
            load_tables(spark, source),
            "requested_at",
            "client_id",
            having=COMPLETED_STAGES,
        )
        .groupBy(truncate_to_month("requested_at").alias("month"))
        .agg(_distinct_sketch("client_id").alias("clients"))
    )
    return estimate_trailing_clients(sketch_table.read())


def estimate_trailing_clients(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly ``clients`` sketches into trailing twelve-month and cumulative estimates.

    The window is unpartitioned, but holds only one row per month.
    """
    month_window = Window.orderBy(F.year("month") * MONTHS_IN_YEAR + F.month("month"))

    def estimate_clients_since(start_offset: int) -> Column:
        frame = month_window.rangeBetween(start_offset, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("clients").over(frame))

    return sketches_df.select(
        "month",
        estimate_clients_since(1 - MONTHS_IN_YEAR).alias("trailing_clients"),
        estimate_clients_since(Window.unboundedPreceding).alias("clients_to_date"),
    )


def approx_fare_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly fare percentiles, which are more robust to outliers than the mean."""
    percentiles = F.percentile_approx(
        "amount", list(FARE_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        rides(
            load_tables(spark, source),
            "requested_at",
            "amount",
            having=COMPLETED_STAGES,
        )
        .where(F.isnotnull("amount"))
        .groupBy(truncate_to_month("requested_at").alias("month"))
        .agg(
            F.count("*").alias("fares"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(FARE_PERCENTILES)
            ],
        )
    )


def _distinct_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)
