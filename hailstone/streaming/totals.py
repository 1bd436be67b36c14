"""Running totals over streams.

The state store deduplicates each ride's events, emitting only the first. Static tables are looked
up per micro-batch for just the rides in that batch, because a stream-static join would scan and
shuffle them in full every time.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import truncate_to_hour, truncate_to_month
from hailstone.functions.ratings import is_valid_rating, rating_counts
from hailstone.jobs.incremental import (
    COUNTED_STAGES,
    Batch,
    upsert_totals,
    merge_new_stages,
)
from hailstone.operators.facts import union_by_name
from hailstone.operators.sizing import create_small_task_session
from hailstone.plans.drivers.workload import daily_driving, is_long_day
from hailstone.plans.rides import COMPLETED_STAGES, rides
from hailstone.sources.scratch import Scratch
from hailstone.sources.stored import CommitMetadata, StoredTable
from hailstone.sources.tables import RideTables, Source, load_tables
from hailstone.streaming.repeats import deduplicate_stream
from hailstone.streaming.runner import BatchWriter, run_stream

DRIVER_DAY_KEYS = ["day", "driver_id"]

# A backlog arrives as one micro-batch. Cap the rows per staged file so it can be read in parallel.
BATCH_FILE_ROWS = 250_000


def stream_hourly_requests(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain request counts by hour and origin."""

    def upsert_counts(
        table: StoredTable, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        grouped = batch_df.groupBy(
            truncate_to_hour("datetime").alias("hour_start"), "source"
        )
        counts = grouped.agg(F.count("*").alias("requests"))
        upsert_totals(table, counts, ["hour_start", "source"], metadata)

    requests = (
        load_tables(spark, source).stream("request").drop("client_id", "destination")
    )
    return run_stream(deduplicate_stream(requests), upsert_counts, output, every)


def stream_client_monthly_spend(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each client's monthly spend on completed rides as bills arrive."""
    tables = load_tables(spark, source)

    def upsert_spend(
        table: StoredTable, batch: RideTables, metadata: CommitMetadata
    ) -> None:
        spend = (
            rides(
                batch,
                "client_id",
                "requested_at",
                "amount",
                having=[*COMPLETED_STAGES, "billed"],
            )
            .groupBy("client_id", truncate_to_month("requested_at").alias("month"))
            .agg(F.count("*").alias("fares"), F.sum("amount").alias("total"))
        )
        upsert_totals(table, spend, ["month", "client_id"], metadata)

    bills = deduplicate_stream(tables.stream("billed").where(F.isnotnull("amount")))
    return run_stream(
        bills,
        _make_lookup_writer(tables, "billed", COMPLETED_STAGES, upsert_spend),
        output,
        every,
    )


def stream_driver_month_totals(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each driver's monthly rides and billings as any of a ride's four stages arrives.

    No input is treated as static and no state store is used. A ledger stored alongside the totals
    buffers rides that are missing a stage and deduplicates events for the rest.
    """

    def merge_batch(
        totals: StoredTable, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        with Scratch(create_small_task_session(spark)) as scratch:
            materialized_df = scratch.keep(batch_df, maxRecordsPerFile=BATCH_FILE_ROWS)
            stage_dfs = {
                name: materialized_df.where(F.col("stage") == name)
                for name in COUNTED_STAGES
            }
            merge_new_stages(totals, RideTables(spark, frames=stage_dfs), metadata)

    tables = load_tables(spark, source)
    events = union_by_name(
        tables.stream(n).withColumn("stage", F.lit(n)) for n in COUNTED_STAGES
    )
    unused_cols = dict.fromkeys(["source", "destination"], F.lit(None).cast("string"))
    return run_stream(events.withColumns(unused_cols), merge_batch, output, every)


def stream_ratings_histogram(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each driver's rating counts as ratings arrive."""
    tables = load_tables(spark, source)

    def upsert_counts(
        table: StoredTable, batch: RideTables, metadata: CommitMetadata
    ) -> None:
        rated_rides = rides(
            batch, "driver_id", "driver_rating", having=["dispatch", "driverrating"]
        )
        counts = rated_rides.groupBy("driver_id").agg(*rating_counts("driver_rating"))
        upsert_totals(table, counts, ["driver_id"], metadata)

    ratings = deduplicate_stream(
        tables.stream("driverrating").where(is_valid_rating("rating"))
    )
    write_batch = _make_lookup_writer(
        tables, "driverrating", ["dispatch"], upsert_counts
    )
    return run_stream(ratings, write_batch, output, every)


def stream_overwork_alerts(
    spark: SparkSession,
    source: Source,
    *,
    days: int = 3,
    hours: float = 12,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag drivers who exceed ``hours`` of driving on ``days`` consecutive days as drop-offs arrive.

    Daily totals are stored in a second table alongside the alerts. A late-arriving trip updates
    the alerts that cover its day, and retracts them if it has a negative duration that brings the
    day below the limit.
    """
    tables = load_tables(spark, source)

    def upsert_alerts(
        alerts: StoredTable, batch: RideTables, metadata: CommitMetadata
    ) -> None:
        totals = StoredTable(spark, f"{alerts.path}/daily_driving")
        with Scratch(spark) as scratch:
            delta_df = scratch.keep(daily_driving(spark, batch))
            if totals.notes() != metadata:
                upsert_totals(totals, delta_df, DRIVER_DAY_KEYS, metadata)
            window_days = scratch.keep(
                _find_affected_window_days(totals, delta_df, days, hours)
            )
            alert_updates = (
                window_days.join(
                    totals.read(only=window_days.select(*DRIVER_DAY_KEYS)),
                    DRIVER_DAY_KEYS,
                )
                .groupBy("driver_id", "start")
                .agg(
                    F.sum("driving").alias("driving"),
                    (F.count_if(is_long_day(hours)) == days).alias("overworked"),
                )
            )
            alerts.upsert(
                alert_updates, ["driver_id", "start"], keep="overworked", notes=metadata
            )

    write_batch = _make_lookup_writer(
        tables, "dropoff", ["dispatch", "pickup"], upsert_alerts
    )
    return run_stream(
        deduplicate_stream(tables.stream("dropoff")), write_batch, output, every
    )


def _find_affected_window_days(
    totals: StoredTable, delta_df: DataFrame, days: int, hours: float
) -> DataFrame:
    """Return each ``day`` of every window containing an updated day that is or was over the limit."""

    def explode_day_offsets() -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(days - 1)))

    max_of_new_and_old = F.greatest("driving", F.col("driving") - F.col("added"))
    return (
        totals.read(only=delta_df.select(*DRIVER_DAY_KEYS))
        .join(delta_df.withColumnRenamed("driving", "added"), DRIVER_DAY_KEYS)
        .withColumn("driving", max_of_new_and_old)
        .where(is_long_day(hours))
        .withColumn("back", explode_day_offsets())
        .select("driver_id", F.date_sub("day", "back").alias("start"))
        .distinct()
        .withColumn("ahead", explode_day_offsets())
        .select("driver_id", "start", F.date_add("start", "ahead").alias("day"))
    )


def _make_lookup_writer(
    tables: RideTables,
    stream_name: str,
    lookup_names: Collection[str],
    write_batch: Callable[[StoredTable, RideTables, CommitMetadata], None],
) -> BatchWriter:
    """Return a writer that calls ``write_batch`` with each batch and its static lookup rows."""

    def write_with_lookups(
        table: StoredTable, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        with Scratch(tables.spark) as scratch:
            batch = Batch({stream_name: scratch.keep(batch_df)})
            write_batch(table, batch.with_lookups(tables, lookup_names), metadata)

    return write_with_lookups
