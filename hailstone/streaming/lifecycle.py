"""Streaming jobs that track each ride through its lifecycle stages.

The stage streams are unioned and aggregated by ride instead of joined, so no bound is needed on
the delay between a ride's events.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.operators.facts import merge_facts
from hailstone.plans.drivers.trips import select_trip_columns
from hailstone.plans.rides import STAGE_COLUMN_RENAMES, TIMED_STAGES, latest_status
from hailstone.sources.stored import CommitMetadata, StoredTable
from hailstone.sources.tables import RideTables, Source, load_tables
from hailstone.streaming.repeats import join_streams_when_complete
from hailstone.streaming.runner import run_stream


def stream_driver_trips(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each trip to a table as soon as its dispatch, pickup and drop-off have all arrived."""
    tables = load_tables(spark, source)
    stage_streams = {name: _read_stage_stream(tables, name) for name in TIMED_STAGES}
    trips = select_trip_columns(join_streams_when_complete(stage_streams, "request_id"))

    def append_batch(
        table: StoredTable, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        table.append(batch_df, notes=metadata)

    return run_stream(trips, append_batch, output, every)


def stream_ride_status(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of each ride's latest status. Late events never regress a status."""
    tables = load_tables(spark, source)
    columns_by_stage = {
        "request": ["client_id"],
        "dispatch": ["driver_id"],
        "pickup": [],
        "dropoff": [],
        "billed": ["amount"],
    }
    stage_streams = {
        name: _read_stage_stream(tables, name).select("request_id", *columns)
        for name, columns in columns_by_stage.items()
    }
    statuses = merge_facts(stage_streams, "request_id").select(
        "request_id", latest_status("billed"), "client_id", "driver_id", "amount"
    )

    def upsert_batch(
        table: StoredTable, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        table.upsert(batch_df, ["request_id"], notes=metadata)

    return run_stream(statuses, upsert_batch, output, every)


def stream_unserved_requests(
    spark: SparkSession,
    source: Source,
    *,
    minutes: float = 30,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of requests that have no pickup within ``minutes``.

    A request is inserted when it arrives and deleted when an on-time pickup for it arrives.
    """
    tables = load_tables(spark, source)
    stage_streams = {
        name: _read_stage_stream(tables, name) for name in ("request", "pickup")
    }
    columns = ["request_id", "client_id", "source", "requested_at"]
    is_late_pickup = F.col("pickup_ts") - F.col("requested_at") > F.lit(
        timedelta(minutes=minutes)
    )
    requests = merge_facts(stage_streams, "request_id", required=["request"]).select(
        *columns, (F.isnull("pickup_ts") | is_late_pickup).alias("unserved")
    )

    def upsert_batch(
        table: StoredTable, batch_df: DataFrame, metadata: CommitMetadata
    ) -> None:
        table.upsert(batch_df, ["request_id"], keep="unserved", notes=metadata)

    return run_stream(requests, upsert_batch, output, every)


def _read_stage_stream(tables: RideTables, stage: str) -> DataFrame:
    return tables.stream(stage).withColumnsRenamed(STAGE_COLUMN_RENAMES[stage])
