"""Ingest jobs that write deduplicated input tables and a denormalized ride fact table."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.jobs.parallel import run_in_parallel
from hailstone.operators.profile import profile_columns
from hailstone.operators.skew import estimated_bytes, get_shuffle_partitions
from hailstone.plans.rides import (
    REQUESTED_STAGES,
    STAGE_COLUMN_RENAMES,
    latest_status,
    rides,
)
from hailstone.sources.bucketed import BucketedTablePublisher
from hailstone.sources.clustering import cluster_by_range
from hailstone.sources.literal import create_literal_df
from hailstone.sources.schemas import SCHEMAS
from hailstone.sources.scratch import new_scratch_path
from hailstone.sources.stored import StoredTable
from hailstone.sources.tables import RideTables, Source, load_tables

# Each task joins one bucket from every stage, so this is roughly the Parquet input size per task.
BUCKET_BYTES = 256 << 20


class KeyViolationError(ValueError):
    """Raised when a primary key is null or is shared by rows that are not exact duplicates."""


def ingest_ride_tables(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Deduplicate and write the ten tables, and report the number of rows read and written.

    Every file's schema is validated first. A table replaces its previous version only after its key
    is verified as non-null and unique. ``output`` can then be used as the source of any query.
    """
    raw_tables = load_tables(spark, source).open_all()
    output = output or new_scratch_path(spark, "ingest")

    def ingest_table(name: str) -> tuple[str, int, int, int]:
        target_table = StoredTable(spark, f"{output}/{name}")
        clustered_df = cluster_by_range(
            raw_tables[name].distinct(), SCHEMAS[name].names[:1]
        )
        target_table.replace(clustered_df, verify=partial(_validate_primary_key, name))
        rows_read = raw_tables[name].count()
        rows_written = target_table.read().count()
        return name, rows_read, rows_written, rows_read - rows_written

    return create_literal_df(
        spark,
        run_in_parallel(spark, list(SCHEMAS), ingest_table),
        "table_name string, rows_read bigint, rows_written bigint, repeats_dropped bigint",
    )


def bucket_ride_tables(
    spark: SparkSession,
    source: Source,
    *,
    namespace: str = "bucketed_rides",
    buckets: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Publish the ten tables to the catalog, bucketing the stages by ride, and report row counts.

    Queries over ``tables_in_catalog(spark, [namespace])`` then use bucketed joins between stages,
    with no shuffle on ``request_id``. Rows are deduplicated and keys validated as on ingest, and a
    rerun replaces the tables only after all ten are written. Unless ``buckets`` is given, the
    bucket count is derived from the size of the stage tables.
    """
    raw_tables = load_tables(spark, source).open_all()
    output_path = output or new_scratch_path(spark, "bucketed")
    with BucketedTablePublisher(
        spark, namespace, output_path, buckets or _compute_bucket_count(raw_tables)
    ) as publisher:

        def write_table(name: str) -> tuple[str, int]:
            written_df = publisher.draft(
                name,
                raw_tables[name],
                "request_id" if name in STAGE_COLUMN_RENAMES else None,
            )
            _validate_primary_key(name, written_df)
            return name, written_df.count()

        counts = run_in_parallel(spark, list(SCHEMAS), write_table)
    return create_literal_df(spark, counts, "table_name string, rows_written bigint")


def _compute_bucket_count(tables: RideTables) -> int:
    """Return enough buckets for the shuffle partitions and known stage sizes, up to Spark's max."""
    total_bytes = sum(
        estimated_bytes(tables[name]) or 0 for name in STAGE_COLUMN_RENAMES
    )
    target_buckets = max(
        math.ceil(total_bytes / BUCKET_BYTES), get_shuffle_partitions(tables["request"])
    )
    return min(
        target_buckets,
        int(tables.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def _validate_primary_key(table: str, rows: DataFrame) -> None:
    key_col = rows.columns[0]
    (key_stats,) = profile_columns({table: rows.select(key_col)}).collect()
    duplicate_count = (
        key_stats.row_count - key_stats.null_count - key_stats.distinct_count
    )
    if key_stats.null_count or duplicate_count:
        raise KeyViolationError(
            f"table '{table}': {key_col} is null in {key_stats.null_count} rows and reused by {duplicate_count}"
        )


def ride_facts_table(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write and return one row per requested ride with all its stages, partitioned by year."""
    request_cols = ["client_id", "requested_at"]
    detail_cols = [
        "source",
        "destination",
        "driver_id",
        "pickup_ts",
        "dropoff_ts",
        "amount",
        "driver_rating",
        "client_rating",
    ]
    stage_flags = ["has_dispatch", "has_pickup", "has_dropoff"]
    facts_df = rides(
        load_tables(spark, source),
        *request_cols,
        *detail_cols,
        *stage_flags,
        having=REQUESTED_STAGES,
    )
    table = StoredTable(spark, output or new_scratch_path(spark, "ride-facts"))
    year = F.year("requested_at").alias("year")
    table.replace(
        facts_df.select(
            "request_id", *request_cols, year, *detail_cols, latest_status("dropoff")
        ),
        partition_by=["year"],
    )
    return table.read()
