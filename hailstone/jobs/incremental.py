"""Incrementally update stored totals, upserting only the keys that each batch changes."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import truncate_to_month
from hailstone.jobs.ledger import FACT_COLUMNS, RideLedger, Segment
from hailstone.operators.facts import union_by_name
from hailstone.operators.sizing import with_small_task_session
from hailstone.plans.rides import rides, get_column_stage
from hailstone.sources.clustering import cluster_by_range
from hailstone.sources.id_ranges import IdRanges
from hailstone.sources.scratch import Scratch
from hailstone.sources.stored import CommitMetadata, StoredTable
from hailstone.sources.tables import RideTables, Source, TableNotFoundError, load_tables

MAX_BROADCAST_IDS = 1_000_000

# Number of recent batches skipped by name on replay. An older batch is reread but adds nothing.
MAX_TRACKED_BATCHES = 1000

COUNTED_STAGES = ("request", "dispatch", "dropoff", "billed")


class Batch:
    """New rows for one or more ``stages``, used to filter other tables to the same rides.

    Ride ids tend to increase over time, so filtering on the batch's id ranges lets Parquet skip
    most of a table. For a small batch, the ids are also broadcast to keep other rides in those
    ranges out of the shuffle. For a large batch, those rides drop out when the stages are joined.
    """

    def __init__(self, stages: Mapping[str, DataFrame]):
        self.stages = stages
        self._rides = union_by_name(df.select("request_id") for df in stages.values())
        self.ids = IdRanges.of(self._rides, "request_id")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows that may belong to a ride in this batch."""
        in_range_df = df.where(self.ids.cover("request_id"))
        if self.ids.rows > MAX_BROADCAST_IDS:
            return in_range_df
        return in_range_df.join(F.broadcast(self._rides), "request_id", "left_semi")

    def with_lookups(
        self, tables: RideTables, lookup_names: Collection[str]
    ) -> RideTables:
        """Return the batch's stage tables plus the named lookup tables filtered to its rides."""
        lookup_dfs = {name: self.narrow(tables[name]) for name in lookup_names}
        return RideTables(tables.spark, frames={**lookup_dfs, **self.stages})


def upsert_totals(
    table: StoredTable,
    deltas_df: DataFrame,
    key_cols: Sequence[str],
    metadata: CommitMetadata,
    maxima: Collection[str] = (),
) -> None:
    """Add ``deltas_df`` to the stored rows that match on ``key_cols`` and insert the rest.

    Columns in ``maxima`` take the maximum; all others are summed. Unaffected rows aren't rewritten.
    The table is clustered by ``key_cols``, so with the period first a batch reads only its periods.
    """
    agg_exprs = [
        (F.max if name in maxima else F.sum)(name).cast(data_type).alias(name)
        for name, data_type in deltas_df.dtypes
        if name not in key_cols
    ]
    with Scratch(table.spark) as scratch:
        df = scratch.keep(deltas_df)
        if table.exists():
            df = (
                df.unionByName(table.read(only=df.select(*key_cols)))
                .groupBy(*key_cols)
                .agg(*agg_exprs)
            )
        table.upsert(
            cluster_by_range(df.select(*deltas_df.columns), key_cols),
            key_cols,
            notes=metadata,
        )


def merge_driver_month_totals(
    spark: SparkSession, source: Source, *, batch: str, output: str
) -> DataFrame:
    """Merge a batch of new rows into the stored ride counts and billings per driver and month.

    The batch consists of whichever of ``request``, ``dispatch``, ``dropoff`` and ``billed`` are in
    the first location of ``source``. Tables found only in later locations serve as lookups for the
    batch's rides. A ride is counted once it has the first three stages, and its bill is added when
    it arrives. Until it has all four, a ride is pending in a ledger that is probed only by new rows
    for that ride, so neither arrival order nor history length matters. To backfill rows that were
    never part of a batch, submit their whole table as one.

    The totals and the ledger are committed together, so each batch is applied atomically, and
    redelivered rows have no effect, whichever batch they arrive in. Returns the totals table.
    """
    tables = load_tables(spark, source)
    totals_table = StoredTable(spark, output)
    applied_batches = totals_table.notes().get("batches", [])
    if batch not in applied_batches:
        merge_new_stages(
            totals_table,
            tables,
            {"batches": [*applied_batches, batch][-MAX_TRACKED_BATCHES:]},
        )
    return totals_table.read()


def merge_new_stages(
    totals_table: StoredTable, tables: RideTables, metadata: CommitMetadata
) -> None:
    """Merge the stages in the first location of ``tables``; commit totals and ledger together."""
    tables = with_small_task_session(tables, *COUNTED_STAGES)
    totals_table = StoredTable(tables.spark, totals_table.path)
    batch_dfs = {
        name: tables[name] for name in COUNTED_STAGES if tables.comes_first(name)
    }
    if not batch_dfs:
        raise TableNotFoundError(f"the batch holds none of {', '.join(COUNTED_STAGES)}")
    ledger = _load_ledger(totals_table)
    with Scratch(totals_table.spark) as scratch:
        updated_rides_df = scratch.keep(
            _get_updated_rides(Batch(batch_dfs), tables, ledger)
        )
        metadata = {
            **metadata,
            "ledger": ledger.with_entries(updated_rides_df).segments,
        }
        key_cols = ["month", "driver_id"]
        upsert_totals(
            totals_table,
            _compute_total_deltas(updated_rides_df),
            key_cols,
            metadata,
            maxima=["last_dropoff"],
        )


def pending_rides(spark: SparkSession, output: str) -> DataFrame:
    """Return the rides still missing a stage in the totals at ``output``, with the known facts."""
    return _load_ledger(StoredTable(spark, output)).pending()


def _load_ledger(totals_table: StoredTable) -> RideLedger:
    metadata = totals_table.notes()
    if metadata and "ledger" not in metadata:
        raise ValueError(
            f"the table at {totals_table.path} has no ledger of rides; use a new folder"
        )
    return RideLedger(
        totals_table.spark,
        totals_table.path,
        [Segment(*s) for s in metadata.get("ledger", [])],
    )


def _get_updated_rides(
    batch: Batch, tables: RideTables, ledger: RideLedger
) -> DataFrame:
    """Return the rides that gain a stage, with all their facts and what was already ``counted``."""
    batch_tables = batch.with_lookups(
        tables, [name for name in COUNTED_STAGES if name in tables]
    )
    stage_flags = [f"has_{name}" for name in batch.stages]
    fact_cols = [
        name for name in FACT_COLUMNS if get_column_stage(name) in batch_tables
    ]
    incoming_df = rides(batch_tables, *dict.fromkeys([*fact_cols, *stage_flags])).where(
        " OR ".join(stage_flags)
    )
    previous_state_cols = {
        "stages": _count_stages(),
        "counted": _is_completed_ride(),
        "counted_amount": F.when(_is_completed_ride(), F.col("amount")),
    }
    previous_df = batch.narrow(ledger.probe(batch.ids)).withColumns(previous_state_cols)
    return (
        union_by_name([previous_df, incoming_df.select("request_id", *fact_cols)])
        .groupBy("request_id")
        .agg(*[F.max(name).alias(name) for name in previous_df.columns[1:]])
        .fillna({"settled": False, "counted": False, "stages": 0})
        .where(~F.col("settled") & (_count_stages() > F.col("stages")))
        .withColumn("settled", _count_stages() == len(COUNTED_STAGES))
    )


def _count_stages() -> Column:
    """Return how many of the ``COUNTED_STAGES`` a ride has."""
    stage_flags = [
        F.isnotnull(name).cast("int")
        for name in ("requested_at", "driver_id", "dropoff_ts")
    ]
    return sum(stage_flags, F.col("has_billed").eqNullSafe(True).cast("int"))


def _is_completed_ride() -> Column:
    return (
        F.isnotnull("requested_at")
        & F.isnotnull("driver_id")
        & F.isnotnull("dropoff_ts")
    )


def _compute_total_deltas(updated_rides_df: DataFrame) -> DataFrame:
    """Aggregate the rides and billings not yet included in the totals, per driver and month."""
    is_new = ~F.col("counted")
    uncounted_amount = F.when(F.isnull("counted_amount"), F.col("amount"))
    return (
        updated_rides_df.where(
            _is_completed_ride() & (is_new | uncounted_amount.isNotNull())
        )
        .groupBy("driver_id", truncate_to_month("requested_at").alias("month"))
        .agg(
            F.count_if(is_new).alias("rides"),
            F.zeroifnull(F.sum(uncounted_amount)).alias("billings"),
            F.max("dropoff_ts").alias("last_dropoff"),
        )
    )
