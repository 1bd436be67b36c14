"""Per-ride state for incremental jobs, partitioned by id bucket for efficient batch lookups."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.operators.facts import union_by_name
from hailstone.sources.id_ranges import IdRanges, find_finest_buckets

# Columns stored for pending rides. Settled rides only need their id, to detect duplicates.
FACT_COLUMNS = {
    "requested_at": "timestamp_ntz",
    "driver_id": "bigint",
    "dropoff_ts": "timestamp_ntz",
    "has_billed": "boolean",
    "amount": "decimal(12,2)",
}
_COLUMNS = {"request_id": "bigint", "settled": "boolean", **FACT_COLUMNS}

# A segment gets at most one bucket per RIDES_PER_BUCKET rides, or _MIN_BUCKETS if that is more.
RIDES_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 8

# Rows per Parquet page, the smallest unit a lookup reads within a bucket.
_RIDES_PER_PAGE = 1024

# Target number of entries per task when writing a segment.
_TASK_RIDES = 250_000


class Segment(NamedTuple):
    """A directory of ``rides`` entries, bucketed by ``request_id >> shift``."""

    folder: str
    rides: int
    shift: int


@dataclass(frozen=True)
class RideLedger:
    """Ride state stored as ``segments`` under ``path``, ordered oldest first.

    Facts are append-only, so a ride's entries can be merged in any order. The ledger does not
    commit itself: the job stores ``segments`` in the same commit record as the derived results.
    """

    spark: SparkSession
    path: str
    segments: Sequence[Segment] = ()

    def probe(self, id_ranges: IdRanges) -> DataFrame:
        """Return the entries in the given id ranges. A ride that spans batches may have several.

        Partition pruning and page skipping limit the scan to data that overlaps the ranges.
        """
        pruned_dfs = [
            self._read(s).where(id_ranges.cover("bucket", s.shift))
            for s in self.segments
        ]
        return self._entries(pruned_dfs).where(id_ranges.cover("request_id"))

    def pending(self) -> DataFrame:
        """Return the merged facts of rides that are still missing a stage. Scans the full ledger."""
        entries_df = self._entries([self._read(segment) for segment in self.segments])
        return _merge_entries(entries_df).where("NOT settled").drop("settled")

    def with_entries(self, entries_df: DataFrame) -> Self:
        """Write ``entries_df`` as a new segment and return the updated ledger.

        The input is evaluated several times. Preceding segments less than twice the new segment's
        size are compacted into it, keeping both segment count and write amplification logarithmic.
        """
        num_entries = entries_df.count()
        retained_segments = list(self.segments)
        dfs_to_compact = []
        if not num_entries:
            return self
        while retained_segments and retained_segments[-1].rides < 2 * num_entries:
            num_entries += retained_segments[-1].rides
            dfs_to_compact.append(self._read(retained_segments.pop()))
        entries_df = self._entries([entries_df, *dfs_to_compact])
        max_buckets = max(math.ceil(num_entries / RIDES_PER_BUCKET), _MIN_BUCKETS)
        shift, _ = find_finest_buckets(entries_df, "request_id", max_buckets)
        segment = Segment(f"ledger-{uuid.uuid4().hex}", num_entries, shift)
        # Each ride has few entries, so one range shuffle serves both aggregation and clustering.
        partitioned_df = entries_df.repartitionByRange(
            math.ceil(num_entries / _TASK_RIDES), "request_id"
        )
        bucketed_df = _merge_entries(partitioned_df).withColumn(
            "bucket", F.shiftright("request_id", shift)
        )
        writer = bucketed_df.sortWithinPartitions(
            "bucket", "request_id"
        ).write.partitionBy("bucket")
        writer.option("parquet.page.row.count.limit", _RIDES_PER_PAGE).parquet(
            self._folder(segment)
        )
        return replace(self, segments=[*retained_segments, segment])

    def _folder(self, segment: Segment) -> str:
        return f"{self.path}/{segment.folder}"

    def _read(self, segment: Segment) -> DataFrame:
        schema = ", ".join(map(" ".join, _COLUMNS.items()))
        return self.spark.read.schema(f"{schema}, bucket bigint").parquet(
            self._folder(segment)
        )

    def _entries(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if dfs:
            return union_by_name(df.select(*_COLUMNS) for df in dfs)
        null_columns = [
            F.lit(None).cast(dtype).alias(name) for name, dtype in _COLUMNS.items()
        ]
        return self.spark.range(0).select(*null_columns)


def _merge_entries(entries_df: DataFrame) -> DataFrame:
    is_settled = F.bool_or("settled")
    fact_aggs = [F.when(~is_settled, F.max(name)).alias(name) for name in FACT_COLUMNS]
    return entries_df.groupBy("request_id").agg(is_settled.alias("settled"), *fact_aggs)
