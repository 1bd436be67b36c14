"""Summarize any number of integer IDs as a few ranges that scans can use for data skipping."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.sources.scratch import Scratch

MAX_RANGES = 64

# Each range adds a per-row predicate, so only split at gaps of at least this fraction of the ID span.
_MIN_GAP_FRACTION = 1 / 256

_MAX_BUCKETS = 4096
_BIT_SHIFTS = (*range(8, 64, 4), 63)


class IdBucket(NamedTuple):
    """The minimum, maximum and row count of IDs that share the same high-order bits."""

    least: int
    greatest: int
    rows: int


def find_finest_buckets(
    df: DataFrame, column: str, max_buckets: int
) -> tuple[int, list[IdBucket]]:
    """Return the smallest candidate bit shift that fits the IDs in ``max_buckets``, and the buckets.

    The largest shift can still yield two buckets, one per sign. ``df`` is scanned once; coarser
    buckets are rolled up from the finest ones.
    """

    def merge_buckets(buckets_df: DataFrame, shift: int) -> DataFrame:
        aggregates = F.min("least"), F.max("greatest"), F.sum("rows")
        grouped_df = buckets_df.groupBy(F.shiftright("least", shift)).agg(*aggregates)
        return grouped_df.toDF("cell", *IdBucket._fields).drop("cell")

    ids_df = (
        df.dropna(subset=column)
        .select(column, column, F.lit(1))
        .toDF(*IdBucket._fields)
    )
    with Scratch(df.sparkSession) as scratch:
        finest_df = scratch.keep(merge_buckets(ids_df, _BIT_SHIFTS[0]))
        for shift in _BIT_SHIFTS:
            buckets_df = (
                finest_df
                if shift == _BIT_SHIFTS[0]
                else merge_buckets(finest_df, shift)
            )
            bucket_rows = buckets_df.limit(max_buckets + 1).collect()
            if len(bucket_rows) <= max_buckets:
                break
    return shift, sorted(IdBucket(*row) for row in bucket_rows)


@dataclass(frozen=True)
class IdRanges:
    """Up to ``MAX_RANGES`` inclusive ``ranges`` covering a set of IDs, and the row count (``rows``).

    Ranges are split at the widest gaps, so a few outliers do not stretch one over the full history.
    """

    ranges: list[tuple[int, int]]
    rows: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        _, buckets = find_finest_buckets(df, column, _MAX_BUCKETS)
        total_span = sum(bucket.greatest - bucket.least for bucket in buckets)
        return cls.of_cells(buckets, least_gap=_MIN_GAP_FRACTION * total_span)

    @classmethod
    def of_cells(cls, buckets: Sequence[IdBucket], least_gap: float = 0) -> Self:
        gaps = {
            i: buckets[i].least - buckets[i - 1].greatest
            for i in range(1, len(buckets))
        }
        indices_by_gap = sorted(
            (i for i in gaps if gaps[i] >= least_gap), key=lambda i: -gaps[i]
        )
        split_points = sorted({0, *indices_by_gap[: MAX_RANGES - 1], len(buckets)})
        ranges = [
            (buckets[start].least, buckets[stop - 1].greatest)
            for start, stop in pairwise(split_points)
        ]
        return cls(ranges, sum(bucket.rows for bucket in buckets))

    def cover(self, column: str, shift: int = 0) -> Column:
        """Return a filter for whether ``column``, an ID right-shifted by ``shift``, is in any range."""
        bounds = sorted(
            {(min_id >> shift, max_id >> shift) for min_id, max_id in self.ranges}
        )
        predicates = [
            f"({column} >= {low}L AND {column} <= {high}L)" for low, high in bounds
        ]
        return F.expr(" OR ".join(predicates) or "false")
