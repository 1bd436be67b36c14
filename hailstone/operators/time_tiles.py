"""Time-based partitioning that co-locates rows with nearby timestamps."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions.clock import to_micros
from hailstone.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    DEFAULT_HOT_KEY_ROWS,
    fits_broadcast,
    get_shuffle_partitions,
)

TILE_ROWS = 250_000

# A span is much longer than the maximum time gap, so few rows are replicated to the next span.
BUCKETS_PER_SPAN = 16

# Above this many rows per place and span, pairwise comparison costs more than sorting.
MAX_PAIRWISE_ROWS = 10_000

# Above this many hotspots, every span is treated as a hotspot.
MAX_HOTSPOTS = 2000


class TimeTiles:
    """Split time into spans and hash them into tiles (partitions) of about ``TILE_ROWS`` rows.

    ``rows`` must have ``instant`` and ``place`` columns. A span is a hotspot if it has too many
    rows for one task, or too many at a single place. Rows in hotspots should be excluded from the
    tiles.
    """

    def __init__(self, rows: DataFrame, max_gap: timedelta):
        self._bucket = to_micros(max_gap) + 1
        hot_key_rows = int(
            rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        is_hotspot = (F.max("count") > min(hot_key_rows, MAX_PAIRWISE_ROWS)) | (
            F.sum("count") > 4 * TILE_ROWS
        )
        counts = rows.groupBy(
            self._stretch(F.col("instant")).alias("stretch"), "place"
        ).count()
        hotspots = (
            counts.groupBy("stretch").agg(is_hotspot.alias("crowded")).where("crowded")
        )
        self.crowds = [
            row.stretch for row in hotspots.limit(MAX_HOTSPOTS + 1).collect()
        ]
        self._count = max(
            math.ceil(rows.count() / TILE_ROWS), get_shuffle_partitions(rows)
        )

    def bucket(self, timestamp: Column) -> Column:
        """Return the bucket index of ``timestamp``. Buckets are slightly wider than ``max_gap``."""
        return _time_bucket(timestamp, self._bucket)

    def tile(self, timestamp: Column) -> Column:
        """Return the id of the tile that contains ``timestamp``."""
        return F.pmod(F.hash(self._stretch(timestamp)), F.lit(self._count))

    def touched(self, start: Column, end: Column) -> Column:
        """Explode an interval, at most one span long, into one row per tile that it overlaps."""
        return F.explode(F.array_distinct(F.array(self.tile(start), self.tile(end))))

    def crowded(self, *timestamps: Column) -> Column:
        """Return whether any of the ``timestamps`` falls in a hotspot."""
        if not 0 < len(self.crowds) <= MAX_HOTSPOTS:
            return F.lit(bool(self.crowds))
        return F.greatest(
            F.lit(False), *[self._stretch(ts).isin(self.crowds) for ts in timestamps]
        )

    def dealt(self, rows: DataFrame, tile: Column, *lookups: DataFrame) -> DataFrame:
        """Repartition ``rows`` by ``tile`` and join each of the ``lookups`` on its first column.

        Later joins and aggregations whose keys include ``tile`` need no shuffle. If all lookups
        can be broadcast, they are joined after repartitioning so their columns are not shuffled.
        """
        rows = rows.withColumn("tile", tile)
        can_broadcast = all(map(fits_broadcast, lookups))
        if can_broadcast:
            rows = rows.repartitionById(self._count, "tile")
        for lookup in lookups:
            rows = rows.join(
                F.broadcast(lookup) if can_broadcast else lookup, lookup.columns[0]
            )
        return rows if can_broadcast else rows.repartitionById(self._count, "tile")

    def _stretch(self, timestamp: Column) -> Column:
        return _time_bucket(timestamp, BUCKETS_PER_SPAN * self._bucket)


def _time_bucket(timestamp: Column, width: int) -> Column:
    return F.call_function(
        "div", timestamp - F.pmod(timestamp, F.lit(width)), F.lit(width)
    )
