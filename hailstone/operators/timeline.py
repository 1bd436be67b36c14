"""Running aggregates and lags over each key's events, without sorting a hot key in one task."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hailstone.operators.facts import union_by_name
from hailstone.operators.skew import get_shuffle_partitions, spread
from hailstone.sources.scratch import materialize

# Builds the columns to add to each event, given an ordered window over its key's events.
WindowColumnsBuilder = Callable[[WindowSpec], dict[str, Column]]

# An aggregate function that can merge its own partial results (e.g. sum, min) and its input column.
RunningAggregate = tuple[Callable[[str], Column], str]


class Timeline:
    """Events partitioned by ``keys`` and sorted by ``order_by``, which must leave no ties.

    A non-skewed key is a single window partition. Events whose first key is in ``busy`` (the hot
    keys) are range-partitioned into equal-sized slices, one per task, regardless of how they
    cluster in time. Each slice is summarized, a window over the summaries computes the state
    preceding each slice, and that state is prepended to the slice as seed rows. The result is the
    same as with a single window.
    """

    def __init__(
        self,
        events: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        busy: Collection,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._per_key = Window.partitionBy(*keys)
        self._per_slice = Window.partitionBy(*keys, "_slice")
        self._ordinary, self._sliced = events, None
        if busy:
            is_hot_key = F.col(keys[0]).isin(*busy).eqNullSafe(True)
            hot_events = events.where(is_hot_key).repartitionByRange(
                get_shuffle_partitions(events), *keys, *order_by
            )
            self._ordinary = events.where(~is_hot_key)
            # Range boundaries are sampled, so materialize to give every reader the same slices.
            sliced_events = hot_events.withColumn("_slice", F.spark_partition_id())
            self._sliced = materialize(sliced_events, "slices")

    def with_running_sum(self, value_col: str, output_col: str) -> DataFrame:
        """Add the sum of ``value_col`` over the key's preceding events, zero for the first event."""
        return self.with_running_sums({value_col: output_col})

    def with_running_sums(self, output_cols: Mapping[str, str]) -> DataFrame:
        """Like :meth:`with_running_sum`, for a mapping of value columns to output columns."""
        sums = self.with_running(
            {name: (F.sum, value_col) for value_col, name in output_cols.items()}
        )
        return sums.withColumns(
            {name: F.zeroifnull(name) for name in output_cols.values()}
        )

    def with_running_max(self, value_col: str, output_col: str) -> DataFrame:
        """Add the max of ``value_col`` over the key's preceding events, null for the first event."""
        return self.with_running({output_col: (F.max, value_col)})

    def with_running(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Add the named ``aggregates`` over the key's preceding events.

        Each aggregate must use a different input column.
        """
        agg_funcs = {col: agg_func for agg_func, col in aggregates.values()}

        def aggregate_preceding(col: str, window: WindowSpec) -> Column:
            return agg_funcs[col](col).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        def build_seeds(sliced_events: DataFrame) -> DataFrame:
            agg_exprs = [
                agg_func(col).alias(col) for col, agg_func in agg_funcs.items()
            ]
            slice_totals = sliced_events.groupBy(*self._keys, "_slice").agg(*agg_exprs)
            seed_cols = {
                col: aggregate_preceding(col, self._per_key.orderBy("_slice"))
                for col in agg_funcs
            }
            return slice_totals.withColumns({**seed_cols, "_seed": F.lit(0)})

        def build_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                name: aggregate_preceding(col, window)
                for name, (_, col) in aggregates.items()
            }

        return self._look_back(build_columns, build_seeds)

    def with_previous(self, value_col: str, *output_cols: str) -> DataFrame:
        """Add the most recent non-null values of ``value_col`` from the key's preceding events.

        The first of ``output_cols`` gets lag 1, the second lag 2, and so on.
        """

        def build_lags(window: WindowSpec) -> dict[str, Column]:
            return {
                name: F.expr(f"lag(`{value_col}`, {offset}) IGNORE NULLS").over(window)
                for offset, name in enumerate(output_cols, start=1)
            }

        def build_seeds(sliced_events: DataFrame) -> DataFrame:
            latest_first = self._per_slice.orderBy(
                F.isnull(value_col), *map(F.desc, self._order)
            )
            key_window = self._per_key.orderBy(*self._order)
            return (
                sliced_events.withColumn("_rank", F.row_number().over(latest_first))
                .where(F.col("_rank") <= len(output_cols))
                .withColumns(
                    {
                        "_last_slice": F.lag("_slice").over(key_window),
                        **build_lags(key_window),
                    }
                )
                .where(F.col("_last_slice") != F.col("_slice"))
                .select(
                    *self._keys,
                    "_slice",
                    F.posexplode(F.array(*output_cols)).alias("_seed", value_col),
                )
            )

        return self._look_back(build_lags, build_seeds)

    def _look_back(
        self,
        build_columns: WindowColumnsBuilder,
        build_seeds: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        non_skewed = self._ordinary.withColumns(
            build_columns(self._per_key.orderBy(*self._order))
        )
        if self._sliced is None:
            return non_skewed
        seeds_first = self._per_slice.orderBy(F.desc_nulls_last("_seed"), *self._order)
        return non_skewed.union(
            union_by_name([self._sliced, build_seeds(self._sliced)])
            .repartitionById(get_shuffle_partitions(non_skewed), "_slice")
            .withColumns(build_columns(seeds_first))
            .where(F.isnull("_seed"))
            .select(*non_skewed.columns)
        )


class ExplodedTimeline(Timeline):
    """A timeline in which ``explode_events`` expands each input row into several events.

    Events must keep their row's ``keys``. Rows with non-skewed keys are repartitioned into
    ``tasks`` partitions before they are exploded, so each row is shuffled once, not once per event.
    """

    def __init__(
        self,
        rows: DataFrame,
        explode_events: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        order_by: Sequence[str],
        busy: Collection,
        tasks: int | None = None,
    ):
        non_skewed = rows
        if busy:
            # Hot and non-skewed keys are read separately; materialize so upstream shuffles run once.
            rows = materialize(rows, "timeline-rows")
            non_skewed = rows.where(~F.col(keys[0]).isin(*busy).eqNullSafe(True))
        super().__init__(explode_events(rows), keys, order_by, busy)
        self._ordinary = explode_events(spread(non_skewed, *keys, tasks=tasks))
