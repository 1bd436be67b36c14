"""Densify and compare calendar periods."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.operators.skew import spread


def distinct_periods(df: DataFrame, period: Column) -> Column:
    """Return the distinct months or years in ``df`` as one array, bounded by the date range."""
    return df.agg(F.collect_set(period)).scalar()


def densify_periods(
    entities_df: DataFrame,
    key: str,
    periods: Column,
    facts_df: DataFrame,
    period: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per entity and element of the ``periods`` array, with its facts or nulls.

    ``facts_df`` must have at most one row per ``key`` and ``period``. Facts are collected into one
    map per entity, bounded in size by the date range, and the periods are exploded last. This
    avoids both a cross join and a shuffle of the dense grid. ``num_partitions`` sets the
    parallelism of the explode.
    """
    measures = [name for name in facts_df.columns if name not in (key, period)]
    measures_by_period = F.map_from_entries(
        F.collect_list(F.struct(period, F.struct(*measures)))
    )
    fact_maps_df = facts_df.groupBy(key).agg(measures_by_period.alias("_cells"))
    return (
        spread(entities_df, key, tasks=num_partitions)
        .join(fact_maps_df, key, "left")
        .withColumn(period, F.explode(periods))
        .withColumn("_cell", F.try_element_at("_cells", period))
        .select(*entities_df.columns, period, "_cell.*")
    )


def period_deltas(
    df: DataFrame,
    keys: Sequence[str],
    period: Column,
    periods: tuple[int, int],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compare each measure's total between two periods, treating a missing period as zero.

    Returns ``keys`` and, per measure, ``<measure>_<period>`` for both periods and
    ``<measure>_increase`` (second minus first). Uses one conditional aggregation and no join.
    """
    base_period, comparison_period = periods
    if base_period == comparison_period:
        raise ValueError(f"cannot compare {base_period} with itself")
    sum_exprs = [
        F.zeroifnull(F.sum(F.when(period == period_value, measure))).alias(
            f"{name}_{period_value}"
        )
        for period_value in periods
        for name, measure in measures.items()
    ]
    delta_exprs = {
        f"{name}_increase": F.col(f"{name}_{comparison_period}")
        - F.col(f"{name}_{base_period}")
        for name in measures
    }
    return df.groupBy(*keys).agg(*sum_exprs).withColumns(delta_exprs)
