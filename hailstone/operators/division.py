"""Relational division for "for all" queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_all_items_match(
    df: DataFrame, entity_col: str, item_col: str, match_col: str
) -> DataFrame:
    """Return the entities for which every item has at least one row where ``match_col`` is true.

    Null is treated as a regular item. Both steps use partial aggregation before the shuffle.
    """
    items = df.groupBy(entity_col, item_col).agg(F.bool_or(match_col).alias(match_col))
    entities = items.groupBy(entity_col).agg(F.bool_and(match_col).alias(match_col))
    return entities.where(F.col(match_col)).select(entity_col)
