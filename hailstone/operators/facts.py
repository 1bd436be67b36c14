"""Deduplicate and join fact tables that hold one logical record per key."""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_facts(
    facts: Mapping[str, DataFrame],
    key: str,
    required: Collection[str] = (),
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge ``facts`` into one row per ``key``, with all columns and a ``has_<name>`` flag each.

    Equivalent to an inner join on the ``required`` facts and a full outer join on the others. Each
    input is deduplicated by key. Duplicates must be identical, except in the columns for which
    ``aggregates`` provides an aggregate expression.

    A single aggregation over the union both deduplicates and joins, so it costs one shuffle for
    any number of inputs, and duplicates are combined map-side. In streaming queries it keeps one
    state row per key and re-emits it whenever a fact for that key arrives. No shuffle is needed
    if all inputs are bucketed identically by ``key``.
    """
    fact_masks = {name: 1 << index for index, name in enumerate(facts)}
    # Spark only recognizes identical bucketing across a union if the key has no table qualifier.
    unqualified_key = f"{key}_"
    unioned_df = union_by_name(
        df.withColumnRenamed(key, unqualified_key).selectExpr(
            "*", f"{fact_masks[name]} AS _fact"
        )
        for name, df in facts.items()
    )
    agg_exprs = {
        name: F.max(name)
        for name in unioned_df.columns
        if name not in (unqualified_key, "_fact")
    }
    agg_exprs |= {
        f"has_{name}": F.expr(f"(bit_or(_fact) & {mask}) > 0")
        for name, mask in fact_masks.items()
    }
    agg_exprs |= aggregates or {}
    grouped = unioned_df.groupBy(F.col(unqualified_key).alias(key))
    merged_df = grouped.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    return (
        merged_df.where(" AND ".join(f"has_{name}" for name in required))
        if required
        else merged_df
    )
