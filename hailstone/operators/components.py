"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of edges never grows, and even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.operators.skew import skew_join_totals
from hailstone.sources.scratch import Scratch


def find_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, which is its smallest node.

    ``edges`` has two bigint columns. Roots have no row of their own. The result is backed by
    ``scratch``.
    """
    src_col, dst_col = edges.columns
    graph = scratch.keep(
        edges.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(graph):
        graph = scratch.keep(_small_star(_large_star(graph)))
    return graph.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(graph: DataFrame, join_key: str) -> DataFrame:
    return graph.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest")


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join_totals(graph, _min_neighbours(graph, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_join_totals(graph, _min_neighbours(graph, "high"), "high")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = graph.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    has_extra_edges = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
