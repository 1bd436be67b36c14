"""Detection of client and driver groups that may be colluding on top ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.ratings import MAX_RATING
from hailstone.operators.components import find_connected_components
from hailstone.operators.skew import skew_join_totals
from hailstone.plans.rides import rides
from hailstone.sources.scratch import Scratch, materialize
from hailstone.sources.tables import RideTables, Source, load_tables


def mutual_rating_rings(
    spark: SparkSession, source: Source, *, min_rides: int = 2
) -> DataFrame:
    """Find connected components of clients and drivers who repeatedly exchange top ratings.

    A client and a driver share an edge if they have at least ``min_rides`` such rides. A ring's id
    is its smallest driver id. Each client is mapped to their smallest adjacent driver id, so the
    connected components search runs on a driver-only graph.
    """
    with Scratch(spark) as scratch:
        edges_df = scratch.keep(
            _build_mutual_rating_edges(load_tables(spark, source), min_rides)
        )
        clients_df = edges_df.groupBy("client_id").agg(F.min("driver_id").alias("node"))
        driver_edges_df = skew_join_totals(edges_df, clients_df, "client_id").select(
            "driver_id", "node"
        )
        drivers_df = edges_df.select("driver_id").distinct()
        members_df = materialize(
            drivers_df.select(F.lit("driver"), "driver_id", "driver_id")
            .union(clients_df.select(F.lit("client"), "client_id", "node"))
            .toDF("role", "member_id", "node")
            .join(find_connected_components(driver_edges_df, scratch), "node", "left")
            .select("role", "member_id", F.coalesce("root", "node").alias("ring_id")),
            "ring-members",
        )
    sizes_df = members_df.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return skew_join_totals(members_df, sizes_df, "ring_id").select(
        *members_df.columns, "ring_size"
    )


def _build_mutual_rating_edges(tables: RideTables, min_rides: int) -> DataFrame:
    columns = ["client_id", "driver_id", "driver_rating", "client_rating"]
    return (
        rides(tables, *columns, having=["request", "dispatch"])
        .where(F.col("driver_rating") == MAX_RATING)
        .where(F.col("client_rating") == MAX_RATING)
        .groupBy("client_id", "driver_id")
        .count()
        .where(F.col("count") >= min_rides)
        .drop("count")
    )
