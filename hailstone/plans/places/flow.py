"""PageRank of places over the ride graph, estimating the long-run distribution of cars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.operators.fixed_point import solve_fixed_point
from hailstone.operators.skew import skew_join_totals
from hailstone.plans.places.routes import ROUTE_KEYS
from hailstone.plans.rides import COMPLETED_STAGES, rides, with_locations
from hailstone.sources.scratch import Scratch, materialize
from hailstone.sources.tables import Source, load_tables


def place_flow_rank(
    spark: SparkSession,
    source: Source,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-7
) -> DataFrame:
    """Rank places by weighted PageRank over the completed rides between them.

    Scores sum to 1, and each is within a relative error of twice ``tolerance``. Uniformly
    redistributing the rank of dangling nodes (places without departures) only rescales the
    solution, so it is omitted while solving and accounted for by the final normalization.
    """
    tables = load_tables(spark, source)
    route_counts = (
        rides(tables, *ROUTE_KEYS, having=COMPLETED_STAGES).groupBy(*ROUTE_KEYS).count()
    )
    nodes = tables["place"].select(
        F.col("name").alias("node"),
        F.lit(1.0).alias("constant"),
        F.lit(tolerance).alias("tolerance"),
    )
    with Scratch(spark) as scratch:
        routes = scratch.keep(
            with_locations(route_counts, tables).select(*route_counts.columns)
        )
        out_degrees = routes.groupBy("source").agg(F.sum("count").alias("leaving"))
        edges = skew_join_totals(routes, out_degrees, "source").select(
            F.col("source").alias("sender"),
            F.col("destination").alias("receiver"),
            (damping * F.col("count") / F.col("leaving")).alias("weight"),
        )
        raw_ranks = solve_fixed_point(nodes, [edges], scratch)
        score = F.col("value") / raw_ranks.agg(F.sum("value")).scalar()
        return materialize(
            raw_ranks.select("node", score).toDF("name", "score"), "flow-rank"
        )
