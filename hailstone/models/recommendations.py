"""Top-k driver recommendations without a cross join of clients and drivers.

A predicted rating is a baseline plus driver quality plus client leniency, so a pool of drivers has
the same ranking for every client. For a client already matched with ``n`` drivers, the top ``k``
unseen drivers are therefore among the pool's first ``n + k``, and the rest can be pruned.
A first pass over the top few local drivers covers most clients; only the rest need the full depth.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailstone.functions.ratings import clip_rating, is_valid_rating
from hailstone.models.offsets import fit_biases
from hailstone.operators.sizing import with_small_task_session
from hailstone.operators.skew import find_hot_keys, explode_range
from hailstone.operators.timeline import Timeline
from hailstone.plans.rides import rides
from hailstone.sources.scratch import Scratch, materialize
from hailstone.sources.tables import RideTables, Source, load_tables

# Quality is rounded before ranking so that floating-point noise does not affect the order.
QUALITY_DIGITS = 6

# The first pass considers this multiple of ``k`` candidates per place.
INITIAL_CANDIDATE_FACTOR = 2

POOL_KEYS = ["place", "nearby"]
PAIR_KEYS = ["client_id", "driver_id"]
RANKING_COLUMNS = ["nearby", "position", "quality"]


def driver_recommendations(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Recommend ``k`` unseen drivers with high predicted ratings to each client.

    Drivers who have served the client's most frequent origin are ``nearby`` and are selected first;
    the top drivers fleet-wide backfill any remaining slots. ``rank`` orders the selected drivers by
    their ``predicted_rating``. A driver with no rated ride is never recommended.
    """
    stages = ("request", "dispatch", "driverrating", "clientrating")
    tables = with_small_task_session(load_tables(spark, source), *stages)
    with Scratch(tables.spark) as scratch:
        requests = scratch.keep(_get_requests(tables))
        baseline, preferences = _estimate_preferences(
            requests.where(F.isnotnull("driver_id"))
        )
        biases = fit_biases(scratch.keep(preferences), scratch)
        ranked = scratch.keep(_rank_driver_pools(requests, biases.drivers, scratch))
        predicted = clip_rating(baseline + F.col("quality") + F.zeroifnull("leniency"))
        recommendations = (
            _recommend_unseen_drivers(requests, ranked, k, scratch)
            .join(biases.clients, "client_id", "left")
            .select(*PAIR_KEYS, "rank", predicted.alias("predicted_rating"), "nearby")
        )
        return materialize(recommendations, "recommendations", spark)


def _get_requests(tables: RideTables) -> DataFrame:
    rating_cols = ["driver_rating", "client_rating"]
    valid_ratings = [
        F.when(is_valid_rating(name), F.col(name)).alias(name) for name in rating_cols
    ]
    requests = rides(tables, *PAIR_KEYS, "source", *rating_cols, having=["request"])
    return requests.select(*PAIR_KEYS, F.col("source").alias("place"), *valid_ratings)


def _estimate_preferences(dispatched: DataFrame) -> tuple[float, DataFrame]:
    """Return the mean rating and the weighted residuals from it per client-driver pair.

    The two ratings of a ride tend to be correlated. A missing rating of the driver is imputed by
    regression on the driver's rating of the client, and weighted by their absolute correlation.
    """
    driver_rating = F.col("driver_rating")
    client_rating = F.col("client_rating")
    stats = dispatched.agg(
        F.avg(driver_rating),
        F.regr_intercept(driver_rating, client_rating),
        F.regr_slope(driver_rating, client_rating),
        F.regr_slope(client_rating, driver_rating),
    ).first()
    baseline, intercept, slope, reverse_slope = (value or 0.0 for value in stats)
    correlation = abs(slope * reverse_slope) ** 0.5
    imputed_rating = F.coalesce(driver_rating, intercept + slope * client_rating)
    weight = F.when(driver_rating.isNotNull(), 1.0).otherwise(correlation)
    preferences = (
        dispatched.where(imputed_rating.isNotNull() & (weight > 0))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * (imputed_rating - baseline)).alias("excess"),
        )
    )
    return baseline, preferences


def _rank_driver_pools(
    requests: DataFrame, drivers: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute each driver's zero-based rank, ``standing``, fleet-wide and per place served."""
    quality = F.round("quality", QUALITY_DIGITS)
    drivers = drivers.withColumns({"quality": quality, "position": -quality})
    driver_places = requests.select("place", "driver_id").dropna().distinct()
    pools = scratch.keep(
        _union_pools(driver_places, drivers.select("driver_id")).join(
            drivers, "driver_id"
        )
    )
    with_ones = pools.withColumn("one", F.lit(1))
    timeline = Timeline(
        with_ones, POOL_KEYS, ["position", "driver_id"], find_hot_keys(pools, "place")
    )
    return timeline.with_running_sum("one", "standing").drop("one")


def _recommend_unseen_drivers(
    requests: DataFrame, ranked: DataFrame, k: int, scratch: Scratch
) -> DataFrame:
    top_origins = scratch.keep(
        requests.dropna(subset="place")
        .groupBy("client_id", "place")
        .count()
        .groupBy("client_id")
        .agg(F.min(F.struct(-F.col("count"), "place"))["place"].alias("place"))
    )
    seen_pairs = scratch.keep(requests.select(*PAIR_KEYS).distinct())
    top_nearby = scratch.keep(
        ranked.where(
            F.col("nearby") & (F.col("standing") < INITIAL_CANDIDATE_FACTOR * k)
        )
    )
    seen_top_nearby = seen_pairs.join(top_nearby, "driver_id", "left_semi")
    first_pass = _select_top_unseen(
        top_origins.join(top_nearby, "place"), seen_top_nearby, k
    )
    num_found = F.count("*").over(Window.partitionBy("client_id"))
    resolved = scratch.keep(
        first_pass.withColumn("found", num_found).where(F.col("found") == k)
    )
    depths = seen_pairs.groupBy("client_id").agg(
        (F.count("driver_id") + k).alias("depth")
    )
    depths = scratch.keep(
        depths.join(resolved.where("rank = 1"), "client_id", "left_anti")
    )
    search_ranges = _union_pools(
        top_origins.join(depths, "client_id"), depths
    ).withColumn("top", F.lit(0))
    candidates = (
        explode_range(search_ranges, "top", "depth", "standing")
        .join(ranked, [*POOL_KEYS, "standing"])
        .groupBy(*PAIR_KEYS)
        .agg(*[F.max(name).alias(name) for name in RANKING_COLUMNS])
    )
    second_pass = _select_top_unseen(
        candidates, seen_pairs.join(depths, "client_id", "left_semi"), k
    )
    return resolved.drop("found").unionByName(second_pass)


def _select_top_unseen(
    candidates: DataFrame, seen_pairs: DataFrame, k: int
) -> DataFrame:
    """Select each client's top ``k`` unseen ``candidates``, preferring nearby ones, and add ``rank``."""
    per_client = Window.partitionBy("client_id")
    nearby_first = per_client.orderBy(F.desc("nearby"), "position", "driver_id")
    return (
        candidates.select(*PAIR_KEYS, *RANKING_COLUMNS)
        .join(seen_pairs, PAIR_KEYS, "left_anti")
        .withColumn("choice", F.row_number().over(nearby_first))
        .where(F.col("choice") <= k)
        .withColumn(
            "rank", F.row_number().over(per_client.orderBy("position", "driver_id"))
        )
    )


def _union_pools(place_df: DataFrame, fleet_df: DataFrame) -> DataFrame:
    """Union per-place and fleet-wide rows, keyed by ``place`` pool or the single fleet pool."""
    fleet_pool = fleet_df.withColumns({"nearby": F.lit(False), "place": F.lit("")})
    return place_df.withColumn("nearby", F.lit(True)).unionByName(fleet_pool)
