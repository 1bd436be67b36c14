"""Client rating behavior, including ratings given versus ratings received."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.operators.division import filter_all_items_match
from hailstone.plans.rides import COMPLETED_STAGES, REQUESTED_STAGES, rides
from hailstone.sources.tables import RideTables, Source, load_tables


def rating_reciprocity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each client's mean rating given minus their mean rating received.

    Only rides on which the client was rated are included. The client may not have rated all of
    them, so the two means can cover different rides.
    """
    return _compute_rating_reciprocity(_client_rated_rides(load_tables(spark, source)))


def rating_reciprocity_paired(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the ratings that each client gave and received, over rides rated by both parties."""
    rated_rides = _client_rated_rides(load_tables(spark, source))
    return _compute_rating_reciprocity(
        rated_rides.dropna(subset=["driver_rating", "client_rating"])
    )


def _client_rated_rides(tables: RideTables) -> DataFrame:
    return rides(
        tables, "client_id", "driver_rating", "client_rating", having=["clientrating"]
    )


def _compute_rating_reciprocity(rated_rides: DataFrame) -> DataFrame:
    return (
        rated_rides.groupBy("client_id")
        .agg(
            (F.avg("driver_rating") - F.avg("client_rating")).alias("difference"),
            F.count("client_rating").alias("count"),
        )
        .orderBy(F.asc_nulls_last("difference"), "client_id")
    )


def consistent_raters(spark: SparkSession, source: Source) -> DataFrame:
    """Find the clients who rated every driver dispatched to them at least once.

    Undispatched requests are grouped as one additional (null) driver, so they usually disqualify
    the client.
    """
    return _find_consistent_raters(load_tables(spark, source), REQUESTED_STAGES)


def consistent_raters_completed(spark: SparkSession, source: Source) -> DataFrame:
    """Find the clients who rated every driver with whom they completed a ride."""
    return _find_consistent_raters(load_tables(spark, source), COMPLETED_STAGES)


def _find_consistent_raters(
    tables: RideTables, required_stages: Collection[str]
) -> DataFrame:
    client_rides = rides(
        tables, "client_id", "driver_id", "has_driverrating", having=required_stages
    )
    return (
        filter_all_items_match(
            client_rides, "client_id", "driver_id", "has_driverrating"
        )
        .join(tables["client"].select("client_id", "email"), "client_id", "left")
        .orderBy(F.asc_nulls_last("email"), "client_id")
    )


def unrated_client_driver_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """List the dispatched drivers that each client has never rated, for rating reminders."""
    columns = ["client_id", "driver_id", "requested_at", "has_driverrating"]
    return (
        rides(load_tables(spark, source), *columns, having=REQUESTED_STAGES)
        .groupBy("client_id", "driver_id")
        .agg(
            F.count("*").alias("requests"),
            F.max("requested_at").alias("last_request"),
            F.bool_or("has_driverrating").alias("rated"),
        )
        .where(~F.col("rated"))
        .drop("rated")
    )
