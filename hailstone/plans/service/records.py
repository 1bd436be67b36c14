"""Point-in-time client and driver features as of each ride request."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.ratings import is_valid_rating
from hailstone.functions.values import MONEY_TOTAL_TYPE, safe_divide
from hailstone.operators.sizing import estimate_task_count
from hailstone.operators.skew import find_hot_keys
from hailstone.operators.trailing import (
    EVENTS_PER_ROW,
    TrailingColumns,
    with_trailing_sums,
)
from hailstone.plans.drivers.trips import find_hot_drivers
from hailstone.plans.rides import REQUESTED_STAGES, rides
from hailstone.sources.tables import Source, load_tables

_TRAILING_COLUMNS = TrailingColumns(
    id="request_id", asked="requested_at", happened="dropoff_ts"
)


def track_record_at_request(
    spark: SparkSession, source: Source, *, days: int = 365
) -> DataFrame:
    """Return each request's client and driver features over the trailing ``days``.

    The features are ride count, mean rating and, for clients, spend. A ride, with its bill and
    ratings, counts from its drop-off time and never toward its own features, so the result can be
    used to train or evaluate a model without data leakage. Out-of-range ratings are ignored.
    Requests that were not dispatched have null driver features.

    Driver features are carried through the client computation, so combining the two needs no
    extra shuffle.
    """
    tables = load_tables(spark, source)
    columns = [
        "client_id",
        "driver_id",
        "amount",
        "client_rating",
        "driver_rating",
        *_TRAILING_COLUMNS[1:],
    ]
    num_tasks = estimate_task_count(tables["request"], EVENTS_PER_ROW)

    def with_features(
        df: DataFrame, role: str, hot_keys: Collection, **extra_measures: Column
    ) -> DataFrame:
        """Add trailing ride count and ``extra_measures`` sums; replace the rating with its mean."""
        rating_column = f"{role}_rating"
        valid_rating = F.when(is_valid_rating(rating_column), F.col(rating_column))
        measures = {
            f"{role}_rides": F.lit(1),
            "stars": valid_rating,
            "ratings": valid_rating.isNotNull().cast("int"),
            **extra_measures,
        }
        sums_df = with_trailing_sums(
            df,
            [f"{role}_id"],
            _TRAILING_COLUMNS,
            measures,
            timedelta(days),
            hot_keys,
            num_tasks,
        )
        return sums_df.withColumn(rating_column, safe_divide("stars", "ratings")).drop(
            "stars", "ratings"
        )

    has_client_or_driver = F.isnotnull("client_id") | F.isnotnull("driver_id")
    requests_df = rides(tables, *columns, having=REQUESTED_STAGES).where(
        has_client_or_driver
    )
    driver_features_df = with_features(requests_df, "driver", find_hot_drivers(tables))
    hot_clients = find_hot_keys(tables["request"], "client_id")
    return with_features(
        driver_features_df, "client", hot_clients, spend=F.col("amount")
    ).select(
        "request_id",
        "client_id",
        "driver_id",
        "client_rides",
        F.col("spend").cast(MONEY_TOTAL_TYPE).alias("client_spend"),
        "client_rating",
        "driver_rides",
        "driver_rating",
    )
