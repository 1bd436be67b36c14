"""Bias-adjusted driver ratings and rating prediction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import is_before_year
from hailstone.functions.ratings import clip_rating, is_valid_rating
from hailstone.functions.values import safe_divide
from hailstone.models.offsets import RIDGE_PENALTY, fit_biases
from hailstone.operators.facts import union_by_name
from hailstone.plans.rides import rides
from hailstone.sources.scratch import Scratch, materialize, new_scratch_path
from hailstone.sources.stored import StoredTable
from hailstone.sources.tables import RideTables, Source, load_tables


def adjusted_driver_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return driver ratings adjusted for the leniency of the clients who rated them.

    ``adjusted_rating`` is the global mean plus the driver's bias, from a ridge regression of all
    ratings on one bias per client and one per driver.
    """
    mean_rating = safe_divide(F.sum("points"), F.sum("weight"))
    with Scratch(spark) as scratch:
        pairs = scratch.keep(
            _aggregate_by_pair(_get_rated_rides(load_tables(spark, source)))
        )
        global_mean = F.lit(pairs.agg(mean_rating).first()[0]).cast("double")
        biases = fit_biases(_with_residuals(pairs, global_mean), scratch)
        adjusted = (
            pairs.groupBy("driver_id")
            .agg(F.sum("weight").alias("ratings"), mean_rating.alias("mean_rating"))
            .join(biases.drivers, "driver_id")
            .withColumn("adjusted_rating", global_mean + F.col("quality"))
        )
        return materialize(adjusted.drop("quality"), "adjusted-ratings")


class RatingModel:
    """Predicts a rating as a baseline by training status, plus driver quality and client leniency.

    There is one bias per client and per driver, so the model is stored as a table at ``path``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def fit(self, ratings: DataFrame, drivers: DataFrame) -> None:
        """Fit on rows with ``client_id``, ``driver_id`` and ``rating``, and save the result."""
        with Scratch(self._table.spark) as scratch:
            pairs = scratch.keep(
                _with_training_status(_aggregate_by_pair(ratings), drivers)
            )
            baselines = _fit_baselines(pairs)
            biases = fit_biases(
                _with_residuals(pairs, _baseline_column(baselines)), scratch
            )
            self._table.replace(union_by_name(biases), notes=baselines)

    def predict(self, pairs: DataFrame, drivers: DataFrame) -> DataFrame:
        """Add ``estimate`` to rows with ``client_id`` and ``driver_id``; unseen IDs get zero bias."""
        biases = self._table.read()
        baseline = _baseline_column(self._table.notes())
        estimate = clip_rating(
            baseline + F.zeroifnull("quality") + F.zeroifnull("leniency")
        )
        return (
            _with_training_status(pairs, drivers)
            .join(biases.select("client_id", "leniency"), "client_id", "left")
            .join(biases.select("driver_id", "quality"), "driver_id", "left")
            .select(*pairs.columns, estimate.alias("estimate"))
        )


def rating_prediction(
    spark: SparkSession,
    source: Source,
    *,
    test_from: int = 2015,
    model_dir: str | None = None
) -> DataFrame:
    """Train on ratings before the year ``test_from`` and predict from that year onward.

    The :class:`RatingModel` is saved to ``model_dir``.
    """
    tables = load_tables(spark, source)
    rated = materialize(_get_rated_rides(tables), "rated-rides")
    is_train = is_before_year("requested_at", test_from)
    model = RatingModel(spark, model_dir or new_scratch_path(spark, "rating-model"))
    model.fit(rated.where(is_train), tables["driver"])
    return model.predict(rated.where(~is_train).drop("requested_at"), tables["driver"])


def _get_rated_rides(tables: RideTables) -> DataFrame:
    columns = ["client_id", "driver_id", "driver_rating", "requested_at"]
    rated = rides(tables, *columns, having=["request", "dispatch"])
    return rated.withColumnRenamed("driver_rating", "rating").where(
        is_valid_rating("rating")
    )


def _aggregate_by_pair(ratings: DataFrame) -> DataFrame:
    pairs = ratings.groupBy("client_id", "driver_id")
    return pairs.agg(F.count("*").alias("weight"), F.sum("rating").alias("points"))


def _with_residuals(pairs: DataFrame, baseline: Column) -> DataFrame:
    return pairs.withColumn("excess", F.col("points") - F.col("weight") * baseline)


def _with_training_status(df: DataFrame, drivers: DataFrame) -> DataFrame:
    training_status = F.when(F.col("trained"), "trained").when(
        ~F.col("trained"), "untrained"
    )
    return df.join(drivers, "driver_id", "left").withColumn("training", training_status)


def _fit_baselines(pairs: DataFrame) -> dict[str, float]:
    """Return the ``overall`` mean rating and the mean per training status, shrunk toward it."""
    groups = pairs.groupBy("training").agg(F.sum("points"), F.sum("weight")).collect()
    if not groups:
        return {}
    global_mean = sum(rating_sum for _, rating_sum, _ in groups) / sum(
        weight for _, _, weight in groups
    )
    return {"overall": global_mean} | {
        status: (rating_sum + RIDGE_PENALTY * global_mean) / (weight + RIDGE_PENALTY)
        for status, rating_sum, weight in groups
        if status
    }


def _baseline_column(baselines: dict[str, float]) -> Column:
    cases = [
        F.when(F.col("training") == status, mean) for status, mean in baselines.items()
    ]
    return F.coalesce(*cases, F.lit(baselines.get("overall")).cast("double"))
