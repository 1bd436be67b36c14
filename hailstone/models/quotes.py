"""Fare and duration estimation from features available at request time."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import is_before_year, elapsed_micros
from hailstone.models.additive import PiecewiseLinearTerm
from hailstone.models.typical import BinnedTrainingData, RobustLogModel
from hailstone.plans.rides import COMPLETED_STAGES, rides_with_miles
from hailstone.sources.scratch import Scratch, materialize, new_scratch_path
from hailstone.sources.stored import CommitLog
from hailstone.sources.tables import RideTables, Source, load_tables

SATURDAY = 5

DISTANCE_EFFECT = PiecewiseLinearTerm("log_miles", 0, 8, pieces=16)
TIME_EFFECTS = [
    PiecewiseLinearTerm("hour", 0, 23, pieces=23),
    PiecewiseLinearTerm("weekend", 0, 1),
    PiecewiseLinearTerm("year", 1970, 2100),
]


def request_features() -> dict[str, Column]:
    """Return the feature columns for the terms above, derived from ``miles`` and ``requested_at``."""
    return {
        "log_miles": F.log1p("miles"),
        "hour": F.hour("requested_at"),
        "weekend": (F.weekday("requested_at") >= SATURDAY).cast("int"),
        "year": F.year("requested_at"),
    }


@dataclass(frozen=True)
class QuoteModel:
    """A robust regression of fare or duration on distance, hour, weekend and a yearly trend."""

    typical: RobustLogModel | None

    @classmethod
    def fit(cls, train_df: DataFrame, target: str) -> Self:
        """Fit the positive column ``target`` on rows with ``miles`` and ``requested_at``."""
        features = request_features()
        with Scratch(train_df.sparkSession) as scratch:
            binned = BinnedTrainingData(
                train_df.withColumns(features), list(features), target, scratch
            )
            return cls(
                binned.fit_robustly([DISTANCE_EFFECT, *TIME_EFFECTS])
                if binned.rows
                else None
            )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``estimate`` to rows with ``miles`` and ``requested_at``; null if untrained."""
        prediction = (
            F.exp(self.typical.log_estimate())
            if self.typical
            else F.lit(None).cast("double")
        )
        estimate = F.when(F.isnotnull("miles"), prediction).alias("estimate")
        return requests.withColumns(request_features()).select(
            *requests.columns, estimate
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version at ``path``."""
        CommitLog(spark, path).commit(self.typical.to_json() if self.typical else {})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version from ``path``."""
        record = CommitLog(spark, path).latest()
        return cls(RobustLogModel.from_json(record) if record else None)


def fare_estimate(
    spark: SparkSession,
    source: Source,
    *,
    test_from: int = 2015,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a fare model on the years before ``test_from`` and predict from that year onward.

    The :class:`QuoteModel` is saved to ``model_dir``.
    """
    fares = _get_rides_with_distance(load_tables(spark, source), "amount")
    return _train_and_backtest(fares, "amount", test_from, model_dir)


def trip_time_estimate(
    spark: SparkSession,
    source: Source,
    *,
    test_from: int = 2015,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a duration model on the years before ``test_from`` and predict from that year onward.

    Durations are in microseconds. The :class:`QuoteModel` is saved to ``model_dir``.
    """
    rides_df = _get_rides_with_distance(
        load_tables(spark, source), "pickup_ts", "dropoff_ts"
    )
    trips = rides_df.withColumn("duration", elapsed_micros("pickup_ts", "dropoff_ts"))
    return _train_and_backtest(trips, "duration", test_from, model_dir)


def _get_rides_with_distance(tables: RideTables, *columns: str) -> DataFrame:
    completed = rides_with_miles(
        tables, "requested_at", *columns, having=COMPLETED_STAGES
    )
    return completed.where(F.isnotnull("miles"))


def _train_and_backtest(
    rides_df: DataFrame, target: str, test_from: int, model_dir: str | None
) -> DataFrame:
    spark = rides_df.sparkSession
    valid_df = rides_df.where(F.col(target) > 0).select(
        "request_id", "requested_at", "miles", target
    )
    valid_df = materialize(valid_df, "quoted-rides")
    is_train = is_before_year("requested_at", test_from)
    model = QuoteModel.fit(valid_df.where(is_train), target)
    model.save(spark, model_dir or new_scratch_path(spark, f"{target}-model"))
    return model.predict(valid_df.where(~is_train)).select(
        "request_id", target, "estimate"
    )
