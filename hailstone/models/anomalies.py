"""Fare anomaly detection for billed rides."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.clock import elapsed_micros, to_micros
from hailstone.models.additive import PiecewiseLinearTerm
from hailstone.models.quotes import DISTANCE_EFFECT, TIME_EFFECTS, request_features
from hailstone.models.typical import BinnedTrainingData, RobustLogModel
from hailstone.plans.rides import COMPLETED_STAGES, rides_with_miles
from hailstone.sources.scratch import Scratch, materialize, new_scratch_path
from hailstone.sources.stored import CommitLog
from hailstone.sources.tables import RideTables, Source, load_tables

DURATION_EFFECT = PiecewiseLinearTerm("log_minutes", 0, 8, pieces=16)

# Model terms per scoring basis, in order of preference. Distance, duration or both may be null.
EFFECTS_BY_BASIS = {
    "distance_and_duration": [DISTANCE_EFFECT, DURATION_EFFECT, *TIME_EFFECTS],
    "distance": [DISTANCE_EFFECT, *TIME_EFFECTS],
    "duration": [DURATION_EFFECT, *TIME_EFFECTS],
    "all_fares": [],
}

# The spread of log fares is estimated from the 95th percentile of absolute residuals, which is 1.96
# standard deviations for normal noise. The floor avoids flagging tiny deviations from a fixed tariff.
INLIER_QUANTILE = 0.95
INLIER_Z_SCORE = 1.96
MIN_SPREAD = 0.1

_SCORE_SCHEMA = "struct<size: double, rank: int, basis: string, expected: double, deviation: double>"


@dataclass(frozen=True)
class FareNorms:
    """A log-fare model and its residual spread per basis; empty if there was no training data."""

    typical: dict[str, RobustLogModel]
    spread: dict[str, float]

    @classmethod
    def fit(cls, bills: DataFrame) -> Self:
        """Fit on rows with ``amount``, ``requested_at``, ``miles`` and ``minutes``."""
        features = _feature_columns()
        valid_bills = bills.where(F.col("amount") > 0).dropna(
            subset=["miles", "minutes"]
        )
        with Scratch(bills.sparkSession) as scratch:
            binned = BinnedTrainingData(
                valid_bills.withColumns(features), list(features), "amount", scratch
            )
            if not binned.rows:
                return cls({}, {})
            (primary_basis, all_effects), *fallbacks = EFFECTS_BY_BASIS.items()
            models = {primary_basis: binned.fit_robustly(all_effects)}
            models |= {
                basis: binned.fit(effects, models[primary_basis])
                for basis, effects in fallbacks
            }
            spreads = [
                _residual_spread(model).alias(basis) for basis, model in models.items()
            ]
            return cls(models, binned.cells.agg(*spreads).first().asDict())

    def assess(self, bills: DataFrame) -> DataFrame:
        """Add the ``expected`` fare, the ``deviation`` as a z-score, and the ``basis`` used.

        A ride with a distance is scored both with and without its duration, and the smaller
        absolute deviation is used, so that a bad timestamp does not get a valid fare flagged.
        """
        full_score, distance_score, duration_score, baseline_score = map(
            self._verdict, EFFECTS_BY_BASIS
        )
        score = F.coalesce(
            F.least(full_score, distance_score), duration_score, baseline_score
        )
        return (
            bills.withColumns(_feature_columns())
            .withColumns(
                {basis: model.log_estimate() for basis, model in self.typical.items()}
            )
            # Unpack with a generator so Spark does not inline the models into every downstream filter.
            .select(*bills.columns, F.inline(F.array(score)))
            .drop("size", "rank")
        )

    def _verdict(self, basis: str) -> Column:
        if basis not in self.typical:
            return F.lit(None).cast(_SCORE_SCHEMA)
        deviation = (F.log("amount") - F.col(basis)) / self.spread[basis]
        rank = F.lit(list(EFFECTS_BY_BASIS).index(basis))
        score = F.struct(F.abs(deviation), rank, F.lit(basis), F.exp(basis), deviation)
        has_features = (
            " AND ".join(
                f"{term.column} IS NOT NULL" for term in EFFECTS_BY_BASIS[basis]
            )
            or "true"
        )
        return F.when(F.expr(has_features), score.cast(_SCORE_SCHEMA))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version at ``path``."""
        serialized_models = {
            basis: model.to_json() for basis, model in self.typical.items()
        }
        CommitLog(spark, path).commit(
            {"typical": serialized_models, "spread": self.spread}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version from ``path``."""
        record = CommitLog(spark, path).latest()
        models = {
            basis: RobustLogModel.from_json(payload)
            for basis, payload in record["typical"].items()
        }
        return cls(models, record["spread"])


def fare_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    threshold: float = 6,
    model_dir: str | None = None,
) -> DataFrame:
    """Model expected fares by distance, duration and time of day, and return anomalous bills.

    Every bill of a completed ride is scored. Its ``reason`` is ``'too_high'`` or ``'too_low'``
    if its absolute z-score exceeds ``threshold``, ``'free'`` if the amount is zero and
    ``'refund'`` if it is negative. The :class:`FareNorms` is saved to ``model_dir``.

    ``severity`` sets the review priority. It is ``'low'`` for free rides and refunds, which are
    mostly intentional, ``'high'`` beyond twice the threshold, and ``'medium'`` otherwise.
    """
    severity = (
        F.when(F.col("amount") <= 0, "low")
        .when(F.abs("deviation") > 2 * threshold, "high")
        .otherwise("medium")
    )
    reason = (
        F.when(F.col("amount") < 0, "refund")
        .when(F.col("amount") == 0, "free")
        .when(F.col("deviation") > threshold, "too_high")
        .when(F.col("deviation") < -threshold, "too_low")
    )
    with Scratch(spark) as scratch:
        bills = scratch.keep(_get_billed_rides(load_tables(spark, source)))
        model = FareNorms.fit(bills)
        model.save(spark, model_dir or new_scratch_path(spark, "fare-norms"))
        flagged = (
            model.assess(bills)
            .withColumn("reason", reason)
            .where(F.isnotnull("reason"))
        )
        return materialize(flagged.withColumn("severity", severity), "fare-anomalies")


def _get_billed_rides(tables: RideTables) -> DataFrame:
    columns = ["requested_at", "pickup_ts", "dropoff_ts", "amount"]
    completed = rides_with_miles(
        tables, *columns, having=[*COMPLETED_STAGES, "billed"], how="left"
    )
    minutes = elapsed_micros("pickup_ts", "dropoff_ts") / to_micros(
        timedelta(minutes=1)
    )
    valid_minutes = F.when(minutes > 0, minutes).alias("minutes")
    billed = completed.where(F.isnotnull("amount"))
    return billed.select("request_id", "requested_at", "miles", valid_minutes, "amount")


def _feature_columns() -> dict[str, Column]:
    return request_features() | {"log_minutes": F.log1p("minutes")}


def _residual_spread(model: RobustLogModel) -> Column:
    """Estimate the spread over all bins. Residuals are rounded to bound the percentile's memory use."""
    abs_residual = F.rint(F.abs(F.col("label") - model.log_estimate()) * 1000) / 1000
    inlier_bound = F.percentile(abs_residual, INLIER_QUANTILE, F.col("count"))
    return F.greatest(inlier_bound / INLIER_Z_SCORE, F.lit(MIN_SPREAD))
