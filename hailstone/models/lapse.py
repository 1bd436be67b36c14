"""Churn prediction: which active clients will not ride next year."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailstone.functions.clock import to_calendar_date
from hailstone.models.additive import AdditiveModel, PiecewiseLinearTerm, fit_log_odds
from hailstone.plans.rides import COMPLETED_STAGES, rides
from hailstone.sources.scratch import materialize, new_scratch_path
from hailstone.sources.stored import CommitLog
from hailstone.sources.tables import RideTables, Source, load_tables

# The feature ranges also stop a corporate account with millions of rides from dominating the fit.
EFFECTS = [
    PiecewiseLinearTerm("log_rides", 0, 6, pieces=2),
    PiecewiseLinearTerm("log_spend", 0, 10),
    PiecewiseLinearTerm("active_months", 1, 12),
    PiecewiseLinearTerm("days_since_last", 0, 365, pieces=3),
    PiecewiseLinearTerm("days_since_first", 0, 365),
    PiecewiseLinearTerm("log_missed_rides", 0, 3, pieces=3),
]

# Regularization strength for the slopes, expressed as a number of uninformative pseudo-clients.
PRIOR_CLIENTS = 10


@dataclass(frozen=True)
class LapseModel:
    """A logistic model of churn, based on one year of a client's rides."""

    log_odds: AdditiveModel

    @classmethod
    def fit(cls, history: DataFrame) -> Self:
        """Fit on rows of :func:`build_client_year_features` whose following year is complete."""
        num_examples, num_churned = history.agg(
            F.count("*"), F.count_if("lapsed")
        ).first()
        if num_churned in (0, num_examples):
            return cls(
                AdditiveModel(
                    math.log((num_churned + 1) / (num_examples - num_churned + 1))
                )
            )
        labelled = history.withColumn("label", F.col("lapsed").cast("double"))
        return cls(fit_log_odds(labelled, EFFECTS, PRIOR_CLIENTS / num_examples))

    def predict(self, clients: DataFrame) -> DataFrame:
        """Add the churn probability ``risk`` to rows of :func:`build_client_year_features`."""
        return clients.withColumn("risk", 1 / (1 + F.exp(-self.log_odds.score())))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version at ``path``."""
        CommitLog(spark, path).commit(self.log_odds.to_json())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version from ``path``."""
        return cls(AdditiveModel.from_json(CommitLog(spark, path).latest()))


def client_lapse_risk(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2014,
    model_dir: str | None = None
) -> DataFrame:
    """Return next year's churn risk and actual outcome for each client who rode in ``year``.

    The model is trained on earlier years, so no ride requested after ``year`` leaks into the
    risk. The :class:`LapseModel` is saved to ``model_dir``.
    """
    features = materialize(
        build_client_year_features(load_tables(spark, source)), "client-years"
    )
    model = LapseModel.fit(features.where(F.col("year") < year))
    model.save(spark, model_dir or new_scratch_path(spark, "lapse-model"))
    scored = model.predict(features.where(F.col("year") == year))
    return scored.select("client_id", "rides", "lapsed", "risk")


def build_client_year_features(tables: RideTables) -> DataFrame:
    """Build year-end features and the churn label ``lapsed`` per client and active year."""
    days_to_year_end = F.datediff(
        F.make_date("year", F.lit(12), F.lit(31)), to_calendar_date("requested_at")
    )
    month_bit = F.expr("shiftleft(1, month(requested_at))")
    totals = (
        rides(tables, "client_id", "requested_at", "amount", having=COMPLETED_STAGES)
        .withColumn("year", F.year("requested_at"))
        .groupBy("client_id", "year")
        .agg(
            F.count("*").alias("rides"),
            F.log1p(F.greatest(F.sum("amount"), F.lit(0))).alias("log_spend"),
            F.bit_count(F.bit_or(month_bit)).alias("active_months"),
            F.min(days_to_year_end).alias("days_since_last"),
            F.max(days_to_year_end).alias("days_since_first"),
        )
    )
    # Estimate the rides expected since the client's last one, given their ride frequency that year.
    active_days = F.col("days_since_first") - F.col("days_since_last") + 30
    missed_rides = F.col("days_since_last") * (F.col("rides") - 1) / active_days
    next_active_year = F.lead("year").over(
        Window.partitionBy("client_id").orderBy("year")
    )
    return totals.withColumns(
        {
            "log_rides": F.log("rides"),
            "log_missed_rides": F.log1p(missed_rides),
            "lapsed": ~next_active_year.eqNullSafe(F.col("year") + 1),
        }
    )
