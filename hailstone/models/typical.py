"""Outlier-robust regression on the logarithm of a positive target, such as a fare."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions.values import safe_divide
from hailstone.models.additive import (
    AdditiveModel,
    PiecewiseLinearTerm,
    fit_least_squares,
)
from hailstone.sources.scratch import Scratch

# Bin widths for aggregating training rows. On a log scale, 0.05 is a step of about 5%.
FEATURE_BIN_WIDTH = 0.125
LABEL_BIN_WIDTH = 0.05

# A row with this log residual in the first fit gets half weight in the second.
HALF_WEIGHT_RESIDUAL = 0.25


@dataclass(frozen=True)
class RobustLogModel:
    """An additive model of the log target, clipped to the range seen in training."""

    model: AdditiveModel
    lowest: float
    highest: float

    def log_estimate(self) -> Column:
        """Return the clipped prediction on the log scale."""
        return F.least(
            F.greatest(self.model.score(), F.lit(self.lowest)), F.lit(self.highest)
        )

    def to_json(self) -> dict[str, Any]:
        return {
            "model": self.model.to_json(),
            "lowest": self.lowest,
            "highest": self.highest,
        }

    @classmethod
    def from_json(cls, record: dict[str, Any]) -> Self:
        return cls(
            AdditiveModel.from_json(record["model"]),
            record["lowest"],
            record["highest"],
        )


class BinnedTrainingData:
    """Training rows as a ``count`` per bin of ``feature_cols`` and ``label``, the log of ``target``.

    The input is scanned once. Every fit then runs over the bins, whose number depends on the
    value ranges rather than on the row count.
    """

    def __init__(
        self,
        rows: DataFrame,
        feature_cols: Sequence[str],
        target: str,
        scratch: Scratch,
    ):
        binned_features = [
            _quantize(F.col(name), FEATURE_BIN_WIDTH).alias(name)
            for name in feature_cols
        ]
        label = _quantize(F.log(target), LABEL_BIN_WIDTH).alias("label")
        bin_counts = rows.groupBy(*binned_features, label).count()
        # The bins are small but expensive to fit, so by default Spark would use too few partitions.
        num_partitions = rows.sparkSession.sparkContext.defaultParallelism
        self.cells = scratch.keep(bin_counts.repartition(num_partitions, *feature_cols))
        mean = safe_divide(F.sum(F.col("label") * F.col("count")), F.sum("count"))
        summary = self.cells.agg(
            F.sum("count"), mean, F.min("label"), F.max("label")
        ).first()
        self.rows, self._mean, self._lowest, self._highest = summary

    def fit(
        self, terms: Sequence[PiecewiseLinearTerm], guide: RobustLogModel | None = None
    ) -> RobustLogModel:
        """Fit by weighted least squares, downweighting bins with large residuals under ``guide``."""
        if not terms or self._lowest == self._highest:
            return RobustLogModel(
                AdditiveModel(self._mean), self._lowest, self._highest
            )
        residual = F.col("label") - guide.log_estimate() if guide else F.lit(0.0)
        weight = F.col("count") / (1 + F.pow(residual / HALF_WEIGHT_RESIDUAL, 2))
        model = fit_least_squares(
            self.cells.withColumn("weight", weight), terms, 1 / self.rows
        )
        return RobustLogModel(model, self._lowest, self._highest)

    def fit_robustly(self, terms: Sequence[PiecewiseLinearTerm]) -> RobustLogModel:
        """Fit twice, using the first fit's residuals to downweight outliers in the second."""
        return self.fit(terms, guide=self.fit(terms))


def _quantize(value: Column, bin_width: float) -> Column:
    return F.rint(value / bin_width) * bin_width
