"""Additive models of piecewise linear effects, fitted with Spark ML."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, islice
from typing import Any, NamedTuple, Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class PiecewiseLinearTerm(NamedTuple):
    """Effect of ``column``: ``pieces`` linear segments from ``low`` to ``high``, constant outside."""

    column: str
    low: float
    high: float
    pieces: int = 1

    def features(self) -> str:
        """Return SQL for the basis array: the fraction of each segment below the column's value."""
        basis_exprs = (
            _clip_sql(f"{self._position()} - {segment}", 1)
            for segment in range(self.pieces)
        )
        return f"array({', '.join(basis_exprs)})"

    def height(self, coefficients: Sequence[float]) -> str:
        """Return SQL that evaluates the term by array lookup, given one coefficient per segment."""
        position = _clip_sql(self._position(), self.pieces)
        segment = f"int({position})"
        knot_values = _array_sql(list(accumulate(coefficients, initial=0.0)))
        slopes = _array_sql([*coefficients, 0.0])
        return (
            f"{knot_values}[{segment}] + {slopes}[{segment}] * ({position} - {segment})"
        )

    def _position(self) -> str:
        return (
            f"(`{self.column}` - {self.low}D) * {self.pieces / (self.high - self.low)}D"
        )


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus piecewise linear terms (``curves``) and their coefficients (``rises``)."""

    intercept: float
    curves: Sequence[PiecewiseLinearTerm] = ()
    rises: Sequence[Sequence[float]] = ()

    def score(self) -> Column:
        """Return the linear predictor. The input must contain the column of every term."""
        term_exprs = map(PiecewiseLinearTerm.height, self.curves, self.rises)
        return F.expr(" + ".join([f"{self.intercept!r}D", *term_exprs]))

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_json(cls, record: dict[str, Any]) -> Self:
        terms = [PiecewiseLinearTerm(*fields) for fields in record["curves"]]
        return cls(record["intercept"], terms, record["rises"])


def fit_least_squares(
    df: DataFrame, terms: Sequence[PiecewiseLinearTerm], penalty: float
) -> AdditiveModel:
    """Fit ``label`` by ridge regression weighted by the ``weight`` column, in one pass."""
    return _fit(
        GeneralizedLinearRegression(weightCol="weight", regParam=penalty), df, terms
    )


def fit_log_odds(
    df: DataFrame, terms: Sequence[PiecewiseLinearTerm], penalty: float
) -> AdditiveModel:
    """Fit the log odds of ``label`` being 1 by ridge logistic regression."""
    return _fit(
        GeneralizedLinearRegression(family="binomial", regParam=penalty), df, terms
    )


def _fit(
    estimator: GeneralizedLinearRegression,
    df: DataFrame,
    terms: Sequence[PiecewiseLinearTerm],
) -> AdditiveModel:
    features = F.concat(*[F.expr(term.features()) for term in terms])
    model = estimator.fit(df.withColumn("features", array_to_vector(features)))
    coefficients = iter(model.coefficients.toArray().tolist())
    term_coefficients = [list(islice(coefficients, term.pieces)) for term in terms]
    return AdditiveModel(model.intercept, list(terms), term_coefficients)


def _clip_sql(expression: str, upper_bound: int) -> str:
    return f"least(greatest({expression}, 0D), {upper_bound}D)"


def _array_sql(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"
