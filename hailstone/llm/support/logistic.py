"""Logistic regression on a bounded sample of sparse rows, fitted with L-BFGS (Nocedal, 1980)."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from hailstone.llm.support.ragged import RaggedArray

MAX_ITERATIONS = 2000

# The fit has converged when a step reduces the loss by no more than this fraction.
_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 20
_ROWS_PER_CHUNK = 128


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    feature_scales: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept minimizing total log loss + ``penalty * |weights|^2 / 2``.

    Each row lists its active feature indices. Active feature ``i`` has value ``feature_scales[i]``.
    """
    slices = [
        slice(start, start + _ROWS_PER_CHUNK)
        for start in range(0, len(rows), _ROWS_PER_CHUNK)
    ]
    chunks = [
        (RaggedArray.of_rows(rows[row_slice], rows[0].dtype), labels[row_slice])
        for row_slice in slices
    ]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        scaled_weights = weights * feature_scales
        residual_sums = np.zeros(len(feature_scales))
        intercept_gradient = 0.0
        loss = penalty * (weights**2).sum() / 2
        for chunk, chunk_labels in chunks:
            row_indices = chunk.owners
            margins = intercept + np.bincount(
                row_indices, scaled_weights.take(chunk.values), len(chunk)
            )
            residuals = sigmoid(margins) - chunk_labels
            loss += (np.logaddexp(0, margins) - chunk_labels * margins).sum()
            residual_sums += np.bincount(
                chunk.values, residuals.take(row_indices), len(feature_scales)
            )
            intercept_gradient += residuals.sum()
        return loss, np.append(
            residual_sums * feature_scales + penalty * weights, intercept_gradient
        )

    solution = _minimize_lbfgs(objective, np.zeros(len(feature_scales) + 1))
    return solution[:-1], float(solution[-1])


def _minimize_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimize a positive, strictly convex ``objective`` that returns ``(loss, gradient)``."""
    (loss, gradient), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * _dot(
            step, gradient
        ):
            step /= 2
        params = params + step
        if loss - trial[0] <= _TOLERANCE * loss:
            return params
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    raise ArithmeticError("the regression did not converge; raise the penalty")


def _lbfgs_direction(gradient: np.ndarray, history: Sequence) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= _dot(step, gradient_delta) / _dot(gradient_delta, gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(gradient_delta, direction) / _dot(step, gradient_delta)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without ``@``, whose threads cost more than they save at this size."""
    return np.einsum("i,i", left, right)
