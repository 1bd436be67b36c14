"""Solve ``x = constant + M x``, where the vector and the sparse matrix are both DataFrames.

Plain fixed-point iteration converges, but can take a hundred joins. Instead, each cycle multiplies
the residual by ``M`` several times in one query, then picks the linear combination of those
products that minimizes the residual (restarted GMRES; Saad and Schultz, 1986). Only the inner
products of these few vectors are collected to the driver.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.operators.skew import find_hot_keys, get_shuffle_partitions
from hailstone.session import clone_session
from hailstone.sources.scratch import Scratch

MAX_CYCLES = 200

# A GMRES step must bring the residual norm below this fraction of the best so far. Otherwise the
# cycle falls back to plain fixed-point iteration, which cannot stagnate.
REQUIRED_PROGRESS = 0.99

# Within a cycle, vectors are stored as (vector, node, value) rows. Vector id n >= 0 is the residual
# multiplied n times by M; the remaining vectors use these negative ids.
_ACTIVE, _SOLUTION, _TOLERANCE = -1, -2, -3

# A small vector fans out to the whole matrix, so AQE should not coalesce it into one partition.
_SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"
}


class _LeastSquaresFit(NamedTuple):
    """Fitted coefficients (``shares``) and the residual norm ``before`` and ``after`` the fit."""

    shares: list[float]
    before: float
    after: float


def solve_fixed_point(
    nodes_df: DataFrame,
    factors: Sequence[DataFrame],
    scratch: Scratch,
    krylov_dim: int = 8,
) -> DataFrame:
    """Return the solution as ``node`` and ``value`` columns, materialized in ``scratch``.

    ``nodes_df`` has the columns ``node``, ``constant`` and ``tolerance``; the solver stops when no
    node's residual exceeds its tolerance. Multiplying by ``M`` applies each of the ``factors`` in
    order, which are sparse matrices with the columns ``sender``, ``receiver`` and ``weight``. The
    powers of ``M`` must converge to zero. Each cycle performs ``krylov_dim`` multiplications.
    """
    with Scratch(
        clone_session(nodes_df.sparkSession, _SMALL_TASK_SETTINGS)
    ) as solver_scratch:
        initial_df = solver_scratch.keep(
            nodes_df.selectExpr("*", "0D AS value", "constant AS residual")
        )
        steps = [
            solver_scratch.keep(_with_identity_entries(factor_df, initial_df))
            for factor_df in factors
        ]
        return scratch.keep(_iterate(initial_df, steps, krylov_dim, solver_scratch))


def _iterate(
    state_df: DataFrame, steps: Sequence[DataFrame], krylov_dim: int, scratch: Scratch
) -> DataFrame:
    """Run GMRES cycles until each node's ``residual`` is within its ``tolerance``."""
    power_cols = [f"power_{n}" for n in range(krylov_dim)]
    diff_exprs = [f"(power_{n} - power_{n + 1})" for n in range(krylov_dim)]
    best_norm = math.inf
    for _ in range(MAX_CYCLES):
        vectors_df = scratch.keep(_residual_powers(state_df, steps, krylov_dim))
        fit = _solve_least_squares(vectors_df, diff_exprs, "power_0")
        best_norm = min(best_norm, fit.before)
        coeffs = (
            fit.shares
            if fit.after < REQUIRED_PROGRESS * best_norm
            else [1.0] * krylov_dim
        )
        state_df = vectors_df.selectExpr(
            "node",
            f"value + {_linear_combination_sql(coeffs, power_cols)} AS value",
            f"power_0 - {_linear_combination_sql(coeffs, diff_exprs)} AS residual",
            "tolerance",
        )
        max_residual_ratio = state_df.selectExpr(
            "max(abs(residual) / tolerance)"
        ).first()[0]
        if max_residual_ratio is None or max_residual_ratio <= 1:
            return state_df.select("node", "value")
    raise ArithmeticError(
        f"no fixed point within the tolerance after {MAX_CYCLES} cycles"
    )


def _with_identity_entries(factor_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Group matrix ``entries`` by sender and add identity entries for the inactive vectors.

    The identity entries pass those vectors through, so each join depends only on the previous one;
    retaining them with a union would duplicate the plan that produced them. Grouping lets a join
    sort and match one row per sender instead of one per matrix entry. Hot senders are salted into
    one group per shuffle partition.
    """
    is_hot_key = F.col("sender").isin(find_hot_keys(factor_df, "sender"))
    salt = F.when(
        is_hot_key, F.pmod(F.hash("receiver"), F.lit(get_shuffle_partitions(factor_df)))
    )
    entry = F.struct("receiver", "weight")
    adjacency_df = (
        factor_df.withColumn("pack", salt)
        .repartition("sender", "pack")
        .groupBy("sender", "pack")
        .agg(F.collect_list(entry).alias("entries"))
        .select("sender", "entries", F.lit(True).alias("moves"))
    )
    identity_entry = F.struct(
        F.col("node").alias("receiver"), F.lit(1.0).alias("weight")
    )
    return adjacency_df.union(
        nodes_df.select("node", F.array(identity_entry), F.lit(False))
    )


def _residual_powers(
    state_df: DataFrame, steps: Sequence[DataFrame], krylov_dim: int
) -> DataFrame:
    """Return ``value``, ``tolerance`` and ``power_<n>`` (``M^n`` times the residual) per node.

    The chain of joins is built as a single SQL statement so that Spark analyzes it only once.
    """
    step_dfs = {f"step_{index}": step_df for index, step_df in enumerate(steps)}
    vectors_sql = (
        f"map({_ACTIVE}, residual, {_SOLUTION}, value, {_TOLERANCE}, tolerance)"
    )
    subquery = f"SELECT node, explode({vectors_sql}) AS (vector, value) FROM {{state}}"
    for power in range(krylov_dim):
        vector_ids_sql = (
            f"if(vector = {_ACTIVE}, array(vector, {power}), array(vector))"
        )
        subquery = (
            f"SELECT node, explode({vector_ids_sql}) AS vector, value FROM ({subquery})"
        )
        for step_name in step_dfs:
            subquery = f"""
                SELECT receiver AS node, vector, sum(value * weight) AS value
                FROM ({subquery}) JOIN {{{step_name}}} ON sender = node AND moves = (vector = {_ACTIVE})
                LATERAL VIEW inline(entries) entry AS receiver, weight
                GROUP BY receiver, vector
            """
    aliases = {
        _SOLUTION: "value",
        _TOLERANCE: "tolerance",
        _ACTIVE: f"power_{krylov_dim}",
    }
    aliases |= {power: f"power_{power}" for power in range(krylov_dim)}
    pivot_exprs = [
        f"sum(if(vector = {vector_id}, value, 0)) AS {name}"
        for vector_id, name in aliases.items()
    ]
    query = f"SELECT node, {', '.join(pivot_exprs)} FROM ({subquery}) GROUP BY node"
    return state_df.sparkSession.sql(query, state=state_df, **step_dfs)


def _solve_least_squares(
    df: DataFrame, input_cols: list[str], target_col: str
) -> _LeastSquaresFit:
    """Fit ``target_col`` as a linear combination of ``input_cols`` by least squares."""
    columns = [*input_cols, target_col]
    upper_indices = np.triu_indices(len(columns))
    dot_exprs = [
        f"coalesce(sum({columns[i]} * {columns[j]}), 0)"
        for i, j in zip(*upper_indices, strict=True)
    ]
    gram = np.zeros((len(columns), len(columns)))
    gram[upper_indices] = gram.T[upper_indices] = df.selectExpr(*dot_exprs).first()
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    cosines = gram / np.outer(norms, norms)
    coeffs = np.linalg.lstsq(cosines[:-1, :-1], cosines[:-1, -1], rcond=1e-14)[0]
    relative_rss = max(1 - coeffs @ cosines[:-1, -1], np.finfo(float).eps)
    target_norm = norms[-1]
    return _LeastSquaresFit(
        (coeffs * target_norm / norms[:-1]).tolist(),
        target_norm,
        target_norm * math.sqrt(relative_rss),
    )


def _linear_combination_sql(coeffs: list[float], columns: list[str]) -> str:
    terms = (
        f"{coeff!r}D * {column}" for coeff, column in zip(coeffs, columns, strict=True)
    )
    return f"({' + '.join(terms)})"
