"""Rating bias estimation: separating driver quality from client leniency."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.operators.fixed_point import solve_fixed_point
from hailstone.operators.skew import skew_join_totals
from hailstone.sources.scratch import Scratch

# Shrinks each bias toward zero, equivalent to this many extra ratings with zero residual.
RIDGE_PENALTY = 10.0

# Maximum absolute error of any bias, and the solver's matrix-vector products per cycle.
TOLERANCE = 1e-6
MATVECS_PER_CYCLE = 8


class RatingBiases(NamedTuple):
    """Fitted biases: ``leniency`` per ``client_id`` and ``quality`` per ``driver_id``."""

    clients: DataFrame
    drivers: DataFrame


def fit_biases(pairs: DataFrame, scratch: Scratch) -> RatingBiases:
    """Fit one bias per client and per driver by ridge regression. Results are backed by ``scratch``.

    ``pairs`` has one row per ``client_id`` and ``driver_id``, with their total rating ``weight``
    and ``excess``, the weighted sum of residuals from a baseline. It is scanned several times.

    Given the driver biases, each client bias is a regularized mean, and vice versa. Substituting
    one update into the other gives a fixed-point equation in the driver biases alone.
    """
    regularized_weight = F.sum("weight") + RIDGE_PENALTY
    clients = pairs.groupBy("client_id").agg(
        regularized_weight.alias("client_room"),
        (F.sum("excess") / regularized_weight).alias("plain_leniency"),
    )
    drivers = pairs.groupBy("driver_id").agg(regularized_weight.alias("driver_room"))
    with_clients = skew_join_totals(pairs, clients, "client_id")
    edges = scratch.keep(skew_join_totals(with_clients, drivers, "driver_id"))

    def build_averaging_matrix(sender: str, receiver: str) -> DataFrame:
        return edges.select(
            F.col(f"{sender}_id").alias("sender"),
            F.col(f"{receiver}_id").alias("receiver"),
            (F.col("weight") / F.col(f"{receiver}_room")).alias("weight"),
        )

    residual = F.col("excess") - F.col("weight") * F.col("plain_leniency")
    nodes = edges.groupBy(F.col("driver_id").alias("node")).agg(
        (F.sum(residual) / regularized_weight).alias("constant"),
        # The solution error is at most regularized_weight / RIDGE_PENALTY times the solver residual.
        (TOLERANCE * RIDGE_PENALTY / regularized_weight).alias("tolerance"),
    )
    factors = [
        build_averaging_matrix("driver", "client"),
        build_averaging_matrix("client", "driver"),
    ]
    solution = solve_fixed_point(nodes, factors, scratch, MATVECS_PER_CYCLE)
    driver_biases = solution.toDF("driver_id", "quality")
    leniency = (
        F.sum(F.col("excess") - F.col("weight") * F.col("quality")) / regularized_weight
    )
    client_biases = (
        edges.join(driver_biases, "driver_id")
        .groupBy("client_id")
        .agg(leniency.alias("leniency"))
    )
    return RatingBiases(client_biases, driver_biases)
