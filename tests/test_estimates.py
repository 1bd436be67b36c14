"""Tests that compare sketch estimates and iterative solvers with exact results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from hailstone import RideTables
from hailstone.models.ratings import adjusted_driver_ratings
from hailstone.plans.places.flow import place_flow_rank
from hailstone.plans.service import sketches
from hailstone.sources.stored import StoredTable
from tests.compare import select, collect_tuples


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimates: pd.DataFrame, exact: pd.DataFrame) -> None:
    """Assert that months and columns match and each count is within 5% or 2 of the exact value."""
    estimates, exact = (
        pdf.set_index("month").sort_index() for pdf in (estimates, exact)
    )
    assert list(estimates.index) == list(exact.index)
    assert list(estimates.columns) == list(exact.columns)
    assert ((estimates - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)


def test_monthly_active_users(spark, folder):
    exact_sql = """
        SELECT request_month AS month, count(DISTINCT client_id) AS clients,
               count(DISTINCT driver_id) AS drivers
        FROM completed GROUP BY ALL
    """
    estimates_df = sketches.approx_monthly_active_users(spark, folder)
    assert_estimates_close(estimates_df.toPandas(), select(exact_sql, folder))


def test_month_without_dispatches_has_zero_drivers(spark, fleet, tmp_path):
    fleet.ride("2014-05-05")
    fleet.rows["dispatch"].clear()
    estimates_df = sketches.approx_monthly_active_users(spark, fleet.write(tmp_path))
    assert collect_tuples(estimates_df) == [(date(2014, 5, 1), 1, 0)]


def test_trailing_clients_are_estimated_from_stored_sketches(spark, folder, tmp_path):
    exact_sql = """
        SELECT month,
               count(DISTINCT client_id) FILTER (request_month > month - INTERVAL 1 YEAR)
                   AS trailing_clients,
               count(DISTINCT client_id) AS clients_to_date
        FROM (SELECT DISTINCT request_month AS month FROM completed)
        JOIN completed ON request_month <= month
        GROUP BY month
    """
    estimates_df = sketches.approx_trailing_year_clients(
        spark, folder, sketch_dir=str(tmp_path)
    )
    assert_estimates_close(estimates_df.toPandas(), select(exact_sql, folder))
    recomputed_df = sketches.estimate_trailing_clients(
        StoredTable(spark, str(tmp_path)).read()
    )
    assert collect_tuples(recomputed_df) == collect_tuples(estimates_df)


def test_sketches_stay_small_and_accurate_at_high_cardinality_and_skip_empty_months(
    spark, tmp_path
):
    clients_per_month = 200_000
    rides_df = spark.range(3 * clients_per_month).selectExpr(
        "id AS request_id",
        "id * 4294967296 AS client_id",
        f"timestamp_ntz '2014-01-01' + make_ym_interval(0, 11 * int(id / {clients_per_month})) AS datetime",
        "'A' AS source",
        "'B' AS destination",
    )
    tables = RideTables(spark, frames={"request": rides_df, "dropoff": rides_df})
    estimates_df = sketches.approx_trailing_year_clients(
        spark, tables, sketch_dir=str(tmp_path)
    )
    normalized_counts = (
        estimates_df.toPandas().sort_values("month").drop(columns="month").to_numpy()
        / clients_per_month
    )
    np.testing.assert_allclose(normalized_counts, [[1, 1], [2, 2], [2, 3]], rtol=0.02)
    sketches_df = StoredTable(spark, str(tmp_path)).read()
    assert max(len(sketch) for _, sketch in collect_tuples(sketches_df)) < 34_000


def test_fare_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    fares_pdf = select(
        "SELECT request_month, amount FROM completed WHERE amount IS NOT NULL", folder
    )
    rows = sketches.approx_fare_percentiles(spark, folder).collect()
    assert sorted(row.month for row in rows) == sorted(set(fares_pdf.request_month))
    for row in rows:
        month_fares = fares_pdf.amount[fares_pdf.request_month == row.month]
        assert row.fares == len(month_fares)
        for name, quantile in sketches.FARE_PERCENTILES.items():
            min_rank = (month_fares < row[name]).sum() + 1
            max_rank = (month_fares <= row[name]).sum()
            tolerance = len(month_fares) / 100 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(month_fares)
                <= max_rank + tolerance
            )


def test_flow_rank_matches_exact_pagerank(spark, folder):
    place_names = list(select("SELECT name FROM place", folder).name)
    routes_pdf = select(
        "SELECT source, destination, count(*) FROM completed GROUP BY ALL", folder
    )
    index_by_name = {name: index for index, name in enumerate(place_names)}
    flows = np.zeros((len(place_names), len(place_names)))
    for source, destination, count in routes_pdf.itertuples(index=False):
        if source in index_by_name and destination in index_by_name:
            flows[index_by_name[destination], index_by_name[source]] = count
    flows[:, flows.sum(axis=0) == 0] = 1
    system_matrix = np.eye(len(place_names)) - 0.85 * flows / flows.sum(axis=0)
    exact_scores = np.linalg.solve(
        system_matrix, np.full(len(place_names), 0.15) / len(place_names)
    )
    scores = collect_tuples(place_flow_rank(spark, folder))
    assert len(scores) == len(place_names)
    assert dict(scores) == pytest.approx(
        dict(zip(place_names, exact_scores, strict=True)), rel=2e-7
    )


def exact_adjusted_ratings(data_dir: str) -> list[tuple]:
    """Solve the normal equations of the ridge regression directly."""
    query = """
        SELECT client_id, driver_id, driver_rating AS rating
        FROM ride WHERE requested AND driver_id IS NOT NULL AND driver_rating BETWEEN 0 AND 5
    """
    ratings_pdf = select(query, data_dir)
    design_matrix = (
        np.hstack(
            [
                pd.get_dummies(ratings_pdf.driver_id),
                pd.get_dummies(ratings_pdf.client_id),
            ]
        )
        * 1.0
    )
    centered_ratings = (ratings_pdf.rating - ratings_pdf.rating.mean()).to_numpy()
    biases = np.linalg.solve(
        design_matrix.T @ design_matrix + 10 * np.eye(design_matrix.shape[1]),
        design_matrix.T @ centered_ratings,
    )
    driver_stats = ratings_pdf.groupby("driver_id").rating.agg(["size", "mean"])
    return [
        (
            driver_id,
            count,
            pytest.approx(mean),
            pytest.approx(ratings_pdf.rating.mean() + bias, abs=1e-6),
        )
        for (driver_id, count, mean), bias in zip(
            driver_stats.itertuples(), biases, strict=False
        )
    ]


def test_adjusted_ratings_match_exact_ridge_solution(spark, folder):
    assert sorted(
        collect_tuples(adjusted_driver_ratings(spark, folder))
    ) == exact_adjusted_ratings(folder)


@pytest.mark.parametrize(
    "ratings", [(5, 1, 3), (4, 4, 4)], ids=["differing", "all equal"]
)
def test_adjusted_ratings_converge_for_nearly_disconnected_high_volume_pairs(
    spark, fleet, tmp_path, ratings
):
    for pair_id, rating in enumerate(ratings):
        for _ in range(10_000 * (pair_id + 1)):
            fleet.ride(client=pair_id, driver=pair_id, gave=rating)
    fleet.ride(client=0, driver=1, gave=4)
    data_dir = fleet.write(tmp_path)
    assert sorted(
        collect_tuples(adjusted_driver_ratings(spark, data_dir))
    ) == exact_adjusted_ratings(data_dir)
