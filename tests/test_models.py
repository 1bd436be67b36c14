"""Tests for ML models: holdout accuracy, data leakage, persistence and insufficient data."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from hailstone import RideTables, load_tables
from hailstone.catalog import QUERIES, QUERIES_BY_SUBJECT
from hailstone.functions.clock import is_before_year
from hailstone.jobs.parallel import run_in_parallel
from hailstone.models.anomalies import FareNorms, fare_anomalies
from hailstone.models.demand import place_demand_forecast
from hailstone.models.lapse import (
    LapseModel,
    client_lapse_risk,
    build_client_year_features,
)
from hailstone.models.offsets import RIDGE_PENALTY, fit_biases
from hailstone.models.quotes import QuoteModel, fare_estimate, trip_time_estimate
from hailstone.models.ratings import RatingModel, rating_prediction
from hailstone.models.recommendations import driver_recommendations
from hailstone.models.segments import (
    FEATURE_COLUMNS,
    CONVERGENCE_PARAMS,
    SegmentModel,
    client_segments,
)
from hailstone.operators.skew import HOT_KEY_ROWS_SETTING
from hailstone.session import session_settings
from hailstone.sources.scratch import Scratch
from tests.compare import create_df, select, collect_tuples
from tests.fleet import ABSENT


def load_tables_before_2015(spark, data_dir: str) -> RideTables:
    """Load the tables, excluding requests made in 2015 or later."""
    requests_df = load_tables(spark, data_dir)["request"].where(
        is_before_year("datetime", 2015)
    )
    return RideTables(spark, [data_dir], {"request": requests_df})


def test_empty_input_returns_no_rows(spark, empty):
    names = [model.__name__ for model in QUERIES_BY_SUBJECT["models"]]
    assert not any(
        run_in_parallel(
            spark, names, lambda name: collect_tuples(QUERIES[name](spark, empty))
        )
    )


@pytest.mark.parametrize(
    ("query", "value"),
    [
        (fare_estimate, "amount"),
        (trip_time_estimate, "epoch_us(dropoff_ts - pickup_ts)"),
    ],
    ids=["fare", "duration"],
)
def test_quotes_beat_median_baseline_on_holdout(spark, sample, query, value):
    sql = f"""
        SELECT request_id, year(requested_at) < 2015 AS past, ({value})::DOUBLE AS actual
        FROM completed JOIN distance USING (source, destination)
        WHERE miles IS NOT NULL AND {value} > 0
    """
    valid_pdf = select(sql, sample).sort_values("request_id")
    holdout_pdf = valid_pdf[~valid_pdf.past]
    ids, actual, estimates = (
        query(spark, sample).orderBy("request_id").toPandas().to_numpy(float).T
    )
    assert list(ids) == list(holdout_pdf.request_id) and list(actual) == list(
        holdout_pdf.actual
    )
    assert (estimates > 0).all()
    baseline_error = np.median(abs(actual - valid_pdf.actual[valid_pdf.past].median()))
    assert np.median(abs(actual - estimates)) < baseline_error / 3


def test_saved_quote_model_ignores_outliers_and_holdout_fares(spark, fleet, tmp_path):
    fleet.place("A", 0, 0)
    fleet.place("B", 0, 0.1)
    for day in range(200):
        fleet.ride(
            datetime(2014, 1, 1) + timedelta(day), amount=2000 if day < 10 else 20
        )
    fleet.ride("2015-06-01", amount=9999)
    source = fleet.write(tmp_path / "in")
    model_dir = f"{tmp_path}/model"
    ((_, _, quote),) = collect_tuples(fare_estimate(spark, source, model_dir=model_dir))
    assert quote == pytest.approx(20, rel=0.03)
    requested_at = datetime(2015, 6, 1)
    new_rides_df = create_df(
        spark,
        [(6.9, requested_at), (None, requested_at)],
        "miles double, requested_at timestamp_ntz",
    )
    scored_df = QuoteModel.load(spark, model_dir).predict(new_rides_df)
    assert [row.estimate for row in scored_df.collect()] == [pytest.approx(quote), None]


@pytest.mark.parametrize("past", [[], [10], [10, 30]])
def test_quotes_with_minimal_training_data(spark, fleet, tmp_path, past):
    fleet.place("A", 0, 0)
    fleet.place("B", 170, 80)
    for amount in past:
        fleet.ride("2014-01-01", destination="A", amount=amount)
    fleet.ride("2099-01-01 23:00", amount=5)
    ((_, _, quote),) = collect_tuples(fare_estimate(spark, fleet.write(tmp_path)))
    assert 9 < quote < 31 if past else quote is None


def test_quotes_for_edge_case_rows_are_finite_and_positive(spark, awkward):
    for query in (fare_estimate, trip_time_estimate):
        quotes = [row.estimate for row in query(spark, awkward).collect()]
        assert quotes and all(0 < quote < math.inf for quote in quotes)


def test_detects_injected_fare_anomalies_without_false_positives(
    spark, fleet, tmp_path
):
    rng = random.Random(3)
    fleet.place("A", 0, 0)
    for miles in range(1, 30):
        fleet.place(str(miles), 0, miles / 69.09)

    def add_ride(miles=10, factor=1.0, late=0, **overrides) -> int:
        start = datetime(2014, 1, 1) + timedelta(hours=rng.randrange(8000))
        minutes = 3 * miles * rng.uniform(0.8, 1.25)
        fare = (3 + 2 * miles + 0.3 * minutes) * (2 if start.hour == 8 else 1) * factor
        end = start + timedelta(minutes=minutes + late)
        return fleet.ride(
            start, **{"destination": str(miles), **overrides}, dropoff=end, amount=fare
        )

    for _ in range(3000):
        add_ride(rng.randrange(1, 30), rng.uniform(0.9, 1.1))
    for benign_case in (
        {"late": 600},
        {"late": -600},
        {"pickup": ABSENT},
        {"destination": None},
    ):
        add_ride(**benign_case)
    expected_anomalies = {
        add_ride(factor=100): "too_high",
        add_ride(miles=2, factor=3): "too_high",
        add_ride(factor=100, destination="nowhere"): "too_high",
        add_ride(factor=1000, destination="nowhere", pickup=ABSENT): "too_high",
        add_ride(miles=29, factor=0.2): "too_low",
        add_ride(factor=0): "free",
        add_ride(factor=-1): "refund",
    }
    flagged_df = fare_anomalies(
        spark, fleet.write(tmp_path / "in"), model_dir=f"{tmp_path}/model"
    )
    assert (
        dict(collect_tuples(flagged_df.select("request_id", "reason")))
        == expected_anomalies
    )
    bills_df = flagged_df.select(
        "request_id", "requested_at", "miles", "minutes", "amount"
    )
    rescored_df = FareNorms.load(spark, f"{tmp_path}/model").assess(bills_df)
    assert sorted(collect_tuples(rescored_df)) == sorted(
        collect_tuples(flagged_df.drop("reason", "severity"))
    )
    for row in flagged_df.collect():
        assert (row.severity == "low") == (row.reason in ("free", "refund"))


def test_churn_risk_ranks_holdout_churn_without_leakage(spark, sample, tmp_path):
    sql = """
        SELECT client_id, count(*) FILTER (year(requested_at) = 2014) AS rides,
               count(*) FILTER (year(requested_at) = 2015) = 0 AS lapsed
        FROM completed GROUP BY client_id HAVING rides > 0
    """
    scored_df = client_lapse_risk(spark, sample, model_dir=str(tmp_path))
    risks_pdf = scored_df.orderBy("client_id").toPandas()
    expected_pdf = select(sql, sample).sort_values("client_id", ignore_index=True)
    pd.testing.assert_frame_equal(risks_pdf.drop(columns="risk"), expected_pdf)
    assert risks_pdf.risk.between(0, 1).all()
    churned = risks_pdf.risk[risks_pdf.lapsed].to_numpy()
    retained = risks_pdf.risk[~risks_pdf.lapsed].to_numpy()
    assert (churned[:, None] > retained).mean() > 0.65

    train_only_df = client_lapse_risk(spark, load_tables_before_2015(spark, sample))
    rescored_df = LapseModel.load(spark, str(tmp_path)).predict(
        build_client_year_features(load_tables(spark, sample))
    )
    for other_df in (train_only_df, rescored_df.where("year = 2014")):
        other_pdf = other_df.orderBy("client_id").toPandas()
        np.testing.assert_allclose(other_pdf.risk, risks_pdf.risk, rtol=1e-9)


@pytest.mark.parametrize(
    "earlier_client", [ABSENT, 1, 2], ids=["none", "stayed", "lapsed"]
)
def test_churn_risk_with_empty_or_single_class_training_data(
    spark, fleet, tmp_path, earlier_client
):
    fleet.ride("2013-05-01", client=earlier_client)
    fleet.ride("2014-05-01", amount=-5)
    ((*outcome, risk),) = collect_tuples(
        client_lapse_risk(spark, fleet.write(tmp_path))
    )
    assert outcome == [1, 1, True] and 0 < risk < 1


def test_rating_prediction_beats_mean_baseline_without_leakage(spark, sample, tmp_path):
    sql = """
        SELECT request_id, client_id, driver_id, driver_rating AS rating FROM ride
        WHERE year(requested_at) >= 2015 AND driver_id IS NOT NULL AND driver_rating BETWEEN 0 AND 5
    """
    predictions_df = rating_prediction(spark, sample)
    predictions_pdf = predictions_df.orderBy("request_id").toPandas()
    holdout_pdf = select(sql, sample).sort_values("request_id", ignore_index=True)
    pd.testing.assert_frame_equal(predictions_pdf.drop(columns="estimate"), holdout_pdf)
    assert predictions_pdf.estimate.between(0, 5).all()
    assert (
        (predictions_pdf.rating - predictions_pdf.estimate) ** 2
    ).mean() < 0.95 * predictions_pdf.rating.var()

    train_tables = load_tables_before_2015(spark, sample)
    assert rating_prediction(spark, train_tables, model_dir=str(tmp_path)).isEmpty()
    rescored_df = RatingModel(spark, str(tmp_path)).predict(
        predictions_df.drop("estimate"), train_tables["driver"]
    )
    np.testing.assert_allclose(
        rescored_df.orderBy("request_id").toPandas().estimate, predictions_pdf.estimate
    )


@pytest.mark.parametrize(("past", "estimate"), [(ABSENT, None), (9, None), (3, 3.0)])
def test_rating_prediction_cold_start(spark, fleet, tmp_path, past, estimate):
    fleet.ride("2014-01-01", gave=past)
    holdout_id = fleet.ride("2015-01-01", client=2, driver=2, gave=5)
    assert collect_tuples(rating_prediction(spark, fleet.write(tmp_path))) == [
        (holdout_id, 2, 2, 5, estimate)
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_segments_are_compact_and_stable(spark, request, tables, tmp_path):
    sql = """
        SELECT client_id, count(*) AS rides, coalesce(sum(amount), 0) AS spend,
               ((SELECT max(requested_at) FROM completed)::DATE - max(requested_at)::DATE)::INT
                   AS idle_days
        FROM completed GROUP BY client_id
    """
    data_dir = request.getfixturevalue(tables)
    segments_df = client_segments(spark, data_dir, model_dir=str(tmp_path))
    segments_pdf = segments_df.orderBy("client_id").toPandas()
    expected_pdf = select(sql, data_dir).sort_values("client_id", ignore_index=True)
    pd.testing.assert_frame_equal(segments_pdf.drop(columns="segment"), expected_pdf)

    features = np.log1p(segments_pdf[FEATURE_COLUMNS].to_numpy(float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() <= (
        features**2
    ).sum() / 2

    rescored_df = SegmentModel.load(spark, str(tmp_path)).predict(
        segments_df.drop("segment")
    )
    assert sorted(collect_tuples(rescored_df)) == sorted(collect_tuples(segments_df))


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_segments(spark, fleet, tmp_path, kinds):
    for client, amount in enumerate(
        [10] * 500 + [10, 10.01, 10.02, 5000, 5000.01][:kinds]
    ):
        fleet.ride(client=client, amount=amount)
    segments_df = (
        client_segments(spark, fleet.write(tmp_path))
        .select("spend", "segment")
        .distinct()
    )
    assert sorted(segment for _, segment in collect_tuples(segments_df)) == list(
        range(kinds)
    )


def test_empty_cluster_centroids_are_replaced(spark, monkeypatch):
    monkeypatch.setattr(KMeansModel, "clusterCenters", lambda model: np.zeros((5, 3)))
    clients_df = create_df(
        spark, [(n, 1, 1) for n in range(1, 20)], "rides int, spend int, idle_days int"
    )
    segments_df = SegmentModel.fit(clients_df, segments=5, seed=1).predict(clients_df)
    assert {row.segment for row in segments_df.collect()} == set(range(5))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_forecast_beats_weaker_naive_baseline_without_leakage(spark, request, tables):
    sql = """
        SELECT name, printf('%02d', number) AS month,
               count(*) FILTER (year(requested_at) = 2015) AS actual,
               count(*) FILTER (year(requested_at) = 2014) AS same_month,
               avg(same_month) OVER (PARTITION BY name) AS monthly_mean
        FROM (SELECT name, unnest(generate_series(1, 12)) AS number FROM place)
        LEFT JOIN ride ON source = name AND month(requested_at) = number
        GROUP BY name, number
    """
    data_dir = request.getfixturevalue(tables)
    baseline_pdf = select(sql, data_dir).sort_values(
        ["name", "month"], ignore_index=True
    )
    forecast_pdf = (
        place_demand_forecast(spark, data_dir).orderBy("name", "month").toPandas()
    )
    pd.testing.assert_frame_equal(
        forecast_pdf.drop(columns="forecast"), baseline_pdf[["name", "month", "actual"]]
    )
    assert (forecast_pdf.forecast >= 0).all()
    predictions = (
        forecast_pdf.forecast,
        baseline_pdf.same_month,
        baseline_pdf.monthly_mean,
    )
    model_error, *baseline_errors = [
        ((predicted - forecast_pdf.actual) ** 2).sum() for predicted in predictions
    ]
    assert model_error < max(baseline_errors)
    train_only_df = place_demand_forecast(
        spark, load_tables_before_2015(spark, data_dir)
    ).orderBy("name", "month")
    np.testing.assert_allclose(train_only_df.toPandas().forecast, forecast_pdf.forecast)


def test_recommended_drivers_have_higher_holdout_ratings(spark, sample):
    sql = """
        SELECT driver_id, avg(driver_rating) AS later FROM ride
        WHERE year(requested_at) >= 2015 AND driver_rating BETWEEN 0 AND 5 GROUP BY ALL
    """
    holdout_pdf = select(sql, sample)
    recommended_pdf = driver_recommendations(
        spark, load_tables_before_2015(spark, sample)
    ).toPandas()
    assert (
        recommended_pdf.merge(holdout_pdf).later.mean() > holdout_pdf.later.mean() + 0.2
    )


def test_recommendations_match_exhaustive_scoring(spark, awkward):
    requests_pdf = select(
        "SELECT client_id, driver_id, source FROM ride WHERE requested", awkward
    )
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "10"}):
        all_pairs_pdf = driver_recommendations(spark, awkward, k=100).toPandas()
        top_k_pdf = driver_recommendations(spark, awkward, k=2).toPandas()
    drivers = set(requests_pdf.driver_id.dropna())
    for client, history_pdf in requests_pdf.groupby("client_id"):
        candidates_pdf = all_pairs_pdf[all_pairs_pdf.client_id == client].sort_values(
            "rank"
        )
        assert set(candidates_pdf.driver_id) == drivers - set(history_pdf.driver_id)
        assert list(candidates_pdf["rank"]) == list(range(1, len(candidates_pdf) + 1))
        assert candidates_pdf.predicted_rating.is_monotonic_decreasing
        nearby_drivers = requests_pdf.driver_id[
            requests_pdf.source == min(history_pdf.source.mode())
        ]
        assert list(candidates_pdf.nearby) == list(
            candidates_pdf.driver_id.isin(nearby_drivers)
        )
        expected = candidates_pdf.sort_values(
            "nearby", ascending=False, kind="stable"
        ).driver_id[:2]
        assert set(top_k_pdf.driver_id[top_k_pdf.client_id == client]) == set(expected)


def test_missing_driver_ratings_are_imputed_from_client_ratings(spark, fleet, tmp_path):
    for client in range(2, 30):
        fleet.ride(client=client, driver=1, gave=client % 6, got=client % 6)
        fleet.ride(client=client, driver=2, got=1)
        fleet.ride(client=client, driver=3, got=5)
    fleet.ride(client=1, driver=1, source=None)
    recommended_df = driver_recommendations(spark, fleet.write(tmp_path)).orderBy(
        "rank"
    )
    assert collect_tuples(recommended_df.select("client_id", "driver_id")) == [
        (1, 3),
        (1, 2),
    ]


def test_biases_on_chain_graph_match_dense_ridge_solution(spark):
    size, weight, rng = 30, 100.0, random.Random(1)
    edges = [(client, client + step) for client in range(size - 1) for step in (0, 1)]
    residuals = np.array([weight * rng.uniform(-2, 2) for _ in edges])
    design_matrix = np.zeros((len(edges), 2 * size))
    for row, (client, driver) in enumerate(edges):
        design_matrix[row, [client, size + driver]] = 1
    normal_matrix = weight * design_matrix.T @ design_matrix + RIDGE_PENALTY * np.eye(
        2 * size
    )
    expected = np.linalg.solve(normal_matrix, design_matrix.T @ residuals)
    rows = [(*edge, weight, residual) for edge, residual in zip(edges, residuals)]
    pairs_df = create_df(
        spark, rows, "client_id long, driver_id long, weight double, excess double"
    )
    with Scratch(spark) as scratch:
        client_biases, driver_biases = (
            [bias for _, bias in sorted(collect_tuples(df))]
            for df in fit_biases(pairs_df, scratch)
        )
    np.testing.assert_allclose(client_biases, expected[: size - 1], atol=1e-6)
    np.testing.assert_allclose(driver_biases, expected[size:], atol=1e-6)


def test_kmeans_raises_when_max_iterations_reached(spark, monkeypatch):
    monkeypatch.setitem(CONVERGENCE_PARAMS, "maxIter", 1)
    clients_df = create_df(
        spark, [(n, 1, 1) for n in range(1, 20)], "rides int, spend int, idle_days int"
    )
    with pytest.raises(ArithmeticError):
        SegmentModel.fit(clients_df, segments=5, seed=1)


def test_personalized_recommendations_beat_global_hit_rate(spark, sample):
    sql = """
        SELECT client_id, driver_id FROM ride WHERE requested AND driver_id IS NOT NULL GROUP BY ALL
        HAVING min(year(requested_at)) >= 2015 AND avg(driver_rating) BETWEEN 4 AND 5
    """
    holdout_positives_pdf = select(sql, sample)
    train_tables = load_tables_before_2015(spark, sample)
    personalized_pdf = driver_recommendations(spark, train_tables).toPandas()
    null_source_df = train_tables["request"].withColumn(
        "source", F.lit(None).cast("string")
    )
    global_df = driver_recommendations(
        spark, RideTables(spark, [sample], {"request": null_source_df})
    )
    personalized_hits = holdout_positives_pdf.merge(
        personalized_pdf
    ).client_id.nunique()
    global_hits = holdout_positives_pdf.merge(global_df.toPandas()).client_id.nunique()
    assert personalized_hits > global_hits


def test_recommendations_backfill_when_top_drivers_already_seen(spark, fleet, tmp_path):
    for driver in range(1, 9):
        for _ in range(9 - driver):
            fleet.ride(client=100 + driver, driver=driver, gave=5)
        fleet.ride(client=200, driver=9, gave=0)
    for client, seen_drivers in {1: [1], 2: [1, 2, 3], 3: [1, 2, 3, 4, 6]}.items():
        for driver in seen_drivers:
            fleet.ride(client=client, driver=driver)
    recommended_df = driver_recommendations(spark, fleet.write(tmp_path), k=2).where(
        "client_id < 9"
    )
    pairs = collect_tuples(
        recommended_df.orderBy("client_id", "rank").select("client_id", "driver_id")
    )
    assert pairs == [(1, 2), (1, 3), (2, 4), (2, 5), (3, 5), (3, 7)]
