"""Tests for idle driver matching and ride pooling. All places and rides are synthetic."""

import random
from datetime import datetime, timedelta

import pytest
from pytest import approx

from hailstone.operators.skew import HOT_KEY_ROWS_SETTING
from hailstone.plain_sql import load_sql_queries
from hailstone.plans.places.matching import nearest_idle_driver, poolable_rides
from hailstone.session import session_settings
from tests.compare import assert_same_rows, run_sql, collect_task_metrics
from tests.fleet import ABSENT, MICROS_PER_MINUTE, Fleet


@pytest.fixture
def fleet() -> Fleet:
    """Build places spanning the antimeridian. ``A`` and ``C`` are 0.69 miles apart."""
    builder = Fleet()
    for name, lon in {
        "A": 179.995,
        "B": 179.95,
        "C": -179.995,
        "D": 179.95,
        "far": 179.0,
    }.items():
        builder.place(name, lon, 0.0)
    return builder


def test_driver_is_idle_for_30_minutes_unless_on_another_trip(fleet, run):
    for driver, dropoff, place in [
        (1, "11:30", "B"),
        (2, "11:29:59.999999", "A"),
        (3, "11:50", "A"),
        (4, "12:00", "C"),
        (5, "11:55", "far"),
    ]:
        fleet.ride(
            "2014-06-01",
            driver=driver,
            dropoff=f"2014-06-01 {dropoff}",
            destination=place,
        )
    fleet.ride("2014-06-01 12:00", driver=3, dropoff="2014-06-01 12:20")
    matched_id = fleet.ride(driver=ABSENT)
    unmatched_id = fleet.ride("2014-06-02", driver=ABSENT)
    assert sorted(run(nearest_idle_driver)) == [
        (matched_id, 2, 4, approx(0.691, abs=0.001)),
        (unmatched_id, 0, None, None),
    ]


def test_rides_pool_within_15_minutes_and_across_midnight(fleet, run):
    fleet.ride("2014-06-01 23:50")
    fleet.ride("2014-06-02 00:05", source="C")
    fleet.ride("2014-06-02 00:05", source="C")
    fleet.ride("2014-06-02 00:20:00.000001")
    fleet.ride("2014-06-02 00:05", destination="far")
    fleet.ride("2014-06-02 00:05", destination="nowhere")
    assert sorted(run(poolable_rides)) == [
        (1, 2, 2, 15 * MICROS_PER_MINUTE),
        (2, 2, 3, 0),
        (3, 2, 2, 0),
        (4, 0, None, None),
        (5, 0, None, None),
    ]


@pytest.mark.parametrize("query", [nearest_idle_driver, poolable_rides])
@pytest.mark.parametrize(
    ("minutes", "busy_rows"), [(200, 9999), (20, 5)], ids=["whole", "sliced"]
)
def test_dense_input_matches_all_pairs_reference_sql(
    spark, fleet, tmp_path, query, minutes, busy_rows
):
    rng = random.Random(5)
    for _ in range(600):
        start = datetime(1970, 1, 1) + timedelta(
            minutes=rng.randrange(-minutes, minutes)
        )
        fleet.ride(
            start,
            driver=rng.choice([*range(60), *[ABSENT] * 20]),
            dropoff=start + timedelta(minutes=rng.choice([-1, 0, 1, 5, 20])),
            source=rng.choice("ABCD"),
            destination=rng.choice([*"ABCD", "far", None]),
        )
    data_dir = fleet.write(tmp_path)
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: str(busy_rows)}):
        result = query(spark, data_dir).toArrow()
    assert_same_rows(result, run_sql(load_sql_queries()[query.__name__], data_dir))


def measure_shuffled_rows_per_ride(
    spark, query, data_dir, num_rides: int = 4000
) -> float:
    """Check ``query`` on one day of rides among 30 places within a mile; return shuffled rows per ride."""
    builder = Fleet()
    rng = random.Random(3)
    places = [f"stop {n}" for n in range(30)]
    for name in places:
        builder.place(name, rng.uniform(0, 0.01), rng.uniform(0, 0.01))
    for i in range(num_rides):
        builder.ride(
            datetime(2014, 6, 1) + timedelta(seconds=rng.randrange(86_400)),
            driver=i if i % 4 else ABSENT,
            source=rng.choice(places),
            destination=rng.choice(places),
        )
    source = builder.write(data_dir)
    expected = run_sql(load_sql_queries()[query.__name__], source)
    tasks = collect_task_metrics(
        spark, lambda: assert_same_rows(query(spark, source).toArrow(), expected)
    )
    return (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        / num_rides
    )


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_rides_are_not_shuffled_to_every_nearby_route(spark, tmp_path, broadcast):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        assert measure_shuffled_rows_per_ride(spark, poolable_rides, tmp_path) < 15


def test_time_gap_ties_break_by_smallest_id_across_int64_range(fleet, run):
    for time in ("12:00", "11:59", "12:01"):
        fleet.ride(f"2014-06-01 {time}")
    id_map = {1: 0, 2: 2**63 - 1, 3: -(2**63)}
    for name in ("request", "pickup", "dropoff"):
        fleet.rows[name] = [(id_map[row[0]], *row[1:]) for row in fleet.rows[name]]
    assert sorted(run(poolable_rides)) == [
        (id_map[3], 2, 0, MICROS_PER_MINUTE),
        (0, 2, id_map[3], MICROS_PER_MINUTE),
        (id_map[2], 2, 0, MICROS_PER_MINUTE),
    ]


@pytest.mark.parametrize("query", [nearest_idle_driver, poolable_rides])
def test_matches_cross_boundaries_between_skewed_and_normal_hours(
    spark, fleet, tmp_path, query
):
    rng = random.Random(8)
    midnight = datetime(1970, 1, 1)
    for minute in [*range(-300, 600), *[120] * 300]:
        places = "A" if minute == 120 else "ABCD"
        fleet.ride(
            midnight + timedelta(minutes=minute),
            driver=rng.choice([rng.randrange(5000), ABSENT]),
            source=rng.choice(places),
            destination=rng.choice(places),
        )
    data_dir = fleet.write(tmp_path)
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "200"}):
        result = query(spark, data_dir).toArrow()
    assert_same_rows(result, run_sql(load_sql_queries()[query.__name__], data_dir))


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_requests_are_not_shuffled_to_every_nearby_place(spark, tmp_path, broadcast):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        assert measure_shuffled_rows_per_ride(spark, nearest_idle_driver, tmp_path) < 15
