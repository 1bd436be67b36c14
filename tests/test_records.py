"""Tests for track records: shuffle volume, hot keys, and missing clients or drivers."""

from datetime import datetime, timedelta

import pytest

from hailstone.operators.skew import HOT_KEY_ROWS_SETTING
from hailstone.plain_sql import load_sql_queries
from hailstone.plans.service.records import track_record_at_request
from hailstone.session import session_settings
from tests.compare import assert_same_rows, run_sql, collect_task_metrics
from tests.fleet import ABSENT

NUM_RIDES = 2000


def measure_shuffled_rows(spark, source: str) -> tuple[int, int]:
    """Check the query's result and return the total rows shuffled and the most read by one task."""
    results = []
    tasks = collect_task_metrics(
        spark, lambda: results.append(track_record_at_request(spark, source).toArrow())
    )
    assert_same_rows(
        results[0], run_sql(load_sql_queries()["track_record_at_request"], source)
    )
    rows_written = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ]
    return sum(rows_written), max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    )


@pytest.mark.parametrize("busy_rows, times", [("20000", 2.1), ("100", 4.5)])
def test_ride_is_shuffled_once_per_participant(
    spark, fleet, tmp_path, busy_rows, times
):
    for i in range(NUM_RIDES):
        start = datetime(2014, 1, 1) + timedelta(hours=9 * i)
        client = i % 41 if i % 5 else 99
        driver = i % 37 if i % 4 else 99
        fleet.ride(start, client=client, driver=driver, amount=i, gave=i % 7, got=3)
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: busy_rows}):
        shuffled_rows, _ = measure_shuffled_rows(spark, fleet.write(tmp_path))
    # Assembling a ride shuffles one row from each of its six stage tables.
    assert shuffled_rows < (6 + times) * NUM_RIDES


def test_requests_without_driver_do_not_cause_skew(spark, fleet, tmp_path):
    for client in range(NUM_RIDES):
        fleet.ride(client=client, driver=ABSENT, dropoff=ABSENT)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        _, max_task_rows = measure_shuffled_rows(spark, fleet.write(tmp_path))
    assert max_task_rows < NUM_RIDES / 4


def test_handles_null_ids_null_timestamps_and_duplicates(fleet, run):
    assert run(track_record_at_request) == []
    fleet.ride("2014-05-01", amount=7, gave=4, got=2)
    fleet.ride("2014-05-02", client=None, amount=1, gave=2, got=5)
    fleet.ride("2014-05-03", client=None)
    fleet.ride("2014-05-04", client=None, driver=ABSENT)
    fleet.ride("2014-05-05", driver=None, amount=None, got=None)
    fleet.rows["request"].append((6, 1, None, "A", "B"))
    for rows in fleet.rows.values():
        rows *= 2
    assert sorted(run(track_record_at_request)) == [
        (1, 1, 1, 0, 0, None, 0, None),
        (2, None, 1, None, None, None, 1, 4.0),
        (3, None, 1, None, None, None, 2, 3.0),
        (5, 1, None, 1, 7, 2.0, None, None),
        (6, 1, None, 0, 0, None, None, None),
    ]
