"""Tests that streaming results are independent of arrival order, batching and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest
from hailstone.session import session_settings
from hailstone.sources.stored import CommitLog, StoredTable
from hailstone.sources.tables import FILES_PER_BATCH_SETTING
from hailstone.streaming import lifecycle, totals
from tests.compare import collect_tuples
from tests.fleet import MICROS_PER_HOUR, write_table

# Tables that each job reads as streaming sources. Any other tables are read as static.
STREAM_SOURCE_TABLES = {
    "stream_driver_trips": ["dispatch", "pickup", "dropoff"],
    "stream_ride_status": ["request", "dispatch", "pickup", "dropoff", "billed"],
    "stream_unserved_requests": ["request", "pickup"],
    "stream_hourly_requests": ["request"],
    "stream_client_monthly_spend": ["billed"],
    "stream_driver_month_totals": ["request", "dispatch", "dropoff", "billed"],
    "stream_ratings_histogram": ["driverrating"],
    "stream_overwork_alerts": ["dropoff"],
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_input_batch(input_dir: Path, table_name: str, rows: list[tuple]) -> None:
    file_count = len(list(input_dir.glob(f"{table_name}/*.parquet")))
    write_table(input_dir / table_name / f"{file_count}.parquet", table_name, rows)


def inject_commit_failure(monkeypatch: pytest.MonkeyPatch, *, committed: bool) -> None:
    """Fail the job just before its next table commit, or just after if `committed` is true."""
    original_commit = CommitLog.commit

    def failing_commit(log, record):
        if committed:
            original_commit(log, record)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(CommitLog, "commit", failing_commit)


def test_late_trips_update_then_retract_alert(spark, fleet, tmp_path):
    for day in (1, 2, 3):
        fleet.ride(pickup=f"2014-05-0{day} 06:00", dropoff=f"2014-05-0{day} 19:00")
    fleet.ride(pickup="2014-05-03 20:00", dropoff="2014-05-03 22:00")
    fleet.ride(pickup="2014-05-02 21:00", dropoff="2014-05-02 20:00")
    source_dirs = [tmp_path / "inbox", fleet.write(tmp_path / "fixed")]

    def ingest_and_collect_alerts(dropoff_slice: slice) -> list[tuple]:
        write_input_batch(
            source_dirs[0], "dropoff", fleet.rows["dropoff"][dropoff_slice]
        )
        return collect_tuples(
            totals.stream_overwork_alerts(spark, source_dirs, output=f"{tmp_path}/out")
        )

    assert ingest_and_collect_alerts(slice(0, 3)) == [
        (1, date(2014, 5, 1), 39 * MICROS_PER_HOUR)
    ]
    assert ingest_and_collect_alerts(slice(0, 4)) == [
        (1, date(2014, 5, 1), 41 * MICROS_PER_HOUR)
    ]
    assert ingest_and_collect_alerts(slice(4, 5)) == []


def test_backlog_processing_respects_files_per_batch_limit(spark, fleet, tmp_path):
    fleet.ride("2014-03-09 02:10")
    fleet.ride("2014-03-09 02:50")
    for row in [*fleet.rows["request"], fleet.rows["request"][0]]:
        write_input_batch(tmp_path, "request", [row])
    with session_settings(spark, {FILES_PER_BATCH_SETTING: "1"}):
        counts_df = totals.stream_hourly_requests(
            spark, tmp_path, output=f"{tmp_path}/out"
        )
    assert collect_tuples(counts_df) == [(datetime(2014, 3, 9, 2), "A", 2)]
    assert StoredTable(spark, f"{tmp_path}/out").notes() == {"batch": 2}


def test_file_with_old_modification_time_is_not_skipped(spark, fleet, tmp_path):
    for count, mtime in [(1, time.time()), (2, 1)]:
        fleet.ride()
        write_input_batch(tmp_path, "request", fleet.rows["request"])
        os.utime(tmp_path / f"request/{count - 1}.parquet", (mtime, mtime))
        counts_df = totals.stream_hourly_requests(
            spark, tmp_path, output=f"{tmp_path}/out"
        )
        assert counts_df.first().requests == count


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    for table_name in ("request", "pickup"):
        (tmp_path / table_name).mkdir()
    unserved_df = lifecycle.stream_unserved_requests(spark, tmp_path)
    assert unserved_df.columns == ["request_id", "client_id", "source", "requested_at"]
    assert unserved_df.isEmpty()


def test_running_stream_retracts_unserved_request_when_pickup_arrives(
    spark, fleet, tmp_path
):
    fleet.ride("2014-05-01 10:00", pickup="2014-05-01 10:30")
    write_input_batch(tmp_path, "request", fleet.rows["request"])
    write_input_batch(tmp_path / "later", "pickup", fleet.rows["pickup"])
    (tmp_path / "pickup").mkdir()
    table = StoredTable(spark, f"{tmp_path}/out")

    def count_unserved_after_batch(batch_id: int) -> int:
        deadline = time.monotonic() + 120
        while table.notes() != {"batch": batch_id}:
            assert time.monotonic() < deadline
            time.sleep(0.1)
        return table.read().count()

    with ThreadPoolExecutor(1) as pool:
        job = lifecycle.stream_unserved_requests
        future = pool.submit(
            job, spark, tmp_path, output=table.path, every="200 milliseconds"
        )
        try:
            assert count_unserved_after_batch(0) == 1
            (tmp_path / "pickup/0.parquet").hardlink_to(
                tmp_path / "later/pickup/0.parquet"
            )
            assert count_unserved_after_batch(1) == 0
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().isEmpty()
