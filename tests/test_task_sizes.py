"""How many rows single tasks read and make, according to Spark's event log."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from hailstone import RideTables
from hailstone.jobs.incremental import (
    upsert_totals,
    merge_driver_month_totals,
    pending_rides,
)
from hailstone.plain_sql import load_sql_queries
from hailstone.plans.clients.spending import monthly_spend_comparison
from hailstone.plans.drivers.trips import overlapping_trips
from hailstone.plans.drivers.workload import overworked_drivers
from hailstone.plans.service.volume import requests_by_calendar
from hailstone.session import session_settings
from hailstone.sources.stored import StoredTable
from hailstone.streaming.totals import stream_driver_month_totals
from tests.compare import (
    assert_same_rows,
    run_sql,
    collect_task_metrics,
    collect_tuples,
)


def assert_output_spread_across_tasks(
    spark, query, fleet, folder: Path, rows: int
) -> int:
    """Returns how many rows were shuffled in all."""
    source = fleet.write(folder / "in")
    output = f"{folder}/out"
    tasks = collect_task_metrics(
        spark, lambda: query(spark, source).write.parquet(output)
    )
    assert spark.read.parquet(output).count() == rows
    for task in tasks:
        assert task["Output Metrics"]["Records Written"] <= rows / 4
        assert task["Shuffle Write Metrics"]["Shuffle Records Written"] <= rows / 4
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def test_the_combinations_of_one_run_of_long_days_are_made_by_many_tasks(
    spark, fleet, tmp_path
):
    for day in (1, 2, 3):
        start = datetime(2014, 5, day, 1)
        for number in range(150):
            fleet.ride(start, dropoff=start + timedelta(hours=1, seconds=number))
        fleet.ride(start + timedelta(hours=5))
    # The driver's only short break, so that each combination appears once.
    fleet.ride("2014-06-01 12:00")
    fleet.ride("2014-06-01 12:10")
    shuffled = assert_output_spread_across_tasks(
        spark, overworked_drivers, fleet, tmp_path, 150**3
    )
    assert shuffled < 150**3 / 500


def test_the_pairs_of_one_drivers_trips_are_made_by_many_tasks(spark, fleet, tmp_path):
    for _ in range(2500):
        fleet.ride("2014-05-01 10:00", dropoff="2014-05-01 11:00")
    assert_output_spread_across_tasks(
        spark, overlapping_trips, fleet, tmp_path, 2500 * 2499 // 2
    )


@pytest.mark.parametrize("kind", ["date", "timestamp_ntz"])
def test_a_batch_of_one_row_reads_a_small_share_of_the_totals(spark, tmp_path, kind):
    def counts(start: int, stop: int):
        period = f"cast(date_from_unix_date(int(id div 1000)) AS {kind}) AS period"
        return spark.range(start, stop).selectExpr(
            "id % 1000 AS owner", period, "1L AS rides"
        )

    table = StoredTable(spark, str(tmp_path))
    key = ["period", "owner"]
    upsert_totals(table, counts(0, 1_000_000).repartition("owner"), key, {})
    tasks = collect_task_metrics(
        spark, lambda: upsert_totals(table, counts(654_321, 654_322), key, {})
    )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 50_000
    assert collect_tuples(table.read().where("rides > 1").drop("period")) == [(321, 2)]

    with_straggler = counts(5, 6).union(counts(999_990, 999_991))
    tasks = collect_task_metrics(
        spark, lambda: upsert_totals(table, with_straggler, key, {})
    )
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 100_000
    assert table.read().where("rides > 1").count() == 3


def test_a_small_batch_reads_little_however_many_old_rides_are_pending(spark, tmp_path):
    rides, output = 300_000, f"{tmp_path}/totals"
    time = "timestamp_ntz'2012-01-01' + make_dt_interval(0, 0, int(id * 8)) AS datetime"
    columns = {
        "request": [
            "id % 999 AS client_id",
            time,
            "'A' AS source",
            "'B' AS destination",
        ],
        "dispatch": ["id % 200 AS driver_id"],
        "dropoff": [time],
        "billed": ["cast(10 AS decimal(12, 2)) AS amount"],
    }

    def stages(ids: str, *names: str) -> dict:
        rows = spark.sql(f"SELECT bigint(id) AS id FROM {ids} AS ids (id)")
        return {
            name: rows.selectExpr("id * 7 AS request_id", *columns[name])
            for name in names
        }

    def rows_read(batch: str, frames: dict) -> int:
        source = RideTables(spark, frames=frames)
        merge = partial(
            merge_driver_month_totals, spark, source, batch=batch, output=output
        )
        return sum(
            task["Input Metrics"]["Records Read"]
            for task in collect_task_metrics(spark, merge)
        )

    history = stages(f"range({rides})", *columns)
    rows_read(
        "history", history | {"billed": history["billed"].where("request_id % 30 > 0")}
    )
    limit = 0.02 * 3 * rides
    assert rows_read("one ride", stages(f"VALUES ({rides})", *columns)) < limit
    assert (
        rows_read("two late bills", stages(f"VALUES (30), ({rides - 30})", "billed"))
        < limit
    )
    unbilled = rides // 30 - 2
    assert pending_rides(spark, output).count() == unbilled
    totals = StoredTable(spark, output).read().groupBy().sum("rides", "billings")
    assert collect_tuples(totals) == [(rides + 1, 10 * (rides + 1 - unbilled))]


@pytest.fixture
def largest_task(spark, sample, monkeypatch):
    """The most shuffled rows that a task reads if the input outgrows the session's partitions."""
    monkeypatch.setattr("hailstone.operators.sizing.TASK_BYTES", 128 << 10)
    scaled_down = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }

    def measure(query) -> int:
        def run() -> None:
            result = query(spark, sample)
            assert result.sparkSession is spark
            assert_same_rows(
                result.toArrow(), run_sql(load_sql_queries()[query.__name__], sample)
            )

        with session_settings(spark, scaled_down):
            settings = spark.conf.getAll
            tasks = collect_task_metrics(spark, run)
            assert spark.conf.getAll == settings
        return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)

    return measure


def test_a_backlog_of_stages_is_merged_in_small_tasks(largest_task, monkeypatch):
    monkeypatch.setattr("hailstone.jobs.ledger._TASK_RIDES", 5000)
    assert largest_task(stream_driver_month_totals) < 15_000


def test_the_grid_of_clients_and_months_is_sorted_in_small_tasks(
    largest_task, monkeypatch
):
    monkeypatch.setattr("hailstone.plans.clients.spending.GRID_TASK_ROWS", 5000)
    assert largest_task(monthly_spend_comparison) < 15_000


def test_the_clients_of_each_period_are_counted_in_small_tasks(largest_task):
    assert largest_task(requests_by_calendar) < 7500
