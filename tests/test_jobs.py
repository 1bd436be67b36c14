"""Tests for jobs that write their results: idempotency, failure recovery and invalid input."""

from datetime import date, datetime
from itertools import permutations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hailstone import RideTables, load_tables
from hailstone.jobs.incremental import merge_driver_month_totals, pending_rides
from hailstone.jobs.ingest import (
    KeyViolationError,
    ingest_ride_tables,
    ride_facts_table,
)
from hailstone.jobs.reports import REPORTS, run_all_reports
from hailstone.plain_sql import load_sql_queries
from hailstone.plans.drivers.earnings import driver_year_over_year
from hailstone.sources.files import SharedPath
from hailstone.sources.schemas import SchemaError
from hailstone.sources.stored import CommitLog, StoredTable
from hailstone.sources.tables import TableNotFoundError
from tests.compare import assert_same_rows, run_sql, collect_tuples
from tests.fleet import ABSENT, write_table


def stop(*arguments):
    raise InterruptedError("stopped by the test")


def test_rerun_resumes_failed_report_run(spark, awkward, tmp_path, monkeypatch):
    report_tables = {name: StoredTable(spark, f"{tmp_path}/{name}") for name in REPORTS}

    def fail_mid_write(spark, source):
        return spark.range(1000).where(F.assert_true(F.col("id") < 999).isNull())

    with monkeypatch.context() as patch, pytest.raises(
        ExceptionGroup, match="frequent_riders"
    ):
        patch.setitem(REPORTS, "frequent_riders", fail_mid_write)
        run_all_reports(spark, awkward, output=str(tmp_path))
    committed = {
        name: table.folders() for name, table in report_tables.items() if table.exists()
    }
    assert set(committed) == set(REPORTS) - {"frequent_riders"}

    counts = dict(collect_tuples(run_all_reports(spark, awkward, output=str(tmp_path))))
    assert {name: report_tables[name].folders() for name in committed} == committed
    for name, table in report_tables.items():
        expected = run_sql(load_sql_queries()[name], awkward)
        assert_same_rows(table.read().toArrow(), expected)
        assert counts[name] == expected.num_rows
    assert (
        dict(collect_tuples(run_all_reports(spark, awkward, output=str(tmp_path))))
        == counts
    )
    assert spark.catalog.listTables() == []


def test_reports_are_recomputed_when_input_changes(spark, fleet, tmp_path):
    def run_reports() -> dict[str, int]:
        source = fleet.write(tmp_path / "in")
        return dict(
            collect_tuples(run_all_reports(spark, source, output=f"{tmp_path}/out"))
        )

    assert run_reports() == dict.fromkeys(REPORTS, 0)
    fleet.driver(1)
    assert run_reports()["driver_year_over_year"] == 12


def test_row_counts_do_not_rescan_stored_reports(spark, fleet, tmp_path):
    fleet.client(1)
    fleet.driver(1)
    fleet.ride("2014-05-01 10:00", gave=5)
    fleet.ride("2014-06-01 10:00", client=None, driver=None, amount=None)
    fleet.rows["request"] *= 2
    source = fleet.write(tmp_path / "in")
    output = f"{tmp_path}/out"
    counts_df = run_all_reports(spark, source, output=output)
    report_tables = {name: StoredTable(spark, f"{output}/{name}") for name in REPORTS}
    expected = {name: table.read().count() for name, table in report_tables.items()}
    assert counts_df.inputFiles() == []
    assert dict(collect_tuples(counts_df)) == expected and 0 in expected.values()

    table_without_count = report_tables["driver_year_over_year"]
    table_without_count.replace(
        table_without_count.read(),
        notes={"input": table_without_count.notes()["input"]},
    )
    data_dirs = table_without_count.folders()
    assert (
        dict(collect_tuples(run_all_reports(spark, source, output=output))) == expected
    )
    assert table_without_count.folders() == data_dirs


def test_schema_mismatch_fails_before_any_report_runs(spark, fleet, tmp_path):
    source = fleet.write(tmp_path / "in")
    invalid_table = pa.table({"request_id": [1], "rating": ["five"]})
    pq.write_table(invalid_table, Path(source, "clientrating.parquet"))
    with pytest.raises(SchemaError, match="clientrating.*rating"):
        run_all_reports(spark, source, output=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_ingest_is_idempotent_and_output_is_queryable(spark, awkward, tmp_path):
    first_run = collect_tuples(ingest_ride_tables(spark, awkward, output=str(tmp_path)))
    assert (
        collect_tuples(ingest_ride_tables(spark, awkward, output=str(tmp_path)))
        == first_run
    )
    requests_df = load_tables(spark, tmp_path)["request"]
    assert_same_rows(
        requests_df.toArrow(), run_sql("SELECT DISTINCT * FROM request", awkward)
    )
    report_df = driver_year_over_year(spark, tmp_path)
    assert_same_rows(
        report_df.toArrow(),
        run_sql(load_sql_queries()["driver_year_over_year"], awkward),
    )


def test_table_with_key_violation_is_not_published(spark, fleet, tmp_path):
    fleet.rows["dispatch"] += [(7, 1), (7, 2)]
    fleet.driver(None)
    with pytest.raises(ExceptionGroup) as exc_info:
        ingest_ride_tables(
            spark, fleet.write(tmp_path / "in"), output=f"{tmp_path}/out"
        )
    assert exc_info.group_contains(
        KeyViolationError, match="'dispatch': request_id .* reused by 1"
    )
    assert exc_info.group_contains(
        KeyViolationError, match="'driver': driver_id is null in 1 "
    )
    assert not StoredTable(spark, f"{tmp_path}/out/dispatch").exists()
    with pytest.raises(FileNotFoundError):
        load_tables(spark, tmp_path / "out")["dispatch"]


def test_ride_facts_are_partitioned_by_year(spark, fleet, tmp_path):
    for requested_at in ("2013-12-31 23:59", "2014-01-01", "2014-07-01"):
        fleet.ride(requested_at)
    source = fleet.write(tmp_path / "in")
    output = f"{tmp_path}/facts"
    for _ in range(2):
        assert ride_facts_table(spark, source, output=output).count() == 3
    (data_dir,) = StoredTable(spark, output).folders()
    assert spark.read.parquet(f"{data_dir}/year=2014").count() == 2


@pytest.mark.parametrize(
    "limit", [100, 0], ids=["ids broadcast", "ids too many to broadcast"]
)
def test_batch_merge_is_idempotent_and_atomic(
    spark, fleet, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("hailstone.jobs.incremental.MAX_BROADCAST_IDS", limit)
    fleet.ride("2014-01-10", amount=10)
    fleet.ride("2014-02-10")
    fleet.ride("2014-01-31", dropoff="2014-02-20", amount=5)
    fleet.ride("2014-03-10", driver=2, amount=7)
    fleet.rows["dropoff"] *= 2
    source = fleet.write(tmp_path / "in")
    dropoffs_df = load_tables(spark, source)["dropoff"]
    totals_table = StoredTable(spark, f"{tmp_path}/totals")

    def merge_batch(condition: str) -> list[tuple]:
        batch = RideTables(spark, [source], {"dropoff": dropoffs_df.where(condition)})
        merged_df = merge_driver_month_totals(
            spark, batch, batch=condition, output=totals_table.path
        )
        return sorted(collect_tuples(merged_df))

    after_first_batch = merge_batch("request_id IN (1, 4)")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", stop)
        merge_batch("request_id IN (2, 3)")
    assert sorted(collect_tuples(totals_table.read())) == after_first_batch
    expected = [
        (1, date(2014, 1, 1), 2, 15, datetime(2014, 2, 20)),
        (1, date(2014, 2, 1), 1, 0, datetime(2014, 2, 10)),
        (2, date(2014, 3, 1), 1, 7, datetime(2014, 3, 10)),
    ]
    assert merge_batch("request_id IN (2, 3)") == expected
    assert merge_batch("request_id IN (1, 4)") == expected
    assert merge_batch("request_id > 99") == expected


def test_rides_are_deduplicated_across_batches(spark, fleet, tmp_path):
    for batch, amount in [("monday", 10), ("tuesday", 5)]:
        fleet.ride(amount=amount)
        full_snapshot = fleet.write(tmp_path / batch)
        totals_df = merge_driver_month_totals(
            spark, full_snapshot, batch=batch, output=f"{tmp_path}/totals"
        )
    assert collect_tuples(totals_df.select("rides", "billings")) == [(2, 15)]


@pytest.mark.parametrize(
    "repeated", [True, False], ids=["all rows so far", "new rows only"]
)
def test_merge_handles_out_of_order_stages(
    spark, fleet, tmp_path, monkeypatch, repeated
):
    stages = ("request", "dispatch", "dropoff", "billed")
    arrival_orders = {
        fleet.ride(driver=n, amount=50): order
        for n, order in enumerate(permutations(stages))
    }

    def merge_batch(step: int):
        source = tmp_path / str(step)
        window = slice(0 if repeated else step, step + 1)
        for name in stages:
            rows = [
                row
                for row in fleet.rows[name]
                if name in arrival_orders[row[0]][window]
            ]
            write_table(source / f"{name}.parquet", name, rows)
        return merge_driver_month_totals(
            spark, source, batch=str(step), output=f"{tmp_path}/out"
        )

    merge_batch(0)
    merge_batch(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", stop)
        merge_batch(2)
    merge_batch(2)
    assert collect_tuples(merge_batch(3).select("rides", "billings")) == [
        (1, 50)
    ] * len(arrival_orders)
    assert pending_rides(spark, f"{tmp_path}/out").isEmpty()


def test_single_stage_batches_leave_incomplete_rides_pending(spark, fleet, tmp_path):
    def merge_batch(name: str, batch: str) -> list[tuple]:
        write_table(tmp_path / batch / f"{name}.parquet", name, fleet.rows[name])
        totals_df = merge_driver_month_totals(
            spark, tmp_path / batch, batch=batch, output=output
        )
        return collect_tuples(totals_df.select("rides", "billings"))

    output = f"{tmp_path}/out"
    fleet.ride(amount=7)
    fleet.ride(amount=None)
    unbilled_id = fleet.ride()
    undispatched_id = fleet.ride(driver=ABSENT, amount=100)
    assert [merge_batch(name, name) for name in ("billed", "dropoff", "request")] == [
        [],
        [],
        [],
    ]
    assert merge_batch("dispatch", "dispatch") == [(3, 7)]
    pending_df = pending_rides(spark, output).select(
        "request_id", "driver_id", "amount"
    )
    assert sorted(collect_tuples(pending_df)) == [
        (unbilled_id, 1, None),
        (undispatched_id, None, 100),
    ]

    fleet.rows["billed"].append((unbilled_id, 5))
    assert merge_batch("billed", "all bills again") == [(3, 12)]
    with pytest.raises(TableNotFoundError, match="the batch holds none"):
        merge_batch("pickup", "pickup")


def test_ingest_reports_invalid_file_among_valid_files(spark, fleet, tmp_path):
    source = fleet.write(tmp_path / "raw")
    for i in range(30):
        write_table(tmp_path / "new" / "billed" / f"{i}.parquet", "billed", [(i, 1)])
    table_dir = tmp_path / "new" / "billed"
    sampled_path = SharedPath(spark, str(table_dir)).first_data_file().path
    invalid_file = next(
        file
        for file in table_dir.iterdir()
        if not sampled_path.endswith(f"/{file.name}")
    )
    pq.write_table(pa.table({"request_id": [1]}), invalid_file)
    with pytest.raises(
        SchemaError, match=f"billed/{invalid_file.name}: column 'amount' is missing"
    ):
        ingest_ride_tables(spark, [tmp_path / "new", source], output=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
