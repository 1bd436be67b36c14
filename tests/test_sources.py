"""Tests for table loading, transactional tables, scratch storage and temp views."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from hailstone import RideTables, load_tables
from hailstone.plans.service.volume import fares_above_average, named_view_session
from hailstone.sources.files import SharedPath
from hailstone.sources.schemas import SchemaError
from hailstone.sources.scratch import (
    CHECKPOINT_SETTING,
    Scratch,
    materialize,
    shared_folder,
)
from hailstone.sources.stored import FOLDERS_PER_TIER, CommitLog, StoredTable
from hailstone.sources.tables import TableNotFoundError, table_inventory
from hailstone.sources.views import NamedViews
from tests.compare import create_df, collect_tuples
from tests.fleet import write_table


def get_view_names(spark) -> set[str]:
    return {table.name for table in spark.catalog.listTables()}


def test_each_table_loads_only_from_first_matching_location(spark, fleet, tmp_path):
    fleet.ride(amount=1, got=5)
    fleet.ride(amount=2, got=5)
    first_path = str(tmp_path / "first")
    second_path = fleet.write(tmp_path / "second")
    write_table(
        Path(first_path, "billed", "part-0.parquet"),
        "billed",
        fleet.rows["billed"][:1] * 3,
    )
    write_table(Path(first_path, "clientrating.parquet"), "clientrating", [])
    inventory_df = table_inventory(
        spark, [tmp_path / "absent", first_path, second_path]
    )
    table_info = {name: tuple(rest) for name, *rest in collect_tuples(inventory_df)}
    assert len(table_info) == 10
    assert table_info["billed"] == (first_path, 3)
    assert table_info["clientrating"] == (first_path, 0)
    assert table_info["request"] == (second_path, 2)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(TableNotFoundError, match="'pickup'"):
        load_tables(spark, tmp_path)["pickup"]


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ({"driver_id": [1]}, "column 'trained' is missing"),
        (
            {"driver_id": ["1"], "trained": [True]},
            "column 'driver_id' is string, not bigint",
        ),
    ],
)
def test_schema_error_names_column_after_valid_file_is_replaced(
    spark, tmp_path, columns, message
):
    write_table(tmp_path / "driver.parquet", "driver", [(1, True)])
    load_tables(spark, tmp_path).locate("driver")
    pq.write_table(pa.table(columns), tmp_path / "driver.parquet")
    with pytest.raises(SchemaError, match=f"table 'driver': {message}"):
        load_tables(spark, tmp_path)["driver"]


def test_partitioned_table_with_extra_columns_loads_with_declared_schema(
    spark, fleet, tmp_path
):
    fleet.ride("2014-03-09 02:30")
    unpartitioned_tables = load_tables(spark, fleet.write(tmp_path / "flat"))
    df = unpartitioned_tables["request"].withColumn("year", F.year("datetime"))
    df.write.parquet(str(tmp_path / "request"), partitionBy=["year", "source"])
    assert collect_tuples(load_tables(spark, tmp_path)["request"]) == collect_tuples(
        df.drop("year")
    )


def test_ride_tables_accepts_and_validates_dataframes(spark):
    billed_df = spark.range(1, 4).selectExpr(
        "id AS request_id", "cast(id AS decimal(12,2)) AS amount"
    )
    assert collect_tuples(
        fares_above_average(spark, RideTables(spark, frames={"billed": billed_df}))
    ) == [(3, 3, 2.0)]
    with pytest.raises(SchemaError, match="amount"):
        RideTables(spark, frames={"billed": billed_df.drop("amount")})


def test_commit_log_returns_latest_record(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        log.latest()
    for version in range(18):
        log.commit({"number": version})
        assert log.latest() == {"number": version}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2), notes={"version": 1})
    failing_df = spark.range(100).where(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df, notes={"version": 2})
    assert sorted(collect_tuples(table.read())) == [(0,), (1,)]
    assert table.notes() == {"version": 1}


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table, expected = StoredTable(spark, str(tmp_path)), {}
    for n in range(2 * FOLDERS_PER_TIER + 1):
        changes = [(None, n, n % 3 > 0), (n, n, True), (n - 9, 0, n % 2 > 0)]
        table.upsert(
            create_df(spark, changes, "key int, value int, on boolean"),
            ["key"],
            keep="on",
        )
        expected |= {
            key: value if is_active else None for key, value, is_active in changes
        }
    expected_rows = {
        (key, value) for key, value in expected.items() if value is not None
    }
    rows = collect_tuples(table.read())
    assert set(rows) == expected_rows and len(rows) == len(expected_rows)
    assert len(table.folders()) == 3
    keys_df = create_df(spark, [(None,), (0,), (1,), (16,), (16,)], "key int")
    assert sorted(collect_tuples(table.read(only=keys_df)), key=str) == [
        (0, 0),
        (16, 16),
        (None, 16),
    ]


def test_compaction_preserves_appended_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for _ in range(FOLDERS_PER_TIER + 1):
        table.append(spark.range(1))
    assert collect_tuples(table.read()) == [(0,)] * (FOLDERS_PER_TIER + 1)
    assert len(table.folders()) == 2


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(spark.conf.get(CHECKPOINT_SETTING)).rglob("*.parquet"))

    materialized_df = materialize(spark.range(3), "lasting")
    files_before = list_checkpoint_files()
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(5)).count() == 5
        assert list_checkpoint_files() > files_before
    assert list_checkpoint_files() == files_before
    assert materialized_df.count() == 3


def test_existing_dir_is_rejected_as_temp_dir(spark, tmp_path):
    with pytest.raises(FileExistsError), SharedPath(
        spark, str(tmp_path)
    ).as_temporary_folder():
        pass
    assert tmp_path.exists()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    local_warehouse_conf = {
        "spark.sql.warehouse.dir": "file:/home/jobs/spark-warehouse"
    }
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf=local_warehouse_conf)
        )


def test_temp_views_are_dropped_after_failure(spark):
    views_before = get_view_names(spark)
    with pytest.raises(AnalysisException), NamedViews(spark, prefix="") as views:
        views.publish("numbers", spark.range(4))
        views.publish("large", "SELECT id FROM {numbers} WHERE id > 2")
        assert collect_tuples(spark.table("large")) == [(3,)]
        views.sql("SELECT nothing FROM {large}")
    assert get_view_names(spark) == views_before


def test_named_view_session_preserves_existing_view_with_same_name(spark, awkward):
    with NamedViews(spark, prefix="") as caller_views:
        caller_views.publish("request", spark.range(1))
        first_df = named_view_session(spark, awkward)
        second_df = named_view_session(spark, awkward)
        assert get_view_names(spark) == {"request"}
        assert collect_tuples(spark.table("request")) == [(0,)]
    assert sorted(collect_tuples(first_df)) == sorted(collect_tuples(second_df)) != []
