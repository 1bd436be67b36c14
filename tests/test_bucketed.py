"""Tests for ride stage tables stored in the catalog and bucketed by ``request_id``."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hailstone import tables_in_catalog
from hailstone.catalog import QUERIES
from hailstone.jobs.ingest import KeyViolationError, bucket_ride_tables
from hailstone.jobs.reports import REPORTS
from hailstone.plain_sql import load_sql_queries
from hailstone.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows, get_physical_plan, run_sql
from tests.fleet import ABSENT

REQUEST_ID_SHUFFLE_PATTERN = re.compile(r"Exchange \w+\(request_id")


@pytest.fixture(scope="module")
def bucketed(spark, awkward):
    bucket_ride_tables(spark, awkward, namespace="by_ride", buckets=3)
    yield tables_in_catalog(spark, ["by_ride"])
    spark.sql("DROP NAMESPACE by_ride CASCADE")


@pytest.mark.parametrize("name", [*REPORTS, "ride_endpoints", "billing_reconciliation"])
def test_bucketed_report_matches_sql_without_request_id_shuffle(
    spark, awkward, bucketed, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = QUERIES[name](spark, bucketed)
    combined_plans = "".join([*plans, get_physical_plan(result_df)])
    assert "Bucketed: true" in combined_plans and not REQUEST_ID_SHUFFLE_PATTERN.search(
        combined_plans
    )
    assert_same_rows(result_df.toArrow(), run_sql(load_sql_queries()[name], awkward))


def test_unbucketed_tables_require_request_id_shuffle(spark, awkward):
    assert REQUEST_ID_SHUFFLE_PATTERN.search(
        get_physical_plan(QUERIES["declining_clients"](spark, awkward))
    )


def test_writes_one_file_per_bucket(bucketed):
    assert len(bucketed["request"].inputFiles()) == 3


def test_appended_rows_join_without_shuffle(spark, fleet, tmp_path):
    for _ in range(20):
        fleet.ride(dropoff=ABSENT)
    bucket_ride_tables(spark, fleet.write(tmp_path), namespace="growing", buckets=4)
    spark.table("growing.pickup").write.insertInto("growing.dropoff")
    trips_df = QUERIES["driver_trips"](spark, tables_in_catalog(spark, ["growing"]))
    assert "Exchange" not in get_physical_plan(trips_df) and trips_df.count() == 20
    spark.sql("DROP NAMESPACE growing CASCADE")


def test_rerun_replaces_all_tables_or_none_and_preserves_unowned_tables(
    spark, fleet, tmp_path
):
    def publish(batch_name: str, buckets: int) -> None:
        fleet.ride()
        source = fleet.write(tmp_path / batch_name)
        bucket_ride_tables(spark, source, namespace="nightly", buckets=buckets)

    publish("monday", buckets=2)
    publish("tuesday", buckets=1)
    spark.sql("DROP TABLE nightly.place")
    spark.range(5).write.saveAsTable("nightly.place")
    fleet.rows["dispatch"].append((1, 99))
    with pytest.raises(ExceptionGroup) as exc_info:
        publish("wednesday", buckets=1)
    assert exc_info.group_contains(KeyViolationError) and exc_info.group_contains(
        FileExistsError
    )
    assert (
        spark.table("nightly.request").count(),
        spark.table("nightly.place").count(),
    ) == (2, 5)
    assert {table.name for table in spark.catalog.listTables("nightly")} == set(SCHEMAS)
    spark.sql("DROP NAMESPACE nightly CASCADE")
