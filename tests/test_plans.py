"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from hailstone import load_tables
from hailstone.catalog import QUERIES_BY_SUBJECT
from hailstone.operators.skew import HOT_KEY_ROWS_SETTING, skew_join_totals
from hailstone.operators.timeline import Timeline
from hailstone.plans.clients.activity import client_active_months_all
from hailstone.plans.drivers.earnings import driver_month_totals, top_earning_drivers
from hailstone.plans.drivers.trips import driver_breaks, driver_trips
from hailstone.plans.places.routes import ride_endpoints
from hailstone.plans.rides import assembled_once
from hailstone.session import session_settings
from tests.compare import get_physical_plan

BATCH_QUERIES = [
    query
    for subject in ("clients", "drivers", "ratings", "places", "service")
    for query in QUERIES_BY_SUBJECT[subject]
]

# Disable AQE coalescing so that small shuffle partitions stay separate, as large ones would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_largest_task_share(df: DataFrame) -> float:
    partition_ids = df.select(F.spark_partition_id().alias("task")).toPandas()
    return partition_ids.task.value_counts(normalize=True).max()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda query: query.__name__)
def test_plans_avoid_cross_joins_python_udfs_and_round_robin(
    spark, empty, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    plans.append(get_physical_plan(query(spark, empty)))
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas|RoundRobin", "".join(plans)
    )


@pytest.mark.parametrize("query", [driver_trips, ride_endpoints])
def test_ride_stages_are_partially_aggregated_and_shuffled_once(spark, sample, query):
    lines = get_physical_plan(query(spark, sample)).splitlines()
    shuffle_indices = [
        i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line
    ]
    assert len(shuffle_indices) == (1 if query is driver_trips else 2)
    for i in shuffle_indices:
        assert re.search(r"hashpartitioning\(request_id_?#\d+L, \d+\)", lines[i])
        assert "partial_" in lines[i + 1]


def test_assembled_rides_need_no_further_shuffle(spark, awkward):
    with assembled_once(load_tables(spark, awkward)) as tables:
        assert "Exchange" not in get_physical_plan(driver_trips(spark, tables))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    lines = get_physical_plan(driver_month_totals(spark, sample)).splitlines()
    (request_scan,) = [line for line in lines if "request.parquet" in line]
    (dropoff_scan,) = [line for line in lines if "dropoff.parquet" in line]
    assert "GreaterThanOrEqual(datetime,2014-01-01" in request_scan
    assert "LessThan(datetime,2015-01-01" in request_scan
    assert "client_id" not in request_scan
    assert "GreaterThanOrEqual(request_id," in dropoff_scan
    assert dropoff_scan.endswith("ReadSchema: struct<request_id:bigint>")


def test_top_k_limit_is_applied_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(top_earning_drivers(spark, sample)),
    )


def test_events_with_same_timestamp_are_spread_across_partitions(spark):
    events_df = spark.range(5000).selectExpr("1 AS owner", "0 AS instant", "id")
    timeline = Timeline(events_df, ["owner"], ["instant", "id"], busy=[1])
    assert get_largest_task_share(timeline.with_previous("id", "before")) < 0.2


def test_hot_driver_day_is_spread_across_partitions(spark, fleet, tmp_path):
    for minute in range(24 * 60):
        fleet.ride(f"2014-05-01 {minute // 60:02}:{minute % 60:02}")
    source = fleet.write(tmp_path)
    with session_settings(spark, NO_COALESCE_CONF):
        assert get_largest_task_share(driver_breaks(spark, source)) == 1
        with session_settings(spark, {HOT_KEY_ROWS_SETTING: "1000"}):
            assert get_largest_task_share(driver_breaks(spark, source)) < 0.2


def test_driver_breaks_uses_single_window_without_hot_keys(spark, awkward):
    breaks_df = driver_breaks(spark, awkward)
    breaks_df.collect()
    assert get_physical_plan(breaks_df).count("- Window ") == 1


def test_rows_with_equal_sort_keys_are_spread_across_partitions(spark, fleet, tmp_path):
    for client in range(2000):
        fleet.client(client)
    with session_settings(spark, NO_COALESCE_CONF):
        assert (
            get_largest_task_share(
                client_active_months_all(spark, fleet.write(tmp_path))
            )
            < 0.2
        )


def test_skew_join_totals_splits_hot_key(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "id"
    )
    with session_settings(spark, skew_conf):
        joined_df = skew_join_totals(df, df.groupBy("key").count(), "key")
        joined_df.toArrow()
        assert "skew=true" in get_physical_plan(joined_df)
