"""Test that hot clients, drivers, places, days and duplicate rows do not cause task skew."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple, TextIO

import duckdb
import pyarrow as pa
import pytest

from hailstone.catalog import QUERIES, QUERIES_BY_SUBJECT
from hailstone.operators.skew import HOT_KEY_ROWS_SETTING
from hailstone.plain_sql import load_sql_queries
from hailstone.session import session_settings
from hailstone.sources.schemas import SCHEMAS
from tests.compare import assert_same_rows, get_event_log_path, run_sql

# These queries return combinations of a driver's trips, so a hot driver yields too many rows.
COMBINATORIAL_QUERIES = {"overworked_drivers", "overlapping_trips"}

QUERY_NAMES = [
    query.__name__
    for subject in ("clients", "drivers", "ratings", "places", "service", "models")
    for query in QUERIES_BY_SUBJECT[subject]
    if query.__name__ not in COMBINATORIAL_QUERIES
]

# Spark's default behaviour, with size thresholds scaled down to match the test tables.
SCALED_DOWN_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.openCostInBytes": "4k",
    HOT_KEY_ROWS_SETTING: "1000",
}

HOT_ROW_PREDICATE = "hash(request_id) % 3 = 0"
SAME_DAY_DATETIME_EXPR = (
    f"if({HOT_ROW_PREDICATE}, DATE '2014-05-01' + datetime::TIME, datetime) AS datetime"
)
HOT_KEY_OVERRIDES = {
    "request": f"""
        if({HOT_ROW_PREDICATE}, mode(client_id) OVER (), client_id) AS client_id,
        if({HOT_ROW_PREDICATE}, mode(source) OVER (), source) AS source,
        if({HOT_ROW_PREDICATE}, mode(destination) OVER (), destination) AS destination,
        {SAME_DAY_DATETIME_EXPR}
    """,
    "dispatch": f"if({HOT_ROW_PREDICATE}, mode(driver_id) OVER (), driver_id) AS driver_id",
    "pickup": SAME_DAY_DATETIME_EXPR,
    "dropoff": SAME_DAY_DATETIME_EXPR,
}
NUM_HOT_ROWS = 9000

# Simulate a burst of rides from one place within ten minutes, each with a distinct driver.
BURST_TIMESTAMP_EXPR = "TIMESTAMP '2014-05-01 12:00' + to_microseconds((hash(request_id) % 600000000)::BIGINT)"
BURST_DATETIME_EXPR = (
    f"if({HOT_ROW_PREDICATE}, {BURST_TIMESTAMP_EXPR}, datetime) AS datetime"
)
BURST_OVERRIDES = {
    "request": f"""
        if({HOT_ROW_PREDICATE}, mode(source) OVER (), source) AS source,
        if({HOT_ROW_PREDICATE}, mode(source) OVER (), destination) AS destination,
        {BURST_DATETIME_EXPR}
    """,
    "dispatch": f"if({HOT_ROW_PREDICATE}, request_id, driver_id) AS driver_id",
    "pickup": BURST_DATETIME_EXPR,
    "dropoff": BURST_DATETIME_EXPR,
}


class Run(NamedTuple):
    """A query's result and the number of shuffle rows read by its largest skewed task."""

    result: pa.Table
    heaviest_task: int


@pytest.fixture(scope="module")
def lopsided(sample, tmp_path_factory) -> str:
    return write_skewed_sample(
        sample, tmp_path_factory.mktemp("lopsided"), HOT_KEY_OVERRIDES
    )


@pytest.fixture(scope="module")
def runs(spark, lopsided, selected_names) -> dict[str, Run]:
    return profile_queries(spark, lopsided, selected_names)


def write_skewed_sample(
    sample: str, output_dir: Path, overrides: dict[str, str]
) -> str:
    """Copy the sample with hot keys on a third of its rides and as many duplicates of one ride."""
    with duckdb.connect() as conn:
        for name, schema in SCHEMAS.items():
            replace_clause = f"REPLACE ({overrides[name]})" if name in overrides else ""
            query = f"SELECT * {replace_clause} FROM '{sample}/{name}.parquet'"
            if "request_id" in schema.names:
                query += f" UNION ALL SELECT one.* FROM ({query} LIMIT 1) one, range({NUM_HOT_ROWS})"
            conn.sql(query).write_parquet(
                f"{output_dir}/{name}.parquet", row_group_size=2048
            )
    return str(output_dir)


def profile_queries(spark, input_dir: str, query_names: list[str]) -> dict[str, Run]:
    """Run the queries concurrently, tagging each with a local property for event log lookup."""

    def run_query(name: str) -> pa.Table:
        spark.sparkContext.setLocalProperty("query", name)
        return QUERIES[name](spark, input_dir).toArrow()

    with get_event_log_path(spark).open() as event_log:
        event_log.seek(0, 2)
        with session_settings(spark, SCALED_DOWN_CONF), ThreadPoolExecutor(6) as pool:
            results = dict(
                zip(query_names, pool.map(run_query, query_names), strict=True)
            )
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        max_task_rows = get_max_skewed_task_rows(event_log)
    return {name: Run(results[name], max_task_rows[name]) for name in query_names}


def get_max_skewed_task_rows(event_log: TextIO) -> Counter:
    """Return each query's largest shuffle read among tasks reading over 20% of a stage's rows."""
    query_by_stage, reads_by_stage = {}, {}
    for line in event_log:
        if line.startswith('{"Event":"SparkListenerStageSubmitted"'):
            event = json.loads(line)
            query_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "query"
            )
        elif (
            line.startswith('{"Event":"SparkListenerTaskEnd"')
            and '"Task Metrics"' in line
        ):
            event = json.loads(line)
            rows_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            reads_by_stage.setdefault(event["Stage ID"], []).append(rows_read)
    max_task_rows = Counter()
    for stage_id, task_reads in reads_by_stage.items():
        if max(task_reads) > sum(task_reads) / 5:
            max_task_rows |= Counter({query_by_stage.get(stage_id): max(task_reads)})
    return max_task_rows


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_hot_keys_do_not_cause_task_skew(runs, name):
    max_task_rows = runs[name].heaviest_task
    assert max_task_rows < NUM_HOT_ROWS / 2, name


@pytest.mark.parametrize(
    "name", [name for name in QUERY_NAMES if name in load_sql_queries()]
)
def test_splitting_hot_keys_preserves_results(runs, lopsided, name):
    assert_same_rows(runs[name].result, run_sql(load_sql_queries()[name], lopsided))


def test_burst_at_one_place_does_not_cause_task_skew(spark, sample, tmp_path):
    count_columns = {"nearest_idle_driver": "idle_drivers", "poolable_rides": "matches"}
    for name, run in profile_queries(
        spark, write_skewed_sample(sample, tmp_path, BURST_OVERRIDES), [*count_columns]
    ).items():
        assert max(run.result[count_columns[name]].to_pylist()) > NUM_HOT_ROWS / 2, name
        assert run.heaviest_task < NUM_HOT_ROWS / 2, name
