"""Helpers to compare Spark results with DuckDB reference SQL and inspect plans and task metrics."""

import io
import json
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hailstone.plain_sql import with_shared_ctes
from hailstone.session import session_settings
from hailstone.sources.schemas import SCHEMAS
from tests.fleet import to_arrow_table


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(statement).to_arrow_table()


def select(statement: str, data_dir: str) -> pd.DataFrame:
    """Run a statement that may use the CTEs shared by all reference SQL queries."""
    return run_sql(with_shared_ctes(statement), data_dir).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-8,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def create_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final executed plan if ``df`` has been collected."""
    explain_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with session_settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as stdout:
        df.explain()
    return stdout.getvalue().partition("\n+- == Initial Plan ==")[0]


def get_event_log_path(spark: SparkSession) -> Path:
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    return log_path


def collect_task_metrics(spark, action: Callable[[], None]) -> list[dict]:
    """Run ``action`` and return the metrics of each of its tasks from the Spark event log."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    with get_event_log_path(spark).open() as event_log:
        event_log.seek(0, 2)
        action()
        listener_bus.waitUntilEmpty()
        task_ends = (
            line
            for line in event_log
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        )
        return [
            json.loads(line)["Task Metrics"]
            for line in task_ends
            if '"Task Metrics"' in line
        ]
