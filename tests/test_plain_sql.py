"""Test that each query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from hailstone.catalog import QUERIES
from hailstone.functions.ratings import RATING_BUCKETS
from hailstone.operators.skew import HOT_KEY_ROWS_SETTING
from hailstone.plain_sql import load_sql_queries
from hailstone.session import session_settings
from tests.compare import assert_same_rows, run_sql

SQL_STATEMENTS = load_sql_queries()

# Expected sort keys per query. A leading "-" means descending; nulls sort as the largest value.
SORT_ORDERS = {
    "client_active_months": ["-months"],
    "client_active_months_all": ["-months"],
    "driver_improvement": ["type"],
    "monthly_spend_comparison": ["month", "total", "client_id"],
    "frequent_riders": ["-rides", "year"],
    "frequent_riders_per_year": ["-rides", "year"],
    "ratings_histogram": [f"-{bucket}" for bucket in RATING_BUCKETS],
    "ratings_histogram_all_drivers": [f"-{bucket}" for bucket in RATING_BUCKETS],
    "rating_reciprocity": ["difference"],
    "rating_reciprocity_paired": ["difference"],
    "consistent_raters": ["email"],
    "consistent_raters_completed": ["email"],
    "driver_year_over_year": ["driver_id", "month"],
}

# Force large-table code paths on small data: shuffle joins, many tasks and hot key splitting.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "80",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, tables, selected_names) -> dict[str, Future]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    input_dir = request.getfixturevalue(tables)

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, input_dir).toArrow()

    conf = LARGE_TABLE_CONF if tables == "awkward" else {}
    with session_settings(spark, conf), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in selected_names}


def assert_sorted(result: pa.Table, sort_order: list[str]) -> None:
    sort_keys = [
        (key.lstrip("-"), "descending" if key[0] == "-" else "ascending")
        for key in sort_order
    ]
    actual = result.select([name for name, _ in sort_keys])
    null_placement = "at_start" if sort_order[0][0] == "-" else "at_end"
    assert actual.equals(actual.sort_by(sort_keys, null_placement=null_placement))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(request, tables, results, name):
    result = results[name].result()
    assert_same_rows(
        result, run_sql(SQL_STATEMENTS[name], request.getfixturevalue(tables))
    )
    assert result.num_rows > 0 or tables == "empty"
    if name in SORT_ORDERS:
        assert_sorted(result, SORT_ORDERS[name])
