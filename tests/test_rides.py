"""Tests for assembling rides from their stage tables."""

import pytest

from hailstone import load_tables
from hailstone.functions.clock import is_in_year
from hailstone.plain_sql import with_shared_ctes
from hailstone.plans.rides import materialize_rides_at, assembled_once, rides
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module", params=["raw", "assembled"])
def tables(request, spark, awkward):
    raw_tables = load_tables(spark, awkward)
    if request.param == "raw":
        yield raw_tables
    else:
        with assembled_once(raw_tables) as assembled_tables:
            yield assembled_tables


@pytest.mark.parametrize("column", ["client_id", "source"])
@pytest.mark.parametrize(
    ("having", "condition"),
    [
        (["request", "billed"], "requested AND has_bill"),
        (["request"], "requested"),
        (["billed"], "has_bill"),
        ([], "requested OR has_bill"),
    ],
    ids=["inner", "left", "right", "full"],
)
def test_required_stages_determine_join_type(
    tables, awkward, column, having, condition
):
    statement = f"""
        SELECT request_id, {column}, amount, requested AS has_request, has_bill AS has_billed
        FROM ride WHERE {condition}
    """
    result_df = rides(
        tables, column, "amount", "has_request", "has_billed", having=having
    )
    assert_same_rows(result_df.toArrow(), run_sql(with_shared_ctes(statement), awkward))


def test_request_time_filter_requires_request_stage(tables):
    with pytest.raises(ValueError, match="request"):
        rides(
            tables,
            "amount",
            having=["billed"],
            requested=is_in_year("requested_at", 2014),
        )


def test_materialized_rides_are_reused_until_input_changes(spark, fleet, tmp_path):
    def load_requested_rides():
        tables = materialize_rides_at(
            load_tables(spark, tmp_path / "in"), f"{tmp_path}/rides"
        )
        return rides(tables, having=["request"])

    fleet.ride()
    fleet.write(tmp_path / "in")
    initial_df = load_requested_rides()
    assert load_requested_rides().inputFiles() == initial_df.inputFiles()
    fleet.ride()
    fleet.write(tmp_path / "in")
    assert (initial_df.count(), load_requested_rides().count()) == (1, 2)
