"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from hailstone import build_session
from tests.compare import collect_tuples
from tests.fleet import Fleet, make_edge_case_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with daylight saving to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of a realistic sample dataset of about 28,000 rides."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the directory of a small dataset consisting mostly of edge cases."""
    return make_edge_case_fleet().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the directory of a dataset in which all ten tables are empty."""
    return Fleet().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def selected_names(request) -> list[str]:
    """Return the values of the ``name`` parameter across this module's selected tests."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    return sorted(
        {
            item.callspec.params["name"]
            for item in module_items
            if "name" in item.fixturenames
        }
    )


@pytest.fixture
def fleet() -> Fleet:
    """Return an empty builder for the test to populate."""
    return Fleet()


@pytest.fixture
def run(spark, fleet, tmp_path_factory):
    """Return a function that runs a query against the rows added to ``fleet`` so far."""

    def run_query(query, **parameters):
        return collect_tuples(
            query(spark, fleet.write(tmp_path_factory.mktemp("case")), **parameters)
        )

    return run_query
