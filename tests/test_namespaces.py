"""Tests for tables in catalog namespaces and the views published for SQL users."""

import pytest

from hailstone import load_tables, tables_in_catalog
from hailstone.jobs.activity import TABLES, refresh_activity
from hailstone.plans.service.published import ride_views
from hailstone.sources.schemas import SCHEMAS
from hailstone.sources.stored import StoredTable
from hailstone.sources.tables import TableNotFoundError, table_inventory
from tests.compare import collect_tuples

NAMESPACES = ["fixes", "archive"]


@pytest.fixture
def save(spark, fleet, tmp_path_factory):
    """Yield a function that appends ``fleet`` rows to tables in a temporary namespace."""

    def save_tables(namespace: str, *table_names: str) -> None:
        tables = load_tables(spark, fleet.write(tmp_path_factory.mktemp("rows")))
        for name in table_names:
            tables[name].write.saveAsTable(f"{namespace}.{name}", mode="append")

    for namespace in NAMESPACES:
        spark.sql(f"CREATE NAMESPACE {namespace}")
    yield save_tables
    for namespace in NAMESPACES:
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def test_refresh_requires_only_its_inputs_and_skips_unchanged_data(
    spark, fleet, save, tmp_path
):
    def refresh() -> dict[str, tuple]:
        tables = tables_in_catalog(spark, NAMESPACES)
        summary_df = refresh_activity(spark, tables, output=str(tmp_path))
        return {name: tuple(rest) for name, *rest in collect_tuples(summary_df)}

    with pytest.raises(TableNotFoundError, match="'client'"):
        refresh()
    fleet.client(1)
    fleet.ride("2014-06-01 12:00")
    save("archive", *TABLES)
    save("fixes", "request")
    first_run = refresh()
    report = StoredTable(spark, f"{tmp_path}/client_active_months")
    assert (first_run["request"], first_run["client"]) == (("fixes", 1), ("archive", 1))
    initial_folders = report.folders()
    assert refresh() == first_run and report.folders() == initial_folders

    fleet.ride("2014-06-01 12:30")
    save("fixes", "request")
    assert refresh()["request"] == ("fixes", 3) and report.folders() != initial_folders
    hourly_df = StoredTable(spark, f"{tmp_path}/stream_hourly_requests").read()
    assert collect_tuples(hourly_df.select("source", "requests")) == [("A", 2)]


def test_inventory_reports_namespace_of_empty_table(spark, fleet, save):
    save("fixes", "request")
    fleet.ride()
    save("archive", *SCHEMAS)
    inventory = set(
        collect_tuples(table_inventory(spark, tables_in_catalog(spark, NAMESPACES)))
    )
    assert inventory >= {("request", "fixes", 0), ("dropoff", "archive", 1)}


def test_table_without_files_is_fingerprinted_by_content(spark, save):
    def get_fingerprint(values: str) -> str:
        spark.sql(
            f"CREATE OR REPLACE VIEW fixes.driver (driver_id, trained) AS VALUES {values}"
        )
        return tables_in_catalog(spark, NAMESPACES).fingerprint(["driver"])

    assert (
        get_fingerprint("(1L, true)")
        == get_fingerprint("(1L, true)")
        != get_fingerprint("(1L, false)")
    )


def test_ride_views_are_queryable_and_dropped_on_failure(spark, fleet, tmp_path):
    fleet.ride()
    fleet.rows["dropoff"] *= 2
    with pytest.raises(InterruptedError), ride_views(spark, fleet.write(tmp_path)):
        assert len(spark.catalog.listTables()) == 18
        assert (
            spark.sql(
                "SELECT * FROM dropoff JOIN driver_trips USING (request_id)"
            ).count()
            == 1
        )
        raise InterruptedError
    assert not spark.catalog.listTables()
