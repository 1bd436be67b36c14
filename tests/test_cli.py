"""Tests for the command-line interface."""

from functools import partial

import pytest

from hailstone.catalog import QUERIES
from hailstone.cli import main
from hailstone.sources import scratch
from hailstone.sources.schemas import SCHEMAS
from hailstone.sources.stored import StoredTable
from hailstone.sources.tables import TableNotFoundError
from tests.compare import collect_tuples


def test_list_describes_every_query(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert set(QUERIES) <= set(stdout.split())
    assert "declining_clients year=2014 min_billed=500 max_rides=10" in stdout


def test_run_parses_typed_parameters_and_writes_result(spark, fleet, tmp_path, capsys):
    for client_id, day in [(1, "2014-01-31"), (2, "2014-02-01")]:
        fleet.client(client_id)
        fleet.ride(day, client=client_id)
    source = fleet.write(tmp_path / "in")
    output = f"{tmp_path}/out"
    main(
        [
            "run",
            "dormant_clients",
            source,
            "--set",
            "since=2014-02-01",
            "--output",
            output,
        ]
    )
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_tuples(result_df.select("client_id")) == [(1,)]


def test_job_writes_directly_to_output_path(spark, fleet, tmp_path, capsys):
    fleet.ride()
    source = fleet.write(tmp_path / "in")
    output = f"{tmp_path}/out"
    main(["run", "ride_integrity_check", source, "--output", output])
    assert "unknown_client" in capsys.readouterr().out
    assert StoredTable(spark, output).read().count() == 3


def test_tables_resolve_to_first_matching_namespace(
    spark, request, fleet, empty, tmp_path
):
    fleet.client(7)
    fleet.ride("2016-01-01", client=7)
    tables_by_namespace = {
        "fixes": (empty, ["request"]),
        "raw": (fleet.write(tmp_path / "in"), SCHEMAS),
    }
    for namespace, (data_dir, table_names) in tables_by_namespace.items():
        spark.sql(f"CREATE NAMESPACE {namespace}")
        request.addfinalizer(partial(spark.sql, f"DROP NAMESPACE {namespace} CASCADE"))
        for name in table_names:
            spark.catalog.createTable(
                f"{namespace}.{name}", f"{data_dir}/{name}.parquet"
            )
    output = f"{tmp_path}/out"
    main(["run", "dormant_clients", "fixes", "raw", "--catalog", "--output", output])
    assert collect_tuples(StoredTable(spark, output).read()) == [
        (7, "", "unknown", None)
    ]
    with pytest.raises(TableNotFoundError, match="client"):
        main(["run", "dormant_clients", "fixes", "--catalog"])


def test_assembled_option_persists_joined_rides(spark, fleet, tmp_path):
    fleet.ride()
    source = fleet.write(tmp_path / "in")
    assembled_path = f"{tmp_path}/rides"
    main(["run", "service_totals", source, "--assembled", assembled_path])
    assert StoredTable(spark, assembled_path).read().count() == 1


def test_run_cleans_up_only_its_own_intermediate_tables(
    spark, awkward, tmp_path, monkeypatch
):
    shared_dir = tmp_path / "shared"
    output = f"{tmp_path}/out"
    (shared_dir / "another-job").mkdir(parents=True)
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(shared_dir))
    main(["run", "frequent_riders", awkward, "--output", output])
    assert [entry.name for entry in shared_dir.iterdir()] == ["another-job"]
    assert StoredTable(spark, output).read().count() > 0

    preexisting_df = scratch.materialize(spark.range(3), "numbers")
    main(["run", "dormant_clients", awkward])
    assert preexisting_df.count() == 3


@pytest.mark.parametrize(
    ("setting", "message"), [("top=1", "takes k"), ("k=many", "'many'")]
)
def test_run_rejects_invalid_parameter(capsys, setting, message):
    with pytest.raises(SystemExit):
        main(["run", "frequent_riders", "anywhere", "--set", setting])
    assert message in capsys.readouterr().err
