"""Tests for loading CSV exports. All rows are synthetic, and some are deliberately malformed."""

import gzip
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from hailstone import load_tables
from hailstone.jobs.exports import load_text_exports
from hailstone.sources.schemas import SCHEMAS
from hailstone.sources.stored import StoredTable
from hailstone.sources.tables import TableNotFoundError
from hailstone.sources.text_exports import CsvExport
from tests.compare import collect_task_metrics, collect_tuples

EXPORT_FILES = {
    "client/a.csv": "client_id,firstname,surname,email\n"
    '1,,"", x \n2,"a,""b""\r\nc\\",Zoe\u0308,NULL\n',
    "client/b [2]%.csv": '\ufeffemail,note,"surname",firstname,client_id\r\n'
    '#,-,"\r\n",,3\r\n,-,,4\r\n',
    "driver.csv": "driver_id,trained\n1,t\n2,f\n3,\n4,yes\n9223372036854775808,t\n5.0,t\n",
    "place.csv": 'name,location\nA,"(1.5,-2e-3)"\nB,"(,Infinity)"\nC,"(,)"\nD,\nE,(1)\n',
    "pickup.csv": "request_id,datetime\n1,2014-03-09 02:30:00.000001\n2,2014-03-09 02:30:00+01\n"
    "3,2014-02-30 00:00:00\n4,2014-01-01 00:00:00.0000001\n5\n6,,\n",
    "billed.csv": 'request_id,amount\n1,-0.5\n1,-0.500\n2,\n3,pending\n3,pending\n4,1.005\n5,""\n'
    "6,10000000000\n",
    "dropoff/short.csv": "request_id\n1\nnonsense\n",
    "dropoff/void.csv": "",
}


def write_exports(export_dir: Path, files: dict[str, str]) -> Path:
    header_only_files = {
        f"{name}/none.csv": ",".join(SCHEMAS[name].names) for name in SCHEMAS
    }
    del header_only_files["dropoff/none.csv"]
    for name, content in (header_only_files | files).items():
        (export_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (export_dir / name).write_bytes(content.encode())
    return export_dir


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> tuple[str, list]:
    """Return the output directory and report of a load that overwrote a previous load."""
    output = str(tmp_path_factory.mktemp("imported"))
    previous_files = {
        "dropoff/old.csv": "datetime\n",
        "billed.csv": "request_id,amount\n9,9\nx,1",
    }
    for files in (previous_files, EXPORT_FILES):
        export_dir = write_exports(tmp_path_factory.mktemp("exports"), files)
        report_df = load_text_exports(spark, export_dir, output=output)
    return output, report_df.collect()


def test_load_preserves_values(spark, loaded):
    tables = load_tables(spark, loaded[0])
    assert sorted(collect_tuples(tables["client"])) == [
        (1, None, "", " x "),
        (2, 'a,"b"\r\nc\\', "Zoe\u0308", "NULL"),
        (3, None, "\r\n", "#"),
    ]
    assert sorted(collect_tuples(tables["driver"])) == [
        (1, True),
        (2, False),
        (3, None),
    ]
    points = {
        "A": (1.5, -0.002),
        "B": (None, float("inf")),
        "C": (None, None),
        "D": None,
    }
    assert dict(collect_tuples(tables["place"])) == points
    assert collect_tuples(tables["pickup"]) == [(1, datetime(2014, 3, 9, 2, 30, 0, 1))]
    assert sorted(collect_tuples(tables["billed"])) == [(1, Decimal("-0.50"))] * 2 + [
        (2, None)
    ]
    assert tables["dropoff"].isEmpty()


def test_invalid_input_is_quarantined_with_file_and_reason(spark, loaded):
    files_df = StoredTable(spark, f"{loaded[0]}/rejected_files").read()
    rows_df = StoredTable(spark, f"{loaded[0]}/rejected_rows").read()
    assert sorted(
        (Path(file).name, missing) for _, file, missing in collect_tuples(files_df)
    ) == [
        ("short.csv", "datetime"),
        ("void.csv", "request_id, datetime"),
    ]
    rejected = [
        (Path(row.file).name, row.reason, row.record) for row in rows_df.collect()
    ]
    pending_record = '{"request_id":"3","amount":"pending"}'
    assert (
        rejected.count(("billed.csv", "amount is not a decimal(12,2)", pending_record))
        == 2
    )
    assert ("pickup.csv", "wrong number of fields", "6,,") in rejected


def test_report_counts_loaded_and_rejected_input(loaded):
    counts = {
        r.table_name: (r.row_count, r.rejected_files, r.rejected_rows)
        for r in loaded[1]
    }
    assert len(loaded[1]) == 26
    assert {name: values for name, values in counts.items() if any(values)} == {
        "client": (3, 0, 1),
        "driver": (3, 0, 3),
        "place": (4, 0, 1),
        "pickup": (1, 0, 5),
        "dropoff": (0, 2, 0),
        "billed": (3, 0, 5),
    }


def test_headers_are_validated_without_a_scan(spark, tmp_path):
    files = {
        "packed.csv.gz": gzip.compress(b"trained,driver_id\r\nt,1\r\nt,1\r\nf,\r\n"),
        "unended.csv": b"driver_id,trained",
        "latin.csv": b"driver_id,r\xe9gion,trained\n2,x,\n",
        "blank.csv": b"\ndriver_id,trained\n3,t\n",
    }
    (tmp_path / "driver").mkdir()
    for name, content in files.items():
        (tmp_path / "driver" / name).write_bytes(content)
    assert (
        collect_task_metrics(spark, lambda: CsvExport(spark, [str(tmp_path)], "driver"))
        == []
    )

    export = CsvExport(spark, [str(tmp_path)], "driver")
    assert [Path(file).name for file, _ in export.rejected_files()] == ["blank.csv"]
    drivers_df = export.rows().select("driver_id", "trained").orderBy("driver_id")
    assert collect_tuples(drivers_df) == [
        (None, False),
        (1, True),
        (1, True),
        (2, None),
    ]


def test_missing_export_raises_with_table_name(spark, tmp_path):
    with pytest.raises(TableNotFoundError, match="'place'"):
        CsvExport(spark, [str(tmp_path)], "place")
