"""Tests for validating the schema of every Parquet file in a table."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hailstone import load_tables, tables_in_catalog
from hailstone.sources.footers import INVALID_PARQUET_MESSAGE, scan_file_schemas
from hailstone.sources.schemas import SchemaError
from hailstone.sources.scratch import Scratch
from tests.fleet import write_table


@pytest.fixture
def mixed(tmp_path):
    """Return a driver table directory with a mix of valid and deliberately invalid files."""
    table_dir = tmp_path / "a b" / "driver"
    for i in range(12):
        write_table(table_dir / f"sound-{i:02}.parquet", "driver", [(i, None)])
    wide_table = pa.table({"driver_id": [1], "note": ["new"], "trained": [True]})
    pq.write_table(wide_table, table_dir / "wider.parquet")
    for name in ("short-1", "short-2"):
        pq.write_table(wide_table.select(["driver_id"]), table_dir / f"{name}.parquet")
    pq.write_table(
        wide_table.rename_columns(["driver_id", "trained", "x"]),
        table_dir / "typed.parquet",
    )
    (table_dir / "cut.parquet").write_bytes(
        (table_dir / "wider.parquet").read_bytes()[:-20]
    )
    return table_dir


@pytest.mark.parametrize(
    "mounted", [False, True], ids=["open to all", "open to Spark alone"]
)
def test_files_are_grouped_by_schema_of_declared_columns(spark, mixed, mounted):
    table_dir = str(mixed)
    if mounted:
        mount_key = "fs.viewfs.mounttable.footers.link./data"
        spark._jsc.hadoopConfiguration().set(mount_key, mixed.parents[1].as_uri())
        table_dir = "viewfs://footers/data/a b/driver"
    with Scratch(spark) as scratch:
        schemas = scan_file_schemas(
            spark, {table_dir: ["driver_id", "trained"]}, scratch
        ).collect()
    assert {row.example.rpartition("/")[2]: row.files for row in schemas} == {
        "sound-00.parquet": 13,
        "short-1.parquet": 2,
        "typed.parquet": 1,
        "cut.parquet": 1,
    }


def test_catalog_table_validation_reports_each_kind_of_invalid_file(spark, mixed):
    spark.sql("CREATE NAMESPACE spoilt")
    columns = "driver_id bigint, trained boolean"
    spark.sql(
        f"CREATE TABLE spoilt.driver ({columns}) USING parquet LOCATION '{mixed}'"
    )
    with pytest.raises(SchemaError) as exc_info:
        tables_in_catalog(spark, ["spoilt"]).check_files(["driver"])
    spark.sql("DROP NAMESPACE spoilt CASCADE")
    assert [line.rpartition("/")[2] for line in str(exc_info.value).splitlines()] == [
        f"cut.parquet: {INVALID_PARQUET_MESSAGE}",
        "short-1.parquet and 1 more: column 'trained' is missing",
        "typed.parquet: column 'trained' is string, not boolean",
    ]


def test_validation_accepts_partition_columns(spark, tmp_path):
    ratings_df = spark.range(6).selectExpr("id AS request_id", "int(id % 3) AS rating")
    ratings_df.write.parquet(f"{tmp_path}/driverrating", partitionBy="rating")
    load_tables(spark, tmp_path).check_files(["driverrating"])
