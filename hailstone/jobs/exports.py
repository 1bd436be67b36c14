"""Import the ten tables from a database's CSV exports."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.jobs.parallel import run_in_parallel
from hailstone.operators.facts import union_by_name
from hailstone.plans.service.quality import input_profile
from hailstone.session import clone_session
from hailstone.sources.literal import create_literal_df
from hailstone.sources.schemas import SCHEMAS
from hailstone.sources.scratch import Scratch, new_scratch_path
from hailstone.sources.stored import StoredTable
from hailstone.sources.tables import Source, load_tables
from hailstone.sources.text_exports import CsvExport

# Spark only checks a row's field count if it also parses the columns that are not selected.
_DISABLE_CSV_PRUNING_CONF = {"spark.sql.csv.parser.columnPruning.enabled": "false"}


def load_text_exports(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Load the ten tables from CSV exports, quarantine invalid input, and profile the tables.

    A file missing a declared column is rejected entirely and listed in ``<output>/rejected_files``.
    Malformed rows go to ``<output>/rejected_rows`` with their file and rejection reason. All other
    rows, including duplicates, keep their values. A rerun overwrites the tables and both reject
    lists, and ``output`` can be used as the source of any query. Returns the tables'
    ``input_profile`` with their ``rejected_files`` and ``rejected_rows`` counts.
    """
    locations = load_tables(spark, source).search_path
    names = list(SCHEMAS)
    output, csv_session = output or new_scratch_path(spark, "imported"), clone_session(
        spark, _DISABLE_CSV_PRUNING_CONF
    )
    exports = run_in_parallel(
        csv_session, names, lambda name: CsvExport(csv_session, locations, name)
    )
    exports = dict(zip(names, exports))
    bad_files = {name: export.rejected_files() for name, export in exports.items()}
    quarantine_table = StoredTable(spark, f"{output}/rejected_rows")
    with Scratch(spark) as scratch:
        parsed_dfs = run_in_parallel(
            csv_session, names, lambda name: scratch.keep(exports[name].rows())
        )
        parsed_dfs, is_valid = dict(zip(names, parsed_dfs)), F.isnull("reason")
        quarantine_table.replace(
            union_by_name(
                df.where(~is_valid).select(
                    F.lit(name).alias("table_name"), *df.columns[-3:]
                )
                for name, df in parsed_dfs.items()
            )
        )
        StoredTable(spark, f"{output}/rejected_files").replace(
            _create_bad_files_df(spark, bad_files)
        )

        def write_valid_rows(name: str) -> None:
            valid_df = parsed_dfs[name].where(is_valid).select(SCHEMAS[name].names)
            StoredTable(spark, f"{output}/{name}").replace(valid_df)

        run_in_parallel(spark, names, write_valid_rows)

    bad_row_counts = dict(
        quarantine_table.read().groupBy("table_name").count().collect()
    )
    counts = [
        (name, len(bad_files[name]), bad_row_counts.get(name, 0)) for name in names
    ]
    schema = "table_name string, rejected_files bigint, rejected_rows bigint"
    return input_profile(spark, output).join(
        create_literal_df(spark, counts, schema), "table_name"
    )


def _create_bad_files_df(
    spark: SparkSession, bad_files: dict[str, list[tuple[str, str]]]
) -> DataFrame:
    schema = pa.schema(
        dict.fromkeys(["table_name", "file", "missing_columns"], pa.string())
    )
    entries = [(name, *entry) for name, files in bad_files.items() for entry in files]
    records = [dict(zip(schema.names, entry)) for entry in entries]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
