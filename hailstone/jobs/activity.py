"""Small scheduled job that refreshes a client activity report and a streaming table."""

from pyspark.sql import DataFrame, SparkSession

from hailstone.plans.clients.activity import client_active_months
from hailstone.sources.literal import create_literal_df
from hailstone.sources.scratch import new_scratch_path
from hailstone.sources.stored import StoredTable
from hailstone.sources.tables import Source, load_tables
from hailstone.streaming.totals import stream_hourly_requests

TABLES = ("client", "request", "dropoff")


def refresh_activity(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write client active months and hourly requests, and summarize the inputs and outputs.

    Only ``client``, ``request`` and ``dropoff`` are required, in directories or catalog namespaces.
    A rerun with the same ``output`` rebuilds the report only if its input has changed, and resumes
    the stream. ``found_in`` is the location of each input table, and is null for the two outputs.
    """
    tables = load_tables(spark, source)
    locations = {name: tables.locate(name).location for name in TABLES}
    output = output or new_scratch_path(spark, "activity")
    report_table = StoredTable(spark, f"{output}/client_active_months")
    metadata = {"input": tables.fingerprint(TABLES)}
    if report_table.notes() != metadata:
        report_table.replace(client_active_months(spark, tables), notes=metadata)
    hourly_df = stream_hourly_requests(
        spark, tables, output=f"{output}/stream_hourly_requests"
    )
    dfs = {name: tables[name] for name in TABLES}
    dfs |= {
        "client_active_months": report_table.read(),
        "stream_hourly_requests": hourly_df,
    }
    summary = [(name, locations.get(name), df.count()) for name, df in dfs.items()]
    return create_literal_df(
        spark, summary, "name string, found_in string, row_count bigint"
    )
