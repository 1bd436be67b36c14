"""Scheduled job that generates the ten standard reports."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hailstone.jobs.parallel import run_in_parallel
from hailstone.operators.facts import union_by_name
from hailstone.plans.clients.activity import client_active_months, frequent_riders
from hailstone.plans.clients.spending import declining_clients, monthly_spend_comparison
from hailstone.plans.drivers.earnings import driver_year_over_year
from hailstone.plans.drivers.workload import overworked_drivers
from hailstone.plans.ratings.clients import consistent_raters, rating_reciprocity
from hailstone.plans.ratings.drivers import driver_improvement, ratings_histogram
from hailstone.plans.rides import assembled_once
from hailstone.sources.literal import create_literal_df
from hailstone.sources.scratch import new_scratch_path
from hailstone.sources.stored import StoredTable
from hailstone.sources.tables import Source, load_tables

log = logging.getLogger(__name__)

REPORTS = {
    "client_active_months": client_active_months,
    "declining_clients": declining_clients,
    "overworked_drivers": overworked_drivers,
    "driver_improvement": driver_improvement,
    "monthly_spend_comparison": monthly_spend_comparison,
    "frequent_riders": frequent_riders,
    "ratings_histogram": ratings_histogram,
    "rating_reciprocity": rating_reciprocity,
    "consistent_raters": consistent_raters,
    "driver_year_over_year": driver_year_over_year,
}


def run_all_reports(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write each of the ten standard reports to ``<output>/<report>`` and return their row counts.

    All input tables are validated before any report runs. A report is complete once it is committed
    with the fingerprint of the input files. A rerun therefore resumes an interrupted run, is a no-op
    after a successful one, and recomputes everything if the input has changed.
    """
    tables = load_tables(spark, source).open_all()
    output = output or new_scratch_path(spark, "reports")
    report_tables = {name: StoredTable(spark, f"{output}/{name}") for name in REPORTS}
    fingerprint = tables.fingerprint()
    pending = [
        name
        for name, table in report_tables.items()
        if table.notes().get("input") != fingerprint
    ]
    log.info("%d of %d reports to write to %s", len(pending), len(REPORTS), output)

    if pending:
        with assembled_once(tables) as shared_tables:

            def run_report(name: str) -> None:
                _write_report(
                    report_tables[name],
                    REPORTS[name](spark, shared_tables),
                    fingerprint,
                )
                log.info("finished %s", name)

            run_in_parallel(spark, pending, run_report)

    return union_by_name(
        _get_row_count(table).select(F.lit(name).alias("report"), "row_count")
        for name, table in report_tables.items()
    )


def _write_report(table: StoredTable, report_df: DataFrame, fingerprint: str) -> None:
    """Write a report and store its row count in the commit metadata to avoid a later scan."""
    observation = Observation()
    metadata = {"input": fingerprint}
    observed_df = report_df.observe(observation, F.count("*").alias("row_count"))
    # The count is only available after the write, and ``verify`` runs between write and commit.
    table.replace(
        observed_df, verify=lambda _: metadata.update(observation.get), notes=metadata
    )


def _get_row_count(table: StoredTable) -> DataFrame:
    """Return a report's ``row_count`` from the commit metadata, falling back to a table scan."""
    if (count := table.notes().get("row_count")) is not None:
        return create_literal_df(table.spark, [(count,)], "row_count bigint")
    return table.read().select(F.count("*").alias("row_count"))
