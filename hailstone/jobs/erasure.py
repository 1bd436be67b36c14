"""Erase the rides of closed accounts from the transactional ride tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.jobs.parallel import run_in_parallel
from hailstone.operators.facts import union_by_name
from hailstone.plans.rides import STAGE_COLUMN_RENAMES
from hailstone.sources.literal import create_literal_df
from hailstone.sources.stored import CommitLog, StoredTable
from hailstone.sources.tables import RideTables, Source, load_tables


class ErasureError(RuntimeError):
    """Raised when a table cannot be modified, or would still contain an erased ride."""


def erase_closed_rides(spark: SparkSession, source: Source) -> DataFrame:
    """Erase the rides of deleted clients from every stage table and report the row counts.

    The seven ride tables in ``source`` must be transactional tables, like those the ingest job
    writes. The ride ids are committed to ``erased_rides`` alongside them before any table changes.
    Each table is then replaced atomically, once its new rows have been validated. The next run can
    therefore complete an interrupted one, even if the requests that identified the rides are gone,
    and late-arriving rows of an erased ride are removed too. A run that finds nothing to erase
    changes nothing and returns the previous report.

    The rows are no longer visible to readers, but the job does not delete any files. Erasure is
    complete once the storage owner has removed the directories listed by :func:`folders_to_purge`.
    """
    tables = load_tables(spark, source)
    stored_tables = _get_stored_tables(tables)
    base_path = tables.locate("request").location
    commit_log = CommitLog(spark, f"{base_path}/erasures")
    erasure_ids_df = _update_erasure_list(
        tables,
        stored_tables["request"],
        StoredTable(spark, f"{base_path}/erased_rides"),
    )
    match_counts = _count_matches_by_table(
        {name: table.read() for name, table in stored_tables.items()}, erasure_ids_df
    )

    last_commit = (
        commit_log.latest() if commit_log.exists() else {"steps": [], "finished": True}
    )
    steps = last_commit["steps"]
    if match_counts:
        # A step from an interrupted run was applied if its table has changed since it was logged.
        applied_steps = [
            step
            for step in steps
            if step["before"] != stored_tables[step["table"]].folders()
        ]
        steps = [] if last_commit["finished"] else applied_steps
        steps += [
            {"table": name, "before": stored_tables[name].folders(), **counts}
            for name, counts in match_counts.items()
        ]
        commit_log.commit({"steps": steps, "finished": False})

    def erase_from_table(name: str) -> None:
        def verify_erased(written_df: DataFrame) -> None:
            if _count_matches_by_table({name: written_df}, erasure_ids_df):
                raise ErasureError(f"the new copy of '{name}' holds an erased ride")

        retained_df = (
            stored_tables[name].read().join(erasure_ids_df, "request_id", "left_anti")
        )
        stored_tables[name].replace(
            retained_df, verify=verify_erased, notes=stored_tables[name].notes()
        )

    def build_report_row(name: str) -> tuple[str, int, int, int]:
        table_steps = [step for step in steps if step["table"] == name]
        erased_counts = [
            sum(step[metric] for step in table_steps) for metric in ("rows", "rides")
        ]
        return name, *erased_counts, stored_tables[name].read().count()

    run_in_parallel(spark, list(match_counts), erase_from_table)
    if match_counts or not last_commit["finished"]:
        commit_log.commit({"steps": steps, "finished": True})
    schema = (
        "table_name string, rows_erased bigint, rides_erased bigint, rows_kept bigint"
    )
    return create_literal_df(
        spark,
        run_in_parallel(spark, list(STAGE_COLUMN_RENAMES), build_report_row),
        schema,
    )


def folders_to_purge(spark: SparkSession, source: Source) -> list[str]:
    """List the ride tables' superseded and uncommitted directories, where erased rows remain."""
    stored_tables = _get_stored_tables(load_tables(spark, source))
    return [
        folder for table in stored_tables.values() for folder in table.unused_folders()
    ]


def _get_stored_tables(tables: RideTables) -> dict[str, StoredTable]:
    stored_tables = {
        n: StoredTable(tables.spark, f"{tables.locate(n).location}/{n}")
        for n in STAGE_COLUMN_RENAMES
    }
    if non_transactional := [
        name for name, table in stored_tables.items() if not table.exists()
    ]:
        raise ErasureError(
            f"not stored tables, so not to be changed: {', '.join(non_transactional)}"
        )
    return stored_tables


def _update_erasure_list(
    tables: RideTables, request_table: StoredTable, erasure_table: StoredTable
) -> DataFrame:
    """Append the ride ids of closed accounts to the erasure list and return the full list."""
    orphaned_requests_df = request_table.read().join(
        tables["client"].select("client_id"), "client_id", "left_anti"
    )
    new_ids_df = orphaned_requests_df.select("request_id").distinct()
    if erasure_table.exists():
        new_ids_df = new_ids_df.join(erasure_table.read(), "request_id", "left_anti")
    if not (erasure_table.exists() and new_ids_df.isEmpty()):
        erasure_table.append(new_ids_df)
    return erasure_table.read()


def _count_matches_by_table(
    tables: Mapping[str, DataFrame], erasure_ids_df: DataFrame
) -> dict[str, dict[str, int]]:
    """Count the matching ``rows`` and distinct ``rides`` per table, omitting tables with none."""
    matches_df = union_by_name(
        df.select(F.lit(name).alias("table"), "request_id").join(
            erasure_ids_df, "request_id", "semi"
        )
        for name, df in tables.items()
    )
    counts_df = matches_df.groupBy("table").agg(
        F.count("*"), F.count_distinct("request_id")
    )
    return {
        table: {"rows": row_count, "rides": ride_count}
        for table, row_count, ride_count in counts_df.collect()
    }
