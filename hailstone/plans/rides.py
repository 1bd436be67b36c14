"""Join the stage tables into one row per ride. Nearly every query starts here.

The definition of a ride varies by report: one requires a drop-off, another only a bill. Each query
therefore declares its required stages and columns, and only the corresponding tables are read.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.functions.geo import great_circle_miles
from hailstone.operators.facts import merge_facts
from hailstone.operators.skew import fits_broadcast
from hailstone.sources.clustering import cluster_by_range
from hailstone.sources.schemas import SCHEMAS
from hailstone.sources.scratch import Scratch
from hailstone.sources.stored import StoredTable
from hailstone.sources.tables import RideTables

# Stage tables in lifecycle order, each with its column renames for the ride schema.
STAGE_COLUMN_RENAMES = {
    "request": {"datetime": "requested_at"},
    "dispatch": {},
    "pickup": {"datetime": "pickup_ts"},
    "dropoff": {"datetime": "dropoff_ts"},
    "billed": {},
    "driverrating": {"rating": "driver_rating"},
    "clientrating": {"rating": "client_rating"},
}

# Ride status for each stage after the request, in lifecycle order.
STATUS_BY_STAGE = {
    "dispatch": "dispatched",
    "pickup": "picked_up",
    "dropoff": "completed",
    "billed": "billed",
}

REQUESTED_STAGES = ("request",)
COMPLETED_STAGES = ("request", "dropoff")
DRIVEN_STAGES = ("request", "dispatch", "dropoff")
TIMED_STAGES = ("dispatch", "pickup", "dropoff")

_STAGE_BY_COLUMN = {
    renames.get(column, column): stage
    for stage, renames in STAGE_COLUMN_RENAMES.items()
    for column in [*SCHEMAS[stage].names[1:], f"has_{stage}"]
}


def get_column_stage(column: str) -> str:
    """Return the name of the stage table that provides a ride column."""
    return _STAGE_BY_COLUMN[column]


def read_stage(tables: RideTables, stage: str) -> DataFrame:
    """Return a stage table's raw rows, including duplicates, with ride schema column names."""
    return (
        tables[stage].withColumnsRenamed(STAGE_COLUMN_RENAMES[stage])
        if STAGE_COLUMN_RENAMES[stage]
        else tables[stage]
    )


def rides(
    tables: RideTables,
    *columns: str,
    having: Collection[str] = (),
    requested: Column | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``request_id`` and ``columns``, one row per ride present in every ``having`` stage.

    Columns from stages the ride did not reach are null, and ``has_<stage>`` flags whether it did.
    If ``having`` is empty, every id in any of the stages that provide ``columns`` is included.

    ``requested`` is a predicate on ``requested_at``. ``prepare`` is a row-wise transform that may
    further filter the requests or add columns. Both are applied before the shuffle.
    """
    if (prepare or requested is not None) and "request" not in having:
        raise ValueError(
            "rides can be narrowed by their request only if they must have one"
        )

    def filter_and_prepare(requests_df: DataFrame) -> DataFrame:
        requests_df = requests_df if requested is None else requests_df.where(requested)
        return prepare(requests_df) if prepare else requests_df

    columns_by_stage = _columns_by_stage(columns, having)
    if tables.assembled_rides is not None:
        stage_filter = (" AND " if having else " OR ").join(
            f"has_{stage}" for stage in having or columns_by_stage
        )
        return filter_and_prepare(tables.assembled_rides.where(stage_filter)).select(
            "request_id", *columns
        )

    id_filter = (
        None
        if requested is None
        else _in_id_range(read_stage(tables, "request").where(requested))
    )
    stage_dfs = {}
    for stage, stage_columns in columns_by_stage.items():
        df = read_stage(tables, stage)
        if stage == "request":
            df = filter_and_prepare(df)
        elif id_filter is not None:
            df = df.where(id_filter)
        stage_dfs[stage] = df.selectExpr("request_id", *stage_columns)
    return _join_stages(stage_dfs, having).selectExpr("request_id", *columns)


def _columns_by_stage(
    columns: Collection[str], having: Collection[str]
) -> dict[str, list[str]]:
    """Map each stage to read to its selected columns. Unknown columns come from ``prepare``."""
    columns_by_stage: dict[str, list[str]] = {stage: [] for stage in having}
    for column in columns:
        stage = _STAGE_BY_COLUMN.get(column, "request")
        stage_columns = columns_by_stage.setdefault(stage, [])
        if column != f"has_{stage}":
            stage_columns.append(column)
    return columns_by_stage


def _in_id_range(requests_df: DataFrame) -> Column:
    """Return a predicate for ``request_id`` being between the min and max ids in ``requests_df``.

    Ids tend to increase over time, so this prunes most rides of other periods from the scan and
    shuffle of the later stages. If they do not, the filter is ineffective but still correct.
    """
    min_id, max_id = requests_df.agg(F.min("request_id"), F.max("request_id")).first()
    return F.col("request_id").between(min_id, max_id)


def _join_stages(stage_dfs: dict[str, DataFrame], having: Collection[str]) -> DataFrame:
    """Merge the stages, joining the requests separately if they have string columns.

    Hash aggregate buffers cannot hold strings, so Spark would fall back to sorting the rows of all
    stages. Both sides of the join are already partitioned by ``request_id``, so it adds no shuffle.
    """
    other_dfs = {stage: df for stage, df in stage_dfs.items() if stage != "request"}
    if not (
        other_dfs
        and "request" in stage_dfs
        and "string" in dict(stage_dfs["request"].dtypes).values()
    ):
        return merge_facts(stage_dfs, "request_id", having)
    required_stages = [stage for stage in having if stage != "request"]
    if "request" in having:
        how = "inner" if required_stages else "left"
    else:
        how = "right" if required_stages else "full"
    requests_df = merge_facts({"request": stage_dfs["request"]}, "request_id")
    joined_df = requests_df.join(
        merge_facts(other_dfs, "request_id", required_stages), "request_id", how
    )
    return joined_df.fillna(False, [f"has_{stage}" for stage in stage_dfs])


@contextmanager
def assembled_once(tables: RideTables) -> Iterator[RideTables]:
    """Yield ``tables`` with all seven stages joined and temporarily materialized in shared storage.

    Queries on the yielded tables read the columns they need from the materialized join, so a batch
    of queries shuffles on ``request_id`` once rather than once per query.
    """
    with Scratch(tables.spark) as scratch:
        yield tables.with_assembled_rides(scratch.keep(_join_all_stages(tables)))


def materialize_rides_at(tables: RideTables, path: str) -> RideTables:
    """Like :func:`assembled_once`, but persist the joined rides at ``path`` for later runs.

    The table is rebuilt only when an input file changes. Until then, no query shuffles on
    ``request_id``.
    """
    rides_table = StoredTable(tables.spark, path)
    metadata = {"input": tables.fingerprint()}
    if rides_table.notes() != metadata:
        rides_table.replace(
            cluster_by_range(_join_all_stages(tables), ["request_id"]), notes=metadata
        )
    return tables.with_assembled_rides(rides_table.read())


def _join_all_stages(tables: RideTables) -> DataFrame:
    return _join_stages(
        {stage: read_stage(tables, stage) for stage in STAGE_COLUMN_RENAMES}, having=()
    )


def latest_status(last_stage: str) -> Column:
    """Derive a ride's ``status`` from the latest stage it reached, up to ``last_stage``."""
    status = F.lit("requested")
    for stage, label in STATUS_BY_STAGE.items():
        status = F.when(F.col(f"has_{stage}"), label).otherwise(status)
        if stage == last_stage:
            break
    return status.alias("status")


def with_locations(
    requests_df: DataFrame, tables: RideTables, how: str = "inner"
) -> DataFrame:
    """Add ``source_location`` and ``destination_location``, matching place names exactly.

    Rows with an unknown place are dropped unless ``how`` is ``"left"``.
    """
    for endpoint in ("source", "destination"):
        places_df = tables["place"].toDF(endpoint, f"{endpoint}_location")
        requests_df = requests_df.join(places_df, endpoint, how)
    return requests_df


def with_miles(
    requests_df: DataFrame, tables: RideTables, how: str = "inner"
) -> DataFrame:
    """Add the great-circle ``miles`` from source to destination, null if coordinates are missing."""
    miles = great_circle_miles("source_location", "destination_location")
    return with_locations(requests_df, tables, how).select(
        *requests_df.columns, miles.alias("miles")
    )


def rides_with_miles(
    tables: RideTables,
    *columns: str,
    having: Collection[str],
    requested: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`rides`, with a ``miles`` column added by :func:`with_miles`.

    The distance is computed before joining the other stages, so one number is shuffled instead of
    two place names. If the place table is too large to broadcast, the lookups also shuffle the
    requests, so they are deduplicated first.
    """
    should_deduplicate = tables.assembled_rides is None and not fits_broadcast(
        tables["place"]
    )

    def add_miles(requests_df: DataFrame) -> DataFrame:
        return with_miles(
            requests_df.distinct() if should_deduplicate else requests_df, tables, how
        )

    return rides(
        tables, *columns, "miles", having=having, requested=requested, prepare=add_miles
    )
