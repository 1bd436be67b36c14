"""Temporary SQL views over the input tables and commonly used derived datasets."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hailstone.plans.drivers.trips import driver_breaks, driver_trips, short_breaks
from hailstone.plans.drivers.workload import daily_driving, long_day_windows
from hailstone.plans.places.routes import ride_endpoints
from hailstone.plans.ratings.drivers import driver_cutoffs, early_late_ratings
from hailstone.plans.rides import STAGE_COLUMN_RENAMES, assembled_once
from hailstone.sources.schemas import SCHEMAS
from hailstone.sources.scratch import materialize
from hailstone.sources.tables import Source, load_tables
from hailstone.sources.views import NamedViews

VIEWS = (
    driver_trips,
    daily_driving,
    long_day_windows,
    driver_breaks,
    short_breaks,
    ride_endpoints,
    driver_cutoffs,
    early_late_ratings,
)

_DRIVER_OVERVIEW_SQL = """
WITH entry AS (
    SELECT driver_id, 'trip' AS kind FROM {driver_trips}
    UNION ALL SELECT driver_id, 'day' FROM {daily_driving}
    UNION ALL SELECT driver_id, 'window' FROM {long_day_windows}
    UNION ALL SELECT driver_id, 'break' FROM {driver_breaks}
    UNION ALL SELECT driver_id, 'short' FROM {short_breaks}
    UNION ALL SELECT driver_id, 'routed' FROM {ride_endpoints}
    UNION ALL SELECT driver_id, 'known' FROM {driver}
),
counted AS (
    SELECT driver_id,
           count_if(kind = 'trip') AS trips,
           count_if(kind = 'day') AS driving_days,
           count_if(kind = 'window') AS long_windows,
           count_if(kind = 'break') AS breaks,
           count_if(kind = 'short') AS short_breaks,
           count_if(kind = 'routed') AS routed_rides
    FROM entry
    GROUP BY driver_id
    HAVING bool_or(kind = 'known')
)
SELECT counted.*, cutoff, early, late
FROM counted
LEFT JOIN {driver_cutoffs} USING (driver_id)
LEFT JOIN {early_late_ratings} USING (driver_id)
"""


@contextmanager
def ride_views(
    spark: SparkSession, source: Source, prefix: str | None = ""
) -> Iterator[NamedViews]:
    """Register the ten input tables and the eight ``VIEWS`` as temp views for a ``with`` block.

    Stage tables are deduplicated. Any SQL query in the session can reference the views as
    ``prefix + name``; see :class:`NamedViews`.
    """
    tables = load_tables(spark, source)
    with NamedViews(spark, prefix) as views:
        for name in SCHEMAS:
            views.publish(
                name,
                (
                    tables[name].distinct()
                    if name in STAGE_COLUMN_RENAMES
                    else tables[name]
                ),
            )
        for build_view in VIEWS:
            views.publish(build_view.__name__, build_view(spark, tables))
        yield views


def publish_ride_views(spark: SparkSession, source: Source) -> DataFrame:
    """Register the input and derived views, and use them to summarize each driver's work in SQL.

    The views are private to this call and dropped on return. The result is materialized, so it
    remains readable.
    """
    with (
        assembled_once(load_tables(spark, source)) as tables,
        ride_views(spark, tables, prefix=None) as views,
    ):
        return materialize(views.sql(_DRIVER_OVERVIEW_SQL), "driver-overview")
