"""Reports, batch jobs, streams and models for ride-hailing data, built on Apache Spark.

Every query is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is a directory
of Parquet tables, an ordered list of such directories, or a :class:`RideTables`.
"""

from hailstone.session import build_session
from hailstone.sources.tables import RideTables, load_tables, tables_in_catalog

__all__ = ["RideTables", "build_session", "load_tables", "tables_in_catalog"]
