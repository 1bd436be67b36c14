"""Register DataFrames as temporary SQL views scoped to a ``with`` block."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession


class NamedViews:
    """Context manager that drops its temporary views on exit, even after an exception.

    Queries refer to a view as ``{name}``; it is registered in the session as ``prefix + name``.
    The default prefix is unique, so other views in the session are never affected. With a custom
    prefix, a name collision raises an error. Query results remain readable after the block exits.
    """

    def __init__(self, spark: SparkSession, prefix: str | None = None):
        self._spark = spark
        self._prefix = f"rides_{uuid.uuid4().hex}_" if prefix is None else prefix
        self._published: dict[str, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._published:
            _, view_name = self._published.popitem()
            self._spark.catalog.dropTempView(view_name)

    def publish(self, name: str, df_or_query: DataFrame | str) -> None:
        """Register a DataFrame, or a SQL query over previously registered views, as a view."""
        df = self.sql(df_or_query) if isinstance(df_or_query, str) else df_or_query
        df.createTempView(self._prefix + name)
        self._published[name] = self._prefix + name

    def sql(self, text: str) -> DataFrame:
        """Run a SQL query against the registered views."""
        return self._spark.sql(text.format_map(self._published))
