"""Catalog tables bucketed by a join key, so that joins on that key avoid a shuffle."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

# Table comment that marks a bucketed copy as managed by hailstone and safe to replace.
_MANAGED_TABLE_MARKER = "Bucketed copy kept by hailstone"


class BucketedTablePublisher:
    """Context manager that stages new table versions in ``namespace`` and publishes them on exit.

    If the block raises, the published tables are unchanged. Each version is an external table in a
    new directory under ``folder``, so replacing a table deletes no files. An existing table that
    was not created by this class is never replaced.
    """

    def __init__(self, spark: SparkSession, namespace: str, folder: str, buckets: int):
        self._spark = spark
        self._namespace = namespace
        self._folder = folder
        self._buckets = buckets
        self._drafts: dict[str, str] = {}

    def __enter__(self) -> Self:
        location = self._folder.replace("'", r"\'")
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace} LOCATION '{location}'"
        )
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        for table, staging_table in self._drafts.items():
            self._spark.sql(
                f"DROP TABLE IF EXISTS {staging_table if exc_type else table}"
            )
            if not exc_type:
                self._spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")

    def draft(self, name: str, df: DataFrame, bucket_key: str | None) -> DataFrame:
        """Deduplicate ``df``, write it to a staging table and return that table.

        If ``bucket_key`` is set, the table is bucketed and sorted by it, with one file per bucket.
        """
        catalog = self._spark.catalog
        table = f"{self._namespace}.{name}"
        version = uuid.uuid4().hex
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).description != _MANAGED_TABLE_MARKER
        ):
            raise FileExistsError(f"table {table} exists and is not a bucketed copy")
        if bucket_key:
            repartitioned_df = df.distinct().repartition(self._buckets, bucket_key)
            writer = repartitioned_df.write.bucketBy(self._buckets, bucket_key).sortBy(
                bucket_key
            )
        else:
            writer = df.distinct().write
        staging_table = self._drafts[table] = f"{table}_{version}"
        writer.saveAsTable(
            staging_table, format="parquet", path=f"{self._folder}/{name}-{version}"
        )
        self._spark.sql(
            f"ALTER TABLE {staging_table} SET TBLPROPERTIES ('comment' = '{_MANAGED_TABLE_MARKER}')"
        )
        return self._spark.table(staging_table)
