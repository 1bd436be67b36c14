"""Transactional tables backed by Parquet directories and a commit log.

Each write goes to a new directory and becomes visible only once its commit record exists, so an
interrupted job leaves the previous version readable. Nothing is overwritten or deleted. Each table
supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hailstone.sources.clustering import (
    DAY_COLUMN,
    cluster_by_range,
    with_day,
    build_bounds_filter,
)
from hailstone.sources.files import SharedPath

# Tiered compaction: this many directories in one tier are merged into one in the next tier. This
# keeps both read and write amplification logarithmic in the number of batches.
FOLDERS_PER_TIER = 8

CommitMetadata = Mapping[str, Any]


class CommitLog:
    """A directory of sequentially numbered JSON commit records. The latest is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.folder = SharedPath(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return self._record(0).exists()

    def latest(self) -> dict[str, Any]:
        num_commits = self._length()
        if not num_commits:
            raise FileNotFoundError(f"nothing is stored at {self._path}")
        return json.loads(self._record(num_commits - 1).read_text())

    def commit(self, record: Mapping[str, Any]) -> None:
        self._record(self._length()).create_text(json.dumps(record, indent=1))

    def _record(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self._path}/_commits/{version:010}.json")

    def _length(self) -> int:
        """Count commits by binary search, since a long-running stream leaves too many to list."""
        upper_bound = 1
        while self._record(upper_bound - 1).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._record(n).exists(),
        )


class StoredTable:
    """A table with atomic replace, append and upsert operations.

    Every write accepts ``notes``, metadata that is committed together with the rows. Jobs use it to
    detect batches that they have already applied.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._log = CommitLog(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._log.exists()

    def begun(self) -> bool:
        """Return whether the path is a transactional table, even if no write has been committed."""
        return self._log.folder.exists()

    def notes(self) -> CommitMetadata:
        """Return the latest commit's metadata, or an empty mapping if there are no commits."""
        return self._log.latest()["notes"] if self.exists() else {}

    def folders(self) -> list[str]:
        """Return the Parquet directories referenced by the latest commit."""
        return [self._folder(part) for part in self._log.latest()["parts"]]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted directories, safe to delete while no job is running."""
        names = SharedPath(self.spark, self.path).names()
        data_folders = {
            f"{self.path}/{name}" for name in names if name.startswith("rows-")
        }
        return sorted(data_folders.difference(self.folders()))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``only`` holds the keys to look up. Other rows are filtered out before any shuffle, and
        if the table is clustered by its key, only the matching key range is scanned.
        """
        commit = self._log.latest()
        schema = StructType.fromJson(commit["schema"])
        df = self._read_parts(commit["parts"], schema, commit["key"], only)
        return df.where("_live").drop("_live", DAY_COLUMN) if commit["key"] else df

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Replace the table's contents with ``df``, unless ``verify`` raises on the written data."""
        part = self._write_part(df, 0, partition_by)
        if verify:
            verify(self._read_parts([part], df.schema))
        self._commit([part], df.schema, (), notes)

    def append(self, df: DataFrame, *, notes: CommitMetadata | None = None) -> None:
        """Append ``df`` to the table."""
        self._add(df, (), notes)

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        *,
        keep: str | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert ``df`` by ``key_columns`` without rewriting the rest of the table.

        ``keep`` names a boolean column that is excluded from the table. A row where it is false or
        null is a tombstone that deletes its key.
        """
        df = with_day(df, key_columns[0])
        if keep:
            self._add(df.withColumnRenamed(keep, "_live"), key_columns, notes)
        else:
            self._add(df.withColumn("_live", F.lit(True)), key_columns, notes)

    def _add(
        self, df: DataFrame, key_columns: Sequence[str], notes: CommitMetadata | None
    ) -> None:
        def append_part(
            older_parts: list[dict], part_df: DataFrame, tier: int
        ) -> list[dict]:
            can_drop_tombstones = key_columns and not older_parts
            part_df = part_df.where("_live") if can_drop_tombstones else part_df
            return [*older_parts, self._write_part(part_df, tier)]

        parts = append_part(self._log.latest()["parts"] if self.exists() else [], df, 0)
        while len(parts) >= FOLDERS_PER_TIER:
            older_parts, recent_parts = (
                parts[:-FOLDERS_PER_TIER],
                parts[-FOLDERS_PER_TIER:],
            )
            tier = recent_parts[0]["tier"]
            if tier != recent_parts[-1]["tier"]:
                break
            merged_df = self._read_parts(recent_parts, df.schema, key_columns)
            parts = append_part(
                older_parts,
                cluster_by_range(merged_df, key_columns) if key_columns else merged_df,
                tier + 1,
            )
        self._commit(parts, df.schema, key_columns, notes)

    def _read_parts(
        self,
        parts: list[dict],
        schema: StructType,
        key_columns: Sequence[str] = (),
        only: DataFrame | None = None,
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        part_dfs = (
            reader.parquet(self._folder(part)).withColumn("_part", F.lit(index))
            for index, part in enumerate(parts)
        )
        df = reduce(DataFrame.union, part_dfs)
        if only is not None:
            filter_keys_df = (
                with_day(only, key_columns[0]) if DAY_COLUMN in df.columns else only
            )
            df = df.where(build_bounds_filter(filter_keys_df))
            lookup_df = only.toDF(*[f"_wanted_{name}" for name in only.columns])
            join_conditions = [
                F.col(name).eqNullSafe(F.col(f"_wanted_{name}"))
                for name in only.columns
            ]
            df = df.join(lookup_df, join_conditions, "left_semi")
        if key_columns and len(parts) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*key_columns).orderBy(F.desc("_part"))
            )
            df = df.withColumn("_age", recency_rank).where(F.col("_age") == 1)
        return df.select(*schema.names)

    def _write_part(
        self, df: DataFrame, tier: int, partition_by: Sequence[str] = ()
    ) -> dict:
        self._log.folder.make_folder()
        part = {"folder": f"rows-{uuid.uuid4().hex}", "tier": tier}
        df.write.parquet(self._folder(part), partitionBy=list(partition_by) or None)
        return part

    def _folder(self, part: dict) -> str:
        return f"{self.path}/{part['folder']}"

    def _commit(
        self,
        parts: list[dict],
        schema: StructType,
        key_columns: Sequence[str],
        notes: CommitMetadata | None,
    ) -> None:
        self._log.commit(
            {
                "parts": parts,
                "key": list(key_columns),
                "notes": notes or {},
                "schema": schema.jsonValue(),
            }
        )
