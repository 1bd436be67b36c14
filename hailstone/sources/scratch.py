"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from contextlib import AbstractContextManager, ExitStack, nullcontext
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from hailstone.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting a default if none is configured."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        sc.setCheckpointDir(_default_scratch_dir(spark))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def _default_scratch_dir(spark: SparkSession) -> str:
    """Return a temp directory in local mode, or a path in the warehouse if it is on shared storage."""
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix="hailstone-")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if urlsplit(warehouse_dir).scheme in ("", "file"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"{warehouse_dir}/_checkpoints"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the application's scratch directory in shared storage."""
    return f"{_application_scratch_path(spark)}/{purpose}-{uuid.uuid4().hex}"


def application_scratch_dir(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that cleans up the application's intermediate tables.

    The scratch directory is created on entry and deleted on exit, so results must be read or saved
    inside the block. A directory that already exists is left in place.
    """
    folder = SharedPath(spark, _application_scratch_path(spark))
    return nullcontext() if folder.exists() else folder.as_temporary_folder()


def _application_scratch_path(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/hailstone-{spark.sparkContext.applicationId}"


def materialize(
    df: DataFrame, purpose: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    The copy survives executor loss and truncates the lineage. It also gives Spark accurate size
    statistics, so it is broadcast in a join only if it is under the broadcast threshold. The result
    is bound to the ``reader`` session, which defaults to the session of ``df``.
    """
    return _write_and_reload(
        new_scratch_path(df.sparkSession, purpose), df, reader or df.sparkSession
    )


class Scratch:
    """Context manager for materialized DataFrames that are needed only inside a ``with`` block.

    Each block gets its own directory, and only that directory is deleted on exit.
    The returned DataFrames are bound to the ``spark`` session.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._cleanup = ExitStack()

    def __enter__(self) -> Self:
        self._cleanup.enter_context(
            SharedPath(self._spark, self._folder).as_temporary_folder()
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    def keep(self, df: DataFrame, **options: int | str) -> DataFrame:
        """Like :func:`materialize`, but scoped to the block. ``options`` are passed to the writer."""
        return _write_and_reload(
            f"{self._folder}/{uuid.uuid4().hex}", df, self._spark, **options
        )


def _write_and_reload(
    folder: str, df: DataFrame, reader: SparkSession, **options: object
) -> DataFrame:
    df.write.options(**options).parquet(folder)
    return reader.read.schema(df.schema).parquet(folder)
