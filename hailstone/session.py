"""Spark session creation and configuration."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# None of these settings affect query results.
RECOMMENDED_SETTINGS = {
    # Adaptive query execution splits the skewed partitions of a join.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Each aggregate and sort in a task allocates a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``.

    ``settings`` override the ``spark-submit`` config, which overrides ``RECOMMENDED_SETTINGS``.
    """
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        # The spark-submit config is visible only after Python connects to the JVM gateway.
        SparkContext._ensure_initialized()
    conf = SparkConf().setAll(list((settings or {}).items()))
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("hailstone").config(conf=conf).getOrCreate()


def clone_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Clone ``spark``, applying ``defaults`` to unset config keys. The original is unchanged."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in defaults.items():
        cloned_session.conf.set(key, spark.conf.get(key, value))
    return cloned_session


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the overridden values on exit."""
    current_values = {key: spark.conf.get(key, None) for key in settings}
    values_to_restore = {
        key: value for key, value in current_values.items() if value != settings[key]
    }
    try:
        for key in values_to_restore:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in values_to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
