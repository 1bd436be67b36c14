"""Helpers that keep task sizes bounded regardless of input size.

Spark sizes tasks by compressed bytes, but ids and timestamps take tens of times more space in an
aggregation or a sort. The smaller size limits are set on a cloned session, so the caller's session
is unchanged. Unlike a ``repartition``, this lets duplicate rows be combined before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from hailstone.operators.skew import estimated_bytes, get_shuffle_partitions
from hailstone.session import clone_session
from hailstone.sources.tables import RideTables

TASK_BYTES = 16 << 20

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# Approximate ratio of a row's shuffle size to its Parquet size.
_SHUFFLE_GROWTH_FACTOR = 2

# Spark estimates a join's size as the product of its inputs, so cap estimate-based partition counts.
_MAX_PARTITIONS = 2000


def create_small_task_session(
    spark: SparkSession, input_bytes: int = 0, fan_out: int = 1
) -> SparkSession:
    """Clone ``spark``, limiting scan and shuffle partitions to about ``TASK_BYTES`` each.

    The initial shuffle partition count is raised to suit ``input_bytes`` if the session's is too
    low, and adaptive query execution (AQE) coalesces the small partitions. When each input row
    expands into ``fan_out`` rows, the size limit is divided by that factor.
    """
    task_bytes = TASK_BYTES // fan_out
    num_partitions = min(
        _SHUFFLE_GROWTH_FACTOR * input_bytes // task_bytes, _MAX_PARTITIONS
    )
    needs_more_partitions = num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    session = clone_session(
        spark,
        (
            {_INITIAL_PARTITIONS_SETTING: str(num_partitions)}
            if needs_more_partitions
            else {}
        ),
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for setting in _TASK_SIZE_SETTINGS:
        session.conf.set(setting, min(parse_bytes(spark.conf.get(setting)), task_bytes))
    return session


def estimate_task_count(df: DataFrame, fan_out: int = 1) -> int:
    """Estimate the number of tasks needed when each row of ``df`` expands into ``fan_out`` rows.

    The result is never less than the session's shuffle partition count.
    """
    estimated_tasks = (
        _SHUFFLE_GROWTH_FACTOR * fan_out * (estimated_bytes(df) or 0) // TASK_BYTES
    )
    return max(min(estimated_tasks, _MAX_PARTITIONS), get_shuffle_partitions(df))


def with_small_task_session(
    tables: RideTables, *table_names: str, fan_out: int = 1
) -> RideTables:
    """Bind ``tables`` to a :func:`create_small_task_session` session sized for ``table_names``."""
    input_bytes = sum(
        estimated_bytes(tables[name]) or 0 for name in table_names if name in tables
    )
    return tables.in_session(
        create_small_task_session(tables.spark, input_bytes, fan_out)
    )
