"""Build small DataFrames from literals, such as labels or a job's run report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``. Unlike ``createDataFrame``, this starts no Python workers."""
    records = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(records.cast(f"array<struct<{schema}>>"))
    )
