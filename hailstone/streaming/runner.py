"""Write a stream to a transactional table with exactly-once semantics."""

import logging
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hailstone.session import session_settings
from hailstone.sources.scratch import new_scratch_path
from hailstone.sources.stored import CommitMetadata, StoredTable

log = logging.getLogger(__name__)

# State grows with the number of rides, so store it in RocksDB instead of on the executor heap.
# These are defaults; values already set on the session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config when it starts, so starts are serialized across threads.
_QUERY_START_LOCK = threading.Lock()

# Writes a micro-batch to the table in a single commit with the given commit metadata.
BatchWriter = Callable[[StoredTable, DataFrame, CommitMetadata], None]


def run_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter,
    output: str | None,
    every: str | None,
) -> DataFrame:
    """Write ``stream_df`` with ``write_batch`` and return the table at ``output`` on termination.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped;
    otherwise it stops after processing all available input. Rerunning with the same ``output`` and
    parameters resumes from the checkpoint. Each batch ID is committed with its rows, which makes
    replays idempotent.
    """
    spark = stream_df.sparkSession
    table = StoredTable(spark, output or new_scratch_path(spark, "stream"))

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = table.notes().get("batch", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint at {table.path} is older than the table"
            )
        if batch_id > last_committed_id:
            write_batch(table, batch_df, {"batch": batch_id})
            log.info("applied batch %d to %s", batch_id, table.path)
        else:
            # Spark saves the state of a replayed batch only if the batch is evaluated.
            batch_df.write.save(format="noop", mode="append")

    query = _start_query(
        stream_df, write_idempotently, f"{table.path}/checkpoint", every
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        null_cols = [
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in stream_df.dtypes
        ]
        write_batch(table, spark.range(0).select(*null_cols), {"batch": -1})
    return table.read()


def _start_query(
    stream_df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _QUERY_START_LOCK:
        settings = {
            name: spark.conf.get(name, value)
            for name, value in STATE_STORE_SETTINGS.items()
        }
        with session_settings(spark, settings):
            return writer.start()
