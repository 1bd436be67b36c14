"""Helpers for reading corpus tables and keying documents."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.llm.support.bloom import build_bloom_predicate
from hailstone.session import clone_session
from hailstone.sources.scratch import Scratch, materialize

# Composite key that identifies a document. It also defines the corpus sort order.
DOC_KEY = ["doc", "version"]

_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Text and token rows are wide, and Spark buffers them partly off-heap. These defaults keep buffers
# and intermediate tables small, and apply only where the session has no setting of its own.
_WIDE_ROW_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(4 << 20),
    "parquet.hadoop.vectored.io.enabled": "false",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder on any file system that Spark supports."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Return the column as ``text``, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the text as cleaned by :func:`sanitize_text`."""
    return docs.select("doc_id", sanitize_text())


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Return the ``DOC_KEY`` columns and the input nested as ``row`` to avoid name collisions.

    The key is never null. It sorts by ``doc_id`` with nulls last, then by a hash of the text.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc"),
        F.xxhash64("text", F.isnull("text"), F.isnull("doc_id")).alias("version"),
        F.struct("*").alias("row"),
    )


def join_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Left join :func:`wrap_with_key` rows to ``edits``, which must be unique on ``DOC_KEY``.

    The materialized edits grow with the corpus, so they are never broadcast. They are the build
    side of a shuffle hash join, which avoids sorting the texts. If a Bloom filter of the edited ids
    fits within its size limit, the documents that it rules out skip the shuffle entirely.
    """
    keyed_docs = wrap_with_key(docs)
    maybe_edited = build_bloom_predicate("doc", edits)
    if maybe_edited is None:
        return keyed_docs.join(edits.hint("shuffle_hash"), DOC_KEY, "left")
    joined = keyed_docs.where(maybe_edited).join(
        edits.hint("shuffle_hash"), DOC_KEY, "left"
    )
    return joined.unionByName(keyed_docs.where(~maybe_edited), allowMissingColumns=True)


def unwrap_documents(rows: DataFrame, **updates: Column) -> DataFrame:
    """Flatten :func:`wrap_with_key` rows into documents, adding or replacing the given columns.

    If ``text`` is updated and an ``n_chars`` column exists, it is recomputed from the new text.
    """
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    docs = rows.select(F.inline(F.array(row)))
    if "text" in updates and "n_chars" in docs.columns:
        return docs.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return docs


class Workspace(Scratch):
    """Shared scratch storage for one operator, whose steps run in an isolated Spark session.

    The caller's config is never modified, so operators can run concurrently. A step's shuffle files
    are deleted as soon as its table is written, since nothing is ever recomputed from them. Local
    disks therefore hold only one step's shuffle data at a time.
    """

    def __init__(self, spark: SparkSession):
        self._caller = spark
        self._own = clone_session(spark, _WIDE_ROW_CONF | _SHUFFLE_CLEANUP_CONF)
        super().__init__(self._own)

    def keep(self, df: DataFrame) -> DataFrame:
        return super().keep(_rebind_to_session(df, self._own))

    def result(self, df: DataFrame, purpose: str) -> DataFrame:
        """Like :meth:`keep`, but the table outlives the workspace and uses the caller's session."""
        return _rebind_to_session(
            materialize(_rebind_to_session(df, self._own), purpose), self._caller
        )


def _rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the DataFrame's plan to ``spark`` so that it runs with that session's config."""
    if df.sparkSession is spark:
        return df
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
