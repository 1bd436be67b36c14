"""Prepare labelled documents for training the classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.llm.support.corpus import select_texts
from hailstone.operators.skew import skew_join_totals


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``text`` and ``label`` of each labelled document, deduplicated.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1, labels with a
    null id, and conflicting labels are ignored.
    """
    labelled = skew_join_totals(
        select_texts(docs), _filter_valid_labels(labels), "doc_id"
    )
    return labelled.withColumn("version", F.xxhash64("text")).dropDuplicates(
        ["doc_id", "version"]
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated :func:`join_labels` rows in hash order until either limit is reached."""
    key_cols = ["doc_id", "version"]
    versioned_texts = select_texts(docs).withColumn("version", F.xxhash64("text"))
    sizes = versioned_texts.select(
        *key_cols, F.octet_length("text").alias("bytes")
    ).distinct()
    sort_keys = [F.xxhash64(*key_cols), *key_cols]
    sampled = (
        sizes.where(F.col("bytes") <= max_bytes)
        .join(_filter_valid_labels(labels), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn("so_far", F.sum("bytes").over(Window.orderBy(*sort_keys)))
        .where(F.col("so_far") <= max_bytes)
    )
    return versioned_texts.join(
        F.broadcast(sampled.select(*key_cols, "label")), key_cols
    ).dropDuplicates(key_cols)


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    label = F.col("label").cast("int")
    return (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .dropna()
    )
