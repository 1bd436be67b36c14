"""A toxicity classifier over character n-grams that are scaled by naive Bayes log-count ratios.

The method is from Wang and Manning, "Baselines and Bigrams" (ACL 2012). A document's feature for an
n-gram is that n-gram's log-count ratio if the document contains it, and zero otherwise. A logistic
regression on those features gives the score. The n-grams are counted on Spark over all labelled
documents. Feature selection and weight fitting use a sample with configurable size limits.

Every row is scored independently on its full text, so null ids and duplicate rows each get their
own score. A null or empty text scores the same as one with no selected n-grams. If there is no
training signal, every score is the smoothed fraction of toxic labels, or 0.5 without any labels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.llm.support.corpus import Workspace, select_texts
from hailstone.llm.support.labels import sample_labelled_texts, join_labels
from hailstone.llm.support.logistic import fit_logistic, sigmoid
from hailstone.llm.support.ragged import RaggedArray
from hailstone.llm.support.weights import load_weights, save_weights
from hailstone.llm.support.words import distinct_sorted
from hailstone.llm.support.workers import map_batches, map_texts, slice_text_batches

SHORTEST_GRAM, LONGEST_GRAM = 3, 7

_BUCKET_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hashed n-grams (``grams``), with their log-count ``ratios`` and ``weights``."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1, higher for toxic text."""
        return map_texts(
            select_texts(docs), lambda batch: [self._scores(batch)], "score double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file, so that later documents can be scored consistently."""
        save_weights(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        arrays = load_weights(spark, path)
        return cls(**arrays | {"intercept": float(arrays["intercept"])})

    def features(self, batch: pa.Array) -> RaggedArray:
        """Return the sorted indices into ``grams`` of the n-grams present in each text."""
        indices_by_text = (
            self._places.take(hash_ngrams(text)) for text in batch.to_pylist()
        )
        return RaggedArray.of_rows(
            [distinct_sorted(indices[indices >= 0]) for indices in indices_by_text],
            np.int32,
        )

    def _scores(self, batch: pa.Array) -> np.ndarray:
        features = self.features(batch)
        contributions = (self.ratios * self.weights)[features.values]
        return sigmoid(
            self.intercept + np.bincount(features.owners, contributions, len(features))
        )

    @cached_property
    def _places(self) -> np.ndarray:
        bucket_to_index = np.full(1 << _BUCKET_BITS, -1, np.int32)
        bucket_to_index[self.grams] = np.arange(len(self.grams))
        return bucket_to_index


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    min_evidence: float = 15.0,
    penalty: float = 8.0,
    max_documents: int = 16_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train on the documents that have a ``label`` in ``labels``, where 1 means toxic.

    The log-count ratios use all labelled documents. The regression is fitted on a random sample of
    at most ``max_documents`` whole texts and ``max_bytes``, and ``penalty`` is the L2 regularization
    strength relative to the summed loss. An n-gram is selected as a feature if its G statistic
    against the sample's labels reaches ``min_evidence``, which about one in ten thousand does by
    chance. Without this test, noise n-grams in a long text would outweigh its few informative ones.
    """
    with Workspace(docs.sparkSession) as scratch:
        examples_df = scratch.keep(join_labels(docs, labels).select("label", "text"))
        ratios_df = _with_log_count_ratios(
            scratch.keep(_document_frequencies(examples_df))
        ).select("gram", "ratio")
        sample_df = scratch.keep(
            sample_labelled_texts(docs, labels, max_documents, max_bytes)
        )
        g_statistic = _g_statistic(*_count_classes(sample_df))
        significant_df = _document_frequencies(sample_df).where(
            g_statistic >= min_evidence
        )
        selected_ngrams = (
            ratios_df.join(significant_df, "gram", "left_semi")
            .toArrow()
            .sort_by("gram")
        )
        num_clean, num_toxic = _count_classes(examples_df)
        prior_log_odds = float(np.log((num_toxic + 1) / (num_clean + 1)))
        model = ToxicityModel(
            selected_ngrams["gram"].to_numpy(),
            selected_ngrams["ratio"].to_numpy(),
            np.zeros(len(selected_ngrams)),
            prior_log_odds,
        )
        return (
            _fit_weights(model, sample_df, penalty) if len(selected_ngrams) else model
        )


def hash_ngrams(text: str) -> np.ndarray:
    """Return the hash bucket of every character n-gram in the lowercased, space-padded text."""
    code_points = np.maximum(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4"), 0x20
    )
    hashes = code_points * _HASH_MULTIPLIER
    ngram_hashes = []
    for n in range(2, LONGEST_GRAM + 1):
        hashes = (hashes[:-1] + code_points[n - 1 :]) * _HASH_MULTIPLIER
        if n >= SHORTEST_GRAM:
            ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) >> 32 - _BUCKET_BITS


def _count_classes(examples_df: DataFrame) -> tuple[int, int]:
    class_counts = dict(examples_df.groupBy("label").count().collect())
    return class_counts.get(0, 0), class_counts.get(1, 0)


def _document_frequencies(examples_df: DataFrame) -> DataFrame:
    """Count ``clean`` and ``toxic`` documents per ``gram``, pre-aggregating within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = np.zeros((2, 1 << _BUCKET_BITS), np.uint32)
        for batch in slice_text_batches(batches):
            for label, text in zip(
                batch["label"].to_pylist(), batch["text"].to_pylist()
            ):
                # NumPy increments a repeated index only once, so n-grams count once per document.
                counts[label][hash_ngrams(text)] += 1
        for buckets in np.array_split(np.flatnonzero(counts[0] | counts[1]), 16):
            yield buckets, *counts[:, buckets]

    partial_counts_df = map_batches(
        examples_df, count_partition, "gram int, clean long, toxic long"
    )
    return partial_counts_df.groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _with_log_count_ratios(counts_df: DataFrame) -> DataFrame:
    """Add ``ratio``: the log of an n-gram's smoothed toxic frequency over its clean frequency."""
    clean = F.col("clean") + 1
    toxic = F.col("toxic") + 1
    normalizer = counts_df.agg(F.sum(clean) / F.sum(toxic)).scalar()
    return counts_df.withColumn("ratio", F.log(toxic / clean * normalizer))


def _g_statistic(total_clean: int, total_toxic: int) -> Column:
    """Return the G statistic: twice the label log-likelihood gained by conditioning on an n-gram."""

    def x_log_x(count: Column) -> Column:
        return F.when(count > 0, count * F.log(count)).otherwise(0.0)

    def log_likelihood(clean: Column, toxic: Column) -> Column:
        return x_log_x(clean) + x_log_x(toxic) - x_log_x(clean + toxic)

    clean, toxic = F.col("clean"), F.col("toxic")
    conditional_log_likelihood = log_likelihood(clean, toxic) + log_likelihood(
        total_clean - clean, total_toxic - toxic
    )
    return 2 * (
        conditional_log_likelihood
        - log_likelihood(F.lit(total_clean), F.lit(total_toxic))
    )


def _fit_weights(
    model: ToxicityModel, sample_df: DataFrame, penalty: float
) -> ToxicityModel:
    """Fit the weights on the sample, or return the model unchanged if either class is missing."""
    index_dtype = np.min_scalar_type(len(model.grams) - 1)

    def extract_features(batch: pa.Array) -> Sequence:
        indices = model.features(batch)
        return [
            RaggedArray(indices.values.astype(index_dtype), indices.offsets).to_binary()
        ]

    rows = map_texts(sample_df, extract_features, "features binary").collect()
    rows.sort(key=lambda row: (row.doc_id, row.version))
    labels = np.array([row.label for row in rows])
    if len(set(labels)) < 2:
        return model
    features = [np.frombuffer(row.features, index_dtype) for row in rows]
    weights, intercept = fit_logistic(features, labels, model.ratios, penalty)
    return replace(model, weights=weights, intercept=intercept)
