"""Document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the bag level. Passages are encoded and pooled
with gated attention, and the pooled encoding is scored. The method is from Ilse et al.,
"Attention-based Deep Multiple Instance Learning" (ICML 2018).

Rows are scored independently using all their passages, so null ids and duplicate rows each get
their own score. Null or blank text is treated as one empty passage. A model trained without labels
scores every document 0.5.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hailstone.llm.quality.attention import GatedAttention
from hailstone.llm.quality.passages import NUM_FEATURES, passage_features
from hailstone.llm.support.corpus import select_texts
from hailstone.llm.support.labels import sample_labelled_texts
from hailstone.llm.support.ragged import RaggedArray
from hailstone.llm.support.weights import load_weights, save_weights
from hailstone.llm.support.workers import map_texts


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier with roughly 10,000 parameters."""

    network: GatedAttention

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a quality ``score`` from 0 to 1, where higher is better.

        ``attention`` holds the per-passage weights, which show which passages drive the score.
        """

        def score_batch(batch: pa.Array) -> Sequence:
            bags = passage_features(batch)
            result = self.network.forward(bags)
            return result.scores, RaggedArray(result.attention, bags.offsets).to_lists()

        return map_texts(
            select_texts(docs), score_batch, "score double, attention array<float>"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file so that later documents can be scored consistently."""
        save_weights(spark, path, self.network.weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        network = GatedAttention(NUM_FEATURES)
        network.weights = load_weights(spark, path)
        return cls(network)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 32 << 20,
    steps: int = 800,
) -> QualityModel:
    """Train on the documents that have a ``label`` in ``labels``, where 1 means high quality.

    Executors extract features from a random sample of at most ``max_documents`` whole documents and
    ``max_bytes`` of text. The network is then trained on the driver for ``steps`` mini-batches.
    """

    def extract_features(batch: pa.Array) -> Sequence:
        bags = passage_features(batch)
        return [
            RaggedArray(
                bags.values.astype(np.float16).ravel(), bags.offsets * NUM_FEATURES
            ).to_binary()
        ]

    sample = sample_labelled_texts(docs, labels, max_documents, max_bytes)
    rows = map_texts(sample, extract_features, "features binary").collect()
    rows.sort(key=lambda row: (row.doc_id, row.version))
    bags = [
        np.frombuffer(row.features, np.float16).reshape(-1, NUM_FEATURES)
        for row in rows
    ]
    network = GatedAttention(NUM_FEATURES)
    network.fit(bags, np.array([row.label for row in rows]), steps)
    return QualityModel(network)
