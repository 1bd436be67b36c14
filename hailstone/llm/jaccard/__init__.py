"""An exact Jaccard self-join over word shingles, with set-relation skipping.

Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``.
Identical sets are deduplicated first. Each remaining set is sorted by ascending corpus-wide shingle
frequency, and sets whose prefixes share a shingle are compared in tiles of bounded size (see
``skipping``). Shingles are compared by their 64-bit hashes.

Words are delimited by spaces and U+0009 to U+000D, with A to Z lowercased. A text with fewer words
than the shingle size yields one shingle containing all of them. A null or blank text has no
shingles and matches nothing. Texts are never truncated. Each row is a separate document, so
duplicate rows match each other, and rows that share an id match only if their texts do. A row with
a null id can connect other rows, but a component's id is null only if all its members' ids are.
Empty input produces empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.llm.jaccard.skipping import SkippingJoin
from hailstone.llm.support.corpus import (
    DOC_KEY,
    Workspace,
    wrap_with_key,
    unwrap_documents,
    sanitize_text,
)
from hailstone.llm.support.linking import (
    SETS_PER_BLOCK,
    SimilarityLinker,
    assign_candidate_buckets,
)
from hailstone.llm.support.ragged import RaggedArray
from hailstone.llm.support.words import distinct_sorted, hash_shingles, split_words
from hailstone.llm.support.workers import map_texts
from hailstone.operators.skew import skew_join_totals
from hailstone.sources.scratch import Scratch

# Shingles that hash below this bound form a 25% sample (``witnesses``) used to prune sets early.
_WITNESS_BOUND = -(2**62)


def similar_components(
    docs: DataFrame, words: int = 5, percent: int = 80, block_sets: int = SETS_PER_BLOCK
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id)."""
    components = _find_connected_components(docs, words, percent, block_sets)
    return components.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged. Blank documents are kept."""
    canonical_keys = (
        _find_connected_components(docs, words, percent, SETS_PER_BLOCK)
        .where("leads")
        .select(*DOC_KEY)
    )
    return unwrap_documents(
        wrap_with_key(docs)
        .dropDuplicates(DOC_KEY)
        .join(canonical_keys.distinct(), DOC_KEY, "left_semi")
    )


def find_similar_pairs(
    docs: DataFrame, words: int = 5, percent: int = 80, block_sets: int = SETS_PER_BLOCK
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

    The first DataFrame has ``set_id`` and a greater ``other_set_id``; the second has ``doc_id`` and
    ``set_id`` for each input row. A group of n near-duplicates produces about n * n / 2 pairs, so
    prefer :func:`similar_components` unless the pairs themselves are needed.
    """
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(docs, words, percent, workspace)
        doc_nodes, sets = join.rows_and_sets()
        pairs = join.linker(sets, block_sets).pairs(join.prefix_homes(sets))
        return (
            workspace.result(pairs.toDF("set_id", "other_set_id"), "links"),
            workspace.result(
                doc_nodes.select("doc_id", F.col("node").alias("set_id")), "members"
            ),
        )


def _find_connected_components(
    docs: DataFrame, words: int, percent: int, block_sets: int
) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        join = _SimilarityJoin(docs, words, percent, workspace)
        doc_nodes, sets = join.rows_and_sets()
        roots = join.linker(sets, block_sets).roots(join.prefix_homes(sets))
        doc_roots = doc_nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        canonical_docs = doc_roots.groupBy("root").agg(
            F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
        )
        components = skew_join_totals(doc_roots, canonical_docs, "root").select(
            *DOC_KEY,
            "doc_id",
            "size",
            F.col("first.doc_id").alias("component_id"),
            (F.col("first").dropFields("doc_id") == F.struct(*DOC_KEY)).alias("leads"),
        )
        return workspace.result(components, "components")


@dataclass(frozen=True)
class _SimilarityJoin:
    """Builds the candidate shingle sets for the similarity join from document texts."""

    docs: DataFrame
    words: int
    percent: int
    scratch: Scratch

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")

    def rows_and_sets(self) -> tuple[DataFrame, DataFrame]:
        """Return each row with its set id (``node``), and the frequency-sorted candidate sets."""
        summaries = self.scratch.keep(self._summaries())
        distinct_sets = self.scratch.keep(
            summaries.where(F.col("size") > 0)
            .groupBy("digest")
            .agg(
                F.min(F.struct(F.col("number").alias("node"), *DOC_KEY, "size")).alias(
                    "first"
                )
            )
            .select("digest", "first.*")
        )
        doc_nodes = summaries.join(
            distinct_sets.select("digest", "node"), "digest", "left"
        ).select(*DOC_KEY, "doc_id", "size", F.coalesce("node", "number").alias("node"))
        candidates = self.scratch.keep(self._not_ruled_out(distinct_sets, summaries))
        return doc_nodes, self.scratch.keep(
            self._rarest_first(self.scratch.keep(self._sets(candidates)))
        )

    def prefix_homes(self, sets: DataFrame) -> DataFrame:
        """Bucket sets by prefix: matching sets share a shingle in their first ``slack + 1``."""
        prefix = F.slice(
            "items", 1, self._slack() + 1 - (F.col("size") - F.size("items"))
        )
        return assign_candidate_buckets(
            sets.select(F.explode(prefix).alias("key"), "node")
        )

    def linker(self, sets: DataFrame, block_sets: int) -> SimilarityLinker:
        return SimilarityLinker(
            sets, SkippingJoin, self.percent, self.scratch, block_sets
        )

    def _slack(self) -> Column:
        """Return the maximum number of a set's shingles that a matching set may lack."""
        return F.expr(f"size * {100 - self.percent} div 100")

    def _texts(self) -> DataFrame:
        return wrap_with_key(self.docs).select(
            *DOC_KEY, "row.doc_id", sanitize_text("row.text")
        )

    def _summaries(self) -> DataFrame:
        """Return each row's set size, digest and sampled shingles.

        The row id in ``number`` is stable only once the result is materialized.
        """
        shingle_size = self.words

        def summarize(batch: pa.Array) -> Sequence:
            sets = shingle_sets(batch, shingle_size)
            digests = [xxhash.xxh3_128_digest(row) for row in sets]
            return (
                sets.lengths,
                digests,
                sets.where(sets.values < _WITNESS_BOUND).to_lists(),
            )

        schema = "size long, digest binary, witnesses array<long>"
        summaries = map_texts(self._texts(), summarize, schema)
        return summaries.withColumn("number", F.monotonically_increasing_id())

    def _not_ruled_out(
        self, distinct_sets: DataFrame, summaries: DataFrame
    ) -> DataFrame:
        """Prune the sets that provably have no match, which is most of them.

        A set cannot match if the number of shingles unique to it exceeds its slack. Counting only
        the sampled shingles gives a lower bound on that number with a quarter of the shuffle.
        """
        samples = summaries.select(F.col("number").alias("node"), "witnesses")
        unique_shingle_counts = (
            samples.join(distinct_sets.hint("shuffle_hash"), "node", "left_semi")
            .select("node", F.explode("witnesses").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.count("*").alias("sets"))
            .where(F.col("sets") == 1)
            .groupBy("node")
            .count()
        )
        sets_with_counts = distinct_sets.join(unique_shingle_counts, "node", "left")
        return sets_with_counts.where(F.coalesce("count", F.lit(0)) <= self._slack())

    def _sets(self, candidates: DataFrame) -> DataFrame:
        """Recompute the candidates' full shingle sets, which is cheaper than storing every set."""
        shingle_size = self.words
        texts = (
            self._texts()
            .dropDuplicates(DOC_KEY)
            .join(candidates, DOC_KEY)
            .select("node", "size", "text")
        )
        return map_texts(
            texts,
            lambda batch: [shingle_sets(batch, shingle_size).to_lists()],
            "items array<long>",
        )

    def _rarest_first(self, sets: DataFrame) -> DataFrame:
        """Sort each set by ascending frequency, omitting unique items, which would sort first."""
        exploded = sets.select("node", F.explode("items").alias("shingle"))
        shared_counts = exploded.groupBy("shingle").count().where(F.col("count") > 1)
        sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        return (
            skew_join_totals(exploded, shared_counts, "shingle")
            .repartition("node")
            .groupBy("node")
            .agg(sorted_shingles.alias("items"))
            .join(sets.select("node", "size"), "node")
            .where(F.col("size") - F.size("items") <= self._slack())
        )


def shingle_sets(texts: pa.Array, words: int) -> RaggedArray:
    """Return the hashes of each text's distinct shingles, in ascending order."""
    hashes = hash_shingles(split_words(texts).hashes, words, whole_if_short=True)
    return RaggedArray.of_rows([distinct_sorted(row) for row in hashes], np.int64)
