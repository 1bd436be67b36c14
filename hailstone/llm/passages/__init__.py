"""Deduplicate passages across documents, keeping the occurrence in the earliest document.

Paragraphs, delimited by line feeds, are matched with MinHash LSH. The bands are tuned for high
recall, candidate pairs are verified by the exact Jaccard similarity of their shingles, and verified
pairs are grouped into connected components. The earliest document in a component keeps its
paragraph, which is removed from all the others.

LSH cannot detect a passage copied into the middle of an otherwise different paragraph. These
duplicate substrings, called insets, are matched exactly using winnowed fingerprints: any run of
``inset_words`` words that also appears in an earlier document is removed.

Words are compared after ASCII lowercasing, and text is compared by 64-bit hash. Duplicates within a
single document are kept. Texts are never truncated, and those with nothing to remove, including
null and empty ones, are returned unchanged. Rows with the same id and text count as one document
and get the same result. Rows that share only an id are ordered by text hash, and null ids sort
last. Empty input returns an empty result.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailstone.llm.passages.fingerprints import Fingerprinter
from hailstone.llm.support.corpus import (
    DOC_KEY,
    Workspace,
    wrap_with_key,
    unwrap_documents,
    sanitize_text,
    join_edits,
)
from hailstone.llm.support.expressions import splice_spans
from hailstone.llm.support.linking import (
    SETS_PER_BLOCK,
    InvertedIndex,
    SimilarityLinker,
    assign_candidate_buckets,
)
from hailstone.llm.support.ragged import RaggedArray
from hailstone.llm.support.workers import map_texts
from hailstone.operators.facts import union_by_name
from hailstone.operators.skew import skew_join_totals

# Bit flags for how a span was detected: near-duplicate paragraph, inset, or exact copy of a whole text.
METHOD_BITS = {"paragraph": 1, "inset": 2, "copy": 4}

_SPANS_TYPE = "array<struct<begin: int, end: int, source: bigint, methods: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    recall: float = 0.99,
    paragraph_words: int = 25,
    inset_words: int = 50,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return every row with its deduplicated ``text`` and the spans ``removed`` from the original.

    Each span has ``begin`` and ``end`` byte offsets, a ``source`` (the smallest id of a document it
    duplicates) and a bitmask of the ``methods`` that detected it. Paragraphs of at least
    ``paragraph_words`` words match if their shingles of ``words`` words have a Jaccard similarity
    of at least ``percent``. A pair exactly at that threshold becomes a candidate with probability
    ``recall``. Shorter paragraphs are not matched on their own and are removed only as part of an
    inset.
    """
    fingerprinter = Fingerprinter(words, percent, recall, paragraph_words, inset_words)
    texts = wrap_with_key(docs).select(*DOC_KEY, sanitize_text("row.text"))
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = workspace.keep(
            map_texts(texts, fingerprinter.outline, fingerprinter.OUTLINE)
        )
        paragraphs = fingerprints.select(
            *DOC_KEY, F.posexplode("paragraphs").alias("number", "paragraph")
        )
        paragraphs = paragraphs.select(*DOC_KEY, "number", "paragraph.*")
        buckets = workspace.keep(
            assign_candidate_buckets(
                paragraphs.select(F.explode("bands").alias("key"), "node")
            )
        )

        originals = fingerprints.groupBy("version").agg(F.min("doc").alias("source"))
        candidates = _select_representative_paragraphs(paragraphs, buckets).join(
            _find_shared_anchors(fingerprints, originals), DOC_KEY, "full"
        )
        candidate_docs = texts.dropDuplicates(DOC_KEY).join(
            workspace.keep(candidates), DOC_KEY
        )
        details = workspace.keep(fingerprinter.details(candidate_docs))

        shingle_sets = details.select(F.inline("sets")).withColumn(
            "size", F.size("items").cast("long")
        )
        linker = SimilarityLinker(
            shingle_sets, _ExactJaccardVerifier, percent, workspace, block_sets
        )
        spans_by_method = {
            "paragraph": _find_duplicate_paragraphs(paragraphs, linker.roots(buckets)),
            "inset": _get_duplicate_spans(
                details.select(*DOC_KEY, F.inline("runs")), "hash"
            ),
            "copy": _find_exact_copies(fingerprints, originals, inset_words),
        }
        spans = union_by_name(
            df.withColumn(
                "span", F.col("span").withField("methods", F.lit(METHOD_BITS[method]))
            )
            for method, df in spans_by_method.items()
        )
        spans_by_doc = spans.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_set("span")).alias("spans")
        )
        removals = workspace.result(
            spans_by_doc.withColumn("spans", _merged("spans")), "passages"
        )

    spans = F.col("spans")
    deduplicated_text = splice_spans(sanitize_text("row.text"), spans)
    return unwrap_documents(
        join_edits(docs, removals),
        text=F.when(spans.isNull(), F.col("row.text")).otherwise(deduplicated_text),
        removed=F.coalesce(spans, F.array().cast(_SPANS_TYPE)),
    )


@dataclass
class _ExactJaccardVerifier:
    """Verify the candidate paragraph pairs in one tile by exact Jaccard similarity."""

    sizes: np.ndarray
    items: RaggedArray
    percent: int

    def __post_init__(self) -> None:
        self._lists = InvertedIndex(self.items)

    def partners(self, row: int, candidate_mask: np.ndarray) -> np.ndarray:
        intersection_sizes = self._lists.count(self._lists.sets[row])
        union_sizes = self.sizes + self.sizes[row] - intersection_sizes
        return np.flatnonzero(
            candidate_mask & (100 * intersection_sizes >= self.percent * union_sizes)
        )


def _select_representative_paragraphs(
    paragraphs: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Select one occurrence of each candidate paragraph, as paragraph ``numbers`` per document."""
    return (
        paragraphs.groupBy("node")
        .agg(F.min(F.struct(*DOC_KEY, "number")).alias("first"))
        .join(buckets, "node", "left_semi")
        .select("first.*")
        .groupBy(*DOC_KEY)
        .agg(F.collect_list("number").alias("numbers"))
    )


def _find_shared_anchors(fingerprints: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the positions (``places``) of anchors shared with another text.

    Each distinct text is reported once, under its earliest document.
    """
    anchors = fingerprints.select("version", F.inline("anchors"))
    anchor_stats = anchors.groupBy("hash").agg(
        (F.min("version") != F.max("version")).alias("several")
    )
    return (
        skew_join_totals(anchors, anchor_stats.where("several"), "hash")
        .groupBy("version")
        .agg(F.collect_set("place").alias("places"))
        .join(originals.withColumnRenamed("source", "doc"), "version")
    )


def _find_duplicate_paragraphs(paragraphs: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = paragraphs.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    return _get_duplicate_spans(with_roots, "root")


def _get_duplicate_spans(passages: DataFrame, group_col: str) -> DataFrame:
    """Return the ``span`` of each passage that is not in the earliest document of its group."""
    group_stats = passages.groupBy(group_col).agg(
        F.min(F.struct(*DOC_KEY)).alias("first"), F.count("*").alias("copies")
    )
    return (
        skew_join_totals(passages, group_stats.where(F.col("copies") > 1), group_col)
        .where(F.col("first") != F.struct(*DOC_KEY))
        .select(
            *DOC_KEY,
            F.struct("begin", "end", F.col("first.doc").alias("source")).alias("span")
        )
    )


def _find_exact_copies(
    fingerprints: DataFrame, originals: DataFrame, inset_words: int
) -> DataFrame:
    """Return one full-text span per exact duplicate, which avoids enumerating its word runs."""
    with_source = skew_join_totals(
        fingerprints.where(F.col("n_words") >= inset_words), originals, "version"
    )
    span = F.struct(F.lit(0).alias("begin"), F.col("n_bytes").alias("end"), "source")
    return with_source.where(F.col("doc") > F.col("source")).select(
        *DOC_KEY, span.alias("span")
    )


def _merged(spans_col: str) -> Column:
    """Merge adjacent or overlapping spans in a sorted array column."""

    def merge_span(acc: Column, span: Column) -> Column:
        completed, last = acc["done"], acc["last"]
        extended = last.withField("end", F.greatest(last["end"], span["end"]))
        extended = extended.withField("source", F.least(last["source"], span["source"]))
        extended = extended.withField(
            "methods", last["methods"].bitwiseOR(span["methods"])
        )
        flushed = F.struct(
            F.concat(completed, F.array(last)).alias("done"), span.alias("last")
        )
        return F.when(span["begin"] > last["end"], flushed).otherwise(
            acc.withField("last", extended)
        )

    initial = F.struct(
        F.array().cast(_SPANS_TYPE).alias("done"), F.col(spans_col)[0].alias("last")
    )
    return F.aggregate(
        spans_col,
        initial,
        merge_span,
        lambda acc: F.concat(acc["done"], F.array(acc["last"])),
    )
