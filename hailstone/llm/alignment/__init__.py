"""Cross-tokenizer alignment, so that one model's outputs can supervise another.

Each text is tokenized in full by a byte-level BPE (A) and a SentencePiece model (B), both with a
leading space. A *link* is an A token and a B token whose byte spans overlap, and a *group* is the
span between two consecutive token boundaries shared by both sides. The ids are split into windows at
whitespace anchors, and each distinct window is aligned once (see ``windows``).

A text that is null or empty, or that does not round-trip byte for byte through both tokenizers, has
no tokens, links or groups. Long texts are not truncated. Each row is a separate document, so
duplicate rows and null ids each produce a result and contribute to the corpus counts. Empty input
produces empty output.
"""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hailstone.llm.alignment.vocabularies import ByteLevel, SentencePieceVocabulary
from hailstone.llm.alignment.windows import (
    A_ENDS,
    B_ENDS,
    BOTH_END,
    Alignments,
    WindowAligner,
)
from hailstone.llm.support.corpus import Workspace, select_texts
from hailstone.llm.support.ragged import RaggedArray, lengths_to_offsets
from hailstone.llm.support.tokenizer_files import read_tokenizer_file
from hailstone.llm.support.workers import map_batches, map_texts

DEFAULT_A = "byte_bpe_50k.json"
DEFAULT_B = "piece_bpe_32k.model"

# Maximum number of id pairs whose counts are broadcast, most frequent first (17 bytes each).
MAX_BROADCAST_PAIRS = 2_000_000

# Each task pre-aggregates its link counts and flushes them once it exceeds this many id pairs.
_MAX_PARTIAL_PAIRS = 1_000_000

_SIZE_COLUMNS_DDL = "n_a long, n_b long, n_groups long, n_links long"


def align_tokens(
    docs: DataFrame, a: str | None = None, b: str | None = None
) -> DataFrame:
    """Materialize and return each row's ``doc_id``, ``a_ids``, ``b_ids`` and ``steps``.

    ``a`` and ``b`` are tokenizer file paths, defaulting to files in ``$TOKENIZER_DIR``. The ids are
    little-endian 32-bit integers. ``steps`` has one byte per link, in order: 1 if only the A token
    ends at that link, 2 if only the B token does, and 3 if both do. Use :func:`explode_token_links`
    to expand them into rows.
    """
    spark = docs.sparkSession
    aligner = spark.sparkContext.broadcast(
        WindowAligner(
            ByteLevel(read_tokenizer_file(spark, a, DEFAULT_A)),
            SentencePieceVocabulary(read_tokenizer_file(spark, b, DEFAULT_B)),
        )
    )
    aligned_df = map_texts(
        select_texts(docs),
        lambda batch: aligner.value.align(batch).to_columns(),
        Alignments.COLUMNS,
    )
    with Workspace(spark) as workspace:
        return workspace.result(aligned_df, "alignments")


def explode_token_links(aligned_df: DataFrame) -> DataFrame:
    """Return one row per link with ``doc_id``, ``group``, and the position and id of both tokens."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            alignments = Alignments.of_batch(batch)
            rows = alignments.steps.owners
            group_ids = lengths_to_offsets(alignments.steps.values == BOTH_END)
            columns = [
                batch["doc_id"].take(rows),
                group_ids[:-1] - group_ids[alignments.steps.offsets][rows],
            ]
            for ids, positions in (
                (alignments.a, alignments.places(A_ENDS)),
                (alignments.b, alignments.places(B_ENDS)),
            ):
                columns += [positions - ids.offsets[rows], ids.values[positions]]
            yield columns

    columns_ddl = "group long, a_place long, a_id int, b_place long, b_id int"
    return map_batches(
        aligned_df, explode_batches, _schema_with_doc_id(aligned_df, columns_ddl)
    )


def count_token_links(aligned_df: DataFrame) -> DataFrame:
    """Return the corpus-wide link ``count`` for each (``a_id``, ``b_id``) pair.

    ``best`` flags the most frequent pair for each B id, including ties. Those pairs form a lookup
    table from B ids to A ids. The vocabulary sizes bound the result and each window partition.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        partial_counts = empty_table = pa.table(
            {"values": np.empty(0, int), "counts": np.empty(0, int)}
        )
        for batch in batches:
            batch_counts = pc.value_counts(Alignments.of_batch(batch).pairs().values)
            combined = pa.concat_tables(
                [partial_counts, pa.Table.from_struct_array(batch_counts)]
            )
            aggregated = combined.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            partial_counts = aggregated.rename_columns(empty_table.column_names)
            if len(partial_counts) > _MAX_PARTIAL_PAIRS:
                yield [column.to_numpy() for column in partial_counts.columns]
                partial_counts = empty_table
        yield [column.to_numpy() for column in partial_counts.columns]

    pair_key = F.col("pair")
    link_count = F.col("count")
    return (
        map_batches(aligned_df, count_pairs, "pair long, count long")
        .groupBy(
            F.shiftright(pair_key, 32).cast("int").alias("a_id"),
            pair_key.bitwiseAND(2**32 - 1).cast("int").alias("b_id"),
        )
        .agg(F.sum(link_count).alias("count"))
        .withColumn(
            "best", link_count == F.max(link_count).over(Window.partitionBy("b_id"))
        )
    )


def summarize_alignments(
    aligned_df: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Compute per-row alignment statistics, including how frequent the links are in the corpus.

    Returns ``doc_id``; the sizes ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the
    number of links with a best pair; ``count_sum``, the sum of the links' counts from
    :func:`count_token_links`; and ``groups_sha256``, a digest of the groups' ids (empty if the row
    has no tokens).

    The top ``broadcast_pairs`` pairs are broadcast to avoid shuffling hot keys. The remaining pairs
    are joined, so that parameter does not affect the result.
    """
    with Workspace(aligned_df.sparkSession) as workspace:
        pair_key = F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")
        counts_df = workspace.keep(
            count_token_links(aligned_df).select(
                pair_key.alias("pair"), "count", "best"
            )
        )
        if counts_df.count() <= broadcast_pairs:
            return workspace.result(
                _summaries(aligned_df, counts_df).drop("rare"), "summaries"
            )

        frequent_df = counts_df.orderBy(F.desc("count"), "pair").limit(broadcast_pairs)
        partial_df = _summaries(aligned_df, frequent_df).withColumn(
            "row", F.monotonically_increasing_id()
        )
        partial_df = workspace.keep(partial_df)
        rare_totals_df = (
            partial_df.select("row", F.explode("rare").alias("pair"))
            .join(counts_df, "pair")
            .groupBy("row")
            .agg(
                F.count_if("best").alias("more_best"),
                F.sum("count").alias("more_counts"),
            )
        )
        total_columns = {
            "n_best": F.col("n_best") + F.zeroifnull("more_best"),
            "count_sum": F.col("count_sum") + F.zeroifnull("more_counts"),
        }
        summary_df = (
            partial_df.drop("rare")
            .join(rare_totals_df, "row", "left")
            .withColumns(total_columns)
        )
        return workspace.result(summary_df.drop(*rare_totals_df.columns), "summaries")


def _summaries(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Summarize rows by broadcasting a bounded ``counts_df``, listing unmatched pairs in ``rare``."""
    counts_table = counts_df.toArrow().sort_by("pair")
    # Missing pairs resolve to a trailing sentinel entry with a count of zero.
    sentinel = {"pair": np.iinfo(np.int64).max, "count": 0, "best": False}
    lookup = aligned_df.sparkSession.sparkContext.broadcast(
        [
            np.append(counts_table[name].to_numpy(), value)
            for name, value in sentinel.items()
        ]
    )

    def summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        pair_keys, pair_counts, is_best = lookup.value
        for batch in batches:
            alignments = Alignments.of_batch(batch)
            pairs = alignments.pairs()
            encoded = pa.array(pairs.values).dictionary_encode()
            distinct_pairs = encoded.dictionary.to_numpy()
            positions = pair_keys.searchsorted(distinct_pairs)
            lookup_indices = np.where(
                pair_keys[positions] == distinct_pairs, positions, -1
            )[encoded.indices.to_numpy()]
            yield (
                batch["doc_id"],
                alignments.a.lengths,
                alignments.b.lengths,
                alignments.group_counts(),
                pairs.lengths,
                _row_sums(is_best.take(lookup_indices), pairs),
                _row_sums(pair_counts.take(lookup_indices), pairs),
                list(map(_hash_groups, alignments.spelled_groups())),
                pairs.where(lookup_indices < 0).to_lists(),
            )

    columns_ddl = f"{_SIZE_COLUMNS_DDL}, n_best long, count_sum long, groups_sha256 string, rare array<long>"
    return map_batches(
        aligned_df, summarize_batches, _schema_with_doc_id(aligned_df, columns_ddl)
    )


def _hash_groups(groups: memoryview) -> str:
    return hashlib.sha256(groups).hexdigest() if groups else ""


def _row_sums(values: np.ndarray, rows: RaggedArray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[rows.offsets])


def _schema_with_doc_id(aligned_df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([aligned_df.schema["doc_id"], *StructType.fromDDL(columns_ddl)])
