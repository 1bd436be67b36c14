"""Pack documents into training sequences, ordered along a space-filling curve.

Each document's tokens are feature-hashed into a vector and projected to a few dimensions. A Hilbert
curve through that space gives a sort key that keeps similar documents together. Documents are
concatenated in that order and split at sequence boundaries, so only the final sequence needs
padding. Only keys and lengths are sorted; the tokens are shuffled once.

Every row is packed, including duplicates and rows with a null id. A null or empty text encodes to
just the end token, and a long text spans as many sequences as it needs. Ties on the key are broken
by ``doc_id`` and then by token checksum, so a large group of duplicates spreads over many range
partitions and the result does not depend on partitioning. Empty input returns an empty result.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailstone.llm.bpe import ENCODING_SLICE_BYTES, broadcast_codec
from hailstone.llm.support.corpus import Workspace, select_texts
from hailstone.llm.support.ordering import with_exclusive_prefix_sum
from hailstone.llm.support.ragged import RaggedArray
from hailstone.llm.support.workers import map_texts

# Tokens are stored as little-endian unsigned integers of this many bytes.
TOKEN_BYTES = 4

_BUCKETS = 1024
_DIMENSIONS = 4
_AXIS_BITS = 15


def pack_documents(
    docs: DataFrame, length: int = 4096, end_id: int = 2, tokenizer: str | None = None
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces at sequence boundaries.

    Each output row is one piece: its ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` within that sequence, the document's
    ``curve_key``, and the piece's ``tokens``.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    sort_cols = ["curve_key", "doc_id", "checksum", "row"]
    with Workspace(docs.sparkSession) as workspace:
        encoded_df = workspace.result(
            _encode_documents(docs, end_id, tokenizer), "tokens"
        )
        sizes_df = encoded_df.select(*sort_cols, "doc_tokens")
        offsets_df = with_exclusive_prefix_sum(
            sizes_df, sort_cols, F.col("doc_tokens"), "first", workspace
        )
        layout_df = workspace.result(offsets_df.select("row", "first"), "layout")

    doc_start = F.col("first")
    sequence_start = F.col("sequence_id") * length
    sequence_ids = F.expr(
        f"sequence(first div {length}, (first + doc_tokens - 1) div {length})"
    )
    piece_start = F.greatest(doc_start, sequence_start)
    piece_length = (
        F.least(doc_start + F.col("doc_tokens"), sequence_start + length) - piece_start
    )
    tokens = F.substring(
        "tokens",
        (piece_start - doc_start) * TOKEN_BYTES + 1,
        piece_length * TOKEN_BYTES,
    )
    return (
        encoded_df.join(layout_df.hint("shuffle_hash"), "row")
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            (piece_start - doc_start).alias("start"),
            piece_length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (piece_start - sequence_start).alias("offset"),
            "curve_key",
            tokens.alias("tokens"),
        )
    )


def build_sequences(
    pieces: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per training sequence.

    ``tokens`` is padded to ``length`` unless ``n_tokens`` is already a power of two.
    ``doc_ids`` and ``offsets`` mark where each piece begins, for building the attention mask.
    """
    parts = F.col("parts")
    n_tokens = F.col("n_tokens")
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens"))).alias(
            "parts"
        ),
    )
    padded_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(length) * TOKEN_BYTES
    )
    concatenated = F.aggregate(
        parts["tokens"], F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    padding = F.lit(pad_id.to_bytes(TOKEN_BYTES, "little"))
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.rpad(concatenated, padded_bytes.cast("int"), padding).alias("tokens"),
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of coordinates, which must be below ``2**bits``.

    Based on Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys, parity = np.zeros(len(cells), np.int64), 0
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ (axis >> bit & 1)
            keys = keys << 1 | parity
    return keys


def _encode_documents(docs: DataFrame, end_id: int, tokenizer: str | None) -> DataFrame:
    """Compute each document's tokens and curve key. The ``row`` id is stable only once materialized."""
    codec = broadcast_codec(docs.sparkSession, tokenizer)

    def encode_batch(batch: pa.Array) -> Sequence:
        token_ids = codec.value.encode(batch)
        terminated_ids = RaggedArray(
            np.insert(token_ids.values, token_ids.offsets[1:], end_id).astype(
                "<i4", copy=False
            ),
            token_ids.offsets + np.arange(len(token_ids.offsets)),
        )
        return (
            terminated_ids.to_binary(),
            terminated_ids.lengths,
            hilbert_keys(_cells(terminated_ids), _AXIS_BITS),
        )

    schema = "tokens binary, doc_tokens long, curve_key long"
    return map_texts(
        select_texts(docs), encode_batch, schema, ENCODING_SLICE_BYTES
    ).withColumns(
        {"checksum": F.xxhash64("tokens"), "row": F.monotonically_increasing_id()}
    )


def _cells(documents: RaggedArray) -> np.ndarray:
    """Return the grid coordinates of each document.

    The feature vector holds the square roots of the hashed token frequencies, which downweights
    common tokens and gives it unit length. Its projections are therefore standard normal, and a
    logistic function maps them onto the grid.
    """
    points = np.array(
        [
            _projection_matrix()
            @ np.sqrt(np.bincount(ids & _BUCKETS - 1, minlength=_BUCKETS) / len(ids))
            for ids in documents
        ]
    )
    return (((1 << _AXIS_BITS) - 1) / (1 + np.exp(-points))).astype(np.int64)


@cache
def _projection_matrix() -> np.ndarray:
    return np.random.default_rng(0).standard_normal((_DIMENSIONS, _BUCKETS))
