"""Vectorized word tokenization and 64-bit shingle hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hailstone.llm.support.ragged import RaggedArray, lengths_to_offsets, ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


@dataclass(frozen=True)
class Words:
    """Tokens delimited by ASCII whitespace (space and U+0009 to U+000D), in input order."""

    hashes: RaggedArray
    """One row per text, holding the hash of each word after ASCII lowercasing."""
    spellings: RaggedArray
    """One row per word, holding its original bytes."""
    starts: np.ndarray
    """The byte offset of each word from the start of the batch."""


def split_words(texts: pa.Array) -> Words:
    text_bytes = RaggedArray.of_bytes(texts)
    in_word = (text_bytes.values != 0x20) & (
        text_bytes.values - np.uint8(0x09) > 0x0D - 0x09
    )
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[:-1] & in_word[1:]
    is_continuation[text_bytes.offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    stops = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    word_bytes = RaggedArray(
        text_bytes.values[in_word], lengths_to_offsets(stops - starts)
    )

    encoded = pc.ascii_lower(
        word_bytes.to_binary().view(pa.large_string())
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes_by_text = RaggedArray(
        hashes.take(encoded.indices.to_numpy()),
        np.searchsorted(starts, text_bytes.offsets),
    )
    return Words(hashes_by_text, word_bytes, starts)


def hash_shingles(
    word_hashes: RaggedArray, width: int, whole_if_short: bool = False
) -> RaggedArray:
    """Return a signed hash of every ``width`` consecutive words in each row, in order.

    A shorter row has no shingles, or a single shingle of all its words if ``whole_if_short`` is set.
    The polynomial hash is computed from prefix sums, so its cost does not depend on ``width``.
    """
    widths = (
        np.clip(word_hashes.lengths, 1, width)
        if whole_if_short
        else np.full(len(word_hashes), width)
    )
    shingle_counts = np.maximum(word_hashes.lengths - widths + 1, 0)
    starts = ranges(word_hashes.offsets[:-1], shingle_counts)
    prefix_sums = np.zeros(len(word_hashes.values) + 1, np.uint64)
    np.cumsum(
        word_hashes.values * _powers(_HASH_BASE, len(word_hashes.values)),
        out=prefix_sums[1:],
    )
    hashes = prefix_sums.take(
        starts + np.repeat(widths, shingle_counts)
    ) - prefix_sums.take(starts)
    hashes *= _powers(_INVERSE_HASH_BASE, len(word_hashes.values)).take(starts)
    return RaggedArray(hashes.view(np.int64), lengths_to_offsets(shingle_counts))


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Several times faster than ``numpy.unique`` on integers."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
