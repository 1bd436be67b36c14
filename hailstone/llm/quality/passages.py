"""Split texts into passages and extract language-agnostic features from each."""

import numpy as np
import pyarrow as pa

from hailstone.llm.support.ragged import RaggedArray, lengths_to_offsets, ranges
from hailstone.llm.support.words import hash_shingles, split_words

PASSAGE_WORDS = 64

# Each ASCII byte has its own bin; non-ASCII bytes share 32 bins.
_BYTE_BINS = np.append(np.arange(128), 128 + np.arange(128) // 4)
_BYTE_KINDS = 160
_LENGTH_KINDS = 16
_WORD_KINDS = 32
NUM_FEATURES = _BYTE_KINDS + _LENGTH_KINDS + _WORD_KINDS + 4


def passage_features(texts: pa.Array) -> RaggedArray:
    """Return one vector of ``NUM_FEATURES`` values in [0, 1] per passage, grouped by text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words that cover all of it.
    """
    words = split_words(texts)
    word_hashes = words.hashes
    passage_counts = np.maximum(-(-word_hashes.lengths // PASSAGE_WORDS), 1)
    text_idx = np.repeat(np.arange(len(passage_counts)), passage_counts)
    passage_idx = ranges(0 * passage_counts, passage_counts)
    starts = (
        word_hashes.offsets[text_idx]
        + passage_idx * word_hashes.lengths[text_idx] // passage_counts[text_idx]
    )
    passages = RaggedArray(
        word_hashes.values, np.append(starts, len(word_hashes.values))
    )

    passage_bytes = words.spellings.merged(passages.offsets)
    byte_freqs = _normalized_histograms(
        passage_bytes, _BYTE_BINS.take(passage_bytes.values), _BYTE_KINDS
    )
    length_bins = np.minimum(words.spellings.lengths, _LENGTH_KINDS) - 1
    trigrams = hash_shingles(word_hashes, 3)
    starts_repeat = np.zeros(len(word_hashes.values), bool)
    starts_repeat[ranges(word_hashes.offsets[:-1], trigrams.lengths)] = (
        _mark_duplicates(trigrams)
    )
    features = [
        byte_freqs,
        byte_freqs[:, ord("A") : ord("Z") + 1].sum(axis=1),
        _normalized_histograms(passages, length_bins, _LENGTH_KINDS),
        _normalized_histograms(
            passages, word_hashes.values.view(np.int64) & _WORD_KINDS - 1, _WORD_KINDS
        ),
        _normalized_histograms(passages, _mark_duplicates(passages), 2)[:, 1],
        _normalized_histograms(passages, starts_repeat, 2)[:, 1],
        passages.lengths / PASSAGE_WORDS,
    ]
    return RaggedArray(
        np.sqrt(np.column_stack(features), dtype=np.float32),
        lengths_to_offsets(passage_counts),
    )


def _normalized_histograms(
    rows: RaggedArray, bin_ids: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the fraction of each row's values that falls into each of ``num_bins`` bins."""
    counts = np.bincount(
        rows.owners * num_bins + bin_ids, minlength=len(rows) * num_bins
    )
    return counts.reshape(-1, num_bins) / np.maximum(rows.lengths, 1)[:, None]


def _mark_duplicates(hashes: RaggedArray) -> np.ndarray:
    """Return a boolean mask of the hashes that already occurred earlier in the same row."""
    codes = (
        pa.array(hashes.values.view(np.int64) ^ hashes.owners)
        .dictionary_encode()
        .indices
    )
    return np.diff(np.maximum.accumulate(codes.to_numpy()), prepend=-1) == 0
