"""MinHash LSH band keys for paragraphs, and winnowed fingerprints (anchors) for whole texts."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailstone.llm.support.corpus import DOC_KEY
from hailstone.llm.support.ragged import RaggedArray
from hailstone.llm.support.words import distinct_sorted, hash_shingles, split_words
from hailstone.llm.support.workers import map_batches, slice_text_batches

MAX_HASHES = 64

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def tune_lsh_bands(
    similarity: float, recall: float, max_hashes: int = MAX_HASHES
) -> tuple[int, int]:
    """Return the band count and rows per band that reach ``recall`` for pairs at ``similarity``.

    More rows per band give fewer false positives, so this picks the most that ``max_hashes`` allows.
    """
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - similarity**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {similarity}"
    )


class TextLayout:
    """Word and paragraph boundaries for a batch of texts, skipping paragraphs under ``min_words``."""

    def __init__(self, texts: pa.Array, min_words: int):
        text_bytes = RaggedArray.of_bytes(texts)
        words = split_words(texts)
        self.words = words.hashes
        self.n_bytes = text_bytes.lengths
        self.begins = words.starts - text_bytes.offsets[self.words.owners]
        self.ends = self.begins + words.spellings.lengths

        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(text_bytes.values == 0x0A)
        )
        boundaries = distinct_sorted(np.append(line_starts, self.words.offsets))
        long_paragraphs = np.flatnonzero(np.diff(boundaries) >= min_words)
        starts = boundaries[long_paragraphs]
        stops = boundaries[long_paragraphs + 1]
        self.paragraphs = RaggedArray(self.words.values, boundaries).take(
            long_paragraphs
        )
        self.paragraph_offsets = np.searchsorted(starts, self.words.offsets)

        # A paragraph's span includes its trailing whitespace, up to the next word.
        text_indices = np.repeat(np.arange(len(texts)), np.diff(self.paragraph_offsets))
        is_last = stops == self.words.offsets[text_indices + 1]
        self.paragraph_begins = self.begins[starts]
        next_word_begins = np.append(self.begins, 0)[stops]
        self.paragraph_ends = np.where(
            is_last, self.n_bytes[text_indices], next_word_begins
        )


class Fingerprinter:
    """Fingerprint texts in two passes: ``outline`` for all texts, then ``details`` for candidates."""

    OUTLINE = (
        "n_words int, n_bytes int, anchors array<struct<hash: long, place: int>>, "
        "paragraphs array<struct<node: long, begin: int, end: int, bands: array<long>>>"
    )
    DETAILS = (
        "doc long, version long, sets array<struct<node: long, items: array<long>>>, "
        "runs array<struct<hash: long, begin: int, end: int>>"
    )

    def __init__(
        self,
        words: int,
        percent: int,
        recall: float,
        paragraph_words: int,
        inset_words: int,
    ):
        if not 0 < words <= paragraph_words or inset_words < 1:
            raise ValueError(
                "a paragraph must hold a shingle, and a shingle and an inset a word"
            )
        self._words = words
        self._paragraph_words = paragraph_words
        self._inset_words = inset_words
        self._bands, self._rows = tune_lsh_bands(percent / 100, recall)
        self._anchor_words = math.ceil(inset_words / 2)
        self._anchors_per_inset = inset_words - self._anchor_words + 1

    def outline(self, texts: pa.Array) -> Sequence:
        """Compute the columns of the ``OUTLINE`` schema. Identical paragraphs share a ``node`` id."""
        layout = TextLayout(texts, self._paragraph_words)
        paragraphs = _build_struct_lists(
            layout.paragraph_offsets,
            node=_hash_rows(layout.paragraphs),
            begin=layout.paragraph_begins,
            end=layout.paragraph_ends,
            bands=self.band_keys(layout.paragraphs).to_lists(),
        )
        return (
            layout.words.lengths,
            layout.n_bytes,
            self._anchors(layout.words),
            paragraphs,
        )

    def details(self, candidate_docs: DataFrame) -> DataFrame:
        """Compute the columns of the ``DETAILS`` schema.

        ``sets`` holds the shingle sets of the paragraphs listed in ``numbers``, and ``runs`` holds
        the word runs around the anchor positions listed in ``places``.
        """

        def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for batch in slice_text_batches(batches):
                layout = TextLayout(batch["text"], self._paragraph_words)
                shingle_sets = self._sets(
                    layout, RaggedArray.of_lists(batch["numbers"])
                )
                runs = self._runs(layout, RaggedArray.of_lists(batch["places"]))
                yield *batch.select(DOC_KEY).columns, shingle_sets, runs

        return map_batches(candidate_docs, process_batches, self.DETAILS)

    def band_keys(self, paragraphs: RaggedArray) -> RaggedArray:
        """Return one LSH key per band of each paragraph's MinHash signature."""
        shingles = hash_shingles(paragraphs, self._words)
        hashes = (shingles.values >> 32).astype(np.uint32)
        rng = np.random.default_rng(0)
        keys = np.empty((len(shingles), self._bands), np.uint64)
        for band in range(self._bands):
            key = np.full(len(shingles), band, np.uint64)
            for multiplier, increment in rng.integers(
                2**32, size=(self._rows, 2), dtype=np.uint32
            ):
                min_hashes = np.minimum.reduceat(
                    hashes * (multiplier | 1) + increment, shingles.offsets[:-1]
                )
                key = key * _HASH_MULTIPLIER + min_hashes
            keys[:, band] = key
        return RaggedArray(
            keys.view(np.int64).ravel(), np.arange(len(shingles) + 1) * self._bands
        )

    def _anchors(self, words: RaggedArray) -> pa.Array:
        """Select the minimum shingle hash in every run of ``inset_words`` words as an anchor.

        Identical runs therefore share an anchor. This is the winnowing algorithm of Schleimer et
        al. (SIGMOD 2003).
        """
        hashes = hash_shingles(words, self._anchor_words)
        width = self._anchors_per_inset
        padded = np.pad(
            hashes.values, width - 1, constant_values=np.iinfo(np.int64).max
        )
        is_min = (
            _sliding_extreme(
                np.maximum, _sliding_extreme(np.minimum, padded, width), width
            )
            == hashes.values
        )
        anchors = hashes.where(is_min)
        positions = np.flatnonzero(is_min) - hashes.offsets[anchors.owners]
        return _build_struct_lists(
            anchors.offsets, hash=anchors.values, place=positions
        )

    def _sets(self, layout: TextLayout, indices: RaggedArray) -> pa.Array:
        selected = layout.paragraphs.take(
            layout.paragraph_offsets[indices.owners] + indices.values
        )
        shingles = RaggedArray.of_rows(
            list(map(distinct_sorted, hash_shingles(selected, self._words))), np.int64
        )
        return _build_struct_lists(
            indices.offsets, node=_hash_rows(selected), items=shingles.to_lists()
        )

    def _runs(self, layout: TextLayout, positions: RaggedArray) -> pa.Array:
        """Return every run of ``inset_words`` words that contains an anchor at one of ``positions``."""
        runs = hash_shingles(layout.words, self._inset_words)
        text_indices = positions.owners
        starts, stops = (
            runs.offsets[text_indices]
            + np.clip(positions.values + 1 - lookback, 0, runs.lengths[text_indices])
            for lookback in (self._anchors_per_inset, 0)
        )
        num_bins = len(runs.values) + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=num_bins)
            - np.bincount(stops, minlength=num_bins)
        )
        selected = runs.where(coverage > 0)
        first_words = (
            np.flatnonzero(coverage)
            + (layout.words.offsets - runs.offsets)[selected.owners]
        )
        ends = layout.ends[first_words + self._inset_words - 1]
        return _build_struct_lists(
            selected.offsets,
            hash=selected.values,
            begin=layout.begins[first_words],
            end=ends,
        )


def _hash_rows(rows: RaggedArray) -> np.ndarray:
    return hash_shingles(rows, np.iinfo(np.int32).max, whole_if_short=True).values


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    return pa.LargeListArray.from_arrays(
        offsets, pa.record_batch(fields).to_struct_array()
    )
