"""Bitmap sketches that prune most dissimilar set pairs, at one sixteenth of the size of the sets.

Each item flips one bit of a sketch, so the Hamming distance between two sketches is at most the
size of their sets' symmetric difference (Sandes et al., "Bitmap Filter", 2020). Matching sets
differ in few items. When split into more parts than that, their sketches must be identical in at
least one part (Arasu et al., "Efficient Exact Set-Similarity Joins", 2006). Neither filter produces
false negatives.

Sets are grouped into size classes (the ``grade`` column), each with its own sketch width. A set is
sketched for every class from that of its smallest possible match up to its own, so a pair is
compared in the class of the smaller set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailstone.llm.support.ragged import RaggedArray
from hailstone.llm.support.workers import map_batches

# Each size class is identified by its inclusive upper bound.
_SIZE_CLASSES = np.unique((1.25 ** np.arange(100)).astype(np.int64))
_BITS_PER_ITEM = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_set_sketches(sets_df: DataFrame, percent: int) -> DataFrame:
    """Expand (``node``, ``size``, ``items``) to one row per ``grade``, with a sketch as ``items``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            sizes, items = batch["size"].to_numpy(), RaggedArray.of_lists(
                batch["items"]
            )
            size_classes = RaggedArray.of_rows(
                [get_size_classes(size, percent) for size in sizes], np.int64
            )
            row_indices, nodes = size_classes.owners, batch["node"].to_numpy()
            sketches = [
                build_sketch(
                    _pad_with_placeholders(items[row], sizes[row], nodes[row]),
                    size_class,
                )
                for row, size_class in zip(row_indices, size_classes.values)
            ]
            yield nodes[row_indices], size_classes.values, sizes[
                row_indices
            ], RaggedArray.of_rows(sketches, np.int64).to_lists()

    return map_batches(
        sets_df, sketch_batches, "node long, grade long, size long, items array<long>"
    )


def build_blocking_keys(sketches_df: DataFrame, percent: int, seed: int) -> DataFrame:
    """Return each sketch's ``node`` and ``keys``. Matching sets in one size class share a key."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            size_classes = batch["grade"].to_numpy()
            sketches = RaggedArray.of_lists(batch["items"])
            for size_class in np.unique(size_classes):
                row_indices = np.flatnonzero(size_classes == size_class)
                keys = hash_sketch_parts(
                    sketches.take(row_indices), size_class, percent, seed
                )
                yield batch["node"].take(row_indices), keys.to_lists()

    return map_batches(sketches_df, hash_batches, "node long, keys array<long>")


def get_size_classes(size: int, percent: int) -> np.ndarray:
    """Return the size classes in which a set of this size may be compared with a match."""
    min_index, max_index = _SIZE_CLASSES.searchsorted([-(-size * percent // 100), size])
    return _SIZE_CLASSES[min_index : max_index + 1]


def build_sketch(items: np.ndarray, size_class: int) -> np.ndarray:
    """Return the bitmap sketch of ``items`` as 64-bit words. The items must be distinct."""
    num_bits = -(-int(size_class) * _BITS_PER_ITEM // 64) * 64
    flip_counts = np.bincount(
        (_mix_hashes(items.view(np.uint64)) % num_bits).view(np.int64),
        minlength=num_bits,
    )
    return np.packbits(flip_counts & 1).view(np.int64)


def hash_sketch_parts(
    sketches: RaggedArray, size_class: int, percent: int, seed: int
) -> RaggedArray:
    """Hash each part of each sketch. ``seed`` determines how bits are assigned to parts."""
    num_parts = size_class * (100 - percent) // percent + 1
    num_bits = 64 * len(sketches[0])
    rng = np.random.default_rng([seed, size_class])
    bit_to_part = rng.permutation(num_bits) % num_parts
    bit_hashes, part_salts = np.split(
        rng.integers(2**63, size=num_bits + num_parts), [num_bits]
    )
    hashes = np.tile(part_salts, (len(sketches), 1))
    for part_hashes, sketch in zip(hashes, sketches):
        set_bits = np.flatnonzero(np.unpackbits(sketch.view(np.uint8)))
        np.add.at(part_hashes, bit_to_part[set_bits], bit_hashes[set_bits])
    return RaggedArray(hashes.ravel(), np.arange(len(sketches) + 1) * num_parts)


@dataclass
class SketchFilter:
    """Finds candidate matches among sketches of one size class, by Hamming distance."""

    sizes: np.ndarray
    sketches: RaggedArray
    percent: int

    def __post_init__(self) -> None:
        self._words = (
            self.sketches.values.view(np.uint64).reshape(len(self.sizes), -1).T.copy()
        )

    def partners(self, row: int, candidate_mask: np.ndarray) -> np.ndarray:
        distances = np.bitwise_count(self._words ^ self._words[:, [row]]).sum(
            axis=0, dtype=np.int32
        )
        max_distances = (
            (self.sizes + self.sizes[row])
            * (100 - self.percent)
            // (100 + self.percent)
        )
        return np.flatnonzero(candidate_mask & (distances <= max_distances))


def _pad_with_placeholders(items: np.ndarray, size: int, node: int) -> np.ndarray:
    """Append placeholders for the items that were dropped because no other set contains them."""
    placeholders = _mix_hashes(np.full(size - len(items), node).view(np.uint64)).view(
        np.int64
    )
    return np.append(items, placeholders + np.arange(len(placeholders)))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = (values ^ values >> 32) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 32
