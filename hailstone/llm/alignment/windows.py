"""Align two tokenizations of a batch of texts, window by window."""

from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hailstone.llm.alignment.vocabularies import Vocabulary
from hailstone.llm.support.ragged import RaggedArray, lengths_to_offsets

# Each step is a bitmask of which of a link's two tokens end at that link. BOTH_END closes a group.
A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

MAX_CACHE_BYTES = 32 << 20

_CACHE_ENTRY_BYTES = 150
_SENTINEL_ID = pa.scalar(np.int32(-1).tobytes(), pa.large_binary())
_DELIMITERS = ",|;"


@dataclass(frozen=True)
class Alignments:
    """Per-text token ids from tokenizers ``a`` and ``b``, and the ``steps`` that align them."""

    a: RaggedArray
    b: RaggedArray
    steps: RaggedArray

    COLUMNS = "a_ids binary, b_ids binary, steps binary"

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch) -> Self:
        a, b = (RaggedArray.of_bytes(batch[name], "<i4") for name in ("a_ids", "b_ids"))
        return cls(a, b, RaggedArray.of_bytes(batch["steps"]))

    def to_columns(self) -> list[pa.Array]:
        return [self.a.to_binary(), self.b.to_binary(), self.steps.to_binary()]

    def places(self, side: int) -> np.ndarray:
        """Return each link's batch-wide token index on ``side`` (``A_ENDS`` or ``B_ENDS``)."""
        return lengths_to_offsets(self.steps.values & side != 0)[:-1]

    def pairs(self) -> RaggedArray:
        """Pack each link into an int64, with the A id in the high 32 bits and the B id in the low."""
        a = self.a.values.take(self.places(A_ENDS))
        b = self.b.values.take(self.places(B_ENDS))
        return RaggedArray(a.astype(np.int64) << 32 | b, self.steps.offsets)

    def group_counts(self) -> np.ndarray:
        return self.steps.where(self.steps.values == BOTH_END).lengths

    def spelled_groups(self) -> list[memoryview]:
        """Serialize each text's groups in the format ``a1,a2|b1;a3|b2,b3``."""
        steps = self.steps.values
        a_ends_group, b_ends_group = (
            steps[steps & side != 0] == BOTH_END for side in (A_ENDS, B_ENDS)
        )
        group_sizes = [
            np.diff(np.flatnonzero(mask), prepend=-1)
            for mask in (a_ends_group, b_ends_group)
        ]
        from_a = np.repeat(
            np.tile([True, False], len(group_sizes[0])),
            np.column_stack(group_sizes).ravel(),
        )
        string_indices = np.empty(len(from_a), np.int32)
        string_indices[from_a] = self.a.values * len(
            _DELIMITERS
        ) + a_ends_group * _DELIMITERS.index("|")
        string_indices[~from_a] = self.b.values * len(
            _DELIMITERS
        ) + b_ends_group * _DELIMITERS.index(";")
        id_strings = _build_id_strings(
            int(string_indices.max(initial=0) // len(_DELIMITERS)).bit_length()
        )
        serialized = id_strings.take(string_indices).merged(
            self.a.offsets + self.b.offsets
        )
        return [text[:-1].data for text in serialized]


@cache
def _build_id_strings(bits: int) -> RaggedArray:
    """Build a lookup table of every decimal id below ``2**bits``, suffixed with each delimiter."""
    return RaggedArray.of_bytes(
        pa.array([f"{n}{sep}" for n in range(1 << bits) for sep in _DELIMITERS])
    )


class WindowAligner:
    """Tokenizes texts with two tokenizers and aligns the results, caching each window's alignment.

    An anchor is a byte offset at which both tokenizations start a token that begins with a space.
    No link crosses an anchor, so the ids between two anchors (a window) are aligned independently.
    The same ids always align the same way, and most windows are repeated words that hit the cache.
    """

    def __init__(self, a: Vocabulary, b: Vocabulary, memo_bytes: int = MAX_CACHE_BYTES):
        self._vocabularies = (a, b)
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes, self._used_bytes = memo_bytes, 0
        self.solved_windows = 0

    def align(self, texts: pa.Array) -> Alignments:
        a, b = self._tokenized(texts)
        a_anchors, b_anchors = self._anchors(a, b)
        steps = self._remembered(
            RaggedArray(a.values, a_anchors), RaggedArray(b.values, b_anchors)
        )
        return Alignments(a, b, steps.merged(a_anchors.searchsorted(a.offsets)))

    def _tokenized(self, texts: pa.Array) -> list[RaggedArray]:
        """Return both tokenizations, emptying rows where either fails to decode to ``" " + text``."""
        strings = texts.to_pylist()
        text_bytes = texts.cast(pa.large_binary())
        expected = pc.binary_replace_slice(text_bytes, 0, 0, b" ")
        encodings = [vocabulary.encode(strings) for vocabulary in self._vocabularies]
        is_valid = pc.binary_length(text_bytes).to_numpy() > 0
        for ids, vocabulary in zip(encodings, self._vocabularies):
            decoded = (
                vocabulary.spellings.take(ids.values).merged(ids.offsets).to_binary()
            )
            is_valid &= pc.equal(decoded, expected).to_numpy(zero_copy_only=False)
        return (
            encodings
            if is_valid.all()
            else [ids.where(is_valid[ids.owners]) for ids in encodings]
        )

    def _anchors(self, a: RaggedArray, b: RaggedArray) -> list[np.ndarray]:
        """Return the token index of each anchor on both sides. Text boundaries count as anchors."""
        candidates = []
        for ids, vocabulary in zip((a, b), self._vocabularies):
            token_bytes = vocabulary.spellings
            starts_with_space = token_bytes.values[token_bytes.offsets[:-1]] == ord(" ")
            is_candidate = np.append(starts_with_space.take(ids.values), True)
            is_candidate[ids.offsets] = True
            indices = np.flatnonzero(is_candidate)
            candidates.append(
                (
                    indices,
                    lengths_to_offsets(token_bytes.lengths.take(ids.values)).take(
                        indices
                    ),
                )
            )
        boundaries = _mark_token_boundaries(*[offsets for _, offsets in candidates])
        return [
            indices[boundaries.take(offsets) == BOTH_END]
            for indices, offsets in candidates
        ]

    def _remembered(self, a: RaggedArray, b: RaggedArray) -> RaggedArray:
        """Return each window's steps from a cache keyed by both id sequences, computing any misses."""
        keys = pc.binary_join_element_wise(
            a.to_binary(), b.to_binary(), _SENTINEL_ID
        ).dictionary_encode()
        distinct_keys = keys.dictionary.to_numpy(zero_copy_only=False)
        key_indices = keys.indices.to_numpy()
        if self._used_bytes > self._memo_bytes:
            self._memo, self._used_bytes = {}, 0
        misses = np.flatnonzero([key not in self._memo for key in distinct_keys])
        window_by_key = np.empty(len(distinct_keys), np.int64)
        window_by_key[key_indices] = np.arange(len(key_indices))
        a_uncached = a.take(window_by_key[misses])
        b_uncached = b.take(window_by_key[misses])
        new_steps = self._solved(a_uncached, b_uncached)
        self._memo.update(
            zip(
                distinct_keys[misses],
                new_steps.to_binary().to_numpy(zero_copy_only=False),
            )
        )
        self._used_bytes += _CACHE_ENTRY_BYTES * len(misses)
        self._used_bytes += sum(
            rows.values.nbytes for rows in (a_uncached, b_uncached, new_steps)
        )
        self.solved_windows += len(misses)
        steps = pa.array([self._memo[key] for key in distinct_keys], pa.large_binary())
        return RaggedArray.of_bytes(steps.take(key_indices))

    def _solved(self, a: RaggedArray, b: RaggedArray) -> RaggedArray:
        """Compute each window's steps, one per byte offset at which a token of either side ends."""
        a_offsets, b_offsets = (
            lengths_to_offsets(vocabulary.spellings.lengths.take(ids.values))
            for ids, vocabulary in zip((a, b), self._vocabularies)
        )
        boundaries = _mark_token_boundaries(a_offsets, b_offsets)[1:]
        return RaggedArray(boundaries, a_offsets[a.offsets]).where(boundaries != 0)


def _mark_token_boundaries(a_offsets: np.ndarray, b_offsets: np.ndarray) -> np.ndarray:
    """Return a bitmask for every byte offset, marking which sides have a token boundary there."""
    boundaries = np.zeros(a_offsets[-1] + 1, np.uint8)
    boundaries[a_offsets] = A_ENDS
    boundaries[b_offsets] |= B_ENDS
    return boundaries
