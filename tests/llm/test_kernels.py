"""Test task-local kernels against brute force or their mathematical definitions."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailstone.llm.jaccard import shingle_sets
from hailstone.llm.jaccard.skipping import SkippingJoin
from hailstone.llm.passages.fingerprints import Fingerprinter, tune_lsh_bands
from hailstone.llm.quality.attention import GatedAttention
from hailstone.llm.support.ragged import RaggedArray, lengths_to_offsets
from hailstone.llm.support.words import split_words
from tests.llm.corpus import replace_words, random_sentence, reference_shingles

TEXT_STRATEGY = st.text("abAÉé \t\n\x0b\x85", max_size=40)
SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=15
)


@settings(deadline=None)
@given(TEXT_STRATEGY, TEXT_STRATEGY, st.integers(1, 4))
def test_hashed_shingles_preserve_set_sizes_and_overlap(text_a, text_b, width):
    hashed = [set(row) for row in shingle_sets(pa.array([text_a, text_b]), width)]
    reference = [reference_shingles(text, width) for text in (text_a, text_b)]
    assert list(map(len, hashed)) == list(map(len, reference))
    assert len(set.intersection(*hashed)) == len(set.intersection(*reference))


@settings(deadline=None)
@given(SETS_STRATEGY, st.sampled_from([30, 50, 80, 85, 100]))
def test_skipping_join_matches_brute_force(sets, percent):
    items = RaggedArray.of_rows([np.array(sorted(items)) for items in sets], np.int64)
    join = SkippingJoin(items.lengths, items, percent)
    for row, probe in enumerate(sets):
        is_similar = [
            100 * len(probe & other) >= percent * len(probe | other) for other in sets
        ]
        assert list(join.partners(row, np.ones(len(sets), bool))) == list(
            np.flatnonzero(is_similar)
        )


def test_lsh_meets_target_recall_just_above_similarity_threshold():
    fingerprinter = Fingerprinter(
        words=5, percent=80, recall=0.99, paragraph_words=25, inset_words=50
    )
    originals = [random_sentence(seed, 50) for seed in range(1_000)]
    original_keys, similar_keys, unrelated_keys = (
        fingerprinter.band_keys(split_words(pa.array(texts)).hashes).values.reshape(
            len(texts), -1
        )
        for texts in (
            originals,
            [replace_words(text, 20) for text in originals],
            originals[::-1],
        )
    )
    assert (original_keys == similar_keys).any(axis=1).mean() >= 0.98
    assert not (original_keys == unrelated_keys).any()


def test_rejects_recall_unreachable_within_max_hashes():
    with pytest.raises(ValueError, match="cannot reach"):
        tune_lsh_bands(similarity=0.1, recall=0.99, max_hashes=8)


def test_shared_passage_yields_common_anchor_at_any_offset():
    fingerprinter = Fingerprinter(
        words=5, percent=80, recall=0.99, paragraph_words=25, inset_words=50
    )
    for seed in range(60):
        passage = random_sentence(seed, 50)
        texts = [
            f"{random_sentence(100 + seed, seed)} {passage}",
            f"{passage} {random_sentence(200 + seed, 60 - seed)}",
        ]
        _, _, anchors, _ = fingerprinter.outline(pa.array(texts))
        hashes_a, hashes_b = (
            {anchor["hash"] for anchor in text_anchors}
            for text_anchors in anchors.to_pylist()
        )
        assert hashes_a & hashes_b


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    network = GatedAttention(features=4, hidden=3, gates=2)
    network.weights = {
        name: rng.normal(size=w.shape) for name, w in network.weights.items()
    }
    bags = RaggedArray(rng.normal(size=(8, 4)), lengths_to_offsets([1, 3, 4]))
    labels = np.array([1, 0, 1])

    def compute_perturbed_loss(weights: np.ndarray, index: tuple, step: float) -> float:
        weights[index] += step
        scores = network.forward(bags).scores
        weights[index] -= step
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(bags, labels).items():
        for index in np.ndindex(gradient.shape):
            loss_plus, loss_minus = (
                compute_perturbed_loss(network.weights[name], index, s)
                for s in (1e-5, -1e-5)
            )
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-5, abs=1e-7
            )
