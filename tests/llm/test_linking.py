"""Test shuffle volume and recall of the similarity join on oversized candidate groups."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hailstone.llm import jaccard
from hailstone.llm.jaccard.skipping import SkippingJoin
from hailstone.llm.support import sketches
from hailstone.llm.support.corpus import Workspace
from hailstone.llm.support.linking import SimilarityLinker
from hailstone.llm.support.ragged import RaggedArray
from tests.compare import create_df, collect_tuples
from tests.llm.corpus import (
    create_documents_df,
    brute_force_components,
    random_sentence,
    reference_shingles,
)


@pytest.fixture
def tiles(monkeypatch) -> dict[str, list]:
    """Record the row and item counts of each compared tile, keyed by ``sets`` or ``sketches``."""
    tile_stats = {"sets": [], "sketches": []}
    original_compare = SimilarityLinker._compare

    def record_and_compare(linker, tiles, links):
        grouped = tiles.join(linker.sets, "node").groupBy("home", "i", "j")
        kind = "sketches" if linker.comparer is sketches.SketchFilter else "sets"
        tile_stats[kind] += collect_tuples(
            grouped.agg(F.count("*"), F.sum("size")).drop("home", "i", "j")
        )
        return original_compare(linker, tiles, links)

    monkeypatch.setattr(SimilarityLinker, "_compare", record_and_compare)
    return tile_stats


def find_roots_in_single_group(
    spark, sets: list[list[int]], block_sets: int
) -> dict[int, int]:
    rows = [(node, len(items), sorted(items)) for node, items in enumerate(sets)]
    with Workspace(spark) as scratch:
        sets_df = scratch.keep(
            create_df(spark, rows, "node long, size long, items array<long>")
        )
        linker = SimilarityLinker(sets_df, SkippingJoin, 85, scratch, block_sets)
        return dict(
            collect_tuples(linker.roots(sets_df.selectExpr("0L AS home", "node")))
        )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 400),
    st.sampled_from([30, 80, 85, 100]),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_sets_at_similarity_threshold_pass_all_sketch_filters(
    overlap, percent, split_ratio, seed
):
    diff_size = overlap * (100 - percent) // percent
    items = np.random.default_rng(seed).integers(2**63, size=overlap + diff_size)
    pair = (
        items[: overlap + round(split_ratio * diff_size)],
        items[round(split_ratio * diff_size) :],
    )
    sizes = np.array(list(map(len, pair)))
    size_class = max(
        set.intersection(
            *[set(sketches.get_size_classes(size, percent)) for size in sizes]
        )
    )
    pair_sketches = RaggedArray.of_rows(
        [sketches.build_sketch(item_set, size_class) for item_set in pair], np.int64
    )
    assert sketches.SketchFilter(sizes, pair_sketches, percent).partners(
        0, np.array([False, True])
    ) == [1]
    assert set.intersection(
        *map(set, sketches.hash_sketch_parts(pair_sketches, size_class, percent, seed))
    )


def test_shuffle_volume_scales_roughly_linearly_for_templated_sets(spark, tiles):
    def measure_cumulative_shuffled_rows(num_sets: int) -> np.ndarray:
        rng = random.Random(num_sets)
        sampled_parts = [rng.sample(range(200), 4) for _ in range(num_sets)]
        sets = [
            [100 * part + item for part in parts for item in range(8)]
            for parts in sampled_parts
        ]
        near_duplicates = [[*items[1:], -1] for items in sets[:20]]
        roots = find_roots_in_single_group(spark, sets + near_duplicates, block_sets=10)
        assert all(roots[num_sets + i] == i for i in range(20))
        return np.array(
            [sum(row_count for row_count, _ in tiles[kind]) for kind in tiles]
        )

    baseline_rows = measure_cumulative_shuffled_rows(1500)
    doubled_rows = measure_cumulative_shuffled_rows(3000) - baseline_rows
    # An all-pairs block comparison would shuffle each of the 3,000 sets 300 times.
    assert doubled_rows[0] < 2.1 * baseline_rows[0] and doubled_rows[0] < 3 * 3000
    assert doubled_rows[1] < 3 * baseline_rows[1] and doubled_rows[1] < 10 * 3000


def test_tile_size_is_bounded_for_large_sets(spark, tiles):
    sets = [
        [*range(node * 700, node * 700 + 6000)]
        for node in (0, 5, 10, 15, 20, 25, 30, 35)
    ]
    assert find_roots_in_single_group(spark, [*sets, sets[3][1:]], block_sets=8) == {
        8: 3
    }
    assert max(item_count for _, item_count in tiles["sets"]) <= 2 * 6000


def test_components_of_templated_texts_match_brute_force(spark, tiles):
    rng = random.Random(3)
    sentences = [random_sentence(seed, 25) for seed in range(12)]
    sampled_sentences = [
        sorted(rng.sample(sentences, rng.choice([4, 8, 9]))) for _ in range(250)
    ]
    texts = list(map(" ".join, sampled_sentences))
    component_ids = brute_force_components(
        [reference_shingles(text, 4) for text in texts], 85
    )
    docs = create_documents_df(spark, list(enumerate(texts)))
    result_df = jaccard.similar_components(docs, words=4, percent=85, block_sets=3)
    assert [row.component_id for row in sorted(result_df.collect())] == component_ids
    assert 50 < len(set(component_ids)) < 200 and tiles["sketches"]
