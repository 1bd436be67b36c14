"""Test that edge contraction preserves connected components."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hailstone.llm.support.forest import find_component_roots, stars
from hailstone.sources.scratch import Scratch
from tests.compare import create_df, collect_tuples


def reference_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    for src, dst in edges:
        merged_roots = {roots[src], roots[dst]}
        roots = {
            node: min(merged_roots) if root in merged_roots else root
            for node, root in roots.items()
        }
    return {node: root for node, root in roots.items() if node != root}


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=50))
def test_stars_maps_nodes_to_component_minimum(edges):
    nodes, roots = stars(np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes.tolist(), roots.tolist())) == reference_roots(edges)


def test_merges_components_across_blocks(spark):
    edges = [(node, node + 3) for node in range(18)] + [(40, 40), (3, 0)]
    random.Random(5).shuffle(edges)
    with Scratch(spark) as scratch:
        roots_df = find_component_roots(
            create_df(spark, edges, "one long, other long"), scratch, block_links=7
        )
        assert sorted(collect_tuples(roots_df)) == sorted(
            reference_roots(edges).items()
        )
