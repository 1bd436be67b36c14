"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from hailstone.llm import neighbours, queries
from hailstone.llm.neighbours import (
    NeighbourIndex,
    build_index,
    measure_recall,
    nearest_neighbours,
)
from hailstone.llm.neighbours.cells import find_probe_cells
from hailstone.llm.neighbours.collisions import (
    CollisionSearch,
    CollisionCounters,
    build_hash_tables,
)
from hailstone.llm.neighbours.vectors import Vectors
from tests.compare import create_df, collect_tuples

COLUMNS = "vec_id long, embedding array<double>"


def test_recall_is_at_least_90_percent_and_scores_are_exact(spark):
    points = np.random.default_rng(0).standard_normal((2_000, 64))
    vectors_df = create_df(spark, list(enumerate(points.tolist())), COLUMNS)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(len(points))
    rows = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 50 = 0"), shard_rows=700
    ).collect()
    assert len(rows) == 200
    assert all(row.score == approx(cosines[row.query_id, row.vec_id]) for row in rows)
    assert (
        np.mean([row.vec_id in np.argsort(-cosines[row.query_id])[:5] for row in rows])
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = create_df(spark, rows, COLUMNS).selectExpr(
        "*", "'own' AS id", "'own' AS score"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_df(spark, [], COLUMNS)
    assert nearest_neighbours(empty_df, empty_df).isEmpty()


def make_local_vectors(points: np.ndarray) -> Vectors:
    return Vectors(pa.table({"id": np.arange(len(points)), "vector": points.tolist()}))


@settings(deadline=None)
@given(st.integers(1, 70), st.floats(0, 1), st.integers(0, 99))
def test_collision_counters_accumulate_across_steps(num_tables, threshold_ratio, seed):
    threshold = max(round(threshold_ratio * num_tables), 1)
    collision_steps = np.random.default_rng(seed).integers(4, size=(num_tables, 3, 128))
    counters = CollisionCounters(
        queries=3, words=2, most=num_tables, threshold=threshold
    )
    for step in range(4):
        counters.add(np.packbits(collision_steps == step, axis=-1).view(np.uint64))
        frequent = np.unpackbits(counters.frequent.view(np.uint8), axis=-1)
        assert np.array_equal(
            frequent, (collision_steps <= step).sum(axis=0) >= threshold
        )


def test_verifies_few_candidates_when_a_third_of_vectors_duplicate_the_query():
    points = np.random.default_rng(1).standard_normal((6_000, 64))
    points[::3] = points[0]
    shard = make_local_vectors(points)
    query_vectors = make_local_vectors(points[:60])
    search = CollisionSearch(
        shard, *build_hash_tables(shard.units, 192), k=5, miss_rate=0.1
    )
    results = search.search(query_vectors, np.full(60, math.inf))
    assert results[3].rows.tolist() == [0, 6, 9, 12, 15]
    assert search.verified < 0.05 * 60 * len(points)


def test_probes_few_cells_and_finds_close_neighbours():
    rng = np.random.default_rng(2)
    points = rng.standard_normal((300, 64))
    query_vectors = make_local_vectors(points).units
    neighbour_vectors = make_local_vectors(
        points + 0.25 * rng.standard_normal(points.shape)
    ).units
    neighbour_cells = find_probe_cells(
        neighbour_vectors, np.zeros(len(neighbour_vectors)), depth=14
    )
    probed_cells = find_probe_cells(
        query_vectors,
        np.linalg.norm(query_vectors - neighbour_vectors, axis=1),
        depth=14,
    )
    assert (
        np.mean(
            [cell in cells for (cell,), cells in zip(neighbour_cells, probed_cells)]
        )
        >= 0.98
    )
    assert probed_cells.lengths.mean() < 0.1 * 2**14


def test_persisted_index_serves_queries_of_mixed_dimensions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 4)
    rng = np.random.default_rng(3)
    points = [[1.0] * 8] * 200 + [
        rng.standard_normal(8 - n % 2).tolist() for n in range(400)
    ]
    vectors_df = create_df(spark, list(enumerate(points)), COLUMNS)
    build_index(vectors_df, f"{tmp_path}/index", shard_rows=50)
    shards = (
        spark.read.parquet(f"{tmp_path}/index/entries")
        .dropna(subset="id")
        .groupBy("shard")
    )
    assert max(size for _, size in collect_tuples(shards.count())) < 80

    queries_df = vectors_df.where("vec_id % 25 = 0").union(
        create_df(spark, [(-1, [1.0])], COLUMNS)
    )
    result_df = NeighbourIndex(spark, f"{tmp_path}/index").search(queries_df, k=3)
    assert sorted(
        row.vec_id for row in result_df.where("query_id = 175").collect()
    ) == [0, 1, 2]
    assert result_df.count() == 3 * 24
    assert measure_recall(
        result_df.where("rank < 3"), vectors_df, queries_df, k=3
    ) == approx(2 / 3, abs=0.05)


def test_similar_embeddings_returns_top_five_for_every_fiftieth_vector(spark, sample):
    embeddings = (
        pd.read_parquet(f"{sample}/embeddings.parquet").set_index("vec_id").sort_index()
    )
    unit_vectors = make_local_vectors(np.stack(embeddings.embedding)).units
    cosines = pd.DataFrame(
        unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors)),
        embeddings.index,
        embeddings.index,
    )
    result_df = queries.similar_embeddings(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    rows = sorted(result_df.collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank)
        for query_id in embeddings.index
        if query_id % 50 == 0
        for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert all(
        row.score == approx(cosines[row.query_id][row.vec_id], abs=1e-12)
        for row in rows
    )
    assert (
        np.mean([row.vec_id in cosines[row.query_id].nlargest(5) for row in rows])
        >= 0.9
    )
