"""Test the operators against brute-force Python implementations on generated data."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from hailstone.functions.clock import to_micros
from hailstone.operators import days, intervals, ranking
from hailstone.operators.components import find_connected_components
from hailstone.operators.division import filter_all_items_match
from hailstone.operators.fixed_point import solve_fixed_point
from hailstone.operators.products import TILE_ROWS, expand_cartesian_tiles
from hailstone.operators.profile import profile_columns
from hailstone.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    EXPANSION_CHUNK_SIZE,
    explode_range,
)
from hailstone.operators.timeline import Timeline
from hailstone.session import session_settings
from hailstone.sources.scratch import Scratch
from tests.compare import create_df, collect_task_metrics, collect_tuples

# Running a Spark job per example is slow, so use a small number of dense examples.
fast_hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


class Interval(NamedTuple):
    id: int
    owner: int
    start: datetime
    end: datetime


INTERVAL_COLUMNS = intervals.IntervalColumns(*Interval._fields)


@st.composite
def spans(draw) -> list[Interval]:
    """Generate intervals on a 20-second grid around midnight, including empty and reversed ones."""
    specs = st.tuples(st.integers(0, 1), st.integers(-30, 30), st.integers(-6, 9))
    midnight = datetime(2015, 1, 1)
    step = timedelta(seconds=20)
    return [
        Interval(
            index, owner, midnight + start * step, midnight + (start + length) * step
        )
        for index, (owner, start, length) in enumerate(
            draw(st.lists(specs, min_size=40))
        )
    ]


def make_intervals_df(spark, rows):
    return create_df(
        spark, rows, "id long, owner long, start timestamp_ntz, end timestamp_ntz"
    )


@pytest.fixture(scope="module")
def busy():
    """Mark only owner 0 as a hot key, so that tests cover both the split and unsplit paths."""
    return [0]


@fast_hypothesis_settings
@given(spans())
def test_gaps_to_next_start(spark, busy, rows):
    expected = []
    for row in rows:
        starts = [
            other.start for other in rows if other != row and other.owner == row.owner
        ]
        later = [
            start
            for start in starts
            if start >= row.end and start.date() == row.end.date()
        ]
        if later:
            expected.append(
                (row.id, row.owner, row.end.date(), to_micros(min(later) - row.end))
            )
    result_df = intervals.gaps_to_next_start(
        make_intervals_df(spark, rows), INTERVAL_COLUMNS, busy
    )
    assert sorted(collect_tuples(result_df)) == expected


@fast_hypothesis_settings
@given(spans())
def test_overlapping_pairs(spark, busy, rows):
    overlaps = [
        (a.owner, a.id, b.id, to_micros(min(a.end, b.end) - max(a.start, b.start)))
        for a, b in combinations(rows, 2)
        if a.owner == b.owner
    ]
    result_df = intervals.overlapping_pairs(
        make_intervals_df(spark, rows), INTERVAL_COLUMNS, busy
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        pair for pair in overlaps if pair[-1] > 0
    )


@fast_hypothesis_settings
@given(spans(), st.sampled_from([0, 20, 50]))
def test_sessionize_intervals(spark, rows, gap_seconds):
    max_gap = timedelta(seconds=gap_seconds)
    expected = []
    for _, owner, start, end in sorted(
        (s for s in rows if s.end >= s.start), key=lambda s: s[1:]
    ):
        session_start = start
        session_end = end
        count = 0
        duration = 0
        if expected and expected[-1][0] == owner and start - expected[-1][2] <= max_gap:
            _, session_start, session_end, count, duration = expected.pop()
        expected.append(
            (
                owner,
                session_start,
                max(session_end, end),
                count + 1,
                duration + to_micros(end - start),
            )
        )
    result_df = intervals.sessionize_intervals(
        make_intervals_df(spark, rows), INTERVAL_COLUMNS, max_gap
    )
    assert sorted(collect_tuples(result_df)) == expected


@fast_hypothesis_settings
@given(spans())
def test_daily_peak_concurrency(spark, rows):
    def count_active_at(timestamp):
        return sum(row.start <= timestamp < row.end for row in rows)

    starts = sorted(row.start for row in rows if row.end > row.start)
    expected = []
    for day in sorted({start.date() for start in starts}):
        day_starts = [start for start in starts if start.date() == day]
        peak_time = max(day_starts, key=count_active_at)
        expected.append((day, len(day_starts), count_active_at(peak_time), peak_time))
    result_df = intervals.daily_peak_concurrency(
        make_intervals_df(spark, rows), INTERVAL_COLUMNS
    )
    assert sorted(collect_tuples(result_df)) == expected


@fast_hypothesis_settings
@given(spans())
def test_incremental_coverage_counts_overlaps_once(spark, busy, rows):
    second, expected = timedelta(seconds=1), []
    for owner in sorted({row.owner for row in rows if row.end >= row.start}):
        owner_rows = [
            row for row in rows if row.owner == owner and row.end >= row.start
        ]
        seconds = {
            r.start + n * second
            for r in owner_rows
            for n in range((r.end - r.start) // second)
        }
        total_span = max(row.end for row in owner_rows) - min(
            row.start for row in owner_rows
        )
        covered = len(seconds) * second
        expected.append((owner, to_micros(covered), to_micros(total_span - covered)))
    result_df = intervals.incremental_coverage(
        make_intervals_df(spark, rows), INTERVAL_COLUMNS, busy
    )
    assert (
        sorted(
            collect_tuples(result_df.fillna(0).groupBy("owner").sum("covered", "idle"))
        )
        == expected
    )


@fast_hypothesis_settings
@given(spans())
def test_daily_peak_load(spark, busy, rows):
    window = timedelta(minutes=2)
    valid_rows = [r for r in rows if r.end > r.start]
    peaks = Counter()
    for row in valid_rows:
        owner_rows, second = [r for r in valid_rows if r.owner == row.owner], timedelta(
            seconds=1
        )
        timestamps = [row.end - window + n * second for n in range(window // second)]
        covered = sum(
            any(r.start <= ts < r.end for r in owner_rows) for ts in timestamps
        )
        peaks |= {(row.owner, row.end.date()): to_micros(covered * second)}
    result_df = intervals.daily_peak_load(
        make_intervals_df(spark, rows), INTERVAL_COLUMNS, window, busy
    )
    assert {
        (owner, day): load for owner, day, load in collect_tuples(result_df)
    } == peaks


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.integers(0, 1), st.integers(-20, 20), st.none() | st.integers(-9, 9)
        ),
        min_size=50,
    )
)
def test_timeline_with_split_hot_keys_matches_single_window(spark, busy, specs):
    rows = sorted(
        (key, position, n, value) for n, (key, position, value) in enumerate(specs)
    )
    events_df = create_df(spark, rows, "owner long, position long, id long, value long")
    timeline = Timeline(events_df, ["owner"], ["position", "id"], busy)
    sums, maxima, lags = [], [], []
    for index, row in enumerate(rows):
        preceding = [
            value
            for key, *_, value in rows[:index]
            if key == row[0] and value is not None
        ]
        sums.append((*row, sum(preceding)))
        maxima.append((*row, max(preceding, default=None)))
        lags.append((*row, *[*reversed(preceding), None, None, None][:3]))
    assert sorted(collect_tuples(timeline.with_running_sum("value", "sum"))) == sums
    assert sorted(collect_tuples(timeline.with_running_max("value", "max"))) == maxima
    assert (
        sorted(collect_tuples(timeline.with_previous("value", "a", "b", "c"))) == lags
    )


@fast_hypothesis_settings
@given(
    st.sets(st.tuples(st.integers(0, 2), st.integers(0, 14)), min_size=25),
    st.integers(1, 4),
)
def test_consecutive_day_windows(spark, key_days, length):
    def to_date(offset):
        return date(2016, 2, 22) + timedelta(offset)

    df = create_df(
        spark,
        [(key, to_date(n), n) for key, n in key_days],
        "key long, day date, value long",
    )
    windows = [(key, list(range(n, n + length))) for key, n in sorted(key_days)]
    expected = [
        (key, to_date(window[0]), window, sum(window))
        for key, window in windows
        if all((key, n) in key_days for n in window)
    ]
    result_df = days.consecutive_day_windows(df, "key", "day", "value", length)
    assert sorted(collect_tuples(result_df)) == expected


@fast_hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 2), st.none() | st.integers(-5, 5)), min_size=40),
    st.integers(1, 4),
)
def test_top_k_filters_keep_ties_and_skip_nulls(spark, rows, k):
    def rank_values(group):
        return sorted(
            {v for g, v in rows if g == group and v is not None}, reverse=True
        )

    df = create_df(spark, rows, "group long, value long")
    top = [
        (g, v, rank_values(g).index(v) + 1) for g, v in rows if v in rank_values(g)[:k]
    ]
    extremes = [
        (g, v) for g, v in rows if v in rank_values(g)[:k] + rank_values(g)[-k:]
    ]
    assert Counter(
        collect_tuples(ranking.filter_top_k_values(df, "value", k, "group"))
    ) == Counter(top)
    assert Counter(
        collect_tuples(ranking.filter_extreme_k_values(df, "value", k, "group"))
    ) == Counter(extremes)


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(-3, 3), st.integers(-2, 2)),
        min_size=60,
    )
)
def test_exact_percentiles(spark, specs):
    rows = [
        (key, (bucket << ranking.BUCKET_BITS) + offset) for key, bucket, offset in specs
    ]
    quantiles = {"median": Fraction(1, 2), "high": Fraction(9, 10), "top": Fraction(1)}
    expected = []
    for key in sorted({key for key, _ in rows}):
        values = sorted(value for row_key, value in rows if row_key == key)
        percentiles = [
            values[math.ceil(q * len(values)) - 1] for q in quantiles.values()
        ]
        expected.append((key, len(values), *percentiles))
    values = create_df(spark, rows, "key long, value long")
    assert (
        sorted(
            collect_tuples(ranking.exact_percentiles(values, "key", "value", quantiles))
        )
        == expected
    )


@fast_hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.none() | st.integers(0, 2), st.booleans()),
        min_size=30,
    )
)
def test_relational_division(spark, rows):
    excluded = {entity for entity, item, _ in rows if (entity, item, True) not in rows}
    df = create_df(spark, rows, "entity long, item long, seen boolean")
    result_df = filter_all_items_match(df, "entity", "item", "seen")
    assert sorted(collect_tuples(result_df)) == sorted(
        {(row[0],) for row in rows if row[0] not in excluded}
    )


@fast_hypothesis_settings
@given(
    st.lists(
        st.none() | st.integers(-130, 130) | st.integers(-(2**63), 2**63 - 1),
        min_size=80,
    )
)
def test_profile_counts_are_exact_for_integers(spark, values):
    profile_df = profile_columns(
        {"numbers": create_df(spark, [(value,) for value in values], "n long")}
    )
    counts = len(values), values.count(None), len(set(values) - {None})
    assert collect_tuples(profile_df) == [("numbers", "n", *counts)]


def test_explode_range_across_chunk_boundaries(spark):
    stops = [
        0,
        1,
        EXPANSION_CHUNK_SIZE - 1,
        EXPANSION_CHUNK_SIZE,
        3 * EXPANSION_CHUNK_SIZE + 1,
    ]
    ranges_df = create_df(spark, [(0, n) for n in stops], "start long, stop long")
    counts_df = (
        explode_range(ranges_df, "start", "stop", "number").groupBy("stop").count()
    )
    assert dict(collect_tuples(counts_df)) == {n: n for n in stops if n}


def test_expand_cartesian_tiles_across_chunk_boundaries(spark):
    chunk_size = TILE_ROWS // 6
    tiles = [
        (n, [1, 2], [3, 3, 4], n)
        for n in (0, 1, chunk_size, chunk_size + 1, 3 * chunk_size - 1)
    ]
    schema = "id int, a array<int>, b array<int>, copies long"
    tiles_df = create_df(spark, [*tiles, (2, [], [5], 2)], schema)
    counts_df = (
        expand_cartesian_tiles(tiles_df, ["id"], ["a", "b"], "copies")
        .groupBy("id", "a", "b")
        .count()
    )
    expected = {
        (n, a, b, n * bs.count(b))
        for n, _, bs, _ in tiles[1:]
        for a in (1, 2)
        for b in bs
    }
    assert set(collect_tuples(counts_df)) == {*expected, (2, None, 5, 2)}


def test_connected_components_of_long_chains_and_star_graph(spark):
    random_ids = random.Random(1).sample(range(1000, 1500), 500)
    chain_edges = [*pairwise(range(-200, 200)), *pairwise(random_ids)]
    star_edges = [(2**40, leaf) for leaf in range(5000, 5300)]
    edges_df = create_df(
        spark, [*chain_edges, *star_edges, *star_edges, (9999, 9999)], "a long, b long"
    )
    expected = dict.fromkeys(range(-199, 200), -200) | dict.fromkeys(
        range(1001, 1500), 1000
    )
    expected |= dict.fromkeys([2**40, *range(5001, 5300)], 5000)
    with Scratch(spark) as scratch:
        assert sorted(
            collect_tuples(find_connected_components(edges_df, scratch))
        ) == sorted(expected.items())


@pytest.mark.parametrize(
    "stalled", [False, True], ids=["combining", "plain repetition"]
)
def test_fixed_point_with_long_cycle_and_isolated_node(spark, monkeypatch, stalled):
    if stalled:
        monkeypatch.setattr("hailstone.operators.fixed_point.REQUIRED_PROGRESS", 0)
    size = 30
    entries = [(node, (node + 1) % size, 0.6) for node in range(size)]
    constants = np.random.default_rng(1).normal(size=size + 1)
    matrix = np.zeros((size + 1, size + 1))
    for src, dst, weight in entries:
        matrix[dst, src] = weight
    nodes = [(node, constant, 1e-8) for node, constant in enumerate(constants)]
    with Scratch(spark) as scratch:
        solution_df = solve_fixed_point(
            create_df(spark, nodes, "node long, constant double, tolerance double"),
            [create_df(spark, entries, "sender long, receiver long, weight double")],
            scratch,
        )
        values = [value for _, value in sorted(collect_tuples(solution_df))]
    assert values == pytest.approx(
        np.linalg.solve(np.eye(size + 1) - matrix, constants), abs=1e-7
    )


def test_fixed_point_does_not_reshuffle_matrix_on_each_multiplication(spark):
    size, values = 300, []
    nodes_df = spark.range(size).selectExpr(
        "id AS node", "1D AS constant", "1e-8 AS tolerance"
    )
    # Node 0 is the sender for half of the entries, and each node's incoming weights sum to 0.5.
    entries_df = spark.range(size * size).selectExpr(
        f"greatest(id div {size} - {size // 2}, 0) AS sender",
        f"id % {size} AS receiver",
        f"0.5D / {size} AS weight",
    )

    def solve() -> None:
        with Scratch(spark) as scratch:
            values.extend(
                v
                for _, v in collect_tuples(
                    solve_fixed_point(nodes_df, [entries_df], scratch)
                )
            )

    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_SETTING: "1000"}
    with session_settings(spark, conf):
        tasks = collect_task_metrics(spark, solve)
    assert values == pytest.approx([2] * size)
    assert (
        sum(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 3 * size**2
    )
