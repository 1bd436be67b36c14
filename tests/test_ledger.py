"""Tests for ID ranges and range-based lookups in the ride ledger."""

import random
from pathlib import Path

import pytest

from hailstone.jobs.ledger import FACT_COLUMNS, RideLedger
from hailstone.sources.id_ranges import MAX_RANGES, IdRanges
from tests.compare import create_df, collect_task_metrics, collect_tuples

SPARSE_IDS = [
    -(2**63),
    2**63 - 1,
    *(random.Random(n).getrandbits(63) - 2**62 for n in range(5000)),
]


def make_ids_df(spark, ids):
    return create_df(spark, [(request_id,) for request_id in ids], "request_id long")


def make_entries_df(spark, ids, settled=False, **facts):
    columns = [
        f"cast({facts.get(name, 'NULL')} AS {dtype}) {name}"
        for name, dtype in FACT_COLUMNS.items()
    ]
    return make_ids_df(spark, ids).selectExpr(
        "request_id", f"{settled} AS settled", *columns
    )


def test_outlier_ids_get_separate_ranges(spark):
    ids = [-(2**50), 5, 5, None, *range(10**6, 10**6 + 50_000), 2**40]
    id_ranges = IdRanges.of(make_ids_df(spark, ids), "request_id")
    assert id_ranges.ranges[:2] == [(-(2**50),) * 2, (5, 5)] and id_ranges.ranges[
        -1
    ] == (2**40, 2**40)
    assert sum(max_id - min_id + 1 for min_id, max_id in id_ranges.ranges) == 50_003
    assert id_ranges.rows == 50_004


@pytest.mark.parametrize("ids", [[], SPARSE_IDS], ids=["none", "scattered"])
def test_ranges_cover_all_ids_within_max_ranges(spark, ids):
    ids_df = make_ids_df(spark, ids)
    id_ranges = IdRanges.of(ids_df, "request_id")
    assert len(id_ranges.ranges) <= MAX_RANGES
    assert ids_df.where(id_ranges.cover("request_id")).count() == len(ids)


def test_probe_prunes_unrelated_buckets(spark, tmp_path):
    ledger = RideLedger(spark, str(tmp_path)).with_entries(
        make_entries_df(spark, SPARSE_IDS)
    )
    target_id = SPARSE_IDS[7]
    other_bucket_files = [
        file
        for file in Path(tmp_path).glob("*/bucket=*/*.parquet")
        if file.parent.name != f"bucket={target_id >> ledger.segments[0].shift}"
    ]
    assert other_bucket_files
    for file in other_bucket_files:
        # Corrupt these files so that the probe fails if it reads any of them.
        file.write_text("not Parquet")
    assert collect_tuples(
        ledger.probe(IdRanges([(target_id, target_id)], 1)).select("request_id")
    ) == [(target_id,)]


def test_compaction_preserves_facts_and_limits_segment_count(spark, tmp_path):
    ledger = RideLedger(spark, str(tmp_path)).with_entries(
        make_entries_df(spark, range(40), driver_id=3)
    )
    for request_id in range(5):
        ledger = ledger.with_entries(
            make_entries_df(spark, [request_id], request_id > 1, amount=9)
        )
    assert [segment.rides for segment in ledger.segments] == [40, 4, 1]
    for snapshot in (
        ledger,
        ledger.with_entries(make_entries_df(spark, range(100, 140), settled=True)),
    ):
        pending = sorted(
            collect_tuples(
                snapshot.pending().select("request_id", "driver_id", "amount")
            )
        )
        assert pending == [(0, 3, 9), (1, 3, 9), *((n, 3, None) for n in range(5, 40))]
    assert len(snapshot.segments) == 1


def test_large_dense_batch_yields_one_range_in_single_scan(spark):
    ids_df = spark.range(0, 3_000_000, 3).toDF("request_id")
    results = []
    tasks = collect_task_metrics(
        spark, lambda: results.append(IdRanges.of(ids_df, "request_id"))
    )
    assert results == [IdRanges([(0, 2_999_997)], 1_000_000)]
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 1_100_000
