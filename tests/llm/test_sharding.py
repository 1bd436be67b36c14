"""Tests for jump consistent hashing and shard storage."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hailstone.llm import queries, sharding
from hailstone.session import session_settings
from tests.compare import create_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df


def reference_jump_hash(key: int, shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 8, 9, 1000, 2**31 - 1]
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(2000)),
    ]
    hash_cols = [sharding.jump_hash(F.col("key"), shards) for shards in shard_counts]
    actual = collect_tuples(
        create_df(spark, [(key,) for key in keys], "key long").select(*hash_cols)
    )
    assert actual == [
        tuple(reference_jump_hash(key, shards) for shards in shard_counts)
        for key in keys
    ]


def test_adding_shards_rebalances_evenly_and_moves_rows_only_to_new_shards(spark):
    docs_df = spark.range(40_000).toDF("doc_id")
    assignments = collect_tuples(
        docs_df.select(
            "doc_id",
            sharding.assign_shard(docs_df, 8),
            sharding.assign_shard(docs_df, 10),
        )
    )
    moved_rows = [row for row in assignments if row[1] != row[2]]
    assert (
        sorted(collect_tuples(sharding.find_rows_to_move(docs_df, 8, 10))) == moved_rows
    )
    assert {new_shard for _, _, new_shard in moved_rows} == {8, 9}
    shard_sizes = Counter(new_shard for _, _, new_shard in assignments).values()
    assert list(shard_sizes) == pytest.approx([4_000] * 10, rel=0.05)


def test_int_and_long_keys_map_to_same_shard(spark):
    ids_df = spark.range(100).selectExpr("id", "int(id) AS narrow")
    shards_differ = sharding.assign_shard(ids_df, 8, "id") != sharding.assign_shard(
        ids_df, 8, "narrow"
    )
    assert ids_df.where(shards_differ).isEmpty()


def test_write_shards_preserves_edge_case_rows_and_is_independent_of_partitioning(
    spark,
):
    conflicting_cols = {
        name: F.lit("own") for name in ("row", "draw", "task", "size", "slot", "shard")
    }
    docs_df = (
        create_documents_df(spark, EDGE_CASE_ROWS)
        .withColumns(conflicting_cols)
        .withColumn("a.b", F.expr("map(1, 2)"))
    )
    rows, multi_partition_rows = (
        sharding.write_shards(docs_df.repartition(n), 3).collect() for n in (1, 5)
    )
    assert sorted(rows, key=str) == sorted(multi_partition_rows, key=str)
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert {(row.row, row.draw, row.task, row.size) for row in rows} == {("own",) * 4}
    assert len({row.shard for row in rows if row.doc_id == 20}) == 1
    assert_contiguous_slots(rows)


def test_hot_key_is_split_across_tasks_in_slot_order(spark, tmp_path):
    docs_df = spark.range(9_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, id, 0) doc_id", "'' text"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharding.write_shards(docs_df, 2, f"{tmp_path}/shards")
    rows = (
        sharding.read_shards(spark, f"{tmp_path}/shards")
        .orderBy("shard", "slot")
        .collect()
    )
    assert_contiguous_slots(rows)
    paths = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    doc_ids_per_file = [
        pq.ParquetFile(path).read()["doc_id"].to_pylist() for path in paths
    ]
    assert sum(doc_ids_per_file, []) == [row.doc_id for row in rows]
    assert max(map(len, doc_ids_per_file)) < 2_000


def test_write_shards_accepts_empty_input_and_rejects_zero_shards(spark):
    assert sharding.write_shards(create_documents_df(spark, []), 8).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        sharding.write_shards(create_documents_df(spark, []), 0)


def test_manifest_lists_size_checksum_and_shard_of_every_document(spark, tmp_path):
    rows = [(doc_id, [None, "", "é" * doc_id][doc_id % 3]) for doc_id in range(300)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    manifest = sorted(queries.document_shards(spark, str(tmp_path)).collect())
    payloads = [(text or "").encode() for _, text in rows]
    assert [row[1:4] for row in manifest] == [
        (len(payload) + 1, zlib.crc32(payload), "key") for payload in payloads
    ]
    assert {row.shard for row in manifest} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in manifest)
    assert_contiguous_slots(manifest)
