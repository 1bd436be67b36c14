"""Approximate nearest neighbour search by cosine similarity, using collision-counting LSH.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing" (VLDB 2015). Each hash table sorts
the vectors by one random projection. A vector collides with a query if it falls in a window centred
on the query, and vectors that collide in enough tables are scored exactly. Widening the windows
replaces building new tables for a larger radius (virtual rehashing).

The index is built once and persisted. It is partitioned into cells by projection (see ``cells``),
and oversized cells are split into shards by id hash, so duplicate vectors do not cause skew. A
query first searches one shard of its own cell (see ``collisions``) to bound its search radius, then
probes the other shards within that radius. Closer neighbours mean fewer shards to probe; on
unclustered data, every shard is probed.

Rows are dropped if the id is null, or if the vector is null, empty or zero or contains a null or
non-finite value. Duplicate ids are deduplicated to their smallest valid vector. Vectors of
different dimensions are never compared. Ties are broken by the smaller id, and empty input returns
an empty result.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailstone.llm.neighbours.cells import add_probe_cells
from hailstone.llm.neighbours.collisions import (
    MIN_RADIUS,
    CollisionSearch,
    build_hash_tables,
)
from hailstone.llm.neighbours.vectors import TopNeighbours, Vectors
from hailstone.llm.support.corpus import Workspace
from hailstone.llm.support.ragged import RaggedArray
from hailstone.operators.skew import spread
from hailstone.sources.scratch import Scratch, new_scratch_path

SHARD_ROWS = 8192

# A shard probed by more than this many queries is replicated across several tasks.
BLOCK_QUERIES = 32_768

_CELL_KEY = ["size", "cell"]

# Searches one shard, given its vectors, its hash tables, the queries and each query's maximum radius.
SearchFn = Callable[[Vectors, pa.Table, Vectors, np.ndarray], list[TopNeighbours]]


class NeighbourIndex:
    """A nearest neighbour index written to ``path`` by :func:`build_index`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._cells = spark.read.parquet(f"{path}/cells")
        self._entries = spark.read.parquet(f"{path}/entries")
        self._depth = self._cells.agg(F.max("depth")).first()[0] or 0

    def search(
        self, queries: DataFrame, k: int = 5, miss_rate: float = 0.1
    ) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours as ``query_id, rank, vec_id, score``.

        ``queries`` must have ``vec_id`` and ``embedding`` columns. A query never matches the row
        with its own id. ``score`` is the exact cosine similarity. The farthest true neighbour is
        missed with probability at most ``miss_rate``, and closer ones less often.
        """
        search_fn = partial(_search_by_collisions, k=k, miss_rate=miss_rate)
        with Workspace(self._spark) as workspace:
            query_df = workspace.keep(
                _assign_cell(_prepare_vectors(queries), self._depth)
            )
            home_probes = _assign_shard(query_df, self._cells).withColumn(
                "radius", F.lit(math.inf)
            )
            home_matches = workspace.keep(
                self._visited(home_probes, k, search_fn, workspace)
            )

            max_distance = F.sqrt(
                F.greatest(2 - 2 * F.min("score"), F.lit(MIN_RADIUS**2))
            )
            query_radii = home_matches.groupBy(F.col("query_id").alias("id")).agg(
                F.when(F.count("*") == k, max_distance).alias("radius"),
                F.min("shard").alias("home"),
            )
            bounded_df = (
                query_df.drop("cell")
                .join(query_radii, "id", "left")
                .fillna({"radius": math.inf})
            )
            other_probes = self._in_reach(bounded_df, workspace).where(
                "NOT shard <=> home"
            )
            other_matches = self._visited(other_probes, k, search_fn, workspace)
            return workspace.result(
                _ranked(home_matches.union(other_matches), k), "neighbours"
            )

    def search_exhaustively(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return the exact neighbours by brute force, with the same schema as :meth:`search`."""

        def scan_shard(
            shard: Vectors, _: pa.Table, asking: Vectors, radii: np.ndarray
        ) -> list[TopNeighbours]:
            rows = np.arange(len(shard.ids))
            return [
                shard.best(rows, asking, query_index, k)
                for query_index in range(len(radii))
            ]

        with Workspace(self._spark) as workspace:
            unbounded_df = _prepare_vectors(queries).withColumn(
                "radius", F.lit(math.inf)
            )
            matches = self._visited(
                self._in_reach(unbounded_df, workspace), k, scan_shard, workspace
            )
            return workspace.result(_ranked(matches, k), "neighbours")

    def _in_reach(self, asking: DataFrame, scratch: Scratch) -> DataFrame:
        """Explode each query into one row per ``shard`` of the cells within its ``radius``."""
        cells = scratch.keep(add_probe_cells(asking, self._depth)).withColumn(
            "cell", F.explode("cells")
        )
        part_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        probes = (
            cells.drop("cells")
            .join(self._cells, _CELL_KEY)
            .withColumn("part", part_ids)
        )
        return probes.withColumn("shard", F.xxhash64(*_CELL_KEY, "part"))

    def _visited(
        self, probes: DataFrame, k: int, search_fn: SearchFn, scratch: Scratch
    ) -> DataFrame:
        """Cogroup the probed shards with their queries and return the top ``k`` per query and shard."""
        if k < 1:
            raise ValueError("k must be at least 1")

        def search_shard(
            key: tuple, entries: pa.Table, query_rows: pa.Table
        ) -> pa.Table:
            is_vector = entries["id"].is_valid()
            shard = Vectors(entries.filter(is_vector))
            query_vectors = Vectors(query_rows)
            tables = (
                entries.select(["table", "edges", "strips"])
                .drop_null()
                .sort_by("table")
            )
            results = search_fn(
                shard,
                tables,
                query_vectors,
                query_rows.sort_by("id")["radius"].to_numpy(),
            )
            rows, cosines = map(np.concatenate, zip(*results))
            query_ids = np.repeat(
                query_vectors.ids, [len(top_k.rows) for top_k in results]
            )
            columns = [
                query_ids,
                shard.ids[rows],
                cosines,
                pa.repeat(key[0], len(rows)),
            ]
            return pa.table(columns, ["query_id", "vec_id", "score", "shard"])

        num_blocks = F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks")
        block_counts = scratch.keep(probes.groupBy("shard").agg(num_blocks))
        task_key = ["shard", "block"]
        block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        query_block = F.pmod(F.xxhash64("id", "shard"), F.col("blocks")).alias("block")
        replicated_shards = self._entries.join(block_counts, "shard").withColumn(
            "block", block_ids
        )
        salted_queries = probes.join(block_counts, "shard").select(
            "shard", query_block, "id", "vector", "radius"
        )
        return (
            spread(replicated_shards, *task_key)
            .groupBy(*task_key)
            .cogroup(spread(salted_queries, *task_key).groupBy(*task_key))
            .applyInArrow(
                search_shard, "query_id long, vec_id long, score double, shard long"
            )
        )


def build_index(
    vectors: DataFrame,
    path: str | None = None,
    tables: int = 192,
    shard_rows: int = SHARD_ROWS,
) -> NeighbourIndex:
    """Build an index of the ``vec_id`` and ``embedding`` columns and write it to a new directory.

    More ``tables`` leave fewer candidates to verify, at a cost of one byte per vector per table.
    """
    spark = vectors.sparkSession
    path = path or new_scratch_path(spark, "index")
    with Workspace(spark) as workspace:
        valid_df = workspace.keep(_prepare_vectors(vectors))
        depth = (max(valid_df.count() - 1, 0) // shard_rows).bit_length()
        assigned_df = workspace.keep(_assign_cell(valid_df, depth))
        num_parts = F.ceil(F.count("*") / shard_rows).alias("parts")
        cells = assigned_df.groupBy(*_CELL_KEY).agg(
            num_parts, F.lit(depth).alias("depth")
        )
        cells.write.parquet(f"{path}/cells")

        sharded_df = _assign_shard(assigned_df, spark.read.parquet(f"{path}/cells"))
        sharded_df = sharded_df.select("shard", "id", "vector")
        hash_table_schema = StructType.fromDDL("table int, edges binary, strips binary")
        schema = StructType([*sharded_df.schema, *hash_table_schema]).toNullable()
        build_entries = partial(
            _build_shard_entries, tables=tables, schema=to_arrow_schema(schema)
        )
        shards = spread(sharded_df, "shard").groupBy("shard")
        shards.applyInArrow(lambda shard: build_entries(shard), schema).write.parquet(
            f"{path}/entries"
        )
    return NeighbourIndex(spark, path)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Index ``vectors`` in scratch storage and run a single :meth:`~NeighbourIndex.search`."""
    return build_index(vectors, shard_rows=shard_rows).search(queries, k)


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 5
) -> float:
    """Return the fraction of brute-force neighbours present in ``results``, or 1 if there are none."""
    ground_truth = build_index(vectors, tables=1).search_exhaustively(queries, k)
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    recall = F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1))
    return (
        ground_truth.join(hits, ["query_id", "vec_id"], "left").agg(recall).first()[0]
    )


def _build_shard_entries(shard: pa.Table, tables: int, schema: pa.Schema) -> pa.Table:
    """Return a shard's index entries: one row per vector, plus one row per hash table."""
    edges, strips = build_hash_tables(Vectors(shard).units, tables)
    table_columns = {
        "shard": pa.repeat(shard["shard"][0], tables),
        "table": np.arange(tables),
        "edges": list(map(bytes, np.ascontiguousarray(edges))),
        "strips": list(map(bytes, strips)),
    }
    return pa.concat_tables(
        [shard, pa.table(table_columns)], promote_options="default"
    ).cast(schema)


def _search_by_collisions(
    shard: Vectors,
    tables: pa.Table,
    asking: Vectors,
    radii: np.ndarray,
    k: int,
    miss_rate: float,
) -> list[TopNeighbours]:
    edges, strips = (
        RaggedArray.of_bytes(tables[name].combine_chunks(), dtype).values.reshape(
            len(tables), -1
        )
        for name, dtype in (("edges", np.float64), ("strips", np.uint8))
    )
    return CollisionSearch(shard, edges, strips, k, miss_rate).search(asking, radii)


def _assign_cell(rows: DataFrame, depth: int) -> DataFrame:
    with_cells = add_probe_cells(rows.withColumn("radius", F.lit(0.0)), depth)
    return with_cells.select(*rows.columns, F.col("cells")[0].alias("cell"))


def _assign_shard(rows: DataFrame, cells: DataFrame) -> DataFrame:
    part_id = F.pmod(F.xxhash64("id"), F.col("parts"))
    return rows.join(cells, _CELL_KEY).withColumn(
        "shard", F.xxhash64(*_CELL_KEY, part_id)
    )


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        rows.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min("embedding").alias("vector"))
        .withColumn("size", F.size("vector"))
    )
