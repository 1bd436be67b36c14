"""Set-similarity join over sets that share a blocking key, computed in tiles of bounded size.

Each set is a graph node. Sets that share a key form a candidate bucket (the ``home`` column),
identified by its minimum node id, so a set that shares many keys with the same neighbours is
shuffled only once. A bucket that is too large for one task is split into blocks. Candidate pairs
are never materialized as rows: a task receives a tile of one or two blocks and emits only matches.

Texts generated from the same templates produce large buckets with few matches, and comparing all
their block pairs would replicate every set once per block. Such a bucket is first split by set
size, then by sketch partition hashes, and then filtered by comparing the sketches (see
``sketches``). Only the remaining candidate sets are shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hailstone.llm.support.forest import find_component_roots
from hailstone.llm.support.ragged import RaggedArray, lengths_to_offsets, ranges
from hailstone.llm.support.sketches import (
    SketchFilter,
    build_blocking_keys,
    build_set_sketches,
)
from hailstone.llm.support.workers import map_batches
from hailstone.operators.facts import union_by_name
from hailstone.operators.skew import skew_join_totals, get_shuffle_partitions, spread
from hailstone.sources.scratch import Scratch

SETS_PER_BLOCK = 500

# A set occupies one extra block slot (the `room` column) per this many items, capped at a whole
# block. Excluding its last set, a block therefore holds under 2 MB of items.
_ITEMS_PER_SET = 500

# Block capacity multiplier for sketches, which are smaller than full sets.
_SKETCHES_PER_SET = 4

# Only try splitting a bucket by sketch partition if its replication factor would exceed this.
_MIN_COPIES_TO_SPLIT = 4

# Bucket members with the same label are known to be in the same connected component.
_MEMBER_COLUMNS = ["home", "node", "room", "label"]


class TileComparer(Protocol):
    """Finds matching rows within one tile."""

    def partners(self, row: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the indices of the rows in ``candidate_mask`` that match ``row``."""


class InvertedIndex:
    """Maps each item to the tile rows that contain it. ``sets`` holds 0-based encoded item ids."""

    def __init__(self, sets: RaggedArray):
        encoded = pa.array(sets.values).dictionary_encode()
        item_ids = encoded.indices.to_numpy()
        self.sets = RaggedArray(item_ids, sets.offsets)
        self._holders = sets.owners[np.argsort(item_ids)]
        self._lengths = np.bincount(item_ids)
        self._starts = lengths_to_offsets(self._lengths)

    def count(self, items: np.ndarray) -> np.ndarray:
        """Count how many of ``items`` each row contains."""
        posting_indices = ranges(self._starts[items], self._lengths[items])
        return np.bincount(self._holders[posting_indices], minlength=len(self.sets))


def assign_candidate_buckets(keys_df: DataFrame) -> DataFrame:
    """Map (``key``, ``node``) rows to distinct (``home``, ``node``) rows, for shared keys only."""
    shared_keys_df = keys_df.groupBy("key").agg(
        F.min("node").alias("home"), F.max("node").alias("last")
    )
    shared_keys_df = shared_keys_df.where(F.col("home") != F.col("last")).drop("last")
    return (
        skew_join_totals(keys_df, shared_keys_df, "key")
        .select("home", "node")
        .distinct()
    )


@dataclass(frozen=True)
class SimilarityLinker:
    """Links ``sets`` (``node``, ``size``, ``items``) whose Jaccard similarity reaches ``percent``.

    ``comparer`` builds the ``TileComparer`` for each tile from its set sizes and items.
    """

    sets: DataFrame
    comparer: Callable[[np.ndarray, RaggedArray, int], TileComparer]
    percent: int
    scratch: Scratch
    block_sets: int = SETS_PER_BLOCK

    def roots(self, members_df: DataFrame) -> DataFrame:
        """Map each linked non-root ``node`` to its ``root``, the minimum node of its component.

        The first pass compares sets within each block. An oversized bucket is split into blocks in
        two independent ways, which connects a large group of near-duplicates at linear cost. The
        second pass compares members outside an oversized bucket's largest component with all their
        candidates in that bucket. No link that would merge two components is missed.
        """
        blocks_df = self.scratch.keep(
            self._in_blocks(self.scratch.keep(self._with_room(members_df)), 0)
        )
        oversized_buckets_df = (
            blocks_df.where(F.col("block") == 1).select("home").distinct()
        )
        oversized_members_df = self.scratch.keep(
            skew_join_totals(blocks_df.drop("block"), oversized_buckets_df, "home")
        )
        tiles_df = union_by_name(
            assignment_df.select(
                "home", "node", F.col("block").alias("i"), F.lit(seed).alias("j")
            )
            for seed, assignment_df in enumerate(
                [blocks_df, self._in_blocks(oversized_members_df, 1)]
            )
        )
        links_df = self._compare(
            tiles_df.withColumn("label", F.col("node")), _find_spanning_links
        )
        roots_df = find_component_roots(links_df, self.scratch)
        if oversized_members_df.isEmpty():
            return roots_df

        labelled_df = oversized_members_df.join(roots_df, "node", "left")
        flagged_df = self._sided(
            labelled_df.withColumn("label", F.coalesce("root", "node"))
        )
        max_open_blocks = flagged_df.agg(F.max("opened")).first()[0]
        if not max_open_blocks:
            return roots_df
        flagged_df = self._narrowed(flagged_df) if max_open_blocks > 1 else flagged_df
        extra_links_df = self._compare(
            self._block_pairs(flagged_df), _find_spanning_links
        )
        return find_component_roots(roots_df.union(extra_links_df), self.scratch)

    def pairs(self, members_df: DataFrame) -> DataFrame:
        """Return each matching pair once, with ``one`` < ``other``. Quadratic in group size."""
        flagged_df = self._sided(
            self._with_room(members_df).withColumn("label", F.col("node"))
        )
        return self._compare(
            self._block_pairs(self._narrowed(flagged_df)), _find_all_links
        ).distinct()

    def _with_room(self, members_df: DataFrame) -> DataFrame:
        slots = F.least(
            1 + F.floor(F.col("size") / _ITEMS_PER_SET), F.lit(self.block_sets)
        )
        return members_df.join(self.sets.select("node", slots.alias("room")), "node")

    def _in_blocks(
        self, members_df: DataFrame, seed: int, *group_cols: str
    ) -> DataFrame:
        """Assign each bucket's members to blocks in a pseudorandom order determined by ``seed``.

        To avoid skew, members are salted (``lane``) across the shuffle partitions, and only the
        per-salt totals are windowed by bucket.
        """
        node_hash = F.xxhash64("node", F.lit(seed))
        slots = F.col("room")
        salted_df = members_df.withColumn(
            "lane", F.pmod(node_hash, F.lit(get_shuffle_partitions(members_df)))
        )
        salted_key = ["home", *group_cols, "lane"]
        bucket_window = Window.partitionBy("home", *group_cols).orderBy("lane")
        offsets_df = salted_df.groupBy(*salted_key).agg(F.sum(slots).alias("room"))
        offsets_df = offsets_df.select(
            *salted_key, (F.sum(slots).over(bucket_window) - slots).alias("earlier")
        )
        local_offset = (
            F.sum(slots).over(
                Window.partitionBy(*salted_key).orderBy(node_hash, "node")
            )
            - slots
        )
        block_id = F.expr(f"(earlier + within) div {self.block_sets} AS block")
        return (
            salted_df.withColumn("within", local_offset)
            .join(offsets_df, salted_key)
            .select(*members_df.columns, block_id)
        )

    def _sided(self, members_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Flag members outside their bucket's largest label as ``open``; drop single-label buckets.

        ``opened`` and ``closed`` are the block counts of the flagged and unflagged members.
        ``tiles`` is the replication factor a member needs for each open block to be compared with
        every block.
        """
        label_slots_df = members_df.groupBy("home", "label").agg(
            F.sum("room").alias("room")
        )
        bucket_stats_df = label_slots_df.groupBy("home").agg(
            F.max(F.struct("room", "label"))["label"].alias("main"),
            F.ceil((F.sum("room") - F.max("room")) / self.block_sets).alias("opened"),
            F.ceil(F.max("room") / self.block_sets).alias("closed"),
        )
        return self.scratch.keep(
            skew_join_totals(
                members_df.select(*_MEMBER_COLUMNS, *extra_cols),
                bucket_stats_df.where("opened > 0"),
                "home",
            )
            .withColumn("open", F.expr("label != main"))
            .withColumn("tiles", F.expr("opened + if(open, closed, 0)"))
        )

    def _narrowed(self, flagged_df: DataFrame) -> DataFrame:
        """Split each bucket into groups of labels connected by pairs passing the sketch filter."""
        candidate_sets_df = self.sets.join(flagged_df.select("node").distinct(), "node")
        sketches_df = build_set_sketches(
            candidate_sets_df, self.percent
        ).withColumnRenamed("node", "set")
        sketches_df = self.scratch.keep(
            sketches_df.withColumn("node", F.xxhash64("set", "grade"))
        )
        sketches_per_block = self.block_sets * _SKETCHES_PER_SET
        sketch_linker = SimilarityLinker(
            sketches_df, SketchFilter, self.percent, self.scratch, sketches_per_block
        )
        member_sketches_df = flagged_df.withColumnRenamed("node", "set").join(
            sketches_df, "set"
        )
        sub_buckets_df = sketch_linker._split(
            sketch_linker._sided(
                member_sketches_df.withColumn("home", F.xxhash64("home", "grade"))
            )
        )
        candidate_links_df = sketch_linker._compare(
            sketch_linker._block_pairs(sub_buckets_df), _find_spanning_links
        )
        groups_df = find_component_roots(candidate_links_df, self.scratch).toDF(
            "label", "group"
        )
        bucket_id = F.xxhash64("home", F.coalesce("group", "label"))
        return self._sided(
            flagged_df.join(groups_df, "label", "left").withColumn("home", bucket_id)
        )

    def _split(self, flagged_df: DataFrame) -> DataFrame:
        """Repeatedly split sketch buckets by blocking key while that at least halves their cost."""
        finished_dfs = []
        total_tiles = F.sum("tiles").alias("tiles")
        for level in count():
            expensive_df = flagged_df.where(F.col("opened") > _MIN_COPIES_TO_SPLIT)
            if expensive_df.isEmpty():
                return union_by_name([*finished_dfs, flagged_df])
            sketches_df = self.sets.join(expensive_df.select("node").distinct(), "node")
            keyed_df = expensive_df.join(
                build_blocking_keys(sketches_df, self.percent, level), "node"
            )
            keyed_df = keyed_df.select(
                "*", F.col("home").alias("parent"), F.explode("keys").alias("key")
            )
            keyed_df = keyed_df.withColumn("home", F.xxhash64("parent", "key")).select(
                *_MEMBER_COLUMNS, "parent"
            )
            sub_buckets_df = self._sided(self.scratch.keep(keyed_df), "parent")
            costs_df = expensive_df.select("home", "tiles").union(
                sub_buckets_df.selectExpr("parent", "-2 * tiles")
            )
            splittable_df = self.scratch.keep(
                costs_df.groupBy("home").agg(total_tiles).where("tiles >= 0")
            )
            finished_dfs.append(flagged_df.join(splittable_df, "home", "left_anti"))
            flagged_df = sub_buckets_df.join(
                splittable_df.toDF("parent", "saved"), "parent", "left_semi"
            ).drop("parent")

    def _block_pairs(self, flagged_df: DataFrame) -> DataFrame:
        """Build tiles that pair each block of ``open`` members with every block in its bucket."""
        block_index = F.expr("block + if(open, 0, opened)")
        return (
            self._in_blocks(flagged_df, 2, "open")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumns(
                {
                    "i": F.least(block_index, "other"),
                    "j": F.greatest(block_index, "other"),
                }
            )
            .select("home", "node", "i", "j", "label")
        )

    def _compare(self, tiles_df: DataFrame, find_links: Callable) -> DataFrame:
        make_comparer = partial(self.comparer, percent=self.percent)
        tile_key = ["home", "i", "j"]

        def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for batch in batches:
                rows = batch["rows"].flatten()
                labels, sizes = (
                    rows.field("label").to_numpy(),
                    rows.field("size").to_numpy(),
                )
                items = RaggedArray.of_lists(rows.field("items"))
                tile_offsets = lengths_to_offsets(
                    batch["rows"].value_lengths().to_numpy()
                )
                tile_links = [
                    find_links(
                        labels[start:stop],
                        make_comparer(sizes[start:stop], items.slice(start, stop)),
                    )
                    for start, stop in zip(tile_offsets, tile_offsets[1:])
                ]
                yield np.hstack([np.empty((2, 0), np.int64), *tile_links])

        grouped_df = (
            spread(tiles_df.join(self.sets, "node"), *tile_key)
            .groupBy(*tile_key)
            .agg(F.collect_list(F.struct("label", "size", "items")).alias("rows"))
        )
        return map_batches(
            grouped_df.where(F.size("rows") > 1).select("rows"),
            compare_tiles,
            "one long, other long",
        )


def _find_spanning_links(labels: np.ndarray, comparer: TileComparer) -> np.ndarray:
    """Return links between labels that span the tile's connected components.

    Rows with the same label are already connected, so those with the most frequent label can skip
    their own search.
    """
    unique_labels, counts = np.unique(labels, return_counts=True)
    components = labels.copy()
    for row in np.flatnonzero(labels != unique_labels[counts.argmax()]):
        candidate_mask = components != components[row]
        if not candidate_mask.any():
            break
        if len(matches := comparer.partners(row, candidate_mask)):
            to_merge = np.append(components[matches], components[row])
            components[np.isin(components, to_merge)] = to_merge.min()
    return np.array([labels, components])[:, labels != components]


def _find_all_links(labels: np.ndarray, comparer: TileComparer) -> np.ndarray:
    matches = [
        comparer.partners(row, labels > label) for row, label in enumerate(labels)
    ]
    return np.array(
        [np.repeat(labels, list(map(len, matches))), labels[np.concatenate(matches)]]
    )
