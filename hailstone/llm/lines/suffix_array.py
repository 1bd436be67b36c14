"""A distributed suffix array over many strings, built by prefix doubling (Manber and Myers, 1993).

Each row is one symbol. ``at`` is its position, which is consecutive within a string, and ``stop``
is the exclusive end position of its string. Equal values are aggregated before sorting, so a very
frequent symbol or a large group of identical strings does not cause partition skew.

A prefix is doubled by concatenating the ranks of its two halves, which is local to its string. Only
re-ranking the concatenated prefixes needs a global sort, so that runs after every second doubling,
as recommended by Dementiev et al. in "Better External Memory Suffix Array Construction" (2008).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailstone.llm.support.ordering import with_range_id, with_previous_non_null
from hailstone.sources.scratch import Scratch

_DOUBLINGS_PER_SORT = 2
_PREFIX_GROWTH_FACTOR = 2**_DOUBLINGS_PER_SORT


def add_rank(distinct_df: DataFrame) -> DataFrame:
    """Add a ``rank`` that orders distinct rows. Ranks have gaps and are not stable across jobs."""
    sorted_df = distinct_df.repartitionByRange(
        *distinct_df.columns
    ).sortWithinPartitions(*distinct_df.columns)
    return sorted_df.withColumn("rank", F.monotonically_increasing_id())


def compute_suffix_ranks(symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each suffix's ``at``, ``length`` and ``ranks``, an array that sorts in suffix order.

    ``symbols`` must also have each symbol's ``rank`` and its string's length as ``span``. ``ranks``
    holds the ranks of consecutive, progressively wider blocks of the suffix: four of width 1, three
    of width 4, three of width 16 and so on. A string is finished once the prefix width covers it,
    so a few long strings add iterations but little work.
    """
    max_length = symbols.agg(F.max("span")).first()[0] or 0
    active = scratch.keep(_widened(symbols.withColumn("ranks", F.array("rank")), 1))
    width, finished = _PREFIX_GROWTH_FACTOR, []
    while width < max_length:
        finished.append(active.where(F.col("span") <= width))
        remaining = active.where(F.col("span") > width)
        reranked = remaining.join(
            add_rank(remaining.select("prefix").distinct()), "prefix"
        )
        active = scratch.keep(_widened(reranked, width))
        width *= _PREFIX_GROWTH_FACTOR
    length = (F.col("stop") - F.col("at")).alias("length")
    return reduce(DataFrame.unionByName, [*finished, active]).select(
        "at", length, "ranks"
    )


def build_suffix_array(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per distinct suffix from :func:`compute_suffix_ranks`, in ``ranks`` ranges.

    Each row has the suffix's ``length``, its number of occurrences (``copies``), its earliest
    position (``first``), and the length of its longest common prefix (LCP) with the preceding
    suffix in sort order (``common``).
    """
    distinct_suffixes = suffixes.groupBy("ranks").agg(
        F.min("length").alias("length"),
        F.min("at").alias("first"),
        F.count("*").alias("copies"),
    )
    entries = with_range_id(distinct_suffixes, ["ranks"], scratch)
    with_previous = with_previous_non_null(
        entries, ["ranks"], F.struct("ranks", "length", "first"), "other"
    )
    pairs = with_previous.select(
        F.struct(*entries.columns).alias("entry"),
        F.col("other.first").alias("other_first"),
        F.least("length", "other.length").alias("room"),
        F.lit(0).cast("long").alias("common"),
        _count_common_blocks("ranks", "other.ranks").alias("blocks"),
    )
    finished = []
    while True:
        pairs = scratch.keep(_extend_common_prefix(pairs))
        finished.append(pairs.where("NOT open").select("entry.*", "common"))
        if pairs.where("open").isEmpty():
            return reduce(DataFrame.unionByName, finished)
        pairs = _compare_next_blocks(pairs.where("open"), suffixes)


def _widened(suffixes: DataFrame, width: int) -> DataFrame:
    """Run the doublings up to the next sort on the ``width``-symbol prefixes ordered by ``rank``.

    The new ``prefix`` is the array of its blocks' ranks. A prefix truncated by the end of its
    string sorts first.
    """
    string_window = Window.partitionBy("stop").orderBy("at")
    doubled = suffixes.withColumn("prefix", F.array("rank"))
    for step in range(_DOUBLINGS_PER_SORT):
        doubled_prefix = F.concat(
            "prefix", F.lead("prefix", width << step).over(string_window)
        )
        doubled = doubled.withColumn("prefix", F.coalesce(doubled_prefix, "prefix"))
    ranks = F.concat("ranks", F.slice("prefix", 2, _PREFIX_GROWTH_FACTOR - 1))
    return doubled.select("at", "stop", "span", "prefix", ranks.alias("ranks"))


def _count_common_blocks(ranks_col: str, other_ranks_col: str) -> Column:
    """Count the leading blocks that two distinct suffixes have in common."""
    block_matches = F.zip_with(
        ranks_col, other_ranks_col, lambda left, right: left.eqNullSafe(right)
    )
    return F.zeroifnull(F.array_position(block_matches, False) - 1)


def _extend_common_prefix(pairs: DataFrame) -> DataFrame:
    """Extend ``common`` by the length of the matching ``blocks``.

    A pair stays ``open`` if the next block is wider than one symbol and neither suffix has ended.
    """
    last_block = F.col("blocks") - 1
    width = F.pow(
        F.lit(_PREFIX_GROWTH_FACTOR), F.floor(last_block / (_PREFIX_GROWTH_FACTOR - 1))
    ).cast("long")
    lcp_length = F.least(
        F.col("common") + width * (last_block % (_PREFIX_GROWTH_FACTOR - 1) + 1), "room"
    )
    is_open = (width > 1) & (lcp_length < F.col("room"))
    return pairs.withColumns({"common": lcp_length, "open": is_open}).drop("blocks")


def _compare_next_blocks(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compare the two suffixes that start just after each pair's known common prefix."""
    for side, start_col in (("own", "entry.first"), ("other", "other_first")):
        ranks_lookup = suffixes.select("at", F.col("ranks").alias(side))
        pairs = pairs.withColumn("at", F.col(start_col) + F.col("common")).join(
            ranks_lookup, "at"
        )
    return pairs.withColumn("blocks", _count_common_blocks("own", "other")).drop(
        "at", "own", "other"
    )
