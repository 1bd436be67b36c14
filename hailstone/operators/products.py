"""Expand Cartesian products of arrays tile by tile, without shuffling the expanded rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hailstone.operators.skew import spread

# Maximum number of output rows generated from one shuffled row.
TILE_ROWS = 32_768


def max_tile_side(num_arrays: int) -> int:
    """Return an array length limit that keeps the product of ``num_arrays`` arrays in one tile."""
    return 2 ** (int(math.log2(TILE_ROWS)) // max(num_arrays, 1))


def expand_cartesian_tiles(
    tiles_df: DataFrame,
    key_cols: Sequence[str],
    array_cols: Sequence[str],
    copies_col: str,
) -> DataFrame:
    """Expand each tile into the Cartesian product of ``array_cols``, ``copies_col`` times.

    Each array column is replaced by its element, and an empty array yields one null. ``key_cols``
    uniquely identify a tile. A tile's copies are split into chunks, which are repartitioned across
    all tasks.
    """
    product_size_sql = " * ".join(f"greatest(size({name}), 1)" for name in array_cols)
    chunk_size_sql = f"greatest({TILE_ROWS} div ({product_size_sql}), 1)"
    chunks_df = tiles_df.where(f"{copies_col} > 0").selectExpr(
        "*", f"explode(sequence(0, {copies_col} - 1, {chunk_size_sql})) AS _made"
    )
    expanded_df = spread(chunks_df, *key_cols, "_made").selectExpr(
        "*",
        f"explode(sequence(1, least({chunk_size_sql}, {copies_col} - _made))) AS _copy",
    )
    for name in array_cols:
        expanded_df = expanded_df.selectExpr(
            f"* EXCEPT ({name})", f"explode_outer({name}) AS {name}"
        )
    return expanded_df.drop(copies_col, "_made", "_copy")
