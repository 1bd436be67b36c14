"""A blocked Bloom filter built from SQL functions, with all bits of a key in one 32-bit word."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is sent to every task, so its size is capped.
MAX_BYTES = 32 << 20

# Target and minimum bits per key, giving false positive rates of about 1% and 17%.
_AMPLE_BITS, _FEWEST_BITS = 16, 4
_BITS_SET_PER_KEY = 3

# The size of a bitmap produced by Spark's ``bitmap_construct_agg``.
_PAGE_BITS = 32_768


def build_bloom_predicate(key: str, rows: DataFrame) -> Column | None:
    """Build a predicate matching every value of column ``key`` in ``rows``, plus false positives.

    Triggers a count of ``rows``. Returns None if there are too many for a filter of ``MAX_BYTES``
    to be selective.
    """
    row_count, max_bits = rows.count(), 8 * MAX_BYTES
    if row_count * _FEWEST_BITS > max_bits:
        return None
    num_pages = max(math.ceil(min(row_count * _AMPLE_BITS, max_bits) / _PAGE_BITS), 1)
    key_hash = F.xxhash64(key)
    word_idx = (
        F.shiftrightunsigned(key_hash, 16) % (num_pages * _PAGE_BITS // 32)
    ).cast("int")
    bits = [
        F.shiftright(key_hash, 5 * i).bitwiseAND(31) for i in range(_BITS_SET_PER_KEY)
    ]

    # Bitmaps are little-endian but words are read as big-endian, so swap the byte order.
    bit_positions = F.explode(
        F.array(*[word_idx * 32 + bit.bitwiseXOR(24) for bit in bits])
    ).alias("place")
    sorted_bitmaps = F.sort_array(F.collect_list(F.struct("page", "bitmap")))["bitmap"]
    bloom_filter = (
        rows.select(bit_positions)
        .selectExpr(f"place div {_PAGE_BITS} AS page", f"place % {_PAGE_BITS} AS bit")
        .union(
            rows.sparkSession.range(num_pages, numPartitions=1).selectExpr("id", "NULL")
        )
        .groupBy("page")
        .agg(F.hex(F.bitmap_construct_agg("bit")).alias("bitmap"))
        .agg(F.unhex(F.array_join(sorted_bitmaps, "")))
    )
    word = F.conv(
        F.hex(F.substring(bloom_filter.scalar(), word_idx * 4 + 1, 4)), 16, 10
    ).cast("long")
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(F.pow(2, bit).cast("long")), bits, F.lit(0)
    )
    return word.bitwiseAND(mask) == mask
