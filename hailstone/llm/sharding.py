"""Assign documents to shards with jump consistent hashing.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A row's shard
depends only on its key and the shard count, with no hash ring or lookup table. Growing from n to m
shards moves about 1 - n/m of the rows, all of them into the new shards. Everything uses built-in
SQL functions.

Every row gets a shard and a slot (its index within the shard), even if its text is null, empty or
very long. Rows with the same key go to the same shard, as do all rows with a null key. Duplicate
rows each get their own slot. Empty input produces empty output, and a shard that no key maps to
stays empty.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from hailstone.sources.scratch import new_scratch_path

# The multiplier of the paper's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1

# A key needs about ln(shards) jumps. The chance of any 64-bit key exceeding this is below 1e-10.
_MAX_JUMPS = 96

# ``monotonically_increasing_id`` stores the task's partition id above this many low bits.
_TASK_SHIFT = 33


def jump_hash(key: Column, shards: int) -> Column:
    """Return the zero-based shard of a 64-bit integer ``key``, matching the paper bit for bit."""
    if not 0 < shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state["high"], state["low"])
        stride = float(2**31) / (F.shiftright(high, 1) + 1)
        next_state = _build_jump_state(
            high, low, state["next"], F.floor((state["next"] + 1) * stride)
        )
        return F.when(state["next"] < shards, next_state).otherwise(state)

    def extract_shard(state: Column) -> Column:
        limit_error = F.raise_error(f"a key needs more than {_MAX_JUMPS} jumps")
        return F.when(state["next"] < shards, limit_error).otherwise(
            state["shard"].cast("int")
        )

    zero = F.lit(0).cast("long")
    initial_state = _build_jump_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), zero, zero
    )
    return F.aggregate(
        F.lit(list(range(min(shards, _MAX_JUMPS)))), initial_state, jump, extract_shard
    )


def assign_shard(df: DataFrame, shards: int, key: str = "doc_id") -> Column:
    """Return each row's shard based on ``key``, which can be of any type that Spark can hash."""
    return jump_hash(F.xxhash64(_normalize_key(df, key)), shards)


def write_shards(
    docs: DataFrame,
    shards: int,
    path: str | None = None,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Write the rows to a new directory per shard and read them back with :func:`read_shards`.

    Within a shard, rows are ordered pseudo-randomly by a hash of their key and ``seed``, so rows
    that stay when shards are added keep their relative order. Range partitioning lets a large shard
    be sorted by multiple tasks. To recover the order, read its files in name order or sort by
    ``shard_order``.
    """
    path = path or new_scratch_path(docs.sparkSession, "shards")
    # Identical rows are interchangeable, so the input partition id is a safe tiebreaker.
    sort_keys = {
        "shard": assign_shard(docs, shards, key),
        "draw": F.xxhash64(_normalize_key(docs, key), F.lit(seed)),
        "content": F.xxhash64(*[_to_hashable(docs, name) for name in docs.columns]),
        "reader": F.spark_partition_id(),
    }
    row = F.col("row").withField("shard", F.col("shard"))
    sorted_docs = (
        docs.select(
            F.struct("*").alias("row"),
            *[c.alias(name) for name, c in sort_keys.items()],
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            row.withField("shard_order", F.monotonically_increasing_id()).alias("row")
        )
        .select("row.*")
    )
    sorted_docs.sortWithinPartitions("shard", "shard_order").write.parquet(
        path, partitionBy="shard"
    )
    return read_shards(docs.sparkSession, path, sorted_docs.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of :func:`write_shards`, with each row's ``shard`` and consecutive ``slot``.

    The rows themselves are not shuffled. Slots in each (shard, task) group are offset by the total
    size of the shard's preceding groups, and there are fewer groups than shards plus tasks.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    shard_order = F.col("shard_order")
    size = F.col("size")
    preceding_rows = (
        F.sum(size).over(Window.partitionBy("shard").orderBy("task")) - size
    )
    offsets = (
        df.groupBy("shard", F.shiftright(shard_order, _TASK_SHIFT).alias("task"))
        .agg(F.min(shard_order).alias("first"), F.count("*").alias("size"))
        .select("shard", "task", (F.col("first") - preceding_rows).alias("skipped"))
    )
    row_with_slot = F.col("row").withField(
        "slot", F.col("row.shard_order") - F.col("skipped")
    )
    return (
        df.select(F.struct("*"), "shard", F.shiftright(shard_order, _TASK_SHIFT))
        .toDF("row", "shard", "task")
        .join(F.broadcast(offsets), ["shard", "task"])
        .select(row_with_slot.dropFields("shard_order").alias("row"))
        .select("row.*")
    )


def find_rows_to_move(
    docs: DataFrame, shards: int, target_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``grown_shard`` when the shard count grows."""
    if target_shards < shards:
        raise ValueError("shards can only be appended")
    shard_cols = {
        "shard": assign_shard(docs, shards, key),
        "grown_shard": assign_shard(docs, target_shards, key),
    }
    return docs.withColumns(shard_cols).where(F.col("grown_shard") >= shards)


def _normalize_key(df: DataFrame, key: str) -> Column:
    """Cast integer keys to long so that widening the key type does not change shard assignment."""
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    return F.col(key).cast("long") if is_integer else F.col(key)


def _to_hashable(df: DataFrame, name: str) -> Column:
    column = F.col("`" + name.replace("`", "``") + "`")
    return column.cast("string") if "map<" in dict(df.dtypes)[name] else column


def _build_jump_state(
    high: Column, low: Column, shard: Column, next_shard: Column
) -> Column:
    fields = {"high": high, "low": low, "shard": shard, "next": next_shard}
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Return the high and low 32 bits of ``key * _MULTIPLIER + 1`` modulo 2^64.

    Overflow raises an error in ANSI mode. Treating the multiplier's low half as negative makes both
    of its halves fit in 31 bits, so no partial product overflows.
    """
    mult_high = (_MULTIPLIER >> 32) + 1
    mult_low = (_MULTIPLIER & _LOW_32_MASK) - 2**32
    next_low = low * mult_low + 1
    next_high = high * mult_low + low * mult_high + F.shiftright(next_low, 32)
    return next_high.bitwiseAND(_LOW_32_MASK), next_low.bitwiseAND(_LOW_32_MASK)
