"""Flag, collapse and number duplicate rows at scale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from spokeledger.operators.sizes import get_shuffle_partitions

_COPIES_PER_BLOCK = 10_000

# Maximum number of 64-bit words in the duplicate-key bitmap, which bounds its broadcast size.
_BITMAP_WORDS = 2**22


def flag_possible_duplicates(
    df: DataFrame, key: str, source_df: DataFrame
) -> DataFrame:
    """Add ``may_repeat``: true for every key duplicated in ``source_df``, with few false positives.

    Only the keys are shuffled. Duplicate keys are hashed into a bitmap, which is then broadcast.
    """
    word_index = pmod(shiftright(xxhash64(key), 6), lit(_BITMAP_WORDS)).alias("_word")
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    duplicate_keys = source_df.groupBy(key).count().filter(col("count") > 1)
    bitmap = duplicate_keys.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    joined_df = df.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    is_set = coalesce(col("_bits").bitwiseAND(bit_mask) != 0, lit(False))
    return joined_df.select(*df.columns, is_set.alias("may_repeat"))


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count them in ``copies``, with partial aggregation before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_duplicates(collapsed_df: DataFrame) -> DataFrame:
    """Reverse ``collapse_duplicates``, adding a 1-based ``copy_number`` to each row.

    Rows are first exploded into blocks and shuffled, so no task writes all copies of a hot row.
    """

    def explode_range(start: Column, stop: Column, step: int) -> Column:
        return explode(sequence(start, stop, lit(step)))

    columns = [name for name in collapsed_df.columns if name != "copies"]
    blocks = collapsed_df.withColumn(
        "block", explode_range(lit(1), col("copies"), _COPIES_PER_BLOCK)
    )
    block_end = least("copies", col("block") + _COPIES_PER_BLOCK - 1)
    # Set the partition count explicitly, or AQE would coalesce partitions that are tiny until exploded.
    repartitioned_df = blocks.repartition(
        get_shuffle_partitions(collapsed_df), *columns, "block"
    )
    return repartitioned_df.select(
        *columns, explode_range(col("block"), block_end, 1).alias("copy_number")
    )
