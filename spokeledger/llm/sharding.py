"""Split a corpus into shards stratified by source.

Rows are ranked within their source by a seeded hash. Dividing each rank by the source's row count
spreads that source evenly over [0, 1). Sorting all rows by this fractional rank interleaves the
sources proportionally, so any contiguous range has the same source distribution as the corpus.
Shards are equal-sized ranges of this ordering.

Both rankings are computed per bucket and offset by the row counts of the preceding buckets, so no
single task has to process an entire source or shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from spokeledger.operators.sizes import get_shuffle_partitions

# Use many buckets per shuffle partition so that hash partitioning stays balanced.
BUCKETS_PER_PARTITION = 16


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    source: str = "source",
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within each shard.

    Shard sizes differ by at most one row, and the order is deterministic for a given seed
    regardless of input partitioning. Null sources and keys are treated as ordinary values. Rows
    with duplicate keys are all kept and get adjacent ranks. Existing ``shard`` and ``slot``
    columns are replaced. The data is shuffled twice, so pass only the required columns.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    payload = df.drop("shard", "slot")
    hashed = payload.select(
        struct("*").alias("row"),
        # Wrap the source in a struct to make joins on it null-safe.
        struct(source).alias("source"),
        struct(*key).alias("key"),
        _uniform_hash(seed, *key).alias("draw"),
    )
    ranked = _with_rank(hashed, ["source"], "draw", ["key"])
    # Add a per-source offset so that small sources do not cluster in the middle of the ordering.
    fractional_rank = (col("rank") + _uniform_hash(seed, "source")) / col("total")
    normalized = ranked.select("row", "source", fractional_rank.alias("fraction"))
    globally_ranked = _with_rank(normalized, [], "fraction", ["source"])
    return globally_ranked.withColumn(
        "shard", expr(f"rank * {num_shards} div total")
    ).select(
        "row.*",
        col("shard").cast("int"),
        expr(f"rank - (shard * total + {num_shards - 1}) div {num_shards}").alias(
            "slot"
        ),
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with rows sorted by slot in filename order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _uniform_hash(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2**53


def _with_rank(
    df: DataFrame, group_cols: list[str], order_col: str, tiebreakers: list[str]
) -> DataFrame:
    """Add each group's ``total`` row count and a zero-based ``rank`` by a column uniform on [0, 1)."""
    num_buckets = get_shuffle_partitions(df) * BUCKETS_PER_PARTITION
    bucket_keys = [*group_cols, "bucket"]
    bucketed = df.withColumn("bucket", floor(col(order_col) * num_buckets))
    group_window = Window.partitionBy(*group_cols)
    offsets = bucketed.groupBy(*bucket_keys).agg(
        (F.sum(count("*")).over(group_window.orderBy("bucket")) - count("*")).alias(
            "before"
        ),
        F.sum(count("*")).over(group_window).alias("total"),
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(order_col, *tiebreakers)
    )
    return bucketed.join(offsets, bucket_keys).withColumn(
        "rank", col("before") + rank_in_bucket - 1
    )
