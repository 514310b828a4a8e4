"""Joins and unions that keep partitions balanced under key skew."""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.operators.sizes import is_broadcastable, get_shuffle_partitions
from spokeledger.operators.skew import find_hot_keys, isin_null_safe

# Salt buckets are much smaller than a shuffle partition, so hashing distributes them evenly.
SALTS_PER_PARTITION = 32
MAX_SALTS = 20_000

MAX_KEY_BLOCKS = 128


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per ``key``; ``how`` is ``left`` or ``inner``.

    A dimension within the session's broadcast threshold is broadcast. Otherwise both sides are
    shuffled: facts with hot keys are salted across tasks, and only those keys' dimension rows are
    replicated. Pass ``keys_like`` to sample hot keys from it instead when the facts are expensive
    to compute twice.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a lookup is a left or inner join, not {how!r}")
    if is_broadcastable(dimension):
        return facts.join(broadcast(dimension), key, how)

    num_partitions = get_shuffle_partitions(facts)
    if is_broadcastable(dimension, pieces=num_partitions):
        # Each dimension partition fits in memory, so use a hash join to avoid sorting the facts.
        dimension = dimension.hint("shuffle_hash")
    hot_keys = find_hot_keys(facts if keys_like is None else keys_like, key)
    if not hot_keys:
        return facts.join(dimension, key, how)

    num_salts = math.ceil(max(hot_keys.values()) * num_partitions * SALTS_PER_PARTITION)
    salts_per_key = when(
        isin_null_safe(key, hot_keys), min(num_salts, MAX_SALTS)
    ).otherwise(1)
    # Salting by input partition ID distributes even identical rows and, unlike a random salt, is
    # deterministic across task retries.
    salted_facts = facts.withColumn("_salt", spark_partition_id() % salts_per_key)
    replicated_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_facts.join(replicated_dimension, [key, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def prune_by_key_blocks(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter to rows whose integer key is in an ID block that contains a key from ``lookup_df``.

    IDs increase over time, so filtering before a join lets the scan skip most files: an old ID adds
    only its own block, not the range up to recent IDs. Uses the narrowest blocks that give at most
    about ``MAX_KEY_BLOCKS``, each trimmed to its minimum and maximum lookup key.
    """
    keys = lookup_df.select(col(key).cast("bigint")).filter(all_not_null(key))
    shifts = range(0, 64, 4)
    block_counts = keys.agg(
        *(approx_count_distinct(shiftright(key, n)) for n in shifts)
    ).first()
    shift = next(
        n
        for n, count in zip(shifts, block_counts, strict=True)
        if count <= MAX_KEY_BLOCKS
    )
    blocks = keys.groupBy(shiftright(key, shift)).agg(F.min(key), F.max(key)).collect()
    return df.filter(_in_ranges(col(key), sorted(block[1:] for block in blocks)))


def _in_ranges(value: Column, ranges: list[tuple[int, int]]) -> Column:
    """Build a binary search predicate over sorted ranges that can be pushed down to Parquet."""
    if len(ranges) < 2:
        return value.between(*ranges[0]) if ranges else lit(False)
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    below = value < upper[0][0]
    above = value >= upper[0][0]
    return (below & _in_ranges(value, lower)) | (above & _in_ranges(value, upper))


def with_group_sums(
    df: DataFrame, group: str, row_id: str, **measures: Column
) -> DataFrame:
    """Add group totals to each row without shuffling a whole group to one task as a window would.

    Rows are salted by ``row_id`` for partial sums, and totals are joined back on group and salt.
    """
    salted_df = df.withColumn(
        "_piece", pmod(xxhash64(row_id), get_shuffle_partitions(df))
    )
    sum_exprs = {
        name: F.sum(F.sum(x)).over(Window.partitionBy(group))
        for name, x in measures.items()
    }
    totals = salted_df.groupBy(group, "_piece").agg(*alias_columns(**sum_exprs))
    return join_null_safe(salted_df, totals, [group, "_piece"], "left").drop("_piece")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
