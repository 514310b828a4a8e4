"""Deduplicate to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the entire latest row per key according to ``order_by``, preserving its null values.

    Nulls sort first. Partial aggregation runs before the shuffle, so a key with many versions or
    duplicates shuffles only one row per input partition.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_record = max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    return (
        df.groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "_winner.*")
        .select(*df.columns)
    )
