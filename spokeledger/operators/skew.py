"""Detect hot keys, which have too many rows for a single task.

Detection is based on a sample. It only affects how work is distributed, never the results.
"""

import json
import logging
from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokeledger.operators.sizes import is_broadcastable, get_shuffle_partitions
from spokeledger.storage.files import cached

_log = logging.getLogger(__name__)

SAMPLE_RATE = 0.01
SAMPLE_SEED = 1

# A key is hot if it would fill more than this fraction of a shuffle partition.
HOT_SHARE = 0.25
MAX_HOT_KEYS = 10_000

# Keys with fewer sampled rows are too rare to estimate reliably or to overload a task.
MIN_SAMPLED_ROWS = 10

_HOT_KEYS_METADATA_KEY = "hot_keys"


def find_hot_keys(df: DataFrame, key: str) -> dict[Any, float]:
    """Map each hot value of ``key``, including null, to its estimated share of the rows.

    A broadcastable DataFrame has no hot keys. Otherwise they are read from the column metadata if
    present, or else estimated from a sample.
    """
    if is_broadcastable(df):
        return {}
    if (
        hot_keys_json := df.schema[key].metadata.get(_HOT_KEYS_METADATA_KEY)
    ) is not None:
        return dict(json.loads(hot_keys_json))
    return find_hot_keys_from_counts(
        df.select(key).sample(SAMPLE_RATE, SAMPLE_SEED).groupBy(key).count(), key
    )


def find_hot_keys_from_counts(counts: DataFrame, key: str) -> dict[Any, float]:
    """Find hot keys in a DataFrame with one ``count`` per key.

    A hot key's share must exceed ``1 / MAX_HOT_KEYS``, which bounds the result size.
    """
    share = col("count") / counts.agg(F.sum("count")).scalar()
    hot_keys = (
        counts.filter(col("count") > MIN_SAMPLED_ROWS)
        .select(key, share.alias("share"))
        .filter(
            col("share")
            > max(HOT_SHARE / get_shuffle_partitions(counts), 1 / MAX_HOT_KEYS)
        )
        .collect()
    )
    _log.info("%s has %d hot values", key, len(hot_keys))
    return dict(hot_keys)


def attach_hot_key_metadata(
    df: DataFrame, key: str, hot_keys: dict[Any, float]
) -> DataFrame:
    """Store hot keys in the ID column's metadata so that derived DataFrames are not resampled."""
    return df.withMetadata(
        key, {_HOT_KEYS_METADATA_KEY: json.dumps(list(hot_keys.items()))}
    )


def sample_and_attach_hot_keys(df: DataFrame, keys: Collection[str]) -> DataFrame:
    """Attach hot key metadata to several ID columns using a single sampling pass.

    Columns that already have the metadata keep it and are not resampled.
    """
    keys = [
        key for key in keys if _HOT_KEYS_METADATA_KEY not in df.schema[key].metadata
    ]
    if not keys or is_broadcastable(df):
        return df
    with cached(df.select(*keys).sample(SAMPLE_RATE, SAMPLE_SEED)) as sample:
        for key in keys:
            df = attach_hot_key_metadata(
                df, key, find_hot_keys_from_counts(sample.groupBy(key).count(), key)
            )
    return df


def isin_null_safe(key: str, values: Collection[Any]) -> Column:
    """Test membership like ``isin``, except that null matches null and the result is never null."""
    in_values = col(key).isin([value for value in values if value is not None])
    return (
        (col(key).isNull() | in_values)
        if None in values
        else (col(key).isNotNull() & in_values)
    )
