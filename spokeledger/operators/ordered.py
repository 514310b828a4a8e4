"""Skew-aware running aggregates over each key's ordered rows.

Non-hot keys use a standard window, which sorts all rows of a key in one task. Rows with hot keys
are range-partitioned into consecutive slices instead. Each slice is windowed independently and
then merged with the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, spark_partition_id

from spokeledger.functions.numbers import or_zero
from spokeledger.operators.joins import join_null_safe
from spokeledger.operators.skew import find_hot_keys, isin_null_safe
from spokeledger.storage.files import materialize


class MergeableAggregate(NamedTuple):
    """An aggregate function, its input value, and a function to ``merge`` two partial results."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    merge: Callable[[Column, Column], Column]


def sum_aggregate(value: Column | str) -> MergeableAggregate:
    """Build a mergeable sum, which is null if there are no non-null values."""
    return MergeableAggregate(
        F.sum, value, lambda left, right: coalesce(left + or_zero(right), right)
    )


def max_aggregate(value: Column | str) -> MergeableAggregate:
    """Build a mergeable max. On a struct starting with the order columns, it selects the latest."""
    return MergeableAggregate(F.max, value, greatest)


def _aggregate_preceding_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(preceding_window)
            for name, agg in aggregates.items()
        }
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by ``key`` in ascending ``order``, where only duplicate rows may tie.

    ``hot_keys`` control how work is distributed. Range partitioning cannot split duplicates across
    slices, so rows with hot keys are deduplicated when ``repeated`` is set.
    """

    key: str
    order: Sequence[str]
    hot_keys: Sequence[Any] = ()
    repeated: bool = False

    @classmethod
    def sampled(
        cls, df: DataFrame, key: str, order_by: Sequence[str], repeated: bool = False
    ) -> SkewAwareWindow:
        """Create a window using the hot keys detected in ``df``."""
        return cls(key, order_by, list(find_hot_keys(df, key)), repeated)

    def look_back(self, df: DataFrame, **aggregates: MergeableAggregate) -> DataFrame:
        """Add a column per aggregate, computed over the key's strictly preceding rows."""
        if not self.hot_keys:
            return _aggregate_preceding_rows(df, [self.key], self.order, aggregates)
        is_hot = isin_null_safe(self.key, self.hot_keys)
        non_hot_df = _aggregate_preceding_rows(
            df.filter(~is_hot), [self.key], self.order, aggregates
        )
        return non_hot_df.unionByName(
            self._look_back_in_slices(df.filter(is_hot), aggregates)
        )

    def _look_back_in_slices(
        self, df: DataFrame, aggregates: Mapping[str, MergeableAggregate]
    ) -> DataFrame:
        distinct_df = df.distinct() if self.repeated else df
        partitioned_df = distinct_df.repartitionByRange(self.key, *self.order)
        # Spark samples the range boundaries, so materialize to give both consumers the same slices.
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
        slice_key = [self.key, "_slice"]

        prefix_aggs = {
            f"_before_{name}": agg._replace(value=name)
            for name, agg in aggregates.items()
        }
        agg_exprs = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        slice_totals = sliced_df.groupBy(*slice_key).agg(*agg_exprs)
        prefix_df = _aggregate_preceding_rows(
            slice_totals, [self.key], ["_slice"], prefix_aggs
        ).drop(*aggregates)

        partial_df = _aggregate_preceding_rows(
            sliced_df, slice_key, self.order, aggregates
        )
        merged_cols = {
            name: agg.merge(col(f"_before_{name}"), col(name))
            for name, agg in aggregates.items()
        }
        # Safe to broadcast: the row count is at most the number of shuffle partitions plus hot keys.
        joined_df = join_null_safe(partial_df, broadcast(prefix_df), slice_key, "left")
        return joined_df.withColumns(merged_cols).select(*df.columns, *aggregates)
