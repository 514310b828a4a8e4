"""Exact medians and row numbers without shuffling a whole group or table to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc_nulls_last,
    row_number,
    sort_array,
    when,
)

from spokeledger.functions.columns import alias_columns
from spokeledger.operators.joins import join_null_safe


def compute_count_and_median(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Compute each group's row count (``rows``) and the exact ``median`` of its non-null values.

    Rows are first aggregated into a histogram, so a group's size depends on its distinct values.
    This suits values such as whole seconds or cents, whose cardinality does not grow with the data.
    """
    histogram = df.groupBy(*keys, value.alias("value")).count()
    weight = when(col("value").isNotNull(), col("count"))
    value_window = Window.partitionBy(*keys).orderBy("value")
    cumulative_count = F.sum(weight).over(
        value_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_count = F.sum(weight).over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # The midpoint falls either within one histogram bin or on the boundary between two.
    contains_midpoint = total_count.between(
        2 * (cumulative_count - weight), 2 * cumulative_count
    )
    return (
        histogram.withColumn("middle", when(contains_midpoint, col("value")))
        .groupBy(*keys)
        .agg(*alias_columns(rows=F.sum("count"), median=avg("middle")))
    )


def array_median(values: Column, size: int) -> Column:
    """Return the median of an array of ``size`` numbers."""
    sorted_values = sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2


def with_descending_row_number(
    df: DataFrame, primary_col: str, secondary_col: str
) -> DataFrame:
    """Add ``position``, a gapless 1-based row number by both columns descending, nulls last.

    Rows are numbered within each ``primary_col`` value. Only one count per value (e.g. per day)
    goes through a single task to compute the offsets.
    """
    cumulative_count = F.sum("count").over(Window.orderBy(desc_nulls_last(primary_col)))
    offsets = (
        df.groupBy(primary_col)
        .count()
        .select(primary_col, (cumulative_count - col("count")).alias("_offset"))
    )
    local_row_number = row_number().over(
        Window.partitionBy(primary_col).orderBy(desc_nulls_last(secondary_col))
    )
    return join_null_safe(df, offsets, [primary_col], "inner").select(
        (col("_offset") + local_row_number).alias("position"), *df.columns
    )
