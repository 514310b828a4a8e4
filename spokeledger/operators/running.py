"""Date-ordered window functions for rollups with one row per day and entity.

An entity's window has at most one row per day, regardless of its fact count. For running
aggregates over raw facts, see ``operators.ordered``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lag, row_number, when


def day_ordered_window(*entity_cols: str) -> WindowSpec:
    """Return a window partitioned by entity and ordered by ``day`` ascending, nulls first."""
    return Window.partitionBy(*entity_cols).orderBy(asc_nulls_first("day"))


def cumulative_window(*entity_cols: str) -> WindowSpec:
    """Return a window from the entity's first row through the current row."""
    return day_ordered_window(*entity_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def running_total(measure: Column | str, *entity_cols: str) -> Column:
    """Return the entity's cumulative sum by day; null until the first non-null value."""
    return F.sum(measure).over(cumulative_window(*entity_cols))


def trailing_total(
    measure: Column | str, *entity_cols: str, days: int, ago: int = 0
) -> Column:
    """Sum over a window of ``days`` days ending ``ago`` days earlier. Requires a dense date spine."""
    return F.sum(measure).over(
        day_ordered_window(*entity_cols).rowsBetween(1 - days - ago, -ago)
    )


def with_exponential_moving_average(
    df: DataFrame, measure: str, *entity_cols: str, weight: float, days: int
) -> DataFrame:
    """Add an EMA with smoothing factor ``weight`` over a dense date spine of ``days`` days.

    ``smoothed`` starts at the first day's value. Each step doubles the number of days in a row's
    weighted sum, so ten years need twelve lags over one sort, without collecting history per row.
    """
    day_window = day_ordered_window(*entity_cols)
    row_weight = when(row_number().over(day_window) == 1, 1.0).otherwise(weight)
    df = df.withColumn("smoothed", row_weight * col(measure))
    for step in range((days - 1).bit_length()):
        lag_days = 2**step
        decayed_sum = (1 - weight) ** lag_days * lag("smoothed", lag_days, 0.0).over(
            day_window
        )
        df = df.withColumn("smoothed", col("smoothed") + decayed_sum)
    return df
