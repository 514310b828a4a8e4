"""Sweep-line interval counting: sum +1 at each interval start and -1 at each end.

The cost scales with the number of intervals, not with their length or overlap.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    date_add,
    greatest,
    inline,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from spokeledger.functions.columns import alias_columns
from spokeledger.functions.times import SECONDS_PER_DAY, epoch_to_date, date_to_epoch
from spokeledger.operators.running import running_total
from spokeledger.operators.spine import build_date_spine, fill_spine
from spokeledger.period import Period


def compute_daily_peak_concurrency(
    intervals: DataFrame, entities: DataFrame, period: Period
) -> DataFrame:
    """Compute peak concurrent intervals (``peak``) and its time (``peak_time``) per day and entity.

    ``intervals`` has the columns of ``entities`` and epoch seconds ``start`` (inclusive) and ``end``
    (exclusive). Deltas are pre-aggregated, so a window has at most one row per second of the day.
    """
    entity_cols = entities.columns
    boundary_events = array(
        struct(
            *alias_columns(
                second=greatest("start", lit(period.start_epoch)), step=lit(1)
            )
        ),
        struct(*alias_columns(second="end", step=lit(-1))),
    )
    overlaps_period = (col("start") < period.end_epoch) & (
        col("end") > period.start_epoch
    )
    # A zero delta at midnight lets intervals still open from the previous day set the day's peak.
    midnight_events = build_date_spine(entities, period).select(
        *entity_cols, *alias_columns(second=date_to_epoch("day"), step=lit(0))
    )
    deltas_per_second = (
        intervals.filter(overlaps_period)
        .select(*entity_cols, inline(boundary_events))
        .filter(period.covers_epoch("second"))
        .unionByName(midnight_events)
        .groupBy(*entity_cols, "second")
        .agg(F.sum("step").alias("step"))
        .withColumn("day", epoch_to_date("second"))
    )
    intraday_window = Window.partitionBy(*entity_cols, "day").orderBy("second")
    # Rank by the largest cumulative delta within the day, breaking ties by the earliest second.
    rank = col("rise") * SECONDS_PER_DAY - col("second")
    daily_stats = (
        deltas_per_second.withColumn("rise", F.sum("step").over(intraday_window))
        .groupBy(*entity_cols, "day")
        .agg(
            *alias_columns(
                rise=F.max("rise"), second=max_by("second", rank), net=F.sum("step")
            )
        )
    )
    peak = running_total("net", *entity_cols) - col("net") + col("rise")
    return daily_stats.join(entities, entity_cols, "left_semi").select(
        "day",
        *entity_cols,
        *alias_columns(peak=peak, peak_time=when(peak > 0, col("second")))
    )


def count_rolling_distinct(
    visits: DataFrame,
    entities: DataFrame,
    period: Period,
    member: str,
    window_sizes: Mapping[str, int],
) -> DataFrame:
    """Compute exact distinct member counts over trailing windows, per day and entity.

    ``visits`` has ``day``, ``member`` and the columns of ``entities``; ``window_sizes`` maps each
    output column to its length in days. A visit counts until it leaves the window or the member
    visits again, which avoids both double counting and exploding visits into one row per day.
    """
    entity_cols = entities.columns
    lookback_period = period.reaching_back(max(window_sizes.values()) - 1)

    def build_event(day: Column, deltas: Mapping[str, int]) -> Column:
        return struct(
            *alias_columns(
                day=day, **{name: lit(deltas.get(name, 0)) for name in window_sizes}
            )
        )

    start_event = build_event(col("day"), dict.fromkeys(window_sizes, 1))
    end_events = [
        build_event(least(date_add("day", days), "next_visit"), {name: -1})
        for name, days in window_sizes.items()
    ]
    next_visit_days = F.slice("days", 2, size("days"))
    daily_deltas = (
        visits.filter(lookback_period.covers("day"))
        .groupBy(*entity_cols, member)
        .agg(sort_array(collect_set("day")).alias("days"))
        .select(
            *entity_cols,
            inline(arrays_zip(*alias_columns(day="days", next_visit=next_visit_days)))
        )
        .select(*entity_cols, inline(array(start_event, *end_events)))
        .groupBy("day", *entity_cols)
        .agg(*[F.sum(name).alias(name) for name in window_sizes])
    )
    return (
        fill_spine(build_date_spine(entities, lookback_period), daily_deltas)
        .withColumns({name: running_total(name, *entity_cols) for name in window_sizes})
        .filter(period.covers("day"))
    )
