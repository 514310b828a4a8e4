"""Aggregate facts per key, including an exact count of active days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    floor,
    lit,
    pmod,
    unix_date,
)

from spokeledger.functions.columns import alias_columns

_DAYS_PER_WORD = 64


def aggregate_activity(facts: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Compute ``aggregates``, ``active_days`` and ``last_day`` per key from dated facts.

    ``aggregates`` must be sums or counts. Active days are encoded in a bitmap, so the shuffle has
    one row per key and 64-day block, rather than one per key and day as with a distinct count.
    """
    epoch_day = unix_date("day")
    day_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(epoch_day, _DAYS_PER_WORD)
    )
    day_aggs = alias_columns(
        active_days=F.sum(bit_count("days")), last_day=F.max("last_day")
    )
    return (
        facts.groupBy(key, floor(epoch_day / _DAYS_PER_WORD))
        .agg(*alias_columns(**aggregates, days=bit_or(day_mask), last_day=F.max("day")))
        .groupBy(key)
        .agg(*[F.sum(name).alias(name) for name in aggregates], *day_aggs)
    )
