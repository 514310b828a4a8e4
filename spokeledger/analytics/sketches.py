"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from spokeledger.analytics.trends import summary_level
from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.functions.times import truncate_to_month
from spokeledger.plans.rides import get_city_rides

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
RIDER_SKETCH_BITS = 14

# The rank error of an approximate quantile is at most 1 / 1000 of the group size.
QUANTILE_ACCURACY = 1000

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the group size. This
# many counters per potential heavy hitter keeps the error under a quarter of the threshold.
_COUNTERS_PER_HEAVY_HITTER = 15


def daily_rider_sketches(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the ride count and a mergeable HyperLogLog ``sketch`` of riders per day and city."""
    measures = alias_columns(
        ride_rows=count("*"), sketch=hll_sketch_agg("rider_id", RIDER_SKETCH_BITS)
    )
    valid_rides = rides.filter(all_not_null("rider_id", "start_time"))
    return (
        get_city_rides(valid_rides, vehicles).groupBy("day", "city_id").agg(*measures)
    )


def estimate_monthly_riders(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct riders per month and city, per month and overall."""
    estimates = alias_columns(
        level=summary_level(),
        ride_rows=F.sum("ride_rows"),
        riders=hll_sketch_estimate(hll_union_agg("sketch")),
    )
    return (
        sketches.withColumn("month", truncate_to_month("day"))
        .rollup("month", "city_id")
        .agg(*estimates)
        .select("level", "month", "city_id", "ride_rows", "riders")
    )


def estimate_ride_quantiles(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Estimate ride duration (p50, p90, p99) and fare (p50, p90) quantiles per month and city."""
    quantile_specs = {
        "seconds": ("duration", (50, 90, 99)),
        "amount": ("ride_amount", (50, 90)),
    }
    quantile_aggs = {
        name: percentile_approx(
            column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
        )
        for name, (column, percentiles) in quantile_specs.items()
    }
    quantile_cols = {
        f"{name}_p{percentile}": col(name)[index]
        for name, (_, percentiles) in quantile_specs.items()
        for index, percentile in enumerate(percentiles)
    }
    valid_rides = rides.filter(
        all_not_null("start_time", "ride_amount") & (col("duration") > 0)
    )
    return (
        get_city_rides(valid_rides, vehicles)
        .groupBy(*alias_columns(month=truncate_to_month("day")), "city_id")
        .agg(*alias_columns(rides=count("*"), **quantile_aggs))
        .select("month", "city_id", "rides", *alias_columns(**quantile_cols))
    )


def find_heavy_hitter_riders(
    rides: DataFrame, vehicles: DataFrame, share_threshold: float = 0.01
) -> DataFrame:
    """Find all riders with at least ``share_threshold`` of a city's rides, and none below half of it.

    Uses a single pass with a fixed number of counters per city to avoid shuffling per-rider counts.
    """
    max_heavy_hitters = round(1 / share_threshold)
    top_riders = call_function(
        "approx_top_k",
        col("rider_id"),
        lit(2 * max_heavy_hitters),
        lit(_COUNTERS_PER_HEAVY_HITTER * max_heavy_hitters),
    )
    return (
        get_city_rides(rides.filter(all_not_null("rider_id")), vehicles)
        .groupBy("city_id")
        .agg(*alias_columns(frequent=top_riders, city_rides=count("*")))
        .select("city_id", inline("frequent").alias("rider_id", "rides"), "city_rides")
        .filter(col("rides") >= 0.75 * share_threshold * col("city_rides"))
    )
