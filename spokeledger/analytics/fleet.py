"""Fleet analytics: vehicle utilization, location history and downtime."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    least,
    lit,
    struct,
    try_subtract,
    when,
)

from spokeledger import rules
from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.functions.numbers import money_total, or_zero, safe_divide, seconds_sum
from spokeledger.functions.times import (
    SECONDS_PER_DAY,
    epoch_add_seconds,
    epoch_to_date,
    date_to_epoch,
    seconds_to_minutes,
    truncate_to_month,
)
from spokeledger.operators.activity import aggregate_activity
from spokeledger.operators.intervals import compute_daily_peak_concurrency
from spokeledger.operators.joins import union_by_name, with_group_sums
from spokeledger.operators.latest import get_latest_per_key
from spokeledger.operators.ordered import SkewAwareWindow, max_aggregate, sum_aggregate
from spokeledger.period import Period
from spokeledger.plans.cities import get_city_ids
from spokeledger.plans.rides import (
    build_dense_ride_rollup,
    filter_reported_rides,
    filter_started_by,
    with_vehicle_city,
)
from spokeledger.storage.files import materialize


def _ride_intervals(rides: DataFrame) -> DataFrame:
    """Return reported rides that have a start time and a positive duration, adding ``end_time``."""
    timed_rides = filter_reported_rides(rides).filter(
        all_not_null("start_time") & (col("duration") > 0)
    )
    return timed_rides.withColumn(
        "end_time", epoch_add_seconds("start_time", "duration")
    )


def fleet_history(
    heartbeats: DataFrame,
    rides: DataFrame,
    vehicles: DataFrame,
    cities: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute daily active vehicles and rides per vehicle from each day's latest heartbeats."""
    day_end = date_to_epoch("day") + SECONDS_PER_DAY
    vehicle_states = (
        heartbeats.filter(period.covers_epoch("heart_time"))
        .withColumn("day", epoch_to_date("heart_time"))
        .withColumn("active", rules.is_usable() & rules.has_plausible_position(day_end))
        .drop("gps_time", "error_status")
    )
    fleet_sizes = (
        get_latest_per_key(
            vehicle_states, ["vehicle_id", "day"], ["heart_time", "beat_id"]
        )
        .groupBy("day", "city_id")
        .agg(*alias_columns(fleet=count_if("active")))
    )
    return (
        build_dense_ride_rollup(rides, vehicles, cities, period)
        .join(fleet_sizes, ["day", "city_id"], "left")
        .select(
            "day",
            "city_id",
            *alias_columns(active_vehicles=rules.reported_fleet_size("fleet")),
            "rides",
        )
        .withColumn("rides_per_vehicle", safe_divide("rides", "active_vehicles"))
    )


def compute_vehicle_utilization(
    vehicles: DataFrame, rides: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute each vehicle's rides, fares, idle days and usage vs. city average through ``as_of_date``."""
    totals = aggregate_activity(
        filter_reported_rides(filter_started_by(rides, as_of_date)),
        "vehicle_id",
        rides=count("ride_amount"),
        cost=money_total("ride_amount"),
        ride_seconds=seconds_sum("duration"),
    )
    time_cols = alias_columns(
        ride_minutes=seconds_to_minutes("ride_seconds"),
        ride_days="active_days",
        idle_days=datediff(lit(as_of_date), "last_day"),
    )
    usage = totals.select("vehicle_id", "rides", "cost", *time_cols)
    fleet = materialize(
        vehicles.select("vehicle_id", "city_id")
        .join(usage, "vehicle_id", "left")
        .fillna(0, ["rides", "cost", "ride_minutes", "ride_days"])
    )
    with_city_totals = with_group_sums(
        fleet, "city_id", "vehicle_id", city_rides=col("rides"), city_vehicles=lit(1)
    )
    city_mean = safe_divide("city_rides", "city_vehicles")
    return with_city_totals.select(
        *fleet.columns, safe_divide("rides", city_mean).alias("relative_use")
    )


def concurrent_ride_peaks(
    rides: DataFrame, vehicles: DataFrame, cities: DataFrame, period: Period
) -> DataFrame:
    """Return peak concurrent rides per day and city, and the second the peak was first reached."""
    city_rides = with_vehicle_city(_ride_intervals(rides), vehicles)
    intervals = city_rides.select(
        "city_id", *alias_columns(start="start_time", end="end_time")
    )
    return compute_daily_peak_concurrency(
        intervals, get_city_ids(cities), period
    ).withColumnRenamed("peak", "peak_rides")


def find_overlapping_rides(rides: DataFrame) -> DataFrame:
    """Find rides that started before an earlier ride on the same vehicle had ended.

    Each ride is compared only with the earlier ride that ends last, which avoids a self-join.
    """
    order_cols = ["start_time", "ride_id"]
    intervals = (
        _ride_intervals(rides)
        .filter(all_not_null("vehicle_id"))
        .select("vehicle_id", *order_cols, "end_time", "rider_id")
    )
    # The bitwise complement makes max() break end_time ties in favor of the lowest ride_id.
    ranking_key = struct(
        "end_time", bitwise_not("ride_id").alias("complement"), "rider_id"
    )
    overlap_cols = alias_columns(
        other_ride_id=bitwise_not("other.complement"),
        overlap_seconds=least("end_time", "other.end_time") - col("start_time"),
        same_rider=coalesce(col("rider_id") == col("other.rider_id"), lit(False)),
    )
    return (
        SkewAwareWindow.sampled(intervals, "vehicle_id", order_cols)
        .look_back(intervals, other=max_aggregate(ranking_key))
        .filter(col("start_time") < col("other.end_time"))
        .select("ride_id", "vehicle_id", *overlap_cols)
    )


def find_fault_intervals(heartbeats: DataFrame) -> DataFrame:
    """Group each vehicle's consecutive faulty heartbeats into intervals ending at the next usable one."""
    order_cols = ["heart_time", "beat_id"]
    valid_heartbeats = heartbeats.filter(
        all_not_null("heart_time", "error_status")
    ).drop("gps_time")
    vehicle_window = SkewAwareWindow.sampled(
        valid_heartbeats, "vehicle_id", order_cols, repeated=True
    )

    # Gaps and islands: consecutive faults and the heartbeat that ends them share a usable_before count.
    is_usable = rules.is_usable()
    with_history = vehicle_window.look_back(
        valid_heartbeats,
        usable_before=sum_aggregate(when(is_usable, 1)),
        previous=max_aggregate(struct(*order_cols, is_usable.alias("usable"))),
    )
    is_duplicate = col("previous.beat_id").eqNullSafe(col("beat_id"))
    interval_aggs = alias_columns(
        first=F.min(struct(*order_cols, "city_id", "error_status")),
        end_time=F.max(when(is_usable, col("heart_time"))),
        heartbeats=count_if(~is_usable),
    )
    fault_intervals = (
        with_history.filter(~is_duplicate & (~is_usable | ~col("previous.usable")))
        .groupBy("vehicle_id", "usable_before")
        .agg(*interval_aggs)
        .select("vehicle_id", "first.*", "end_time", "heartbeats")
    )
    interval_cols = alias_columns(
        spell_number=or_zero("earlier_spells") + 1,
        start_time="heart_time",
        end_time="end_time",
        seconds=try_subtract("end_time", "heart_time"),
    )
    numbered_intervals = vehicle_window.look_back(
        fault_intervals, earlier_spells=sum_aggregate(lit(1))
    )
    return numbered_intervals.select(
        "vehicle_id", *interval_cols, "heartbeats", "city_id", "error_status"
    )


def count_monthly_relocations(heartbeats: DataFrame) -> DataFrame:
    """Count city changes between a vehicle's consecutive heartbeats, per month and city pair.

    Each relocation reattributes the vehicle's past rides to the new city's running totals.
    """
    order_cols = ["heart_time", "beat_id"]
    locations = heartbeats.filter(all_not_null("city_id", "heart_time")).drop(
        "gps_time", "error_status"
    )
    group_cols = alias_columns(
        month=truncate_to_month(epoch_to_date("heart_time")),
        from_city_id="previous.city_id",
        to_city_id="city_id",
    )
    return (
        SkewAwareWindow.sampled(locations, "vehicle_id", order_cols, repeated=True)
        .look_back(locations, previous=max_aggregate(struct(*order_cols, "city_id")))
        .filter(col("previous.city_id") != col("city_id"))
        .groupBy(*group_cols)
        .agg(*alias_columns(moves=count("*"), vehicles=count_distinct("vehicle_id")))
    )


def rollup_rides_by_start_city(
    rides: DataFrame, vehicles: DataFrame, heartbeats: DataFrame
) -> DataFrame:
    """Aggregate rides by day and the vehicle's last reported city as of the ride's start.

    The as-of join unions rides, heartbeats and current vehicle rows, then applies a window per
    vehicle. Rides with no preceding heartbeat fall back to the vehicle's current city.
    """
    vehicle_kind, heartbeat_kind, ride_kind = range(3)
    order_cols = ["time", "kind", "id"]
    vehicle_states = vehicles.select(
        "vehicle_id", *alias_columns(kind=lit(vehicle_kind), city_now="city_id")
    )
    heartbeat_events = heartbeats.filter(all_not_null("city_id", "heart_time")).select(
        "vehicle_id",
        *alias_columns(
            time="heart_time", kind=lit(heartbeat_kind), id="beat_id", seen_in="city_id"
        ),
    )
    ride_events = filter_reported_rides(
        rides.filter(all_not_null("start_time"))
    ).select(
        "vehicle_id",
        *alias_columns(time="start_time", kind=lit(ride_kind), id="ride_id"),
        "ride_amount",
    )
    heartbeat_location = when(
        col("kind") == heartbeat_kind, struct("time", "id", "seen_in")
    )
    vehicle_window = SkewAwareWindow.sampled(
        union_by_name([heartbeat_events, ride_events]),
        "vehicle_id",
        order_cols,
        repeated=True,
    )
    with_location = vehicle_window.look_back(
        union_by_name([vehicle_states, heartbeat_events, ride_events]),
        sighting=max_aggregate(heartbeat_location),
        current_city_id=max_aggregate("city_now"),
    )

    is_relocated = ~col("city_id").eqNullSafe(col("current_city_id"))
    measures = alias_columns(
        rides=count("ride_amount"),
        cost=money_total("ride_amount"),
        moved_rides=count(when(is_relocated, col("ride_amount"))),
    )
    return (
        with_location.filter(col("kind") == ride_kind)
        .withColumn("city_id", coalesce("sighting.seen_in", "current_city_id"))
        .groupBy(*alias_columns(day=epoch_to_date("time")), "city_id")
        .agg(*measures)
    )
