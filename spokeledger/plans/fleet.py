"""Active vehicle metrics. The source stores only current state, so they cover only the run day."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from spokeledger import rules
from spokeledger.functions.columns import alias_columns
from spokeledger.functions.times import format_epoch
from spokeledger.operators.joins import with_group_sums
from spokeledger.period import Period, to_epoch_seconds


def is_active(run_time: datetime, fresh_positions: bool = False) -> Column:
    """Return a predicate for usable vehicles with a heartbeat on the run day and a GPS position.

    Positions of any age are accepted by default; ``fresh_positions`` requires a recent one.
    """
    has_position = (
        rules.has_fresh_position if fresh_positions else rules.has_plausible_position
    )
    has_run_day_heartbeat = Period.single(run_time.date()).covers_epoch("heart_time")
    return (
        rules.is_usable()
        & has_run_day_heartbeat
        & has_position(to_epoch_seconds(run_time))
    )


def build_fleet_rollup(
    vehicles: DataFrame, run_time: datetime, fresh_positions: bool = False
) -> DataFrame:
    """Count ``active_vehicles`` per city for the run ``day``, with no minimum fleet size."""
    return (
        vehicles.filter(is_active(run_time, fresh_positions))
        .groupBy("city_id")
        .agg(*alias_columns(active_vehicles=count("*")))
        .select(*alias_columns(day=lit(run_time.date())), "city_id", "active_vehicles")
    )


def get_reportable_fleets(vehicles: DataFrame, run_time: datetime) -> DataFrame:
    """Return the fleet rollup for cities that meet the minimum fleet size for reporting."""
    return build_fleet_rollup(vehicles, run_time).filter(
        rules.reported_fleet_size("active_vehicles") > 0
    )


def get_vehicles_with_fresh_position(
    vehicles: DataFrame, run_time: datetime
) -> DataFrame:
    """Return active vehicles with a recent position, its time and age, and a per-city count."""
    position_cols = alias_columns(
        position_time=format_epoch("gps_time"),
        age_seconds=to_epoch_seconds(run_time) - col("gps_time"),
    )
    fresh_vehicles = vehicles.filter(is_active(run_time, fresh_positions=True))
    vehicle_positions = fresh_vehicles.select("vehicle_id", "city_id", *position_cols)
    return with_group_sums(
        vehicle_positions, "city_id", "vehicle_id", city_fresh_vehicles=lit(1)
    )
