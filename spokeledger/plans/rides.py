"""Ride metrics per day and city.

A ride is attributed to its UTC start date and its vehicle's current city. Rides without a start
time have a null day and rides with an unmatched vehicle have a null city; rollups keep both.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from spokeledger import rules
from spokeledger.functions.columns import alias_columns
from spokeledger.functions.numbers import money_sum, seconds_sum
from spokeledger.functions.times import (
    epoch_to_date,
    epoch_to_local_date,
    seconds_to_minutes,
)
from spokeledger.operators.allocation import group_total, share_of_group
from spokeledger.operators.joins import join_dimension
from spokeledger.operators.running import running_total
from spokeledger.operators.spine import fill_spine
from spokeledger.period import Period
from spokeledger.plans.cities import build_city_date_spine


def filter_started_in(rides: DataFrame, period: Period) -> DataFrame:
    """Filter to rides that started within the period."""
    return rides.filter(period.covers_epoch("start_time"))


def filter_started_by(rides: DataFrame, day: date) -> DataFrame:
    """Filter to rides that started on or before ``day``."""
    return rides.filter(col("start_time") < Period.single(day).end_epoch)


def filter_reported_rides(rides: DataFrame) -> DataFrame:
    """Filter to rides that qualify for reporting and add a ``day`` column."""
    return rides.filter(rules.is_reported_ride()).withColumn(
        "day", epoch_to_date("start_time")
    )


def with_vehicle_city(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add the ``city_id`` of each ride's vehicle."""
    return join_dimension(rides, vehicles.select("vehicle_id", "city_id"), "vehicle_id")


def get_city_rides(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return reported rides with their ``day`` and ``city_id``."""
    return with_vehicle_city(filter_reported_rides(rides), vehicles)


def get_rides_with_home_city(
    rides: DataFrame, vehicles: DataFrame, riders: DataFrame
) -> DataFrame:
    """Enrich ``get_city_rides`` with the rider's home city (``rider_city_id``) and ``register_date``."""
    home_cities = riders.select(
        "rider_id", "register_date", *alias_columns(rider_city_id="city_id")
    )
    return join_dimension(
        get_city_rides(rides, vehicles), home_cities, "rider_id", keys_like=rides
    )


def build_ride_rollup(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate ``rides``, fares (``cost``), ``bonus`` and ``ride_seconds`` per day and city.

    Rides with a null amount are excluded from the count but still contribute bonus and duration.
    A sum is null if all its inputs are null. All four measures are additive across batches.
    """
    measures = alias_columns(
        rides=count("ride_amount"),
        cost=money_sum("ride_amount"),
        bonus=money_sum("discount"),
        ride_seconds=seconds_sum("duration"),
    )
    return get_city_rides(rides, vehicles).groupBy("day", "city_id").agg(*measures)


def with_ride_minutes(rollup: DataFrame) -> DataFrame:
    """Replace ``ride_seconds`` with ``ride_minutes`` in a ride rollup."""
    return rollup.withColumn("ride_minutes", seconds_to_minutes("ride_seconds")).drop(
        "ride_seconds"
    )


def with_running_fares(rollup: DataFrame) -> DataFrame:
    """Add each city's ``cost_to_date`` and ``bonus_to_date`` to a ride rollup."""
    return rollup.withColumns(
        {
            f"{measure}_to_date": running_total(measure, "city_id")
            for measure in ("cost", "bonus")
        }
    )


def compute_ride_shares(rollup: DataFrame) -> DataFrame:
    """Compute each city's ``share`` of daily rides. Rides with a null city also receive a share."""
    share_cols = alias_columns(
        day_rides=group_total("rides", "day"), share=share_of_group("rides", "day")
    )
    return rollup.select("day", "city_id", "rides", *share_cols)


def build_local_ride_rollup(
    rides: DataFrame, vehicles: DataFrame, zone: str
) -> DataFrame:
    """Aggregate rides and fares per city and local date in ``zone``.

    ``shifted_rides`` counts the rides whose local date differs from their UTC date.
    """
    measures = alias_columns(
        rides=count("ride_amount"),
        cost=money_sum("ride_amount"),
        shifted_rides=count(when(col("day") != col("utc_day"), col("ride_amount"))),
    )
    return (
        get_city_rides(rides, vehicles)
        .withColumnRenamed("day", "utc_day")
        .withColumn("day", epoch_to_local_date("start_time", zone))
        .groupBy("day", "city_id")
        .agg(*measures)
    )


def build_dense_ride_rollup(
    rides: DataFrame, vehicles: DataFrame, cities: DataFrame, period: Period
) -> DataFrame:
    """Return ``rides`` and ``cost`` per day of the period and reported city, filling gaps with 0."""
    rollup = build_ride_rollup(filter_started_in(rides, period), vehicles)
    return fill_spine(
        build_city_date_spine(cities, period),
        rollup.select("day", "city_id", "rides", "cost"),
    )
