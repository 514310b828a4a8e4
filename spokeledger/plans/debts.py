"""Ride debt, aggregated by settlement date and attributed to the vehicle's city.

A settlement line matches a ride only if both ``ride_id`` and ``rider_id`` are equal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from spokeledger import rules
from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.functions.numbers import money_sum, money_total, or_zero
from spokeledger.functions.times import timestamp_to_date
from spokeledger.operators.joins import join_dimension
from spokeledger.operators.running import running_total
from spokeledger.plans.rides import with_vehicle_city

LINE_KEY = ["ride_id", "rider_id"]


def get_debt_rides(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the ``ride_id``, ``rider_id`` and ``city_id`` of each ride that ended in debt."""
    debt_rides = rides.filter(rules.is_debt_ride())
    return with_vehicle_city(debt_rides, vehicles).select(*LINE_KEY, "city_id")


def _join_settlement_lines(rides: DataFrame, payment_details: DataFrame) -> DataFrame:
    """Join settlement lines to rides on ``ride_id``, adding ``day`` and a rider ``matches`` flag."""
    lines = payment_details.select(
        "ride_id",
        "debit_cash",
        *alias_columns(billed_rider_id="rider_id", day=timestamp_to_date("created"))
    )
    rider_matches = coalesce(col("billed_rider_id") == col("rider_id"), lit(False))
    return join_dimension(lines, rides, "ride_id", "inner").withColumn(
        "matches", rider_matches
    )


def get_settlement_lines(rides: DataFrame, payment_details: DataFrame) -> DataFrame:
    """Return matching settlement lines with the ride columns, ``day`` and ``debit_cash``."""
    matched_lines = _join_settlement_lines(rides, payment_details).filter("matches")
    return matched_lines.select(*rides.columns, "day", "debit_cash")


def has_debit() -> Column:
    """Return a predicate for settlement lines with a non-zero unpaid amount.

    Most lines have no debit, so sums can filter them out before any join.
    """
    return col("debit_cash") != 0


def build_debt_rollup(
    rides: DataFrame, vehicles: DataFrame, payment_details: DataFrame
) -> DataFrame:
    """Sum ``debt`` for each day and city with a settlement line. Lines without a debit count as 0."""
    lines = get_settlement_lines(get_debt_rides(rides, vehicles), payment_details)
    return lines.groupBy("day", "city_id").agg(
        *alias_columns(debt=money_total("debit_cash"))
    )


def aggregate_lines_by_day(payment_details: DataFrame) -> DataFrame:
    """Aggregate settlement lines into ``detail_rows`` and ``debt`` per ride, rider and day."""
    grouped_lines = payment_details.filter(all_not_null(*LINE_KEY)).groupBy(
        *LINE_KEY, *alias_columns(day=timestamp_to_date("created"))
    )
    return grouped_lines.agg(
        *alias_columns(detail_rows=count("*"), debt=money_sum("debit_cash"))
    )


def compute_daily_debts(
    rides: DataFrame, vehicles: DataFrame, payment_details: DataFrame
) -> DataFrame:
    """Compute ``debt`` and ``debt_to_date`` per day and city.

    Rides without a settlement line are grouped under a null ``day``.
    """
    lines = get_settlement_lines(
        rides.filter(rules.is_debt_ride()).select(*LINE_KEY), payment_details
    )
    daily_ride_debts = lines.groupBy("ride_id", "day").agg(
        *alias_columns(debt=money_sum("debit_cash"))
    )
    return (
        get_debt_rides(rides, vehicles)
        .join(daily_ride_debts, "ride_id", "left")
        .groupBy("day", "city_id")
        .agg(*alias_columns(debt=money_sum("debt")))
        .withColumn("debt_to_date", running_total("debt", "city_id"))
    )


def aggregate_debts_by_ride(
    rides: DataFrame, vehicles: DataFrame, payment_details: DataFrame
) -> DataFrame:
    """Return every debt ride with its settlement lines aggregated.

    ``stray_rows`` counts the lines that match on ``ride_id`` but not on ``rider_id``.
    """
    debt_rides = rides.filter(rules.is_debt_ride()).select(*LINE_KEY)
    rider_matches = col("matches")
    measures = alias_columns(
        detail_rows=count_if(rider_matches),
        debt=money_sum(when(rider_matches, col("debit_cash"))),
        first_day=F.min(when(rider_matches, col("day"))),
        last_day=F.max(when(rider_matches, col("day"))),
        stray_rows=count_if(~rider_matches),
    )
    ride_totals = (
        _join_settlement_lines(debt_rides, payment_details)
        .groupBy("ride_id")
        .agg(*measures)
    )
    return (
        get_debt_rides(rides, vehicles)
        .join(ride_totals, "ride_id", "left")
        .withColumns(
            {
                count_col: or_zero(count_col)
                for count_col in ("detail_rows", "stray_rows")
            }
        )
    )
