"""Sign-ups and first-day rides, aggregated by sign-up day and the rider's home city."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, datediff

from spokeledger.functions.columns import alias_columns
from spokeledger.functions.times import timestamp_to_date
from spokeledger.operators.joins import join_dimension
from spokeledger.operators.running import running_total
from spokeledger.plans.rides import filter_reported_rides


def get_signups(riders: DataFrame) -> DataFrame:
    """Return each rider's ``rider_id``, home ``city_id`` and ``signup_day``."""
    return riders.select(
        "rider_id",
        "city_id",
        *alias_columns(signup_day=timestamp_to_date("register_date"))
    )


def build_signup_rollup(riders: DataFrame) -> DataFrame:
    """Count ``new_riders`` per day and city."""
    grouped_signups = get_signups(riders).groupBy(
        *alias_columns(day="signup_day"), "city_id"
    )
    return grouped_signups.agg(*alias_columns(new_riders=count("*")))


def with_running_riders(rollup: DataFrame) -> DataFrame:
    """Add each city's ``riders_to_date`` to a sign-up rollup."""
    return rollup.withColumn("riders_to_date", running_total("new_riders", "city_id"))


def join_rides_to_signups(rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Inner join reported rides to sign-ups and add ``lag``, the number of days since sign-up."""
    matched_rides = join_dimension(
        filter_reported_rides(rides), get_signups(riders), "rider_id", "inner"
    )
    return matched_rides.withColumn("lag", datediff("day", "signup_day"))


def build_first_day_rollup(rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Count riders who rode on their sign-up day, and those rides, per day and city.

    The ride count excludes rides with a null amount.
    """
    measures = alias_columns(
        first_day_riders=count_distinct("rider_id"),
        first_day_rides=count("ride_amount"),
    )
    first_day_rides = join_rides_to_signups(rides, riders).filter(col("lag") == 0)
    return first_day_rides.groupBy("day", "city_id").agg(*measures)
