"""Estimate each city's effective tariff by linear regression of fare on ride duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when

from spokeledger.functions.columns import alias_columns
from spokeledger.functions.times import SECONDS_PER_HOUR, seconds_to_minutes
from spokeledger.plans.rides import get_city_rides

# Longer rentals were mostly abandoned, and are billed at a cap rather than by the minute.
MAX_METERED_SECONDS = 2 * SECONDS_PER_HOUR


def fit_tariffs(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Fit each city's ``base_fare`` and ``per_minute`` price by least squares, with ``r_squared``.

    All three are null if duration is constant. ``r_squared`` is also null if the fare is constant.
    """
    is_metered = (col("ride_amount") > 0) & col("duration").between(
        1, MAX_METERED_SECONDS
    )
    fare = col("ride_amount").cast("double")
    minutes = seconds_to_minutes("duration")
    durations_differ = F.min(minutes) < F.max(minutes)
    fares_differ = F.min(fare) < F.max(fare)
    regression_aggs = alias_columns(
        rides=count("*"),
        base_fare=when(durations_differ, regr_intercept(fare, minutes)),
        per_minute=when(durations_differ, regr_slope(fare, minutes)),
        r_squared=when(durations_differ & fares_differ, regr_r2(fare, minutes)),
    )
    return (
        get_city_rides(rides.filter(is_metered), vehicles)
        .groupBy("city_id")
        .agg(*regression_aggs)
    )
