"""Forecast daily rides per city as the product of recent level, weekday seasonality and trend.

Most cities have too few rides to estimate their own seasonality or trend, so they rely on
company-wide estimates. The model is fitted entirely on the rollup by day and city.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    sequence,
    weekday,
    when,
)

from spokeledger.functions.columns import alias_columns
from spokeledger.functions.numbers import or_zero, safe_divide
from spokeledger.functions.times import DAYS_PER_WEEK
from spokeledger.period import Period
from spokeledger.plans.cities import build_city_date_spine, get_city_ids
from spokeledger.plans.rides import build_ride_rollup, filter_started_by
from spokeledger.storage.files import materialize

HORIZON_DAYS = 14
BASELINE_WEEKS = 4

# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.7

# A day is treated as an outage and given zero weight if company-wide rides fall below
# OUTAGE_SHARE of the median for the same weekday within OUTAGE_WEEKS on either side.
OUTAGE_SHARE = 0.5
OUTAGE_WEEKS = 4

# Daily ride count at which city and company-wide weekday seasonality are weighted equally.
CITY_PATTERN_PRIOR_RIDES = 500

# Fraction of historical growth that is expected to continue.
GROWTH_DAMPING = 0.7


def forecast_rides(
    rides: DataFrame,
    vehicles: DataFrame,
    cities: DataFrame,
    horizon: Period,
    weekly_decay: float = WEEKLY_DECAY,
) -> DataFrame:
    """Return a ``forecast`` per city and day in the horizon, fitted on all days before the horizon.

    ``actual`` and ``baseline`` (the same-weekday mean over the last four weeks) are for evaluation.
    """
    week, ride_count = col("week"), col("rides")
    calendar_cols = {
        "week": floor(datediff("day", lit(horizon.first)) / DAYS_PER_WEEK),
        "weekday": weekday("day"),
    }
    rollup = build_ride_rollup(filter_started_by(rides, horizon.last), vehicles)
    known_city_rides = rollup.join(get_city_ids(cities), "city_id").select(
        "day", "city_id", "rides"
    )
    daily_rides = materialize(known_city_rides.withColumns(calendar_cols))
    history = daily_rides.filter(week < 0)
    weighted_days = _weighted_days(history, calendar_cols, horizon, weekly_decay)

    city_weekday_stats = (
        history.join(weighted_days.select("day", "weight"), "day")
        .groupBy("city_id", "weekday")
        .agg(
            *alias_columns(
                own_sum=F.sum(col("weight") * ride_count),
                baseline=F.sum(when(week >= -BASELINE_WEEKS, ride_count))
                / BASELINE_WEEKS,
            )
        )
    )
    # Include the week before the horizon so that every city has a row for each weekday.
    date_spine = build_city_date_spine(
        cities, horizon.reaching_back(DAYS_PER_WEEK)
    ).withColumns(calendar_cols)
    # Approximate the Poisson median, which minimizes the expected absolute error.
    forecast = floor(_expected_rides() + 1 / 3).cast("double")
    return (
        date_spine.join(daily_rides.drop(*calendar_cols), ["day", "city_id"], "left")
        .join(city_weekday_stats, ["city_id", "weekday"], "left")
        .join(_fit_weekday_trends(weighted_days), "weekday", "left")
        .withColumn("own_mean", or_zero(safe_divide("own_sum", "total_weight")))
        .select(
            "day",
            "city_id",
            *alias_columns(
                actual=or_zero(ride_count),
                baseline=or_zero("baseline"),
                forecast=forecast,
            ),
        )
        .filter(horizon.covers("day"))
    )


def _weighted_days(
    history: DataFrame,
    calendar_cols: dict[str, Column],
    horizon: Period,
    weekly_decay: float,
) -> DataFrame:
    """Return each day's total rides (``company``) and its ``weight``, which is 0 for outages.

    Missing days are zero-filled for up to four weeks after a day with rides. This counts days with
    no demand without letting an outlier dated 1970 generate fifty years of empty days.
    """
    history_end = lit(horizon.first - timedelta(days=1))
    fill_end = date_add("day", OUTAGE_WEEKS * DAYS_PER_WEEK)
    fill_dates = sequence("day", least(fill_end, history_end))
    daily_totals = (
        history.groupBy("day")
        .agg(*alias_columns(rides=F.sum("rides")))
        .select("rides", posexplode(fill_dates).alias("days_later", "day"))
        .groupBy("day")
        .agg(
            *alias_columns(
                company=F.sum(when(col("days_later") == 0, col("rides")).otherwise(0))
            )
        )
        .withColumns(calendar_cols)
    )
    median_window = (
        Window.partitionBy("weekday")
        .orderBy("week")
        .rangeBetween(-OUTAGE_WEEKS, OUTAGE_WEEKS)
    )
    is_normal = col("company") >= OUTAGE_SHARE * percentile("company", 0.5).over(
        median_window
    )
    weight = when(is_normal, F.pow(weekly_decay, -col("week"))).otherwise(0.0)
    return daily_totals.withColumn("weight", weight)


def _fit_weekday_trends(weighted_days: DataFrame) -> DataFrame:
    """Compute the weighted mean and weekly slope of company-wide rides for each weekday."""
    week, rides = col("week"), col("company")

    def mean(value: Column) -> Column:
        return safe_divide(F.sum(col("weight") * value), F.sum("weight"))

    week_variance = mean(week * week) - mean(week) ** 2
    slope = when(
        week_variance > 1e-6,
        (mean(week * rides) - mean(week) * mean(rides)) / week_variance,
    )
    return weighted_days.groupBy("weekday").agg(
        *alias_columns(
            total_weight=F.sum("weight"),
            common_mean=mean(rides),
            common_slope=slope,
            mean_week=mean(week),
        )
    )


def _expected_rides() -> Column:
    """Compute the expected ride count from a city's ``own_mean`` and ``_fit_weekday_trends``."""

    def average_over_weekdays(column: str) -> Column:
        last_week_value = when(col("week") == -1, or_zero(column))
        return avg(last_week_value).over(Window.partitionBy("city_id"))

    city_level = average_over_weekdays("own_mean")
    company_level = average_over_weekdays("common_mean")
    city_weight = city_level / (city_level + CITY_PATTERN_PRIOR_RIDES)
    seasonal_mean = city_weight * col("own_mean") + (
        1 - city_weight
    ) * city_level * safe_divide("common_mean", company_level)
    weekly_growth = GROWTH_DAMPING * safe_divide(
        average_over_weekdays("common_slope"), company_level
    )
    trend_adjusted = seasonal_mean * (
        1 + or_zero(weekly_growth) * (col("week") - col("mean_week"))
    )
    return greatest(trend_adjusted, lit(0.0))
