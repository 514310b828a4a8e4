"""Hourly, daily, weekly and monthly trends in rides and fares per city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    lit,
    row_number,
    unix_date,
    weekday,
    when,
)

from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.functions.numbers import cast_money, money_total, safe_divide
from spokeledger.functions.times import (
    DAYS_PER_WEEK,
    epoch_to_hour,
    truncate_to_month,
    truncate_to_week,
)
from spokeledger.operators.allocation import share_of_group
from spokeledger.operators.ranks import array_median, compute_count_and_median
from spokeledger.operators.running import (
    day_ordered_window,
    trailing_total,
    with_exponential_moving_average,
)
from spokeledger.period import Period
from spokeledger.plans.rides import get_city_rides, build_dense_ride_rollup


def summary_level() -> Column:
    """Return the name of the grouping set in an aggregation over ``month`` and ``city_id``."""
    by_month = grouping("month") == 0
    by_city = grouping("city_id") == 0
    return (
        when(by_month & by_city, "month_city")
        .when(by_month, "month")
        .when(by_city, "city")
        .otherwise("total")
    )


def _distinct_rider_flags() -> dict[str, Column]:
    """For each summary level, flag exactly one (month, city) row per rider and group."""

    def is_first(*group_cols: str) -> Column:
        window = Window.partitionBy("rider_id", *group_cols).orderBy("month", "city_id")
        return all_not_null("rider_id") & (row_number().over(window) == 1)

    return {
        "total": is_first(),
        "month": is_first("month"),
        "city": is_first("city_id"),
        "month_city": all_not_null("rider_id"),
    }


def monthly_summary(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate rides, fares and exact distinct riders per month and city, with all subtotals.

    Rides are pre-aggregated to one row per rider, month and city. Flags on those rows make the
    distinct rider count additive, so the cube does not multiply the shuffled data.
    """
    rider_flags = _distinct_rider_flags()
    level = summary_level()
    sums = alias_columns(
        rides=count("ride_amount"), cost=F.sum("ride_amount"), bonus=F.sum("discount")
    )
    measures = alias_columns(
        level=level,
        rides=F.sum("rides"),
        cost=money_total("cost"),
        bonus=money_total("bonus"),
        riders=coalesce(
            *[when(level == name, count_if(f"in_{name}")) for name in rider_flags]
        ),
    )
    return (
        get_city_rides(rides.filter(all_not_null("start_time")), vehicles)
        .groupBy(*alias_columns(month=truncate_to_month("day")), "city_id", "rider_id")
        .agg(*sums)
        .withColumns({f"in_{name}": flag for name, flag in rider_flags.items()})
        .cube("month", "city_id")
        .agg(*measures)
        .select("level", "month", "city_id", "rides", "cost", "bonus", "riders")
        .withColumn("cost_per_ride", safe_divide("cost", "rides"))
    )


def compare_trailing_weeks(
    rides: DataFrame, vehicles: DataFrame, cities: DataFrame, period: Period
) -> DataFrame:
    """Compute trailing 7-day rides and fares per day and city, with week-over-week ride growth."""
    daily = build_dense_ride_rollup(
        rides, vehicles, cities, period.reaching_back(2 * DAYS_PER_WEEK - 1)
    )
    trailing_totals = alias_columns(
        rides_7d=trailing_total("rides", "city_id", days=DAYS_PER_WEEK),
        cost_7d=trailing_total("cost", "city_id", days=DAYS_PER_WEEK),
        rides_prior_7d=trailing_total(
            "rides", "city_id", days=DAYS_PER_WEEK, ago=DAYS_PER_WEEK
        ),
    )
    return (
        daily.select("day", "city_id", *trailing_totals)
        .filter(period.covers("day"))
        .withColumn("cost_per_ride_7d", safe_divide("cost_7d", "rides_7d"))
        .withColumn(
            "growth",
            safe_divide(col("rides_7d") - col("rides_prior_7d"), "rides_prior_7d"),
        )
    )


def rank_cities_by_week(
    rides: DataFrame, vehicles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's top cities by fares net of bonuses, with their previous week's rank."""
    weekly = (
        get_city_rides(rides, vehicles)
        .filter(all_not_null("start_time", "city_id"))
        .groupBy(*alias_columns(week=truncate_to_week("day")), "city_id")
        .agg(
            *alias_columns(
                net_cost=cast_money(
                    money_total("ride_amount") - money_total("discount")
                )
            )
        )
    )
    rank_window = Window.partitionBy("week").orderBy(desc("net_cost"), "city_id")
    previous_week_window = (
        Window.partitionBy("city_id")
        .orderBy(unix_date("week"))
        .rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    return (
        weekly.withColumn("place", row_number().over(rank_window))
        .withColumn("previous_place", F.max("place").over(previous_week_window))
        .filter(col("place") <= top_n)
    )


def detect_ride_anomalies(
    rides: DataFrame,
    vehicles: DataFrame,
    cities: DataFrame,
    period: Period,
    weeks: int = 8,
    tolerance: float = 5,
) -> DataFrame:
    """Flag daily ride counts more than ``tolerance`` MADs from that weekday's recent median.

    The median absolute deviation (MAD) is robust to outliers, so one outage does not mask the next.
    """
    daily = build_dense_ride_rollup(
        rides, vehicles, cities, period.reaching_back(weeks * DAYS_PER_WEEK)
    )
    lags = range(DAYS_PER_WEEK, weeks * DAYS_PER_WEEK + 1, DAYS_PER_WEEK)
    history = array(
        *[F.lag("rides", lag).over(day_ordered_window("city_id")) for lag in lags]
    )
    deviations = array(
        *[F.abs(col("history")[i] - col("expected")) for i in range(weeks)]
    )
    residual = col("rides") - col("expected")
    threshold = tolerance * greatest("spread", lit(1))
    flag = (
        when(residual > threshold, "high")
        .when(residual < -threshold, "low")
        .otherwise("normal")
    )
    return (
        daily.withColumn("history", history)
        .filter(period.covers("day"))
        .withColumn("expected", array_median(col("history"), weeks))
        .withColumn("spread", array_median(deviations, weeks))
        .select("day", "city_id", "rides", "expected", "spread", flag.alias("flag"))
    )


def smooth_daily_fares(
    rides: DataFrame,
    vehicles: DataFrame,
    cities: DataFrame,
    period: Period,
    weight: float = 0.25,
) -> DataFrame:
    """Return each city's daily fares and their exponential moving average over the period."""
    daily = build_dense_ride_rollup(rides, vehicles, cities, period).select(
        "day", "city_id", "cost"
    )
    return with_exponential_moving_average(
        daily, "cost", "city_id", weight=weight, days=len(period.days())
    )


def weekly_demand(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute ride count, share and exact median duration per city, weekday (Monday is 1) and hour."""
    bucketed_rides = get_city_rides(
        rides.filter(all_not_null("start_time", "ride_amount")), vehicles
    ).withColumns({"weekday": weekday("day") + 1, "hour": epoch_to_hour("start_time")})
    group_cols = ["city_id", "weekday", "hour"]
    stats = compute_count_and_median(
        bucketed_rides, group_cols, when(col("duration") > 0, col("duration"))
    )
    return stats.select(
        *group_cols,
        *alias_columns(
            rides="rows",
            share=share_of_group("rows", "city_id"),
            median_seconds="median",
        ),
    )
