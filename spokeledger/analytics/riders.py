"""Rider analytics: conversion, retention, spend and debt.

Rides can be heavily skewed toward one account, so nothing here sends all of a rider's rides to one task.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    lit,
    try_subtract,
    when,
)

from spokeledger import rules
from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.functions.numbers import cast_money, money_total, or_zero, safe_divide
from spokeledger.functions.times import (
    DAYS_PER_WEEK,
    timestamp_to_date,
    epoch_to_timestamp,
    truncate_to_month,
    truncate_to_week,
)
from spokeledger.operators.intervals import count_rolling_distinct
from spokeledger.operators.joins import join_dimension, union_by_name
from spokeledger.operators.ordered import SkewAwareWindow, max_aggregate, sum_aggregate
from spokeledger.period import Period
from spokeledger.plans.cities import get_city_ids
from spokeledger.plans.debts import LINE_KEY, get_settlement_lines, has_debit
from spokeledger.plans.riders import join_rides_to_signups, get_signups
from spokeledger.plans.rides import (
    get_city_rides,
    filter_reported_rides,
    filter_started_in,
)

ACTIVITY_WINDOW_DAYS = {"riders_1d": 1, "riders_7d": 7, "riders_30d": 30}


def count_active_riders(
    rides: DataFrame, vehicles: DataFrame, cities: DataFrame, period: Period
) -> DataFrame:
    """Return exact daily, weekly and monthly active rider counts and stickiness per day and city."""
    recent_rides = filter_started_in(
        rides, period.reaching_back(max(ACTIVITY_WINDOW_DAYS.values()) - 1)
    )
    city_rides = get_city_rides(recent_rides.filter(all_not_null("rider_id")), vehicles)
    active_counts = count_rolling_distinct(
        city_rides, get_city_ids(cities), period, "rider_id", ACTIVITY_WINDOW_DAYS
    )
    return active_counts.withColumn(
        "stickiness", safe_divide("riders_1d", "riders_30d")
    )


def conversion_curve(
    riders: DataFrame,
    rides: DataFrame,
    as_of_date: date,
    lags: Sequence[int] = (0, 1, 7, 30),
) -> DataFrame:
    """Count sign-ups per day and city that rode within N days, for each N in ``lags``.

    A count is null if its conversion window ends after ``as_of_date``.
    """
    first_rides = (
        join_rides_to_signups(rides, riders)
        .filter(col("lag").between(0, max(lags)))
        .groupBy("rider_id", "signup_day", "city_id")
        .agg(*alias_columns(lag=F.min("lag")))
    )
    signups = get_signups(riders).filter(all_not_null("signup_day"))
    conversion_counts = {
        f"by_day_{lag}": when(
            date_add("day", lag) <= as_of_date, count_if(col("lag") <= lag)
        )
        for lag in lags
    }
    return (
        union_by_name([signups, first_rides])
        .withColumnRenamed("signup_day", "day")
        .groupBy("day", "city_id")
        .agg(
            *alias_columns(
                new_riders=count_if(col("lag").isNull()), **conversion_counts
            )
        )
    )


def weekly_cohorts(riders: DataFrame, rides: DataFrame) -> DataFrame:
    """Compute retention and fares for each weekly sign-up cohort by weeks since sign-up."""
    cohort_cols = alias_columns(cohort_week=truncate_to_week("signup_day"))
    week_number = (
        datediff(truncate_to_week("day"), truncate_to_week("signup_day"))
        / DAYS_PER_WEEK
    )
    cohort_sizes = (
        get_signups(riders)
        .groupBy(*cohort_cols)
        .agg(*alias_columns(cohort_size=count("*")))
    )
    activity = (
        join_rides_to_signups(rides, riders)
        .withColumn("week_number", week_number.cast("int"))
        .filter(col("week_number") >= 0)
        .groupBy(*cohort_cols, "week_number")
        .agg(
            *alias_columns(
                active_riders=count_distinct("rider_id"),
                cost=money_total("ride_amount"),
            )
        )
    )
    cost_to_date = F.sum("cost").over(
        Window.partitionBy("cohort_week").orderBy("week_number")
    )
    measures = alias_columns(
        retention=safe_divide("active_riders", "cohort_size"),
        cost="cost",
        cost_per_rider_to_date=safe_divide(cost_to_date, "cohort_size"),
    )
    return activity.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "week_number", "cohort_size", "active_riders", *measures
    )


def _next_funnel_step(
    previous_step: DataFrame, events: DataFrame, time_col: Column | str
) -> DataFrame:
    """Return riders with an event at or after their previous funnel step, with the earliest such time."""
    valid_events = events.select("rider_id", *alias_columns(time=time_col)).filter(
        all_not_null("rider_id", "time")
    )
    return (
        join_dimension(valid_events, previous_step, "rider_id", "inner")
        .filter(col("time") >= col("since"))
        .groupBy("rider_id", "month", "city_id")
        .agg(*alias_columns(since=F.min("time")))
    )


def build_conversion_funnel(
    riders: DataFrame,
    trades: DataFrame,
    rides: DataFrame,
    subscription_starts: DataFrame,
) -> DataFrame:
    """Count riders who registered, paid, rode and subscribed, in order, per sign-up month and home city."""
    signup_month = truncate_to_month(timestamp_to_date("register_date"))
    registered = riders.filter(all_not_null("register_date")).select(
        "rider_id", "city_id", *alias_columns(month=signup_month, since="register_date")
    )
    paid = _next_funnel_step(
        registered, trades.filter(rules.is_success()), "trade_time"
    )
    rode = _next_funnel_step(
        paid, filter_reported_rides(rides), epoch_to_timestamp("start_time")
    )
    subscribed = _next_funnel_step(rode, subscription_starts, "start_time")

    steps = {
        "registered": registered,
        "paid": paid,
        "rode": rode,
        "subscribed": subscribed,
    }
    funnel_events = union_by_name(
        step_df.withColumnRenamed("since", step) for step, step_df in steps.items()
    )
    return funnel_events.groupBy("month", "city_id").agg(
        *[count(step).alias(step) for step in steps]
    )


def compute_cumulative_spend(rides: DataFrame) -> DataFrame:
    """Return each ride's number, the rider's cumulative spend and seconds since their previous ride began."""
    spend = or_zero("ride_amount") - or_zero("discount")
    rider_rides = (
        filter_reported_rides(rides)
        .filter(all_not_null("rider_id", "start_time"))
        .select("ride_id", "rider_id", "start_time", spend.alias("spend"))
    )
    with_history = SkewAwareWindow.sampled(
        rider_rides, "rider_id", ["start_time", "ride_id"]
    ).look_back(
        rider_rides,
        earlier_rides=sum_aggregate(lit(1)),
        earlier_spend=sum_aggregate("spend"),
        previous_start=max_aggregate("start_time"),
    )
    running_measures = alias_columns(
        ride_number=or_zero("earlier_rides") + 1,
        spend_to_date=cast_money(or_zero("earlier_spend") + col("spend")),
        seconds_since_previous=try_subtract("start_time", "previous_start"),
    )
    return with_history.select("ride_id", "rider_id", *running_measures)


def debt_aging(
    rides: DataFrame, payment_details: DataFrame, riders: DataFrame, as_of_date: date
) -> DataFrame:
    """Return riders who have incurred debt, with that debt bucketed by settlement line age."""
    age_days = datediff(lit(as_of_date), "day")
    buckets = {
        "debt_0_30": age_days <= 30,
        "debt_31_90": age_days.between(31, 90),
        "debt_over_90": age_days > 90,
        "debt_undated": age_days.isNull(),
    }
    debit = col("debit_cash")
    measures = {
        "debt_rides": count_distinct("ride_id"),
        "total_debt": money_total(debit),
        **{
            bucket: money_total(when(condition, debit))
            for bucket, condition in buckets.items()
        },
    }
    return (
        get_settlement_lines(
            rides.filter(rules.is_debt_ride()).select(*LINE_KEY), payment_details
        )
        .groupBy("rider_id")
        .agg(*alias_columns(**measures))
        .filter(col("total_debt") > 0)
        .join(riders, "rider_id", "left")
        .select("rider_id", "city_id", *measures)
    )


def debt_balances(
    rides: DataFrame, payment_details: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return each debtor's total debt, amount ``repaid`` net of refunds, and outstanding balance.

    Duplicate trades count once. A negative ``balance`` indicates an overpayment.
    """
    debt_rides = rides.filter(rules.is_debt_ride()).select(*LINE_KEY)
    debt_lines = get_settlement_lines(debt_rides, payment_details.filter(has_debit()))
    repayment_cols = alias_columns(
        repaid=rules.net_of_refund("amount"),
        repaid_day=when(rules.is_success(), timestamp_to_date("trade_time")),
    )
    repayments = trades.filter(rules.is_debt_repayment()).select(
        "trade_id", "rider_id", *repayment_cols
    )
    measures = alias_columns(
        debt=money_total("debit_cash"),
        repaid=money_total("repaid"),
        last_repaid_day=F.max("repaid_day"),
    )
    return (
        union_by_name([debt_lines, repayments.distinct()])
        .groupBy("rider_id")
        .agg(*measures)
        .filter(col("debt") > 0)
        .withColumn("balance", cast_money(col("debt") - col("repaid")))
    )
