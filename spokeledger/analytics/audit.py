"""Audits that quantify missing, double-counted and misattributed amounts in the report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hour,
    lit,
    sequence,
    when,
)

from spokeledger import rules
from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.functions.numbers import cast_money, money_total, or_zero
from spokeledger.functions.times import HOURS_PER_DAY, timestamp_to_date
from spokeledger.operators.allocation import share_of_group
from spokeledger.operators.joins import join_dimension, union_by_name
from spokeledger.operators.spine import fill_spine
from spokeledger.period import Period
from spokeledger.plans.cities import build_city_date_spine, get_city_ids
from spokeledger.plans.debts import get_settlement_lines, get_debt_rides
from spokeledger.plans.gateways import filter_gateway_trades
from spokeledger.plans.rides import (
    get_city_rides,
    get_rides_with_home_city,
    filter_started_in,
)
from spokeledger.plans.versions import get_latest_changes
from spokeledger.sources.tables import Tables


def reconcile_amounts(tables: Tables, period: Period) -> DataFrame:
    """Return row counts and totals for fares, debts and gateway payments by reporting outcome.

    ``outcome`` is the first reason a row is excluded from the report, or ``reported`` if none applies.
    """
    rides = tables["rides"]
    vehicles = tables["vehicles"]
    facts = {
        "fare": (get_city_rides(rides, vehicles), "ride_amount"),
        "debt": (
            get_settlement_lines(
                get_debt_rides(rides, vehicles), tables["payment_details"]
            ),
            "debit_cash",
        ),
        "gateway_success": (
            filter_gateway_trades(tables["trades"]).filter(rules.is_success()),
            "account_pay_amount",
        ),
    }
    rollups = union_by_name(
        fact_df.groupBy("day", "city_id")
        .agg(*alias_columns(row_count=count("*"), amount=money_total(amount_col)))
        .withColumn("fact", lit(fact_name))
        for fact_name, (fact_df, amount_col) in facts.items()
    )
    listed_cities = get_city_ids(tables["cities"]).withColumn("listed", lit(True))
    outcome = (
        when(col("city_id").isNull(), "no_city")
        .when(col("listed").isNull(), "unlisted_city")
        .when(col("day").isNull(), "undated")
        .when(col("day") < period.first, "before_calendar")
        .when(col("day") > period.last, "after_calendar")
        .otherwise("reported")
    )
    return (
        rollups.join(listed_cities, "city_id", "left")
        .groupBy("fact", outcome.alias("outcome"))
        .agg(*alias_columns(row_count=F.sum("row_count"), amount=money_total("amount")))
    )


def measure_duplicate_trade_impact(trades: DataFrame) -> DataFrame:
    """Return net payments per day, city and gateway, before and after deduplicating trades."""
    signed_amount = rules.net_of_refund("account_pay_amount")
    # Duplicates of a trade match on every column, so this yields one row per trade.
    distinct_trades = (
        filter_gateway_trades(trades)
        .groupBy("trade_id", "day", "city_id", "way", signed_amount.alias("signed"))
        .agg(*alias_columns(copies=count("*")))
    )
    measures = alias_columns(
        row_count=F.sum("copies"),
        trade_count=count("*"),
        net_as_stored=money_total(col("signed") * col("copies")),
        net_once=money_total("signed"),
    )
    return (
        distinct_trades.groupBy("day", "city_id", "way")
        .agg(*measures)
        .withColumn("overstated", cast_money(col("net_as_stored") - col("net_once")))
    )


def measure_duplicate_ride_impact(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the days and cities where retries duplicated rides, with the excess rides and fares.

    A retry has a new id but the same rider, vehicle, start time, duration and fare. Rides with a
    null rider or vehicle cannot be matched reliably, so they never count as duplicates.
    """
    duplicate_count = when(all_not_null("rider_id", "vehicle_id"), col("count") - 1)
    measures = alias_columns(
        rides_as_stored=F.sum("count"),
        extra_rides=F.sum(duplicate_count),
        cost_as_stored=money_total(col("ride_amount") * col("count")),
        extra_cost=money_total(col("ride_amount") * duplicate_count),
    )
    dedup_keys = ("rider_id", "vehicle_id", "start_time", "duration", "ride_amount")
    return (
        get_city_rides(
            rides.filter(all_not_null("start_time", "ride_amount")), vehicles
        )
        .groupBy("day", "city_id", *dedup_keys)
        .count()
        .groupBy("day", "city_id")
        .agg(*measures)
        .filter(col("extra_rides") > 0)
    )


def find_restated_days(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Find days and cities with late-arriving rides, with closing and final totals and last arrival day."""
    recorded_day = timestamp_to_date("recorded_at")
    is_late = coalesce(recorded_day > col("day"), lit(False))
    amount_at_close = when(~is_late, col("ride_amount"))
    measures = alias_columns(
        rides_at_close=count(amount_at_close),
        cost_at_close=money_total(amount_at_close),
        rides_final=count("ride_amount"),
        cost_final=money_total("ride_amount"),
        settled_day=F.max(when(is_late, recorded_day)),
    )
    daily_totals = (
        get_city_rides(rides, vehicles).groupBy("day", "city_id").agg(*measures)
    )
    return daily_totals.filter(col("settled_day").isNotNull())


def measure_change_feed_impact(
    rides: DataFrame, vehicles: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the ride, fare and bonus deltas for each day and city affected by a change feed.

    Only changed rides are aggregated: each is subtracted from its old day and city and, unless it
    is deleted, added to its new ones.
    """
    latest_changes = get_latest_changes(changes)
    sign = col("sign")
    old_versions = rides.join(latest_changes, "ride_id", "left_semi").withColumn(
        "sign", lit(-1)
    )
    new_versions = latest_changes.filter(~col("deleted")).withColumn("sign", lit(1))
    deltas = alias_columns(
        rides_change=or_zero(F.sum(when(all_not_null("ride_amount"), sign))),
        cost_change=money_total(sign * col("ride_amount")),
        bonus_change=money_total(sign * col("discount")),
    )
    return (
        get_city_rides(union_by_name([old_versions, new_versions]), vehicles)
        .groupBy("day", "city_id")
        .agg(*deltas)
        .filter("rides_change != 0 OR cost_change != 0 OR bonus_change != 0")
    )


def find_unmatched_subscriptions(
    trades: DataFrame, subscription_starts: DataFrame, plans: DataFrame
) -> DataFrame:
    """Find the days and riders whose counts of purchased and started subscriptions differ.

    Duplicate rows count once. Rows with a null rider or timestamp cannot be matched and are excluded.
    """
    sales = trades.filter(
        rules.is_subscription_sale() & all_not_null("rider_id", "trade_time")
    ).select(
        "trade_id",
        "rider_id",
        "amount",
        *alias_columns(day=timestamp_to_date("trade_time"))
    )
    valid_starts = subscription_starts.filter(
        all_not_null("rider_id", "start_time")
    ).withColumn("day", timestamp_to_date("start_time"))
    measures = alias_columns(
        sales=count("trade_id"),
        paid=money_total("amount"),
        starts=count("start_time"),
        list_price=money_total("price"),
    )
    return (
        union_by_name(
            [
                sales.distinct(),
                join_dimension(
                    valid_starts.distinct(),
                    plans,
                    "plan_id",
                    keys_like=subscription_starts,
                ),
            ]
        )
        .groupBy("day", "rider_id")
        .agg(*measures)
        .filter(col("sales") != col("starts"))
    )


def replay_hourly_runs(
    rides: DataFrame, vehicles: DataFrame, cities: DataFrame, period: Period
) -> DataFrame:
    """Return each day's cumulative rides and bonuses as of the end of every hour.

    Each ride is assigned to the first hourly run that includes it, then running totals are computed.
    """
    recorded_day = timestamp_to_date("recorded_at")
    arrival_hour = when(recorded_day < col("day"), 0).otherwise(hour("recorded_at"))
    hourly_arrivals = (
        get_city_rides(filter_started_in(rides, period), vehicles)
        .filter(recorded_day <= col("day"))
        .groupBy("day", arrival_hour.alias("hour"), "city_id")
        .agg(
            *alias_columns(
                rides_added=count("ride_amount"), bonus_added=money_total("discount")
            )
        )
    )
    hours = explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
    hourly_spine = build_city_date_spine(cities, period).select(
        "day", hours.alias("hour"), "city_id"
    )
    cumulative_window = Window.partitionBy("day", "city_id").orderBy("hour")
    running_totals = alias_columns(
        rides=F.sum("rides_added").over(cumulative_window),
        bonus=F.sum("bonus_added").over(cumulative_window),
    )
    return fill_spine(hourly_spine, hourly_arrivals).select(
        *hourly_spine.columns, *running_totals, "rides_added"
    )


def compare_city_attribution(
    rides: DataFrame, vehicles: DataFrame, riders: DataFrame
) -> DataFrame:
    """Aggregate rides, fares and distinct riders per observed pair of vehicle city and home city."""
    measures = alias_columns(
        rides=count("ride_amount"),
        cost=money_total("ride_amount"),
        riders=count_distinct("rider_id"),
    )
    return (
        get_rides_with_home_city(rides, vehicles, riders)
        .groupBy(*alias_columns(vehicle_city_id="city_id"), "rider_city_id")
        .agg(*measures)
        .withColumn("share", share_of_group("rides", "vehicle_city_id"))
    )
