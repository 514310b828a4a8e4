"""Named analytics queries that run against a folder of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokeledger.analytics import audit, fleet, riders, sketches, trends
from spokeledger.period import EXTRACT_TIME, Period
from spokeledger.sources.tables import open_tables, read_tables
from spokeledger.storage.files import materialize, new_shared_path

_RIDE_TABLES = ("rides", "vehicles")
_RIDE_AND_CITY_TABLES = (*_RIDE_TABLES, "cities")


def report_losses(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Reconcile fares, debts and gateway payments with the report, by exclusion reason."""
    period = Period.through(run_time.date())
    return audit.reconcile_amounts(open_tables(spark, folder), period)


def repeated_trades_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate trades inflate net payments, per day, city and gateway."""
    return audit.measure_duplicate_trade_impact(*read_tables(spark, folder, "trades"))


def retried_rides_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicates from retries inflate ride counts and fares, per day and city."""
    return audit.measure_duplicate_ride_impact(
        *read_tables(spark, folder, *_RIDE_TABLES)
    )


def late_ride_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days and cities whose closing snapshot missed late-arriving rides."""
    return audit.find_restated_days(*read_tables(spark, folder, *_RIDE_TABLES))


def pending_changes_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how merging the change feed would affect rides, fares and bonuses, per day and city."""
    return audit.measure_change_feed_impact(
        *read_tables(spark, folder, *_RIDE_TABLES, "ride_changes")
    )


def subscription_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find riders whose daily counts of purchased and started subscriptions differ."""
    table_names = ("trades", "subscription_starts", "subscription_plans")
    return audit.find_unmatched_subscriptions(*read_tables(spark, folder, *table_names))


def report_hourly_replay(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Reconstruct the ride metrics that a run at the end of each hour would have stored."""
    period = Period.through(run_time.date())
    return audit.replay_hourly_runs(
        *read_tables(spark, folder, *_RIDE_AND_CITY_TABLES), period
    )


def city_attribution_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down fares by the vehicle's city and the rider's home city."""
    return audit.compare_city_attribution(
        *read_tables(spark, folder, *_RIDE_TABLES, "riders")
    )


def monthly_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rides, fares and distinct riders per month and city, with subtotals."""
    return trends.monthly_summary(*read_tables(spark, folder, *_RIDE_TABLES))


def trailing_week_kpis(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compare trailing seven-day rides and fares with the previous seven days, per day and city."""
    period = Period.through(run_time.date())
    return trends.compare_trailing_weeks(
        *read_tables(spark, folder, *_RIDE_AND_CITY_TABLES), period
    )


def city_ranking_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's top ten cities by fares net of bonuses."""
    return trends.rank_cities_by_week(*read_tables(spark, folder, *_RIDE_TABLES))


def daily_ride_anomalies(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return every day and city, flagging ride counts that are outliers for that weekday."""
    period = Period.through(run_time.date())
    return trends.detect_ride_anomalies(
        *read_tables(spark, folder, *_RIDE_AND_CITY_TABLES), period
    )


def daily_cost_smoothing(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each city's daily fares with a smoothed trend."""
    period = Period.through(run_time.date())
    return trends.smooth_daily_fares(
        *read_tables(spark, folder, *_RIDE_AND_CITY_TABLES), period
    )


def hourly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each city's ride count and median ride duration by weekday and hour."""
    return trends.weekly_demand(*read_tables(spark, folder, *_RIDE_TABLES))


def rolling_active_riders(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return exact daily, weekly and monthly active rider counts per day and city."""
    period = Period.through(run_time.date())
    return riders.count_active_riders(
        *read_tables(spark, folder, *_RIDE_AND_CITY_TABLES), period
    )


def conversion_by_lag(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count riders who rode within 0, 1, 7 and 30 days of signing up."""
    return riders.conversion_curve(
        *read_tables(spark, folder, "riders", "rides"), run_time.date()
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention and cumulative fares per rider for each weekly sign-up cohort."""
    return riders.weekly_cohorts(*read_tables(spark, folder, "riders", "rides"))


def signup_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count riders at each funnel step: sign-up, payment, ride and subscription."""
    table_names = ("riders", "trades", "rides", "subscription_starts")
    return riders.build_conversion_funnel(*read_tables(spark, folder, *table_names))


def rider_running_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ride's number, the rider's cumulative spend and the time since their previous ride."""
    return riders.compute_cumulative_spend(*read_tables(spark, folder, "rides"))


def rider_debt_aging(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Split each debtor's debt into aging buckets, as a work list for collections."""
    table_names = ("rides", "payment_details", "riders")
    return riders.debt_aging(*read_tables(spark, folder, *table_names), run_time.date())


def rider_debt_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each debtor's outstanding balance after repayments."""
    return riders.debt_balances(
        *read_tables(spark, folder, "rides", "payment_details", "trades")
    )


def active_vehicles_history(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Reconstruct daily active vehicles and rides per vehicle from heartbeats."""
    table_names = ("vehicle_heartbeats", *_RIDE_AND_CITY_TABLES)
    period = Period.through(run_time.date())
    return fleet.fleet_history(*read_tables(spark, folder, *table_names), period)


def vehicle_utilization(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each vehicle's rides, fares, idle days and usage relative to its city's average."""
    return fleet.compute_vehicle_utilization(
        *read_tables(spark, folder, "vehicles", "rides"), run_time.date()
    )


def peak_concurrent_rides(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return peak concurrent rides per day and city, for fleet sizing."""
    tables = read_tables(spark, folder, *_RIDE_AND_CITY_TABLES)
    period = Period.through(run_time.date())
    return fleet.concurrent_ride_peaks(*tables, period)


def overlapping_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Find rides that overlap an earlier ride on the same vehicle, a sign of double billing."""
    return fleet.find_overlapping_rides(*read_tables(spark, folder, "rides"))


def vehicle_fault_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals during which each vehicle was unusable."""
    return fleet.find_fault_intervals(*read_tables(spark, folder, "vehicle_heartbeats"))


def vehicle_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the vehicles that moved between each pair of cities per month."""
    return fleet.count_monthly_relocations(
        *read_tables(spark, folder, "vehicle_heartbeats")
    )


def rides_by_city_at_start(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily rides and fares by the vehicle's city at the start of the ride."""
    table_names = (*_RIDE_TABLES, "vehicle_heartbeats")
    return fleet.rollup_rides_by_start_city(*read_tables(spark, folder, *table_names))


def approx_active_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize daily sketches and use them to estimate distinct riders per month and city."""
    daily_sketches = sketches.daily_rider_sketches(
        *read_tables(spark, folder, *_RIDE_TABLES)
    )
    return sketches.estimate_monthly_riders(
        materialize(daily_sketches, new_shared_path(spark, "rider-sketches"))
    )


def approx_ride_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ride duration and fare quantiles per month and city."""
    return sketches.estimate_ride_quantiles(*read_tables(spark, folder, *_RIDE_TABLES))


def approx_heavy_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with roughly 1% or more of a city's rides, such as shared or abused accounts."""
    return sketches.find_heavy_hitter_riders(*read_tables(spark, folder, *_RIDE_TABLES))
