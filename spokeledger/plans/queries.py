"""Named queries that compute the report and its facts from a folder of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokeledger.operators.spine import build_date_spine
from spokeledger.period import EXTRACT_TIME, Period
from spokeledger.plans import (
    cities,
    debts,
    fleet,
    gateways,
    riders,
    rides,
    sections,
    subscriptions,
)
from spokeledger.plans.report import build_city_report, build_report_sections
from spokeledger.plans.runs import ReportOptions, ReportRun, build_daily_run
from spokeledger.sources.tables import open_tables, read_tables


def _build_full_history_run(
    spark: SparkSession, folder: str, run_time: datetime, **options: bool
) -> ReportRun:
    tables = open_tables(spark, folder)
    return ReportRun(
        tables, Period.through(run_time.date()), run_time, ReportOptions(**options)
    )


def _load_ride_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rides.build_ride_rollup(*read_tables(spark, folder, "rides", "vehicles"))


def _load_subscription_sales(spark: SparkSession, folder: str) -> DataFrame:
    return subscriptions.compute_daily_sales(*read_tables(spark, folder, "trades"))


def city_daily_report(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the full report for the run day, with 29 columns for each city."""
    return build_city_report(build_daily_run(open_tables(spark, folder), run_time))


def city_report_history(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the full report for every day in the date spine."""
    return build_city_report(_build_full_history_run(spark, folder, run_time))


def city_report_corrected(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the full report for every day, with corrections enabled.

    Running totals are carried forward, unmatched cities map to the Unknown city, and active
    vehicles must have a recent position.
    """
    corrections = {
        "carry_forward": True,
        "unlisted_to_unknown": True,
        "fresh_positions": True,
    }
    return build_city_report(
        _build_full_history_run(spark, folder, run_time, **corrections)
    )


def report_rides(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return ride counts, bonuses and ride duration for every day and city."""
    return build_report_sections(
        _build_full_history_run(spark, folder, run_time), sections.RIDES
    )


def report_revenue(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return revenue for every day and city, adjusted for debts, bonuses and subscriptions."""
    return build_report_sections(
        _build_full_history_run(spark, folder, run_time), sections.REVENUE
    )


def report_revenue_cumulative(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return cumulative revenue for every day and city.

    Each component's running total is 0 on days with no fact rows for that component.
    """
    return build_report_sections(
        _build_full_history_run(spark, folder, run_time), sections.RUNNING_REVENUE
    )


def report_gateways(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return daily and cumulative gateway payments, net of refunds, for every day and city."""
    return build_report_sections(
        _build_full_history_run(spark, folder, run_time), sections.GATEWAYS
    )


def report_new_riders(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return sign-ups and their first-day conversion for every day and home city."""
    return build_report_sections(
        _build_full_history_run(spark, folder, run_time), sections.NEW_RIDERS
    )


def report_fleet(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each city's active vehicle count and per-vehicle rides and revenue for the run day."""
    run = build_daily_run(open_tables(spark, folder), run_time)
    return build_report_sections(run, sections.FLEET).drop("day")


def report_carry_forward(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return running totals for every day and city, carried forward on days with no activity."""
    run = _build_full_history_run(spark, folder, run_time, carry_forward=True)
    return build_report_sections(run, sections.BALANCES)


def report_unknown_city(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return daily volumes that sum to company totals, mapping unmatched cities to Unknown."""
    run = _build_full_history_run(spark, folder, run_time, unlisted_to_unknown=True)
    return build_report_sections(run, sections.VOLUMES)


def day_city_spine(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the date spine for every city ID and name, including the Unknown city."""
    city_labels = cities.get_city_labels(*read_tables(spark, folder, "cities"))
    return build_date_spine(city_labels, Period.through(run_time.date()))


def city_list_with_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full city dimension, including its Unknown member."""
    return cities.with_unknown_city(*read_tables(spark, folder, "cities"))


def rides_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return full-history rides, fares, bonuses and minutes per day and city, with running totals."""
    return rides.with_running_fares(
        rides.with_ride_minutes(_load_ride_rollup(spark, folder))
    )


def rides_daily_local_time(
    spark: SparkSession, folder: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Return rides and fares per city and local date in the given time zone."""
    return rides.build_local_ride_rollup(
        *read_tables(spark, folder, "rides", "vehicles"), zone
    )


def ride_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's share of daily rides."""
    return rides.compute_ride_shares(_load_ride_rollup(spark, folder))


def subscription_revenue_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate subscription sales to cities by their share of rides."""
    sales = _load_subscription_sales(spark, folder)
    return subscriptions.allocate_by_rides(_load_ride_rollup(spark, folder), sales)


def subscription_price_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate the list price of started subscriptions to cities by their share of rides."""
    subscription_starts, plans = read_tables(
        spark, folder, "subscription_starts", "subscription_plans"
    )
    prices = subscriptions.compute_daily_list_prices(subscription_starts, plans)
    return subscriptions.allocate_by_rides(_load_ride_rollup(spark, folder), prices)


def allocation_rounded_share(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate subscription sales by shares rounded to four decimals and report the rounding error."""
    sales = _load_subscription_sales(spark, folder)
    return subscriptions.allocate_by_rounded_share(
        _load_ride_rollup(spark, folder), sales
    )


def allocation_whole_cents(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate subscription sales in whole cents, preserving exact daily totals for accounting."""
    sales = _load_subscription_sales(spark, folder)
    return subscriptions.allocate_in_cents(_load_ride_rollup(spark, folder), sales)


def subscription_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily subscription sales against list prices and report unallocated amounts."""
    table_names = ("trades", "subscription_starts", "subscription_plans", "rides")
    return subscriptions.reconcile(*read_tables(spark, folder, *table_names))


def active_vehicles(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return active vehicle counts on the run day for cities that have more than ten."""
    return fleet.get_reportable_fleets(
        *read_tables(spark, folder, "vehicles"), run_time
    )


def fresh_vehicles(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return usable vehicles whose position is less than 15 minutes old."""
    return fleet.get_vehicles_with_fresh_position(
        *read_tables(spark, folder, "vehicles"), run_time
    )


def gateway_flows_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments and refunds per gateway, day and city, with running totals."""
    return gateways.compute_gateway_flows(*read_tables(spark, folder, "trades"))


def registrations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return sign-ups per day and home city, with the cumulative rider count."""
    return riders.with_running_riders(
        riders.build_signup_rollup(*read_tables(spark, folder, "riders"))
    )


def same_day_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Count riders who rode on their sign-up day, and those rides, per day and home city."""
    return riders.build_first_day_rollup(*read_tables(spark, folder, "rides", "riders"))


def debts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return debt per settlement day and city, with running totals."""
    return debts.compute_daily_debts(
        *read_tables(spark, folder, "rides", "vehicles", "payment_details")
    )


def debt_ride_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return each debt ride with its settlement lines aggregated."""
    return debts.aggregate_debts_by_ride(
        *read_tables(spark, folder, "rides", "vehicles", "payment_details")
    )
