"""Build the ledger, a wide table of all report measures with one row per day and city.

Each fact is aggregated separately, which is the only step that scales with input size. The rollups
and the date spine are then unioned and summed once, rather than joined one by one, and a single
window partitioned by city computes all running totals.
"""

from collections.abc import Collection, Iterator
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from spokeledger import rules
from spokeledger.functions.numbers import or_zero
from spokeledger.operators.allocation import group_total, share_of_group
from spokeledger.operators.joins import union_by_name, prune_by_key_blocks
from spokeledger.operators.running import cumulative_window
from spokeledger.operators.sizes import is_broadcastable
from spokeledger.operators.skew import (
    find_hot_keys,
    attach_hot_key_metadata,
    sample_and_attach_hot_keys,
)
from spokeledger.period import Period
from spokeledger.plans.cities import (
    map_unmatched_to_unknown_city,
    build_city_date_spine,
)
from spokeledger.plans.debts import get_debt_rides, build_debt_rollup, has_debit
from spokeledger.plans.fleet import build_fleet_rollup
from spokeledger.plans.gateways import build_trade_rollup
from spokeledger.plans.riders import build_first_day_rollup, build_signup_rollup
from spokeledger.plans.rides import build_ride_rollup
from spokeledger.plans.runs import ReportRun
from spokeledger.plans.subscriptions import compute_daily_list_prices
from spokeledger.sources.tables import Tables

KEY = ["day", "city_id"]


class Fact(Enum):
    """A rollup that the ledger can include, annotated with the measures it provides."""

    RIDES = auto()  # rides, cost, bonus, ride_seconds
    TRADES = auto()  # a_paid, a_refunded, b_paid, b_refunded, subscription_sales
    SUBSCRIPTIONS = (
        auto()
    )  # allocated_sales, allocated_price; requires RIDES and TRADES
    DEBTS = auto()  # debt
    SIGNUPS = auto()  # new_riders
    FIRST_DAYS = auto()  # first_day_riders, first_day_rides
    FLEET = auto()  # active_vehicles


def build_ledger(
    run: ReportRun, facts: Collection[Fact], running_measures: Collection[str]
) -> DataFrame:
    """Build one row per day of the period and reported city, with the measures of ``facts``.

    Each measure in ``running_measures`` also gets a ``<measure>_to_date`` running total over the
    city's full history. Nulls are filled with 0.
    """
    cities = run.tables["cities"]
    rollups = union_by_name(
        _build_rollups(run, facts, with_history=bool(running_measures))
    )
    if run.options.unlisted_to_unknown:
        rollups = map_unmatched_to_unknown_city(rollups, cities)

    entries = union_by_name(
        [
            rollups,
            build_city_date_spine(cities, run.period).withColumn("reported", lit(1)),
        ]
    )
    measures = [name for name in entries.columns if name not in KEY]
    # Repartition by the next window's partition key so the aggregation needs no extra shuffle.
    repartitioned = entries.repartition(
        "day" if Fact.SUBSCRIPTIONS in facts else "city_id"
    )
    ledger = repartitioned.groupBy(*KEY).sum(*measures).toDF(*KEY, *measures)

    if Fact.SUBSCRIPTIONS in facts:
        ledger = _allocate_subscriptions(ledger, run.options.share_digits)
    if Fact.FLEET in facts:
        ledger = ledger.withColumn(
            "active_vehicles", rules.reported_fleet_size("active_vehicles")
        )
    ledger = _add_running_totals(ledger, running_measures, run.options.carry_forward)
    # Drop rows outside the date spine last, since they contribute to shares and running totals.
    return ledger.filter("reported = 1").drop("reported").fillna(0)


def build_running_total_rollups(
    tables: Tables,
    period: Period | None,
    facts: Collection[Fact] = tuple(Fact),
    shown: Period | None = None,
) -> Iterator[DataFrame]:
    """Yield rollups for the ``facts`` with running totals, over ``period`` or all rows if None.

    ``shown`` is the period whose running totals are reported. Within it, a measure is null if and
    only if it has no underlying fact rows.
    """

    def read_table(name: str) -> DataFrame:
        return tables.during(name, period) if period else tables[name]

    if Fact.RIDES in facts:
        yield build_ride_rollup(read_table("rides"), tables["vehicles"]).fillna(
            0, ["cost", "bonus"]
        )
    if Fact.TRADES in facts:
        yield build_trade_rollup(read_table("trades"))
    if Fact.SUBSCRIPTIONS in facts:
        prices = compute_daily_list_prices(
            read_table("subscription_starts"), tables["subscription_plans"]
        )
        yield prices.selectExpr("day", "day_total AS list_price")
    if Fact.DEBTS in facts:
        rides = tables["rides"]
        payment_details = read_table("payment_details").filter(_is_relevant_line(shown))
        # A line may settle a ride of any age, so rides can be pruned by ID but not by date.
        if period and not is_broadcastable(rides):
            rides = prune_by_key_blocks(rides, payment_details, "ride_id")
        yield build_debt_rollup(rides, tables["vehicles"], payment_details)
    if Fact.SIGNUPS in facts:
        yield build_signup_rollup(read_table("riders"))


def with_hot_keys(tables: Tables, period: Period) -> Tables:
    """Return the tables with hot key metadata attached, for reuse by reports within the period.

    Otherwise, each report without a rollup snapshot scans rides and settlement lines just to
    detect hot keys. The metadata only mitigates skew: each report still computes every metric
    from its own rows.
    """
    tables = _with_ride_hot_keys(tables, tuple(Fact))
    if is_broadcastable(get_debt_rides(tables["rides"], tables["vehicles"])):
        return tables
    payment_details = tables["payment_details"]
    hot_keys = find_hot_keys(
        payment_details.filter(_is_relevant_line(period)), "ride_id"
    )
    return tables.replacing(
        payment_details=attach_hot_key_metadata(payment_details, "ride_id", hot_keys)
    )


def _is_relevant_line(shown: Period | None) -> Column:
    """Return a predicate for settlement lines that have a debit or fall in the ``shown`` period."""
    return has_debit() | shown.covers("created") if shown else has_debit()


def _build_rollups(
    run: ReportRun, facts: Collection[Fact], with_history: bool
) -> Iterator[DataFrame]:
    """Yield the rollups for a run.

    Days before its period are read only if history is required and no snapshot covers them.
    """
    tables, period = run.tables, run.period
    if not with_history:
        yield from build_running_total_rollups(tables, period, facts)
    elif run.books:
        yield run.books.rollups
        yield from build_running_total_rollups(
            tables, run.books.open_days(period), facts, shown=period
        )
    else:
        tables = _with_ride_hot_keys(tables, facts)
        yield from build_running_total_rollups(tables, None, facts, shown=period)

    if Fact.FIRST_DAYS in facts:
        yield build_first_day_rollup(
            tables.during("rides", period), tables.during("riders", period)
        )
    if Fact.FLEET in facts:
        yield build_fleet_rollup(
            tables["vehicles"], run.run_time, run.options.fresh_positions
        )


def _with_ride_hot_keys(tables: Tables, facts: Collection[Fact]) -> Tables:
    """Attach hot key metadata to rides, reusing one full-history sample for up to three joins."""
    lookups = (
        (Fact.RIDES, "vehicle_id", "vehicles"),
        (Fact.FIRST_DAYS, "rider_id", "riders"),
    )
    join_keys = [
        key
        for fact, key, name in lookups
        if fact in facts and not is_broadcastable(tables[name])
    ]
    return (
        tables.replacing(rides=sample_and_attach_hot_keys(tables["rides"], join_keys))
        if join_keys
        else tables
    )


def _allocate_subscriptions(ledger: DataFrame, share_digits: int | None) -> DataFrame:
    """Allocate each day's subscription sales and list prices across the rows that have rides."""
    share = share_of_group("rides", "day", share_digits).cast("double")
    is_eligible = col("rides").isNotNull() & col("day").isNotNull()
    source_cols = {
        "allocated_sales": "subscription_sales",
        "allocated_price": "list_price",
    }
    return ledger.withColumns(
        {
            output_col: when(
                is_eligible, or_zero(share * group_total(source_col, "day"))
            )
            for output_col, source_col in source_cols.items()
        }
    )


def _add_running_totals(
    ledger: DataFrame, measures: Collection[str], carry_forward: bool
) -> DataFrame:
    """Add running totals. Without ``carry_forward``, each is null where its measure is null."""
    city_window = cumulative_window("city_id")
    totals = {}
    for measure in measures:
        total = F.sum(measure).over(city_window)
        reported_total = total if carry_forward else when(isnotnull(measure), total)
        totals[f"{measure}_to_date"] = reported_total
    return ledger.withColumns(totals)
