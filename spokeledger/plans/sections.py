"""Report metrics, defined as Spark SQL expressions over the ledger's measures.

Metrics are grouped into sections so that a partial report reads only the sources it needs.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from spokeledger.plans.gateways import FLOWS
from spokeledger.plans.ledger import Fact


@dataclass(frozen=True, kw_only=True)
class Section:
    """A group of metric expressions, with the facts and running totals they require."""

    facts: tuple[Fact, ...]
    running: tuple[str, ...] = ()
    figures: Mapping[str, str]


def _cast_money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38, 2))"


def _rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL that divides two counts as decimals, since doubles can round ties incorrectly."""
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(20, 0)), {denominator})"
    return f"CAST({quotient} AS DECIMAL(18, 2))"


# Fares minus bonuses, with subscriptions valued at the amount paid instead of list price.
_EARNINGS = "cost - bonus + allocated_sales - allocated_price"
_EARNINGS_FACTS = (Fact.RIDES, Fact.TRADES, Fact.SUBSCRIPTIONS)

# Revenue deducts what subscribers paid above list price, whereas earnings add it. That is why
# revenue_with_subscriptions is not revenue_less_bonus plus subscription_revenue.
_REVENUE = "cost - debt - (allocated_sales - allocated_price)"

_A_TO_DATE = _cast_money("a_paid_to_date - a_refunded_to_date")
_B_TO_DATE = _cast_money("b_paid_to_date - b_refunded_to_date")
_GATEWAYS_TO_DATE = _cast_money(f"{_A_TO_DATE} + {_B_TO_DATE}")

RIDES = Section(
    facts=(Fact.RIDES,),
    figures={
        "rides": "rides",
        "bonus": "bonus",
        "ride_minutes": "ride_seconds / 60",
        "minutes_per_ride": "try_divide(ride_seconds / 60, rides)",
    },
)

REVENUE = Section(
    facts=(*_EARNINGS_FACTS, Fact.DEBTS),
    figures={
        "revenue": _REVENUE,
        "revenue_less_bonus": f"{_REVENUE} - bonus",
        "subscription_revenue": "allocated_sales",
        "revenue_with_subscriptions": f"{_EARNINGS} - debt",
        "revenue_per_ride": f"try_divide({_EARNINGS}, rides)",
    },
)

RUNNING_REVENUE = Section(
    facts=REVENUE.facts,
    running=("cost", "bonus", "debt", "allocated_sales", "allocated_price"),
    figures={
        "revenue_to_date": (
            "cost_to_date - debt_to_date - (allocated_sales_to_date - allocated_price_to_date)"
        ),
        # Running total of revenue_less_bonus plus subscription_revenue, so sales cancel out.
        "revenue_less_bonus_to_date": (
            "cost_to_date - debt_to_date - bonus_to_date + allocated_price_to_date"
        ),
    },
)

GATEWAYS = Section(
    facts=(Fact.TRADES,),
    running=tuple(FLOWS),
    figures={
        "gateway_a_net": _cast_money("a_paid - a_refunded"),
        "gateway_a_to_date": _A_TO_DATE,
        "gateway_b_net": _cast_money("b_paid - b_refunded"),
        "gateway_b_to_date": _B_TO_DATE,
        "gateways_to_date": _GATEWAYS_TO_DATE,
    },
)

NEW_RIDERS = Section(
    facts=(Fact.SIGNUPS, Fact.FIRST_DAYS),
    running=("new_riders",),
    figures={
        "new_riders": "new_riders",
        "riders_to_date": "new_riders_to_date",
        "first_day_riders": "first_day_riders",
        "first_day_rides": "first_day_rides",
        "conversion_pct": _rounded_ratio(
            "100 * nullif(first_day_riders, 0)", "new_riders"
        ),
        "rides_per_first_day_rider": _rounded_ratio(
            "first_day_rides", "first_day_riders"
        ),
    },
)

FLEET = Section(
    facts=(*_EARNINGS_FACTS, Fact.FLEET),
    figures={
        "active_vehicles": "active_vehicles",
        "rides_per_vehicle": "try_divide(rides, active_vehicles)",
        "revenue_per_vehicle": f"try_divide({_EARNINGS}, active_vehicles)",
    },
)

ALL_REPORT_SECTIONS = (RIDES, REVENUE, RUNNING_REVENUE, GATEWAYS, NEW_RIDERS, FLEET)

# These sections are not part of the report. They expose its underlying running totals and volumes.

BALANCES = Section(
    facts=(Fact.RIDES, Fact.DEBTS, Fact.TRADES, Fact.SIGNUPS),
    running=("cost", "bonus", "debt", *FLOWS, "new_riders"),
    figures={
        "cost_to_date": "cost_to_date",
        "bonus_to_date": "bonus_to_date",
        "debt_to_date": "debt_to_date",
        "gateways_to_date": _GATEWAYS_TO_DATE,
        "riders_to_date": "new_riders_to_date",
    },
)

VOLUMES = Section(
    facts=(Fact.RIDES, Fact.TRADES, Fact.SIGNUPS),
    figures={
        "rides": "rides",
        "cost": "cost",
        "subscription_paid": "subscription_sales",
        "new_riders": "new_riders",
    },
)
