"""Tests for the report's business rules, using small inputs and hand-calculated results."""

from datetime import datetime
from decimal import Decimal

import pytest

from spokeledger.period import Period
from spokeledger.plans import queries, sections
from spokeledger.plans.cities import UNKNOWN_CITY
from spokeledger.plans.report import (
    REPORT_COLUMNS,
    build_city_report,
    build_report_sections,
)
from spokeledger.plans.runs import ReportOptions, ReportRun, build_daily_run
from spokeledger.sources.tables import open_tables
from tests.support import (
    day,
    epoch,
    collect_as_dict,
    rides,
    make_cities_and_vehicles,
    make_rows,
    make_trades,
)

EVE = "2023-12-31"
FIRST = "2024-01-01"
SECOND = "2024-01-02"
THIRD = "2024-01-03"
RUN_TIME = datetime(2024, 1, 3, 12, 34, 56)
NOW = epoch(str(RUN_TIME))


@pytest.fixture
def figure(spark):
    """Return a helper that collects a section metric by city for the first three calendar days."""

    def collect_metric(folder, section, columns, **options):
        period = Period.through(day(THIRD))
        run = ReportRun(
            open_tables(spark, folder), period, RUN_TIME, ReportOptions(**options)
        )
        values = collect_as_dict(
            build_report_sections(run, section), "city_id day", columns
        )
        return {city: [values[city, d] for d in period.days()] for city, _ in values}

    return collect_metric


def make_fleet(size, city_id=1, first_id=1, **overrides):
    defaults = {
        "city_id": city_id,
        "heart_time": NOW,
        "gps_time": NOW,
        "error_status": 0,
    }
    return [{"vehicle_id": first_id + n, **defaults, **overrides} for n in range(size)]


def test_report_computes_all_columns_for_single_city(spark, source):
    folder = source(
        cities=[{"city_id": 1, "name": "Alder"}],
        vehicles=make_fleet(16),
        riders=make_rows(
            "rider_id city_id register_date",
            (1, 1, EVE),
            *[(n, 1, THIRD) for n in (2, 3, 4)],
        ),
        rides=rides(
            "start_time rider_id ride_amount discount duration ride_status",
            (EVE, 1, 100, 10, 60, 2),
            (THIRD, 2, 30, 1, 600, 2),
            (THIRD, 2, 10, 3, 300, 1),
            (THIRD, 3, None, None, 60, 1),
            (THIRD, 4, 999, 999, 999, 5),
        ),
        payment_details=make_rows(
            "ride_id rider_id created debit_cash", (1, 1, SECOND, 20), (2, 2, THIRD, 6)
        ),
        subscription_plans=[{"plan_id": 1, "price": 5}],
        subscription_starts=[{"plan_id": 1, "start_time": THIRD}],
        trades=make_trades(
            "trade_time way status trade_type amount account_pay_amount",
            (EVE, 26, 1, 1, 50, 50),
            (THIRD, 26, 1, 6, 17, 15),
            (THIRD, 26, 4, 6, 2, 2),
            (EVE, 6, 1, 3, 70, 70),
            (THIRD, 6, 1, 3, 8, 8),
        ),
    )
    report_df = build_city_report(build_daily_run(open_tables(spark, folder), RUN_TIME))
    assert tuple(report_df.columns) == REPORT_COLUMNS
    assert report_df.filter("city_id = 1").first().asDict() == {
        "run_time": "2024-01-03 12:34:56",
        "day": day(THIRD),
        "city_id": 1,
        "city_name": "Alder",
        "rides": 2,
        "rides_per_vehicle": 2 / 16,
        "revenue_per_vehicle": (40 - 5 - 4 + 17) / 16,
        "revenue_per_ride": (40 - 5 - 4 + 17) / 2,
        "bonus": 4,
        "revenue": 40 - 6 - (17 - 5),
        "revenue_less_bonus": 40 - 6 - (17 - 5) - 4,
        "subscription_revenue": 17,
        "revenue_with_subscriptions": 40 - 5 - 6 - 4 + 17,
        "revenue_to_date": 140 - 26 - (17 - 5),
        "revenue_less_bonus_to_date": 140 - 26 - (17 - 5) - 14 + 17,
        "gateway_a_net": 13,
        "gateway_a_to_date": 63,
        "gateway_b_net": 8,
        "gateway_b_to_date": 78,
        "gateways_to_date": 141,
        "active_vehicles": 16,
        "new_riders": 3,
        "riders_to_date": 4,
        "ride_minutes": 16,
        "minutes_per_ride": 8,
        "first_day_riders": 2,
        "first_day_rides": 2,
        "conversion_pct": Decimal("66.67"),
        "rides_per_first_day_rider": 1,
    }


class TestSubscriptionRevenueAllocation:
    @pytest.fixture
    def folder(self, source):
        """Write three days: a 3:1 ride split, a split with an unknown vehicle, and no rides."""
        ride_rows = [(FIRST, 1)] * 3 + [(FIRST, 2), (SECOND, 1), (SECOND, 404)]
        trade_rows = [(FIRST, 100, 6), (SECOND, 50, 6), (THIRD, 40, 6)]
        return source(
            **make_cities_and_vehicles(1, 2),
            rides=rides("start_time vehicle_id", *ride_rows),
            trades=make_trades("trade_time amount trade_type", *trade_rows),
        )

    def test_allocates_by_ride_share_including_rides_without_city(self, figure, folder):
        allocated = figure(folder, sections.REVENUE, "subscription_revenue")
        assert allocated == {0: [0, 0, 0], 1: [75, 25, 0], 2: [25, 0, 0]}

    def test_can_allocate_unmatched_share_to_unknown_city(self, figure, folder):
        options = {"unlisted_to_unknown": True}
        allocated = figure(folder, sections.REVENUE, "subscription_revenue", **options)
        assert allocated[0] == [0, 25, 0]

    def test_revenue_is_unallocated_on_days_without_rides(self, spark, folder):
        reconciled_df = queries.subscription_reconciliation(spark, folder)
        unallocated = collect_as_dict(reconciled_df, "day", "unallocated_paid")
        assert unallocated == {day(FIRST): 0, day(SECOND): 0, day(THIRD): 40}

    def test_rounding_shares_to_four_decimals_loses_one_cent(self, figure, source):
        folder = source(
            **make_cities_and_vehicles(1, 2, 3),
            rides=rides("start_time vehicle_id", (FIRST, 1), (FIRST, 2), (FIRST, 3)),
            trades=make_trades("trade_time amount trade_type", (FIRST, 100, 6)),
        )
        allocated = figure(
            folder, sections.REVENUE, "subscription_revenue", share_digits=4
        )
        assert [allocated[city][0] for city in (1, 2, 3)] == pytest.approx([33.33] * 3)


class TestRunningTotals:
    @pytest.fixture
    def folder(self, source):
        payments = [
            (None, 26, 1),
            (EVE, 26, 2),
            (FIRST, 26, 10),
            (SECOND, 6, 4),
            (THIRD, 26, None),
        ]
        rows = make_trades(
            "trade_time way account_pay_amount trade_type",
            *[(*row, 1) for row in payments],
        )
        return source(**make_cities_and_vehicles(1), trades=rows)

    def test_include_full_history_only_on_days_with_matching_trades(
        self, figure, folder
    ):
        assert figure(folder, sections.GATEWAYS, "gateways_to_date")[1] == [13, 4, 13]

    def test_carry_forward_fills_days_without_matching_trades(self, figure, folder):
        totals = figure(
            folder, sections.GATEWAYS, "gateways_to_date", carry_forward=True
        )
        assert totals[1] == [13, 17, 17]


def test_trade_type_filter_applies_only_to_gateway_a_payments(figure, source):
    other_type_trades = make_trades(
        "trade_time trade_type way status account_pay_amount",
        (FIRST, 3, 26, 1, 1000),
        (FIRST, 3, 26, 4, 100),
        (FIRST, 3, 6, 1, 10),
        (FIRST, None, 6, 4, 1),
    )
    folder = source(**make_cities_and_vehicles(1), trades=other_type_trades)
    assert figure(folder, sections.GATEWAYS, "gateway_a_net gateway_b_net")[1][0] == (
        -100,
        9,
    )


def test_averages_exclude_null_status_and_are_null_without_rides(figure, source):
    ride_rows = rides(
        "start_time ride_status duration", (FIRST, 1, 90), (SECOND, None, 60)
    )
    folder = source(**make_cities_and_vehicles(1), rides=ride_rows)
    assert figure(folder, sections.RIDES, "minutes_per_ride")[1] == [1.5, None, None]


def test_debt_uses_payment_detail_date_and_joins_on_ride_and_rider(spark, source):
    folder = source(
        **make_cities_and_vehicles(1),
        rides=rides(
            "rider_id vehicle_id ride_status", (9, 1, 2), (9, 1, 2), (8, 404, 2)
        ),
        payment_details=make_rows(
            "ride_id rider_id created debit_cash",
            (1, 9, FIRST, 5),
            (1, 9, SECOND, 7),
            (2, 7, FIRST, 100),
            (3, 8, None, 1),
            (3, 8, FIRST, 2),
        ),
    )
    assert collect_as_dict(
        queries.debts_daily(spark, folder), "city_id day", "debt debt_to_date"
    ) == {
        (1, None): (None, None),
        (1, day(FIRST)): (5, 5),
        (1, day(SECOND)): (7, 12),
        (None, None): (1, 1),
        (None, day(FIRST)): (2, 3),
    }


def test_first_day_rides_count_in_home_city_on_registration_date(figure, source):
    noon = f"{FIRST} 12:00"
    folder = source(
        **make_cities_and_vehicles(1, 2),
        riders=make_rows(
            "rider_id city_id register_date", (1, 2, noon), (2, 2, noon), (3, 2, SECOND)
        ),
        rides=rides(
            "rider_id start_time ride_amount ride_status",
            (1, f"{FIRST} 08:00", 3, 1),
            (1, f"{FIRST} 23:59:59", None, 1),
            (2, SECOND, 3, 1),
            (3, SECOND, 3, 5),
        ),
    )
    conversion = figure(
        folder, sections.NEW_RIDERS, "conversion_pct rides_per_first_day_rider"
    )
    assert conversion[2] == [(50, 1), (None, None), (None, None)]
    assert conversion[1] == [(None, None)] * 3


class TestActiveVehicles:
    @pytest.fixture
    def folder(self, source):
        """Write vehicle groups sized in powers of two, so a count identifies the groups included."""
        states = [
            {"gps_time": NOW - 900},
            {"gps_time": NOW + 899},
            {"gps_time": NOW + 900},
            {"gps_time": None},
            {"gps_time": NOW - 899, "error_status": 7},
            {"error_status": 3},
            {"heart_time": epoch(THIRD) - 1},
        ]
        mixed_fleet = [
            v
            for n, state in enumerate(states)
            for v in make_fleet(2**n, first_id=2**n, **state)
        ]
        vehicles = (
            mixed_fleet
            + make_fleet(10, city_id=2, first_id=200)
            + make_fleet(11, city_id=3, first_id=300)
        )
        return source(
            cities=make_cities_and_vehicles(1, 2, 3)["cities"], vehicles=vehicles
        )

    def test_allows_stale_positions_and_reports_only_run_day_counts_above_ten(
        self, figure, folder
    ):
        active_counts = figure(folder, sections.FLEET, "active_vehicles")
        assert active_counts == {
            0: [0, 0, 0],
            1: [0, 0, 1 + 2 + 16],
            2: [0, 0, 0],
            3: [0, 0, 11],
        }

    def test_can_be_limited_to_fresh_positions(self, figure, folder):
        assert (
            figure(folder, sections.FLEET, "active_vehicles", fresh_positions=True)[1][
                2
            ]
            == 16
        )


@pytest.mark.parametrize(
    ("listed", "names"),
    [
        ({"city_id": 0, "name": "Depot"}, ["Depot", "Unknown"]),
        (UNKNOWN_CITY, ["Unknown"]),
    ],
)
def test_city_zero_is_deduplicated_only_if_identical_to_unknown_city(
    spark, source, listed, names
):
    ride_rows = rides("start_time", [THIRD])
    folder = source(cities=[listed], vehicles=make_fleet(1, city_id=0), rides=ride_rows)
    report_df = build_city_report(build_daily_run(open_tables(spark, folder), RUN_TIME))
    assert collect_as_dict(report_df, "city_name", "rides") == dict.fromkeys(names, 1)
    assert queries.city_list_with_unknown(spark, folder).count() == len(names)
