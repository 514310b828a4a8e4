"""Tests for named queries, using small inputs and hand-calculated results."""

from decimal import Decimal

import pytest

from spokeledger.named_queries import NAMED_QUERIES
from tests.support import (
    day,
    epoch,
    collect_as_dict,
    rides,
    make_cities_and_vehicles,
    make_rows,
    make_trades,
)

FIRST = "2024-01-01"
SECOND = "2024-01-02"
THIRD = "2024-01-03"


@pytest.fixture
def ask(spark, source):
    """Return a helper that runs a named query on the given source rows."""
    return lambda query_name, **tables: NAMED_QUERIES[query_name](
        spark, source(**tables)
    )


def test_out_of_range_timestamps_are_treated_as_before_or_after_calendar(ask):
    fares = [(FIRST, 1), (1_711_927_800_000_000, 1000), (2**63 - 1, 2000)]
    tables = {
        **make_cities_and_vehicles(1),
        "rides": rides("start_time ride_amount", *fares),
    }
    for query_name, metric in (
        ("report_revenue_cumulative", "revenue_to_date"),
        ("report_carry_forward", "cost_to_date"),
    ):
        assert (
            collect_as_dict(ask(query_name, **tables), "day city_id", metric)[
                day(FIRST), 1
            ]
            == 1
        )

    tables["rides"] = rides("start_time ride_amount", *fares, (-(2**63), 50))
    assert collect_as_dict(ask("report_losses", **tables), "outcome", "amount") == {
        "reported": 1,
        "after_calendar": 3000,
        "before_calendar": 50,
    }
    for query_name, null_date_filter in (
        ("monthly_city_summary", "level LIKE 'month%' AND month IS NULL"),
        ("city_ranking_weekly", "week IS NULL"),
        ("rides_by_city_at_start", "day IS NULL"),
        ("hourly_demand_profile", "weekday IS NULL"),
        ("ride_facts_export", "day IS NULL"),
        ("stream_rides_daily", "day IS NULL"),
    ):
        assert ask(query_name, **tables).filter(null_date_filter).isEmpty()


def test_null_amount_handling_differs_by_gateway_flow(ask):
    flows = [(way, status) for way in (26, 6) for status in (1, 4)]
    rows = [
        (*flow, 1, *payment)
        for flow in flows
        for payment in ((FIRST, None), (SECOND, 5))
    ]
    rows += [(*flow, None, SECOND, 10) for flow in flows]
    trades = make_trades("way status trade_type trade_time account_pay_amount", *rows)
    result_df = ask("gateway_flows_daily", trades=trades)
    assert collect_as_dict(result_df, "gateway flow day", "amount amount_to_date") == {
        ("A", "success", day(FIRST)): (None, None),
        ("A", "refund", day(FIRST)): (0, 0),
        ("B", "success", day(FIRST)): (None, 0),
        ("B", "refund", day(FIRST)): (None, 0),
        ("A", "success", day(SECOND)): (5, 5),
        ("A", "refund", day(SECOND)): (15, 15),
        ("B", "success", day(SECOND)): (15, 15),
        ("B", "refund", day(SECOND)): (15, 15),
    }


def test_rounded_three_way_allocation_loses_one_cent(ask):
    result_df = ask(
        "allocation_rounded_share",
        **make_cities_and_vehicles(1, 2),
        rides=rides("vehicle_id start_time", (1, FIRST), (2, FIRST), (404, FIRST)),
        trades=make_trades("trade_type trade_time amount", (6, FIRST, 100)),
    )
    expected_per_city = (Decimal("0.3333"), Decimal("33.33"), Decimal("-0.01"))
    actual = collect_as_dict(result_df, "city_id", "share allocated day_drift")
    assert actual == dict.fromkeys((1, 2, None), expected_per_city)


def test_list_prices_are_allocated_only_on_days_with_priced_rides(ask):
    ride_rows = [
        (1, FIRST, 1),
        *[(2, FIRST, 1)] * 3,
        (1, SECOND, None),
        (1, THIRD, 1),
        (1, None, 1),
    ]
    starts = [
        (1, FIRST),
        (1, FIRST),
        (2, FIRST),
        (404, FIRST),
        (1, SECOND),
        (2, THIRD),
        (1, None),
    ]
    result_df = ask(
        "subscription_price_allocation",
        **make_cities_and_vehicles(1, 2),
        rides=rides("vehicle_id start_time ride_amount", *ride_rows),
        subscription_starts=make_rows("plan_id start_time", *starts),
        subscription_plans=make_rows("plan_id price", (1, 10), (2, None)),
    )
    assert collect_as_dict(
        result_df, "day city_id", "day_total allocated allocated_to_date"
    ) == {
        (None, 1): (None, None, None),
        (day(FIRST), 1): (20, 5, 5),
        (day(FIRST), 2): (20, 15, 15),
        (day(SECOND), 1): (10, None, 5),
        (day(THIRD), 1): (None, None, 5),
    }


def test_debt_payment_details_must_match_ride_id_and_rider_id(ask):
    detail_rows = [
        (1, 7, THIRD, 2),
        (1, 7, THIRD, 2),
        (1, 7, FIRST, None),
        (1, 7, None, 1),
    ]
    detail_rows += [(1, 8, SECOND, 50), (2, None, SECOND, 50), (3, 7, SECOND, 50)]
    result_df = ask(
        "debt_ride_details",
        **make_cities_and_vehicles(1),
        rides=rides(
            "rider_id vehicle_id ride_status", (7, 1, 2), (None, 404, 2), (7, 1, 1)
        ),
        payment_details=make_rows("ride_id rider_id created debit_cash", *detail_rows),
    )
    assert collect_as_dict(
        result_df, "ride_id", "city_id detail_rows debt first_day last_day stray_rows"
    ) == {
        1: (1, 4, 5, day(FIRST), day(THIRD), 1),
        2: (None, 0, None, None, None, 1),
    }


def test_local_day_boundary_follows_daylight_saving_time(ask):
    starts = [
        "2024-03-30 22:30",
        "2024-03-30 23:00",
        "2024-03-31 21:59",
        "2024-03-31 22:00",
        None,
    ]
    result_df = ask("rides_daily_local_time", rides=rides("start_time", *zip(starts)))
    assert collect_as_dict(result_df, "day", "rides shifted_rides") == {
        day("2024-03-30"): (1, 0),
        day("2024-03-31"): (2, 1),
        day("2024-04-01"): (1, 1),
        None: (1, 0),
    }


def test_fresh_vehicles_require_position_within_last_15_minutes(ask):
    now = epoch("2024-03-31 23:30")
    states = [(now, now - age, 0) for age in (0, 899, 900, -1)]
    states += [(now, now, 1), (now - 86_400, now, 7), (now, None, 7)]
    fleet = [(vehicle_id, *state) for vehicle_id, state in enumerate(states)]
    columns = "vehicle_id heart_time gps_time error_status"
    result_df = ask("fresh_vehicles", vehicles=make_rows(columns, *fleet))
    assert collect_as_dict(
        result_df, "vehicle_id", "position_time age_seconds city_fresh_vehicles"
    ) == {
        0: ("2024-03-31 23:30:00", 0, 2),
        1: ("2024-03-31 23:15:01", 899, 2),
    }


def test_rides_are_attributed_to_vehicle_city_and_rider_city(ask):
    ride_rows = [
        (1, 7, 2),
        (1, 7, 3),
        (1, 7, 4),
        (1, 404, 5),
        (1, None, None),
        (404, 7, None),
    ]
    result_df = ask(
        "city_attribution_matrix",
        **make_cities_and_vehicles(1),
        riders=make_rows("rider_id city_id", (7, 2)),
        rides=rides("vehicle_id rider_id ride_amount", *ride_rows),
    )
    assert collect_as_dict(
        result_df, "vehicle_city_id rider_city_id", "rides cost riders share"
    ) == {
        (1, 2): (3, 9, 1, 0.75),
        (1, None): (1, 5, 1, 0.25),
        (None, 2): (0, 0, 1, None),
    }


def test_cohort_week_runs_from_monday_to_sunday(ask):
    ride_rows = [
        (1, "2023-12-31", 100),
        (1, THIRD, 2),
        (2, FIRST, None),
        *[(2, "2024-01-15", 3)] * 2,
    ]
    result_df = ask(
        "cohort_retention",
        riders=make_rows(
            "rider_id register_date", (1, FIRST), (2, "2024-01-07 23:59"), (3, None)
        ),
        rides=rides("rider_id start_time ride_amount", *ride_rows, (3, FIRST, 100)),
    )
    metrics = "cohort_size active_riders retention cost cost_per_rider_to_date"
    assert collect_as_dict(result_df, "cohort_week week_number", metrics) == {
        (day(FIRST), 0): (2, 2, 1.0, 2, 1.0),
        (day(FIRST), 2): (2, 1, 0.5, 6, 4.0),
    }


def test_running_spend_breaks_ties_by_ride_id(ask):
    ride_values = [
        (7, 160, 5, 1),
        (7, 100, None, 2),
        (7, 160, 3, None),
        (7, None, 9, 0),
    ]
    ride_rows = rides(
        "rider_id start_time ride_amount discount", *ride_values, (None, 1, 9, 0)
    )
    result_df = ask("rider_running_spend", rides=ride_rows)
    assert collect_as_dict(
        result_df, "ride_id", "ride_number spend_to_date seconds_since_previous"
    ) == {
        2: (1, -2, None),
        1: (2, 2, 60),
        3: (3, 5, 0),
    }


def test_active_vehicle_history_uses_latest_heartbeat_per_day(ask):
    heartbeats = [
        (vehicle_id, 1, heart_time, 0, 0)
        for heart_time in (FIRST, SECOND)
        for vehicle_id in range(11)
    ]
    heartbeat_rows = [
        (beat_id, *row)
        for beat_id, row in enumerate([*heartbeats, (0, 1, SECOND, 0, 3)])
    ]
    result_df = ask(
        "active_vehicles_history",
        **make_cities_and_vehicles(1),
        vehicle_heartbeats=make_rows(
            "beat_id vehicle_id city_id heart_time gps_time error_status",
            *heartbeat_rows,
        ),
        rides=rides("start_time", *[[FIRST]] * 22, [SECOND]),
    )
    actual = collect_as_dict(
        result_df.filter("city_id = 1"),
        "day",
        "active_vehicles rides rides_per_vehicle",
    )
    expected = {
        day(FIRST): (11, 22, 2),
        day(SECOND): (0, 1, None),
        day(THIRD): (0, 0, None),
    }
    assert expected.items() <= actual.items()


def test_utilization_is_relative_to_city_fleet_average(ask):
    ride_rows = [
        ("2024-03-01", 4, 90),
        ("2024-03-21", None, 30),
        ("2024-04-01", 9, 9),
        (None, 9, 9),
    ]
    result_df = ask(
        "vehicle_utilization",
        vehicles=make_rows("vehicle_id city_id", (1, 1), (2, 1), (3, None)),
        rides=rides("start_time ride_amount duration", *ride_rows),
    )
    metrics = "rides cost ride_minutes ride_days idle_days relative_use"
    assert collect_as_dict(result_df, "vehicle_id", metrics) == {
        1: (1, 4, 2.0, 2, 10, 2.0),
        2: (0, 0, 0.0, 0, None, 0.0),
        3: (0, 0, 0.0, 0, None, None),
    }
