"""Edge-case tests for the analytics queries, with hand-computed expected results."""

from datetime import timedelta

import pytest

from spokeledger.analytics import queries
from tests.support import (
    day,
    epoch,
    collect_as_dict,
    rides,
    make_cities_and_vehicles,
    make_rows,
    make_trades,
)

MONDAY, TUESDAY = "2024-01-01", "2024-01-02"
RUN_DAY = day("2024-03-31")


@pytest.fixture
def answer(spark, source):
    """Return a function that runs a query on the given tables, with two cities by default."""
    return lambda query, **tables: query(
        spark, source(**make_cities_and_vehicles(1, 2) | tables)
    )


def make_heartbeats(columns, *rows):
    numbered_rows = enumerate(make_rows(columns, *rows), 1)
    return [{"beat_id": n, "vehicle_id": 1, **row} for n, row in numbered_rows]


class TestAudits:
    def test_unreported_fare_is_attributed_to_first_matching_reason(self, answer):
        ride_rows = rides(
            "vehicle_id start_time ride_amount",
            (404, None, 1),
            (9, None, 2),
            (1, None, 4),
            (1, "2023-12-31 23:59:59", 8),
            (1, "2024-04-01", 16),
            (1, "2024-03-31 23:59:59", 32),
        )
        losses_df = answer(
            queries.report_losses,
            rides=ride_rows,
            vehicles=make_cities_and_vehicles(1, 9)["vehicles"],
        )
        assert collect_as_dict(losses_df, "outcome", "amount") == {
            "no_city": 1,
            "unlisted_city": 2,
            "undated": 4,
            "before_calendar": 8,
            "after_calendar": 16,
            "reported": 32,
        }

    def test_duplicate_trades_are_identified_by_id_not_values(self, answer):
        columns = "way status account_pay_amount"
        payment, similar_payment, refund = make_trades(
            columns, (6, 1, 9), (6, 1, 9), (6, 4, 2)
        )
        impact_df = answer(
            queries.repeated_trades_impact,
            trades=[payment, payment, similar_payment, refund, refund],
        )
        assert collect_as_dict(impact_df, "way", "trade_count net_once overstated") == {
            6: (3, 16, 7)
        }

    def test_rides_with_null_rider_are_not_counted_as_retries(self, answer):
        ride_rows = rides(
            "rider_id start_time ride_amount", *[(7, 60, 5)] * 3, *[(None, 60, 5)] * 2
        )
        impact_df = answer(queries.retried_rides_impact, rides=ride_rows)
        assert collect_as_dict(
            impact_df, "city_id", "rides_as_stored extra_rides extra_cost"
        ) == {1: (5, 2, 10)}

    def test_pending_change_affects_both_old_and_new_groups(self, answer):
        ride_rows = rides(
            "vehicle_id start_time ride_amount",
            (1, MONDAY, 1),
            (1, MONDAY, 2),
            (2, MONDAY, 4),
        )
        changes = rides(
            "change_id op ride_id vehicle_id start_time ride_amount",
            *[(2, "update", 1, 1, TUESDAY, 8)] * 2,
            (1, "delete", 1, None, None, None),
            (3, "delete", 2, None, None, None),
            (4, "update", 3, 2, MONDAY, 4),
            (5, "insert", 9, 404, None, 16),
        )
        impact_df = answer(
            queries.pending_changes_impact, rides=ride_rows, ride_changes=changes
        )
        assert collect_as_dict(
            impact_df, "day city_id", "rides_change cost_change"
        ) == {
            (day(MONDAY), 1): (-2, -3),
            (day(TUESDAY), 1): (1, 8),
            (None, None): (1, 16),
        }

    def test_subscription_sales_match_starts_on_rider_and_day(self, answer):
        matched_sale, early_sale, null_rider_sale = make_trades(
            "trade_type rider_id trade_time amount",
            (6, 1, MONDAY, 5),
            (6, 2, f"{MONDAY} 23:59:59", 4),
            (6, None, MONDAY, 3),
        )
        starts = [(1, 1, f"{MONDAY} 09:00")] * 3 + [(2, 1, TUESDAY), (2, 404, TUESDAY)]
        mismatches_df = answer(
            queries.subscription_mismatches,
            trades=[matched_sale, matched_sale, early_sale, null_rider_sale],
            subscription_starts=make_rows("rider_id plan_id start_time", *starts),
            subscription_plans=[{"plan_id": 1, "price": 5}],
        )
        assert collect_as_dict(
            mismatches_df, "day rider_id", "sales paid starts list_price"
        ) == {
            (day(MONDAY), 2): (1, 4, 0, 0),
            (day(TUESDAY), 2): (0, 0, 2, 5),
        }

    def test_hourly_replay_includes_rides_recorded_before_end_of_hour(self, answer):
        recorded_times = [
            "2023-12-31 20:00",
            f"{MONDAY} 01:59:59.999",
            f"{MONDAY} 02:00",
            TUESDAY,
            None,
        ]
        ride_rows = rides(
            "start_time recorded_at", *[(MONDAY, time) for time in recorded_times]
        )
        replay_df = answer(queries.report_hourly_replay, rides=ride_rows)
        hourly_rows = (
            replay_df.filter(f"day = '{MONDAY}' AND city_id = 1")
            .orderBy("hour")
            .collect()
        )
        assert [row.rides for row in hourly_rows] == [1, 2] + [3] * 22


class TestTrends:
    def test_subtotals_count_distinct_riders(self, answer):
        ride_rows = rides(
            "rider_id vehicle_id start_time",
            (7, 1, MONDAY),
            (7, 404, MONDAY),
            (None, 1, MONDAY),
        )
        summary_df = answer(queries.monthly_city_summary, rides=ride_rows)
        assert collect_as_dict(summary_df, "level city_id", "rides riders") == {
            ("month_city", 1): (2, 1),
            ("month_city", None): (1, 1),
            ("city", 1): (2, 1),
            ("city", None): (1, 1),
            ("month", None): (3, 1),
            ("total", None): (3, 1),
        }

    def test_previous_rank_is_null_after_week_without_rides(self, answer):
        starts = [(1, MONDAY), (2, MONDAY), (2, "2024-01-14"), (1, "2024-01-15")]
        ranking_df = answer(
            queries.city_ranking_weekly, rides=rides("vehicle_id start_time", *starts)
        )
        assert collect_as_dict(ranking_df, "week city_id", "place previous_place") == {
            (day(MONDAY), 1): (1, None),
            (day(MONDAY), 2): (2, None),
            (day("2024-01-08"), 2): (1, 2),
            (day("2024-01-15"), 1): (1, None),
        }

    def test_anomaly_requires_deviation_above_five_times_spread(self, answer):
        ride_rows = rides("start_time", *[[MONDAY]] * 5, *[[TUESDAY]] * 6)
        anomalies_df = answer(queries.daily_ride_anomalies, rides=ride_rows).filter(
            "flag != 'normal'"
        )
        assert collect_as_dict(anomalies_df, "day", "flag") == {day(TUESDAY): "high"}


class TestRiders:
    def test_conversion_is_null_until_last_day_of_window(self, answer):
        conversion_df = answer(
            queries.conversion_by_lag,
            riders=[{"rider_id": 7, "register_date": "2024-03-24 23:00"}],
            rides=rides("rider_id start_time", (7, "2024-03-23"), (7, "2024-03-31")),
        )
        lag_columns = "by_day_0 by_day_1 by_day_7 by_day_30"
        assert collect_as_dict(conversion_df, "new_riders", lag_columns) == {
            1: (0, 0, 1, None)
        }

    def test_funnel_steps_count_only_in_order(self, answer):
        funnel_df = answer(
            queries.signup_funnel,
            riders=make_rows(
                "rider_id register_date", (1, MONDAY), (2, MONDAY), (3, TUESDAY)
            ),
            trades=make_trades(
                "rider_id trade_time", (1, MONDAY), (2, TUESDAY), (3, MONDAY)
            ),
            rides=rides("rider_id start_time", (1, MONDAY), (2, MONDAY), (3, TUESDAY)),
            subscription_starts=make_rows(
                "rider_id start_time", (1, MONDAY), (2, TUESDAY)
            ),
        )
        assert collect_as_dict(funnel_df, "registered", "paid rode subscribed") == {
            3: (2, 1, 1)
        }

    def test_debt_changes_bucket_after_30_and_90_days(self, answer):
        dates = [str(RUN_DAY - timedelta(age)) for age in (-1, 30, 31, 90, 91)] + [None]
        payment_rows = [(1, 7, created, 2**n) for n, created in enumerate(dates)]
        aging_df = answer(
            queries.rider_debt_aging,
            rides=rides("rider_id ride_status", (7, 2)),
            payment_details=make_rows(
                "ride_id rider_id created debit_cash", *payment_rows
            ),
        )
        bucket_columns = "debt_0_30 debt_31_90 debt_over_90 debt_undated"
        assert collect_as_dict(aging_df, "rider_id", bucket_columns) == {
            7: (1 + 2, 4 + 8, 16, 32)
        }

    def test_only_successful_repayments_reduce_balance(self, answer):
        repayments = make_trades(
            "rider_id trade_type status amount",
            (7, 7, 1, 30),
            (7, 7, 4, 5),
            (7, 7, 2, 9),
            (7, 1, 1, 9),
        )
        balances_df = answer(
            queries.rider_debt_balance,
            rides=rides("rider_id ride_status", (7, 2)),
            payment_details=[{"ride_id": 1, "rider_id": 7, "debit_cash": 100}],
            trades=repayments * 2,
        )
        assert collect_as_dict(balances_df, "rider_id", "repaid balance") == {
            7: (25, 75)
        }


class TestFleet:
    def test_overlap_is_matched_to_earlier_ride_with_latest_end(self, answer):
        ride_rows = rides(
            "start_time duration", (0, 100), (10, 90), (20, 5), (90, 60), (150, 1)
        )
        overlaps_df = answer(queries.overlapping_rides, rides=ride_rows)
        assert collect_as_dict(
            overlaps_df, "ride_id", "other_ride_id overlap_seconds"
        ) == {
            2: (1, 90),
            3: (1, 5),
            4: (1, 10),
        }

    def test_ride_spanning_midnight_is_active_on_both_days(self, answer):
        evening = epoch(f"{MONDAY} 23:00")
        midnight = epoch(TUESDAY)
        ride_rows = rides("start_time duration", (evening, 600), (evening + 600, 3001))
        peaks_df = answer(queries.peak_concurrent_rides, rides=ride_rows).filter(
            "peak_rides > 0"
        )
        assert collect_as_dict(peaks_df, "peak_time", "peak_rides") == {
            evening: 1,
            midnight: 1,
        }

    def test_fault_interval_spans_first_fault_to_next_healthy_heartbeat(self, answer):
        heartbeats = make_heartbeats(
            "heart_time error_status",
            (10, 3),
            (20, None),
            (30, 4),
            (30, 7),
            (40, 0),
            (50, 5),
        )
        intervals_df = answer(
            queries.vehicle_fault_spells, vehicle_heartbeats=heartbeats * 2
        )
        assert collect_as_dict(
            intervals_df, "spell_number", "start_time seconds heartbeats error_status"
        ) == {
            1: (10, 20, 2, 3),
            2: (50, None, 1, 5),
        }

    @pytest.fixture
    def excursion(self):
        return make_heartbeats(
            "heart_time city_id", (20, 1), (20, 2), (30, None), (50, 1)
        )

    def test_ride_is_attributed_to_last_known_vehicle_city(self, answer, excursion):
        ride_rows = rides("start_time ride_amount", (19, 1), (20, 2), (49, 4), (50, 8))
        attributed_df = answer(
            queries.rides_by_city_at_start,
            rides=ride_rows,
            vehicle_heartbeats=excursion,
        )
        assert collect_as_dict(attributed_df, "city_id", "cost moved_rides") == {
            1: (1 + 8, 0),
            2: (2 + 4, 2),
        }

    def test_relocations_ignore_heartbeats_with_null_city(self, answer, excursion):
        relocations_df = answer(
            queries.vehicle_relocations, vehicle_heartbeats=excursion * 2
        )
        assert collect_as_dict(relocations_df, "from_city_id to_city_id", "moves") == {
            (1, 2): 1,
            (2, 1): 1,
        }
