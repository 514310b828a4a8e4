"""Tests for the time, money and period helpers."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest

from spokeledger.functions import numbers, times
from spokeledger.period import Period, utc_run_time
from tests.support import day, epoch, session_settings

# Timestamps around the Unix epoch, a leap day, and both DST transitions in Berlin.
EPOCH_TIMESTAMPS = [
    epoch(text) + offset
    for text in ("1970-01-01", "2024-02-29", "2023-10-29 01:00", "2024-03-31 01:00")
    for offset in (-10_801, -10_800, -7_200, -1, 0, 5_400, 75_599, 75_600, 79_200)
]


def evaluate(spark, schema, rows, *expressions):
    result_df = spark.createDataFrame(rows, schema).select(*expressions)
    return [tuple(row) for row in result_df.collect()]


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Berlin", "America/St_Johns"])
def test_epoch_conversions_are_independent_of_session_time_zone(spark, session_zone):
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        actual = evaluate(
            spark,
            "t bigint",
            [(ts,) for ts in EPOCH_TIMESTAMPS],
            times.epoch_to_date("t"),
            times.epoch_to_hour("t"),
            times.format_epoch("t"),
            times.epoch_to_local_date("t", "Europe/Berlin"),
        )
    berlin = ZoneInfo("Europe/Berlin")
    assert actual == [
        (
            utc.date(),
            utc.hour,
            f"{utc:%Y-%m-%d %H:%M:%S}",
            utc.astimezone(berlin).date(),
        )
        for utc in (datetime.fromtimestamp(ts, UTC) for ts in EPOCH_TIMESTAMPS)
    ]


def test_out_of_range_epochs_compare_correctly_with_valid_dates(spark):
    extreme_epochs = [(2**63 - 1,), (1_711_927_800_000_000,), (-(2**63),), (None,)]
    utc_day = times.epoch_to_date("t")
    date_exprs = (
        utc_day,
        times.truncate_to_week(utc_day),
        times.truncate_to_month(utc_day),
        times.epoch_to_local_date("t", "Europe/Berlin"),
        times.timestamp_to_date(times.epoch_to_timestamp("t")),
    )
    actual = evaluate(
        spark,
        "t bigint",
        extreme_epochs,
        *(expr > day("2024-03-31") for expr in date_exprs),
    )
    assert actual == [
        (is_later,) * len(date_exprs) for is_later in (True, True, False, None)
    ]


def test_epoch_add_seconds_does_not_overflow(spark):
    actual = evaluate(
        spark, "t bigint, s bigint", [(5, 2**63 - 1)], times.epoch_add_seconds("t", "s")
    )
    assert actual == [(2**63 - 1,)]


def test_weeks_begin_on_monday(spark):
    days = [(day("2023-12-31"),), (day("2024-01-01"),)]
    actual = evaluate(spark, "d date", days, times.truncate_to_week("d"))
    assert actual == [(day("2023-12-25"),), (day("2024-01-01"),)]


def test_safe_divide_returns_null_for_zero_or_null_divisor(spark):
    actual = evaluate(
        spark,
        "n int, d int",
        [(1, 4), (1, 0), (1, None)],
        numbers.safe_divide("n", "d"),
    )
    assert actual == [(0.25,), (None,), (None,)]


def test_ratios_round_half_up_exactly(spark):
    expected = {
        (201, 200): Decimal("1.01"),
        (1, 8): Decimal("0.13"),
        (1_004_999_999_999, 10**12): Decimal("1.00"),
        (2, 3): Decimal("0.67"),
        (1, 0): None,
    }
    actual = evaluate(
        spark, "n bigint, d bigint", list(expected), numbers.rounded_ratio("n", "d", 2)
    )
    assert [value for (value,) in actual] == list(expected.values())


def test_money_sum_preserves_precision_for_max_amounts(spark):
    max_amount = Decimal("9999999999999999.99")
    actual = evaluate(
        spark, "m decimal(18,2)", [(max_amount,)] * 100, numbers.money_sum("m")
    )
    assert actual == [(100 * max_amount,)]


def test_money_sum_of_nulls_is_null_unless_defaulted_to_zero(spark):
    sums = numbers.money_sum("m"), numbers.money_total("m")
    assert evaluate(spark, "m decimal(18,2)", [(None,)], *sums) == [(None, 0)]


def test_period_bounds_are_inclusive():
    period = Period.after(date(2024, 2, 27), date(2024, 3, 1))
    assert period.days() == [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    assert (period.start_epoch, period.end_epoch) == (
        epoch("2024-02-28"),
        epoch("2024-03-02"),
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it begins"):
        Period.through(date(2023, 12, 31))


def test_run_time_is_converted_to_utc_and_truncated_to_seconds():
    tokyo_time = datetime(2024, 4, 1, 8, 30, 0, 5, timezone(timedelta(hours=9)))
    assert utc_run_time(tokyo_time) == datetime(2024, 3, 31, 23, 30)
