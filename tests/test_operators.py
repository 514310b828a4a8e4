"""Tests comparing generic operators to brute-force results on small inputs with ties and nulls."""

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count, lit, when

from spokeledger.operators.activity import aggregate_activity
from spokeledger.operators.allocation import allocate_whole_cents
from spokeledger.operators.copies import collapse_duplicates, expand_duplicates
from spokeledger.operators.intervals import (
    compute_daily_peak_concurrency,
    count_rolling_distinct,
)
from spokeledger.operators.joins import (
    join_dimension,
    with_group_sums,
    prune_by_key_blocks,
)
from spokeledger.operators.latest import get_latest_per_key
from spokeledger.operators.ordered import SkewAwareWindow, max_aggregate, sum_aggregate
from spokeledger.operators.ranks import (
    compute_count_and_median,
    with_descending_row_number,
)
from spokeledger.operators.running import running_total, with_exponential_moving_average
from spokeledger.period import Period, to_epoch_seconds
from tests.support import LARGE_DATA_SETTINGS, collect_as_dict, session_settings

NEW_YEAR = date(2024, 1, 1)
FIRST_DAYS = Period(NEW_YEAR, date(2024, 1, 4))


@pytest.fixture
def dice():
    return random.Random(7)


def test_running_total_sorts_null_dates_first_and_is_null_until_first_value(spark):
    days = [None, *FIRST_DAYS.days()]
    rows = [("a", d, x) for d, x in zip(days, [5, None, 2], strict=False)]
    rows += [(None, d, x) for d, x in zip(days, [None, None, 3], strict=False)]
    df = spark.createDataFrame(rows, "shop string, day date, x int")
    totals = collect_as_dict(
        df.withColumn("total", running_total("x", "shop")), "shop day", "total"
    )
    assert [totals[shop, d] for shop, d, _ in rows] == [5, 5, 7, None, None, 3]


def test_exponential_moving_average_starts_at_first_value(spark):
    rows = [("a", d, x) for d, x in zip(FIRST_DAYS.days(), [8, 0, 0, 16], strict=True)]
    df = spark.createDataFrame(rows, "shop string, day date, x int")
    ema_df = with_exponential_moving_average(
        df, "x", "shop", weight=0.25, days=4
    ).orderBy("day")
    assert [row.smoothed for row in ema_df.collect()] == [8, 6, 4.5, 7.375]


@pytest.mark.parametrize(
    ("days", "weight"), [(1, 0.25), (3, 1), (65, 0.001), (3653, 0.25)]
)
def test_exponential_moving_average_matches_recurrence(spark, dice, days, weight):
    fares = [dice.choice([0, -5, 10**6]) + n for n in range(1, days + 1)]
    rows = [(None, NEW_YEAR + timedelta(n), fare) for n, fare in enumerate(fares)]
    df = spark.createDataFrame(rows, "shop string, day date, x int")
    ema_df = with_exponential_moving_average(
        df, "x", "shop", weight=weight, days=days
    ).orderBy("day")
    expected = accumulate(fares, lambda ema, fare: weight * fare + (1 - weight) * ema)
    assert [row.smoothed for row in ema_df.collect()] == pytest.approx(
        list(expected), abs=1e-7
    )


@pytest.mark.parametrize(
    ("total", "weights", "cents"),
    [
        ("1.00", {2: 1, 1: 1, None: 1}, {1: 34, 2: 33, None: 33}),
        ("0.02", {2: 1, 1: 1, None: 1}, {1: 1, 2: 1, None: 0}),
        ("-1.00", {2: 1, 1: 1, None: 1}, {1: -33, 2: -33, None: -34}),
        ("0.10", {1: 1, 2: 2}, {1: 3, 2: 7}),
        (
            "900000000000000.01",
            {1: 10**12, 2: 2 * 10**12},
            {1: 3 * 10**16, 2: 6 * 10**16 + 1},
        ),
    ],
)
def test_allocates_cents_by_largest_remainder(spark, total, weights, cents):
    weights_df = spark.createDataFrame(
        [(1, member, weight, Decimal(total)) for member, weight in weights.items()],
        "pot int, member int, weight bigint, total decimal(38,2)",
    )
    allocated_df = allocate_whole_cents(
        weights_df, total="total", weight="weight", group="pot", member="member"
    )
    assert {row.member: row.allocated * 100 for row in allocated_df.collect()} == cents


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [(1, None, "seed"), (1, 2, None), (1, 1, "old"), (None, None, "only")]
    versions_df = spark.createDataFrame(rows, "id int, version int, value string")
    latest_df = get_latest_per_key(versions_df, ["id"], ["version"])
    assert collect_as_dict(latest_df, "id", "version value") == {
        1: (2, None),
        None: (None, "only"),
    }


def test_duplicates_are_numbered_consecutively_across_blocks(spark):
    df = spark.range(25_002).select(when(col("id") < 2, col("id")).alias("value"))
    copy_numbers = defaultdict(list)
    for row in expand_duplicates(collapse_duplicates(df)).collect():
        copy_numbers[row.value].append(row.copy_number)
    assert sorted(copy_numbers.pop(None)) == list(range(1, 25_001))
    assert copy_numbers == {0: [1], 1: [1]}


def test_active_days_are_exact_across_bitmap_words_and_before_1970(spark, dice):
    days = [date(1970, 1, 1) + timedelta(n) for n in range(-130, 131)]
    visits = {1: days * 2, 2: dice.choices(days, k=150), None: days[:1]}
    rows = [(member, day) for member, dates in visits.items() for day in dates]
    df = spark.createDataFrame(rows, "member int, day date")
    result_df = aggregate_activity(df, "member", visits=count("*"))
    assert collect_as_dict(result_df, "member", "visits active_days last_day") == {
        member: (len(dates), len(set(dates)), max(dates))
        for member, dates in visits.items()
    }


def test_medians_are_exact(spark, dice):
    groups = {
        n: [dice.choice([None, 1, 2, 2, 9, 40]) for _ in range(n % 9 + 1)]
        for n in range(90)
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    result_df = compute_count_and_median(
        spark.createDataFrame(rows, "g int, v int"), ["g"], col("v")
    )

    def compute_median(values):
        non_null_values = [value for value in values if value is not None]
        return statistics.median(non_null_values) if non_null_values else None

    expected = {
        group: (len(values), compute_median(values)) for group, values in groups.items()
    }
    assert collect_as_dict(result_df, "g", "rows median") == expected


def test_row_number_orders_descending_with_nulls_last(spark, dice):
    sorted_rows = [
        (major, minor) for major in (9, 4, None) for minor in (7, 0, -1, None)
    ]
    df = spark.createDataFrame(
        dice.sample(sorted_rows, len(sorted_rows)), "major int, minor int"
    )
    actual = collect_as_dict(
        with_descending_row_number(df, "major", "minor"), "position", "major minor"
    )
    assert actual == dict(enumerate(sorted_rows, 1))


def test_group_sums_treat_null_as_a_group(spark):
    rows = [(1, None, 2), (2, None, 3), (3, 0, 7), (4, 0, None)]
    df = spark.createDataFrame(rows, "id int, g int, x int")
    result_df = with_group_sums(df, "g", "id", total=col("x"), size=lit(1))
    assert collect_as_dict(result_df, "id", "total size") == {
        1: (5, 2),
        2: (5, 2),
        3: (7, 2),
        4: (7, 2),
    }


def test_key_block_pruning_keeps_all_requested_keys_with_few_false_positives(spark):
    df = spark.range(-10, 1_000_000)
    assert prune_by_key_blocks(df, spark.range(3, 6, 2), "id").collect() == [(3,), (5,)]
    keys_df = df.filter("id = -7 OR (id >= 990000 AND id % 2 = 0)")
    pruned_df = prune_by_key_blocks(df, keys_df, "id")
    assert keys_df.exceptAll(pruned_df).isEmpty()
    assert pruned_df.filter("id < 990000").collect() == [(-7,)]
    assert prune_by_key_blocks(df, spark.range(0), "id").isEmpty()


def test_dimension_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="left or inner"):
        join_dimension(spark.range(1), spark.range(1), "id", "full")


def test_peak_concurrency_matches_brute_force_hourly_counts(spark, dice):
    hours = range(FIRST_DAYS.start_epoch - 86_400, FIRST_DAYS.end_epoch + 86_400, 3600)
    starts = [(dice.choice([1, 1, 2, 9, None]), dice.choice(hours)) for _ in range(60)]
    rows = [
        (shop, start, start + 3600 * dice.choice([1, 2, 24, 60]))
        for shop, start in starts
    ]
    intervals_df = spark.createDataFrame(rows, "shop int, start bigint, end bigint")
    shops_df = spark.createDataFrame([(1,), (2,), (3,)], "shop int")

    def compute_peak(shop, day):
        timestamps = range(to_epoch_seconds(day), to_epoch_seconds(day) + 86_400, 3600)
        concurrency = {
            t: sum(s == shop and start <= t < end for s, start, end in rows)
            for t in timestamps
        }
        peak_time = max(concurrency, key=concurrency.get)
        return concurrency[peak_time], peak_time if concurrency[peak_time] else None

    actual = collect_as_dict(
        compute_daily_peak_concurrency(intervals_df, shops_df, FIRST_DAYS),
        "shop day",
        "peak peak_time",
    )
    assert actual == {
        (s, d): compute_peak(s, d) for s in (1, 2, 3) for d in FIRST_DAYS.days()
    }


def test_rolling_distinct_counts_match_brute_force(spark, dice):
    candidate_days = [NEW_YEAR + timedelta(offset) for offset in range(-9, 7)]
    rows = [
        (dice.choice([1, 1, 9, None]), dice.randrange(25), dice.choice(candidate_days))
        for _ in range(150)
    ]
    visits_df = spark.createDataFrame(rows, "shop int, guest int, day date")
    shops_df = spark.createDataFrame([(1,), (2,)], "shop int")

    def count_guests(shop, day, window_days):
        return len(
            {
                guest
                for s, guest, d in rows
                if s == shop and 0 <= (day - d).days < window_days
            }
        )

    result_df = count_rolling_distinct(
        visits_df, shops_df, FIRST_DAYS, "guest", {"daily": 1, "weekly": 7}
    )
    assert collect_as_dict(result_df, "shop day", "daily weekly") == {
        (s, d): (count_guests(s, d, 1), count_guests(s, d, 7))
        for s in (1, 2)
        for d in FIRST_DAYS.days()
    }


@pytest.mark.parametrize("hot_keys", [[], [1], [None], [1, 2, None], [404]])
def test_skew_aware_window_results_are_independent_of_hot_keys(spark, dice, hot_keys):
    rows = [
        (
            dice.choice([1, 2, None]),
            dice.randrange(10),
            n,
            dice.choice([None] * 4 + [-3, 1, 8]),
        )
        for n in range(80)
    ]
    events_df = spark.createDataFrame(
        rows, "key bigint, time bigint, id bigint, x bigint"
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        window = SkewAwareWindow("key", ["time", "id"], hot_keys)
        result_df = window.look_back(
            events_df, total=sum_aggregate("x"), most=max_aggregate("x")
        )

    def aggregate_preceding(key, *sort_key):
        preceding = [
            x for k, t, n, x in rows if k == key and (t, n) < sort_key and x is not None
        ]
        return (sum(preceding), max(preceding)) if preceding else (None, None)

    assert collect_as_dict(result_df, "id", "total most") == {
        n: aggregate_preceding(k, t, n) for k, t, n, _ in rows
    }
