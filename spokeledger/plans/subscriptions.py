"""Subscription revenue, which has no city and is allocated by each city's share of rides.

It is measured in two ways: the amount riders paid, and the list price of the plans they started.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when
from pyspark.sql.types import DecimalType

from spokeledger import rules
from spokeledger.functions.columns import alias_columns
from spokeledger.functions.numbers import (
    MONEY_TYPE,
    cast_money,
    money_sum,
    money_total,
    or_zero,
)
from spokeledger.functions.times import timestamp_to_date
from spokeledger.operators.allocation import (
    allocate_whole_cents,
    group_total,
    share_of_group,
)
from spokeledger.operators.joins import union_by_name
from spokeledger.operators.running import running_total
from spokeledger.plans.rides import filter_reported_rides

# The decimal scale MySQL uses when dividing two counts, and therefore that of older snapshots.
STORED_SHARE_DIGITS = 4


def compute_daily_sales(trades: DataFrame) -> DataFrame:
    """Sum subscription payments per day as ``day_total``."""
    sales = trades.filter(rules.is_subscription_sale())
    grouped_sales = sales.groupBy(*alias_columns(day=timestamp_to_date("trade_time")))
    return grouped_sales.agg(*alias_columns(day_total=money_sum("amount")))


def compute_daily_list_prices(
    subscription_starts: DataFrame, plans: DataFrame
) -> DataFrame:
    """Count subscription ``starts`` and sum their list prices (``day_total``) per day.

    Starts are pre-aggregated by plan before the price join, so popular plans do not cause skew.
    """
    return (
        subscription_starts.groupBy(
            *alias_columns(day=timestamp_to_date("start_time")), "plan_id"
        )
        .count()
        .join(plans, "plan_id", "left")
        .groupBy("day")
        .agg(
            *alias_columns(
                starts=F.sum("count"), day_total=money_sum(col("price") * col("count"))
            )
        )
    )


def allocate_by_rides(rollup: DataFrame, day_totals: DataFrame) -> DataFrame:
    """Allocate each day's total across a ride rollup by unrounded shares and add running totals.

    Totals for days without rides remain unallocated; ``reconcile`` reports them.
    """
    return (
        rollup.join(day_totals.select("day", "day_total"), "day", "left")
        .withColumn("allocated", col("day_total") * share_of_group("rides", "day"))
        .select("day", "city_id", "day_total", "allocated")
        .withColumn("allocated_to_date", running_total("allocated", "city_id"))
    )


def _join_day_totals(rollup: DataFrame, day_totals: DataFrame) -> DataFrame:
    """Join daily totals to rollup rows with rides and a non-null day. Missing totals default to 0."""
    return (
        rollup.filter(col("day").isNotNull() & (col("rides") > 0))
        .join(day_totals, "day", "left")
        .select(
            "day", "city_id", "rides", *alias_columns(day_total=or_zero("day_total"))
        )
    )


def allocate_by_rounded_share(
    rollup: DataFrame, day_totals: DataFrame, share_digits: int = STORED_SHARE_DIGITS
) -> DataFrame:
    """Allocate each day's total by rounded shares.

    ``day_drift`` is the rounding error: the sum of the day's allocations minus its total.
    """
    decimal_type = DecimalType(MONEY_TYPE.precision, MONEY_TYPE.scale + share_digits)
    rounding_error = group_total("allocated", "day") - col("day_total").cast(
        decimal_type
    )
    return (
        _join_day_totals(rollup, day_totals)
        .withColumn("share", share_of_group("rides", "day", share_digits))
        .withColumn("allocated", (col("day_total") * col("share")).cast(decimal_type))
        .withColumn("day_drift", rounding_error.cast(decimal_type))
        .drop("day_total")
    )


def allocate_in_cents(rollup: DataFrame, day_totals: DataFrame) -> DataFrame:
    """Allocate each day's total in whole cents that sum exactly to that total."""
    rollup_with_totals = _join_day_totals(rollup, day_totals)
    return allocate_whole_cents(
        rollup_with_totals,
        total="day_total",
        weight="rides",
        group="day",
        member="city_id",
    ).drop("day_total")


def reconcile(
    trades: DataFrame,
    subscription_starts: DataFrame,
    plans: DataFrame,
    rides: DataFrame,
) -> DataFrame:
    """Compare the amount paid with the list price for each day with subscription activity.

    Amounts on days without rides are reported as unallocated.
    """
    subscriptions = union_by_name(
        [
            compute_daily_sales(trades).withColumnRenamed("day_total", "paid"),
            compute_daily_list_prices(subscription_starts, plans).withColumnRenamed(
                "day_total", "list_price"
            ),
        ]
    ).withColumn("has_subscriptions", lit(True))
    ride_counts = (
        filter_reported_rides(rides)
        .filter(col("day").isNotNull())
        .groupBy("day")
        .agg(*alias_columns(rides=count("ride_amount")))
    )
    measures = alias_columns(
        has_subscriptions=bool_or("has_subscriptions"),
        paid=money_total("paid"),
        starts=or_zero(F.sum("starts")),
        list_price=money_total("list_price"),
        rides=or_zero(F.sum("rides")),
    )
    has_no_rides = col("rides") == 0
    comparison_cols = alias_columns(
        difference=cast_money(col("paid") - col("list_price")),
        rides="rides",
        unallocated_paid=cast_money(when(has_no_rides, col("paid")).otherwise(0)),
        unallocated_price=cast_money(
            when(has_no_rides, col("list_price")).otherwise(0)
        ),
    )
    return (
        union_by_name([subscriptions, ride_counts])
        .groupBy("day")
        .agg(*measures)
        .filter("has_subscriptions")
        .select("day", "paid", "starts", "list_price", *comparison_cols)
    )
