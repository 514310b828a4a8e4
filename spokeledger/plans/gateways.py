"""Payments and refunds for the two payment gateways, by the day and city on the trade record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from spokeledger import rules
from spokeledger.functions.columns import alias_columns
from spokeledger.functions.numbers import money_sum, or_zero
from spokeledger.functions.times import timestamp_to_date
from spokeledger.operators.running import running_total

# The four payment and refund flows used for the report's net amounts, as (way, status).
FLOWS = {
    "a_paid": (rules.GATEWAY_A, rules.TRADE_SUCCEEDED),
    "a_refunded": (rules.GATEWAY_A, rules.TRADE_REFUNDED),
    "b_paid": (rules.GATEWAY_B, rules.TRADE_SUCCEEDED),
    "b_refunded": (rules.GATEWAY_B, rules.TRADE_REFUNDED),
}


def filter_gateway_trades(trades: DataFrame) -> DataFrame:
    """Filter to gateway trades and add a ``day`` column."""
    return trades.filter(rules.is_gateway_trade()).withColumn(
        "day", timestamp_to_date("trade_time")
    )


def build_trade_rollup(trades: DataFrame) -> DataFrame:
    """Aggregate the four ``FLOWS`` and ``subscription_sales`` per day and city in a single scan.

    A flow is null if and only if it has no trades; trades with a null amount count as 0.
    """

    def sum_flow(gateway: int, status: int) -> Column:
        in_flow = col("counts") & (col("way") == gateway) & (col("status") == status)
        return money_sum(when(in_flow, or_zero("account_pay_amount")))

    measures = alias_columns(
        **{
            flow: sum_flow(gateway, status) for flow, (gateway, status) in FLOWS.items()
        },
        subscription_sales=money_sum(when(rules.is_subscription_sale(), col("amount"))),
    )
    return (
        trades.withColumn("counts", rules.is_gateway_trade())
        .filter(col("counts") | rules.is_subscription_sale())
        .groupBy(*alias_columns(day=timestamp_to_date("trade_time")), "city_id")
        .agg(*measures)
    )


def compute_gateway_flows(trades: DataFrame) -> DataFrame:
    """Compute ``amount`` and ``amount_to_date`` per gateway, flow, day and city.

    Null handling differs by flow: a null daily amount becomes 0 only for gateway A refunds,
    and a null running total becomes 0 for every flow except gateway A payments.
    """
    flow_cols = alias_columns(
        gateway=rules.gateway_name(),
        flow=when(rules.is_refund(), "refund").otherwise("success"),
    )
    is_gateway_a = col("gateway") == "A"
    is_refund = col("flow") == "refund"
    running_amount = running_total("amount", "gateway", "flow", "city_id")
    return (
        filter_gateway_trades(trades)
        .groupBy(*flow_cols, "day", "city_id")
        .agg(*alias_columns(amount=money_sum("account_pay_amount")))
        .withColumn("amount", coalesce("amount", when(is_gateway_a & is_refund, 0)))
        .withColumn(
            "amount_to_date",
            coalesce(running_amount, when(~is_gateway_a | is_refund, 0)),
        )
    )
