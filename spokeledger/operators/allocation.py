"""Allocate a group's total across its members in proportion to a weight.

These operators expect rollups with one row per group and member, not raw facts.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, pmod, row_number

from spokeledger.functions.numbers import cast_money, safe_divide, rounded_ratio

_CENT = Decimal("0.01")


def group_total(measure: Column | str, group: str) -> Column:
    """Sum a measure over a window partitioned by ``group``."""
    return F.sum(measure).over(Window.partitionBy(group))


def share_of_group(weight: str, group: str, digits: int | None = None) -> Column:
    """Return a row's share of its group's weight (null if that is 0); ``digits`` rounds half up."""
    total_weight = group_total(weight, group)
    return (
        safe_divide(weight, total_weight)
        if digits is None
        else rounded_ratio(weight, total_weight, digits)
    )


def allocate_whole_cents(
    df: DataFrame, *, total: str, weight: str, group: str, member: str
) -> DataFrame:
    """Add ``allocated``: whole-cent amounts that sum exactly to the group's total.

    Uses the largest remainder method: quotas are rounded down and leftover cents go to the largest
    remainders, with ties broken by ``member`` ascending, nulls last. Weights are positive integers.
    """
    total_weight = group_total(weight, group)
    weighted_cents = (col(total) * 100).cast("decimal(38,0)") * col(weight)
    remainder = pmod(weighted_cents, total_weight)
    quotas = df.withColumns(
        {"_remainder": remainder, "_cents": (weighted_cents - remainder) / total_weight}
    )

    leftover_cents = group_total("_remainder", group) / total_weight
    remainder_window = Window.partitionBy(group).orderBy(
        desc("_remainder"), asc_nulls_last(member)
    )
    cents = col("_cents") + (
        row_number().over(remainder_window) <= leftover_cents
    ).cast("int")
    return quotas.select(*df.columns, cast_money(cents * lit(_CENT)).alias("allocated"))
