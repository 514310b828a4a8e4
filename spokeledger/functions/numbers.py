"""Exact decimal arithmetic for money, and ratios that return null on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide
from pyspark.sql.types import DecimalType

from spokeledger.functions.columns import as_column

MONEY_TYPE = DecimalType(38, 2)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def cast_money(value: Column | str) -> Column:
    """Cast a value to the decimal type that all results use for money."""
    return as_column(value).cast(MONEY_TYPE.simpleString())


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if there are no non-null values."""
    return cast_money(F.sum(amount))


def money_total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are no non-null values."""
    return cast_money(or_zero(F.sum(amount)))


def seconds_sum(seconds: Column | str) -> Column:
    """Sum durations as a double, which is exact up to 2^53 seconds and avoids overflow."""
    return F.sum(as_column(seconds).cast("double"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide two counts and round half up, returning null if the denominator is 0 or null.

    Uses decimal division because floating-point error can round a tie in the wrong direction.
    """
    quotient = try_divide(as_column(numerator).cast("decimal(20,0)"), denominator)
    return quotient.cast(DecimalType(18, scale))
