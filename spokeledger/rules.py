"""Business rules that determine which rows are included, shared by all metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Values of rides.ride_status.
RIDE_IN_DEBT = 2
RIDE_CANCELLED = 5

# Values of trades.status.
TRADE_SUCCEEDED = 1
TRADE_REFUNDED = 4

# Values of trades.way.
GATEWAY_A = 26
GATEWAY_B = 6

# Values of trades.trade_type. Gateway A revenue: top-ups, rides, subscriptions and debt repayments.
SUBSCRIPTION_TRADE = 6
DEBT_REPAYMENT_TRADE = 7
GATEWAY_A_EARNING_TRADES = (1, 2, 6, 7)

# Values of error_status for which a vehicle can be rented.
USABLE_ERROR_STATUSES = (0, 7)

# Maximum time between a GPS fix and the fleet snapshot.
POSITION_LIMIT_SECONDS = 900

# A city with this many active vehicles or fewer is reported as having none.
NEGLIGIBLE_FLEET_SIZE = 10


def is_reported_ride() -> Column:
    """Match rides that are not cancelled. Rides with a null status are excluded."""
    return col("ride_status") != RIDE_CANCELLED


def is_debt_ride() -> Column:
    """Match rides that ended without being paid in full."""
    return col("ride_status") == RIDE_IN_DEBT


def is_success() -> Column:
    """Match trades whose payment succeeded."""
    return col("status") == TRADE_SUCCEEDED


def is_refund() -> Column:
    """Match refund trades. Their amounts are stored as positive numbers."""
    return col("status") == TRADE_REFUNDED


def net_of_refund(amount_col: str) -> Column:
    """Return a trade's signed amount: as is on success, negated for a refund, otherwise null."""
    return when(is_success(), col(amount_col)).when(is_refund(), -col(amount_col))


def is_debt_repayment() -> Column:
    """Match debt repayment trades, regardless of status."""
    return col("trade_type") == DEBT_REPAYMENT_TRADE


def is_subscription_sale() -> Column:
    """Match successful subscription purchases, regardless of payment method."""
    return is_success() & (col("trade_type") == SUBSCRIPTION_TRADE)


def is_gateway_trade() -> Column:
    """Match either gateway's payments and refunds. Only gateway A payments are filtered by type."""
    is_revenue = (col("way") == GATEWAY_B) | col("trade_type").isin(
        *GATEWAY_A_EARNING_TRADES
    )
    return col("way").isin(GATEWAY_A, GATEWAY_B) & (
        is_refund() | (is_success() & is_revenue)
    )


def gateway_name() -> Column:
    """Return ``A`` or ``B``, or null for a trade that used no gateway."""
    return when(col("way") == GATEWAY_A, "A").when(col("way") == GATEWAY_B, "B")


def is_usable() -> Column:
    """Match vehicle states without a fault."""
    return col("error_status").isin(*USABLE_ERROR_STATUSES)


def has_plausible_position(moment: Column | int) -> Column:
    """Apply the report's GPS rule: accept a fix of any age unless it is well after ``moment``."""
    return col("gps_time") < moment + POSITION_LIMIT_SECONDS


def has_fresh_position(moment: Column | int) -> Column:
    """Apply the strict GPS rule: accept only a fix taken at or shortly before ``moment``."""
    return (col("gps_time") > moment - POSITION_LIMIT_SECONDS) & (
        col("gps_time") <= moment
    )


def reported_fleet_size(count_col: str) -> Column:
    """Return the active vehicle count to report, or 0 if it is negligible or null."""
    return when(col(count_col) > NEGLIGIBLE_FLEET_SIZE, col(count_col)).otherwise(0)
