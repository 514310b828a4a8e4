"""Date and time expressions that are independent of the session and system time zones.

The sources store time as either epoch seconds or ``timestamp_ntz``; both are interpreted as UTC.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    trunc,
    try_add,
    unix_date,
    unix_seconds,
    when,
)

from spokeledger.functions.columns import as_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

_MAX_BIGINT = 2**63 - 1
# Timestamps are bigint microseconds. Leave a week's margin for zone offsets and week truncation.
_MAX_EPOCH_SECONDS = _MAX_BIGINT // 1_000_000 - DAYS_PER_WEEK * SECONDS_PER_DAY


def _clamp_epoch(seconds: Column | str) -> Column:
    """Clamp epoch seconds to the timestamp range, about 290,000 years either side of the epoch.

    Out-of-range values still sort before or after any valid date, and only null yields a null date.
    """
    seconds = as_column(seconds)
    return (
        when(seconds > _MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
        .when(seconds < -_MAX_EPOCH_SECONDS, -_MAX_EPOCH_SECONDS)
        .otherwise(seconds)
    )


def epoch_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(
        floor(_clamp_epoch(seconds) / SECONDS_PER_DAY).cast("int")
    )


def epoch_to_local_date(seconds: Column | str, time_zone: str) -> Column:
    """Convert epoch seconds to the local date in ``time_zone``."""
    local_timestamp = from_utc_timestamp(
        timestamp_seconds(_clamp_epoch(seconds)), time_zone
    )
    return epoch_to_date(unix_seconds(local_timestamp))


def epoch_to_hour(seconds: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return (pmod(seconds, lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp without time zone."""
    origin = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", _clamp_epoch(seconds), origin)


def format_epoch(seconds: Column | str) -> Column:
    """Format epoch seconds as ``YYYY-MM-DD HH:MM:SS`` in UTC."""
    return epoch_to_timestamp(seconds).cast("string")


def epoch_add_seconds(start: Column | str, seconds: Column | str) -> Column:
    """Add positive ``seconds`` to ``start``, returning the maximum bigint on overflow or null input."""
    return coalesce(try_add(start, seconds), lit(_MAX_BIGINT))


def date_to_epoch(day: Column | str) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(day).cast("bigint") * SECONDS_PER_DAY


def timestamp_to_date(timestamp: Column | str) -> Column:
    """Extract the date from a timestamp without time zone."""
    return as_column(timestamp).cast("date")


def truncate_to_week(day: Column | str) -> Column:
    """Truncate a date to the Monday that starts its week."""
    return trunc(day, "week")


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def seconds_to_minutes(seconds: Column | str) -> Column:
    """Convert seconds to minutes without rounding."""
    return as_column(seconds) / SECONDS_PER_MINUTE
