"""Run times and date ranges, always in UTC regardless of the session time zone."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

# Start date of the reporting calendar. Running totals also include earlier data.
CALENDAR_START = date(2024, 1, 1)


def utc_run_time(timestamp: datetime | None = None) -> datetime:
    """Return ``timestamp`` (default: now) as naive UTC in whole seconds. Assumes naive input is UTC."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC)
    return timestamp.replace(tzinfo=None, microsecond=0)


def to_epoch_seconds(value: date | datetime) -> int:
    """Convert a datetime, or the start of a date, to Unix epoch seconds."""
    if isinstance(value, datetime):
        value = utc_run_time(value)
    return calendar.timegm(value.timetuple())


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"period ends on {self.last}, before it begins on {self.first}"
            )

    @classmethod
    def single(cls, day: date) -> Period:
        """Create a single-day period."""
        return cls(day, day)

    @classmethod
    def through(cls, day: date) -> Period:
        """Create a period from ``CALENDAR_START`` through ``day``."""
        return cls(CALENDAR_START, day)

    @classmethod
    def ending(cls, last: date, days: int) -> Period:
        """Create a period of ``days`` days ending on ``last``."""
        return cls.after(last - timedelta(days=days), last)

    @classmethod
    def after(cls, day: date, last: date) -> Period:
        """Create a period from ``day`` (exclusive) through ``last`` (inclusive)."""
        return cls(day + timedelta(days=1), last)

    @property
    def start_epoch(self) -> int:
        """The inclusive start of the period, in epoch seconds."""
        return to_epoch_seconds(self.first)

    @property
    def end_epoch(self) -> int:
        """The exclusive end of the period, in epoch seconds."""
        return to_epoch_seconds(self.last + timedelta(days=1))

    def days(self) -> list[date]:
        """Return all dates in the period in ascending order."""
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    def reaching_back(self, days: int) -> Period:
        """Return the period with its start moved ``days`` days earlier, for lookback metrics."""
        return Period(self.first - timedelta(days=days), self.last)

    def covers(self, column: str) -> Column:
        """Test whether a date or timezone-naive timestamp column falls in the period."""
        return col(column).cast("date").between(self.first, self.last)

    def covers_epoch(self, column: str) -> Column:
        """Test whether an epoch-seconds column falls in the period. Supports predicate pushdown."""
        return col(column).between(self.start_epoch, self.end_epoch - 1)


# Named queries default to the extraction time of the sample tables, so that their results are
# comparable. Scheduled jobs use the current time.
EXTRACT_TIME = datetime(2024, 3, 31, 23, 30)
