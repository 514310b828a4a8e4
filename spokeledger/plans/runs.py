"""Report run configuration: source tables, reporting period, run time and options."""

from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from spokeledger.period import Period, utc_run_time
from spokeledger.sources.tables import Tables


@dataclass(frozen=True)
class ReportOptions:
    """Overrides for the report's standard business rules. All are disabled by default.

    Attributes:
        carry_forward: Carry running totals forward on days with no fact rows for the measure,
            instead of reporting 0.
        unlisted_to_unknown: Map facts with a null or unmatched city to the Unknown city, instead
            of dropping them.
        share_digits: Round shares of daily rides to this many decimal places.
        fresh_positions: Count a vehicle as active only if its position is under 15 minutes old.
    """

    carry_forward: bool = False
    unlisted_to_unknown: bool = False
    share_digits: int | None = None
    fresh_positions: bool = False


DEFAULT_REPORT_OPTIONS = ReportOptions()


class RollupSnapshot(NamedTuple):
    """Precomputed rollups covering facts with a null date or a date on or before ``through``."""

    through: date
    rollups: DataFrame

    def open_days(self, period: Period) -> Period:
        """Return the days after the snapshot that a report on ``period`` must read from source.

        Raises:
            ValueError: If the period starts on or before ``through``.
        """
        if period.first <= self.through:
            raise ValueError(
                f"{period.first} is closed; report on it without the books"
            )
        return Period.after(self.through, period.last)


@dataclass(frozen=True)
class ReportRun:
    """Inputs for a single report run.

    ``run_time`` is in UTC. Without a rollup snapshot (``books``), the run reads the full history.
    """

    tables: Tables
    period: Period
    run_time: datetime
    options: ReportOptions = DEFAULT_REPORT_OPTIONS
    books: RollupSnapshot | None = None

    def __post_init__(self) -> None:
        if self.books:
            self.books.open_days(self.period)


def build_daily_run(
    tables: Tables,
    run_time: datetime | None = None,
    options: ReportOptions = DEFAULT_REPORT_OPTIONS,
    books: RollupSnapshot | None = None,
) -> ReportRun:
    """Build a single-day run for the date of ``run_time``, which defaults to the current time."""
    run_time = utc_run_time(run_time)
    return ReportRun(tables, Period.single(run_time.date()), run_time, options, books)
