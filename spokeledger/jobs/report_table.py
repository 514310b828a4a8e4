"""The materialized report, with exactly one row per day and city, backfilled and rerun by day."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from spokeledger.period import Period
from spokeledger.plans.cities import get_city_names
from spokeledger.plans.report import build_city_report
from spokeledger.plans.runs import ReportRun
from spokeledger.storage.versioned import VersionedTable


class ReportTable:
    """The full report, partitioned by day. Each partition is written atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, split_by="day")

    def read(self) -> DataFrame:
        """Return the stored report rows."""
        return self.table.read()

    def backfill(self, run: ReportRun) -> list[date]:
        """Write the missing or incomplete days in the run's period, and return those dates.

        Completed days are skipped. A day written before it ended is recomputed by any later run.
        A day whose write was interrupted was never committed, so it counts as missing. All days
        are computed in a single pass over the historical data.
        """
        completed_days = self._finished_days(run)
        pending_days = [
            day for day in run.period.days() if day.isoformat() not in completed_days
        ]
        if pending_days:
            self._store(run, pending_days)
        return pending_days

    def rerun(self, run: ReportRun) -> None:
        """Recompute and overwrite every day in the run's period."""
        self._store(run, run.period.days())

    def _finished_days(self, run: ReportRun) -> set[str]:
        if not self.table.exists():
            return set()
        stored_at = col("run_time")
        stored_after_day_end = stored_at >= date_add("day", 1).cast("string")
        up_to_date = stored_at >= run.run_time.isoformat(" ", "seconds")
        return self.table.parts_of(
            self.read().filter(stored_after_day_end | up_to_date)
        )

    def _store(self, run: ReportRun, days: list[date]) -> None:
        scoped_run = replace(run, period=Period(min(days), max(days)))
        report = build_city_report(scoped_run, get_city_names(run.tables["cities"]))
        # Repartition to write one file per day, with days written in parallel.
        partitioned_report = report.filter(col("day").isin(days)).repartition(
            len(days), "day"
        )
        self.table.replace({day.isoformat() for day in days}, partitioned_report)
