"""Snapshot history maintenance: reconciliation against the sources, and compaction."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    inline_outer,
    lit,
    when,
)

from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.plans import sections
from spokeledger.plans.ledger import KEY
from spokeledger.plans.report import build_report_sections
from spokeledger.plans.runs import ReportRun
from spokeledger.storage.versioned import VersionedTable

# Past fleet metrics cannot be recomputed because the vehicles table holds only current state.
AUDITED_SECTIONS = tuple(
    section for section in sections.ALL_REPORT_SECTIONS if section is not sections.FLEET
)

DEFAULT_AUDIT_TOLERANCE = 0.005


def audit_history(
    history: DataFrame, run: ReportRun, tolerance: float = DEFAULT_AUDIT_TOLERANCE
) -> DataFrame:
    """Return discrepancies between the stored history and the recomputed report for the run's period.

    ``finding`` is ``differs`` for a measure that deviates by more than ``tolerance`` or is null on
    only one side. It is ``missing``, with a null measure, for a day and city without a stored row.
    If the history has a ``run_time`` column, only each day's latest snapshot is checked.
    """
    current = build_report_sections(run, *AUDITED_SECTIONS)
    measures = [name for name in current.columns if name not in KEY]
    measure_values = array(*(col(name).cast("double") for name in measures))
    snapshots = history.withColumn("day", col("day").cast("date")).filter(
        run.period.covers("day")
    )
    if "run_time" in history.columns:
        snapshots = _get_latest_runs(snapshots, "day", "run_time")
    stored = snapshots.select(*KEY, measure_values.alias("stored")).distinct()

    comparison_cols = alias_columns(
        measure=lit(measures), stored_value="stored", current_value=measure_values
    )
    mismatches = F.filter(
        arrays_zip(*comparison_cols),
        lambda pair: coalesce(
            F.abs(pair["stored_value"] - pair["current_value"]) > tolerance,
            pair["stored_value"].isNull() != pair["current_value"].isNull(),
        ),
    )
    finding = (
        when(all_not_null("stored"), "differs").otherwise("missing").alias("finding")
    )
    return (
        current.join(stored, KEY, "left")
        .select(*KEY, finding, inline_outer(mismatches))
        .filter(all_not_null("measure") | (col("finding") == "missing"))
        .select(*KEY, "measure", "finding", "stored_value", "current_value")
    )


def compact_history(
    history: VersionedTable, today: date, run_time_col: str = "run_time"
) -> int:
    """Keep only the latest run of each day before ``today``, and drop duplicate rows.

    Rewrites only the affected partitions, commits them atomically and returns their count.
    ``history`` must be partitioned by day, and ``run_time_col`` names its run time column.
    """
    day_col = history.split_by

    def deduplicate(df: DataFrame) -> DataFrame:
        is_past_day = coalesce(col(day_col) < today, lit(False))
        latest_runs = _get_latest_runs(df.filter(is_past_day), day_col, run_time_col)
        return latest_runs.unionByName(df.filter(~is_past_day)).distinct()

    stored = history.read()
    counts_before, counts_after = (
        df.groupBy(day_col).count() for df in (stored, deduplicate(stored))
    )
    if days := history.parts_of(counts_before.exceptAll(counts_after)):
        history.replace(
            days, deduplicate(history.read(days)).repartition(len(days), day_col)
        )
    return len(days)


def _get_latest_runs(history: DataFrame, day_col: str, run_time_col: str) -> DataFrame:
    latest_run_times = history.groupBy(day_col).agg(F.max(run_time_col).alias("_last"))
    is_latest = col(run_time_col).eqNullSafe(col("_last"))
    return (
        history.join(latest_run_times, day_col)
        .filter(is_latest)
        .select(*history.columns)
    )
