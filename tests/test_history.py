"""Tests for auditing and compacting the snapshot history."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, when

from spokeledger.jobs.history import AUDITED_SECTIONS, audit_history, compact_history
from spokeledger.period import Period
from spokeledger.plans.report import build_report_sections
from spokeledger.plans.runs import ReportRun
from spokeledger.sources.tables import open_tables
from spokeledger.storage.files import materialize
from spokeledger.storage.versioned import VersionedTable
from tests.support import (
    SimulatedCrash,
    day,
    read_parquet_bytes,
    collect_as_dict,
    rides,
    make_cities_and_vehicles,
    stopping_before_publishing,
)

FIRST = day("2024-01-01")
SECOND = day("2024-01-02")
THIRD = day("2024-01-03")


def test_audit_reports_mismatched_values_and_missing_rows(spark, source):
    source_dir = source(
        **make_cities_and_vehicles(1),
        rides=rides("start_time duration", (str(FIRST), 120))
    )
    run = ReportRun(
        open_tables(spark, source_dir), Period(FIRST, SECOND), datetime(2024, 1, 3)
    )
    history_df = materialize(build_report_sections(run, *AUDITED_SECTIONS))
    has_rides = col("rides") > 0
    altered_df = history_df.filter(
        (col("day") == FIRST) | (col("city_id") == 0)
    ).withColumns(
        {
            "day": col("day").cast("string"),
            "revenue": col("revenue") + 0.004,
            "ride_minutes": when(has_rides, 2.01).otherwise(0),
            "minutes_per_ride": lit(None),
            "conversion_pct": when(has_rides, 0),
        }
    )
    findings_df = audit_history(altered_df, run)
    assert collect_as_dict(
        findings_df, "day city_id measure", "finding stored_value current_value"
    ) == {
        (FIRST, 1, "ride_minutes"): ("differs", 2.01, 2),
        (FIRST, 1, "minutes_per_ride"): ("differs", None, 2),
        (FIRST, 1, "conversion_pct"): ("differs", 0, None),
        (SECOND, 1, None): ("missing", None, None),
    }


def test_compaction_keeps_latest_runs_and_is_atomic_and_idempotent(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path), split_by="day")

    retained_rows = [
        ("09:00", FIRST, 1),
        ("20:00", SECOND, 3),
        ("08:00", THIRD, 4),
        ("09:00", THIRD, 5),
    ]
    stored_rows = [
        *retained_rows,
        ("08:00", SECOND, 2),
        retained_rows[1],
        retained_rows[2],
    ]
    open_table().overwrite(
        spark.createDataFrame(stored_rows, "run_time string, day date, rides long")
    )
    with stopping_before_publishing(), pytest.raises(SimulatedCrash):
        compact_history(open_table(), THIRD)
    assert sorted(open_table().read().collect()) == sorted(stored_rows)

    assert compact_history(open_table(), THIRD) == 2
    compacted_files = read_parquet_bytes(tmp_path)
    assert compact_history(open_table(), THIRD) == 0
    assert sorted(open_table().read().collect()) == sorted(retained_rows)
    assert read_parquet_bytes(tmp_path) == compacted_files
