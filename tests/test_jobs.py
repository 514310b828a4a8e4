"""Tests for jobs that write data: idempotency, late-arriving rows and crash recovery."""

import csv
from collections import Counter
from datetime import datetime

import pytest
from spokeledger.jobs.exports import export_daily_rides, export_ride_facts
from spokeledger.jobs.report_table import ReportTable
from spokeledger.jobs.ride_rollup import StoredRideRollup
from spokeledger.jobs.ride_store import RideStore
from spokeledger.jobs.validation import validate_sources
from spokeledger.jobs.vehicle_states import VehicleStates
from spokeledger.period import EXTRACT_TIME, Period
from spokeledger.plans import sections
from spokeledger.plans.report import REPORT_COLUMNS, build_report_sections
from spokeledger.plans.runs import RollupSnapshot, ReportRun, build_daily_run
from spokeledger.sources.tables import open_tables, read_tables
from spokeledger.storage.versioned import LoadId
from tests.support import (
    SimulatedCrash,
    assert_matches_sql_definition,
    day,
    read_parquet_bytes,
    make_dataframe,
    collect_as_dict,
    rides,
    make_cities_and_vehicles,
    stopping_before_publishing,
    make_trades,
)

FIRST = "2024-01-01"
SECOND = "2024-01-02"
THIRD = "2024-01-03"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "stored")


@pytest.fixture
def ridden(spark, source):
    """Return a factory that builds single-city source tables from (start time, fare) pairs."""

    def make_tables(*ride_rows):
        source_dir = source(
            **make_cities_and_vehicles(1),
            rides=rides("start_time ride_amount", *ride_rows),
        )
        return open_tables(spark, source_dir)

    return make_tables


class TestReportTable:
    @staticmethod
    def run(tables, first_day, last_day, hour):
        return ReportRun(
            tables, Period(day(first_day), day(last_day)), datetime(2024, 1, 4, hour)
        )

    @staticmethod
    def rides_and_hours(table):
        stored_rows = table.read().filter("city_id = 1").orderBy("day").collect()
        return [
            (row.rides, datetime.fromisoformat(row.run_time).hour)
            for row in stored_rows
        ]

    def test_resumed_backfill_reprocesses_only_incomplete_days(
        self, spark, path, ridden
    ):
        initial_tables, updated_tables = [
            ridden(*[(d, 1) for d in (FIRST, SECOND, THIRD)] * n) for n in (1, 2)
        ]
        ReportTable(spark, path).backfill(
            self.run(initial_tables, SECOND, SECOND, hour=1)
        )
        committed_files = read_parquet_bytes(path)
        with stopping_before_publishing(), pytest.raises(SimulatedCrash):
            ReportTable(spark, path).backfill(
                self.run(initial_tables, FIRST, THIRD, hour=2)
            )
        assert len(read_parquet_bytes(path)) > len(committed_files)

        table = ReportTable(spark, path)
        run = self.run(updated_tables, FIRST, THIRD, hour=3)
        assert table.backfill(run) == [day(FIRST), day(THIRD)]
        assert table.backfill(run) == []
        assert self.rides_and_hours(table) == [(2, 3), (1, 1), (2, 3)]
        assert tuple(table.read().columns) == REPORT_COLUMNS
        assert committed_files.items() <= read_parquet_bytes(path).items()

    def test_partial_day_is_reprocessed_by_later_run(self, spark, path, ridden):
        def backfill(tables, run_time):
            run = ReportRun(
                tables, Period.single(day(FIRST)), datetime.fromisoformat(run_time)
            )
            return ReportTable(spark, path).backfill(run)

        partial_day = ridden((FIRST, 1))
        full_day = ridden((FIRST, 1), (f"{FIRST} 20:00", 1))
        assert backfill(partial_day, f"{FIRST} 12:00") == [day(FIRST)]
        assert backfill(full_day, f"{FIRST} 12:00") == []
        assert backfill(full_day, SECOND) == [day(FIRST)]
        assert backfill(partial_day, THIRD) == []
        assert self.rides_and_hours(ReportTable(spark, path)) == [(2, 0)]

    def test_rerun_overwrites_only_target_day_and_is_idempotent(
        self, spark, path, ridden
    ):
        ReportTable(spark, path).backfill(self.run(ridden(), FIRST, THIRD, hour=1))
        rerun = self.run(ridden((FIRST, 1), (SECOND, 1)), SECOND, SECOND, hour=2)
        for _ in range(2):
            ReportTable(spark, path).rerun(rerun)
            assert self.rides_and_hours(ReportTable(spark, path)) == [
                (0, 1),
                (1, 2),
                (0, 1),
            ]


class TestBooks:

    def test_daily_run_rejects_day_closed_in_rollup_snapshot(self, spark, ridden):
        with pytest.raises(ValueError, match="is closed"):
            build_daily_run(
                ridden(),
                EXTRACT_TIME,
                books=RollupSnapshot(EXTRACT_TIME.date(), spark.range(0)),
            )


def test_invalid_rows_are_quarantined_with_all_failed_checks(spark, path, source):
    source_dir = source(
        **make_cities_and_vehicles(1),
        riders=[{"rider_id": 1, "city_id": 0}],
        rides=rides("rider_id start_time duration", (1, FIRST, None), (2, None, -1)),
        trades=make_trades("trade_time city_id remark", (FIRST, 404, "two\nlines")) * 3,
    )
    source_files = read_parquet_bytes(source_dir)
    findings_df = validate_sources(open_tables(spark, source_dir), path, EXTRACT_TIME)

    counts = collect_as_dict(findings_df, "check_name", "failed_rows checked_rows")
    assert (counts["trade_repeated"], counts["rider_unknown_city"]) == ((2, 3), (0, 1))
    assert collect_as_dict(
        spark.read.parquet(f"{path}/rides"), "ride_id", "failed_checks"
    ) == {2: ["ride_undated", "ride_negative", "ride_unknown_rider"]}
    quarantined_rows = spark.read.parquet(f"{path}/trades").collect()
    assert Counter((row.remark, *row.failed_checks) for row in quarantined_rows) == {
        ("two\nlines", "trade_unknown_city"): 1,
        ("two\nlines", "trade_repeated", "trade_unknown_city"): 2,
    }
    assert read_parquet_bytes(source_dir) == source_files


def test_late_batch_updates_stored_rollup_running_totals(spark, path, ridden):
    batches = {
        "prompt": ridden((FIRST, 1), (THIRD, 20)),
        "late": ridden((FIRST, 300), (None, 4000)),
    }
    for name in ("prompt", "late", "prompt", "late"):
        tables = batches[name]
        StoredRideRollup(spark, path).load(
            LoadId(name), tables["rides"], tables["vehicles"]
        )
    assert collect_as_dict(
        StoredRideRollup(spark, path).read(), "day", "rides cost_to_date bonus"
    ) == {
        None: (1, 4000, None),
        day(FIRST): (2, 4301, None),
        day(THIRD): (1, 4321, None),
    }


class TestRideStore:
    @pytest.fixture
    def store(self, spark, path, ridden):
        ride_store = RideStore(spark, path)
        ride_store.seed(ridden(("2023-11-05", 1), ("2023-12-05", 2))["rides"])
        return ride_store

    @pytest.fixture
    def move_to_january(self, spark):
        change = rides(
            "change_id op ride_id start_time ride_amount", (1, "update", 2, FIRST, 5)
        )
        return make_dataframe(spark, "ride_changes", change)

    def test_merge_is_order_independent_and_idempotent(self, spark, path, awkward):
        rides_df, changes_df = read_tables(spark, awkward, "rides", "ride_changes")
        store = RideStore(spark, path)
        store.seed(rides_df)
        for batch_filter in ("change_id > 700", "change_id <= 700"):
            store.merge(changes_df.filter(batch_filter))
        merged_files = read_parquet_bytes(path)
        store.merge(changes_df)
        assert read_parquet_bytes(path) == merged_files
        assert_matches_sql_definition(store.read(), "ride_changes_merge", awkward)

    def test_merge_writes_only_changed_rides(self, spark, path, ridden):
        store = RideStore(spark, path)
        store.seed(
            ridden(*[(1_700_000_000 + 20_000 * n, 1) for n in range(1_000)])["rides"]
        )
        seed_files = read_parquet_bytes(path)
        changes = rides(
            "change_id op ride_id", *[(n, "update", 10 * n) for n in range(1, 101)]
        )
        store.merge(make_dataframe(spark, "ride_changes", changes))
        new_files = [
            str(file) for file in read_parquet_bytes(path).keys() - seed_files.keys()
        ]
        assert spark.read.parquet(*new_files).count() == 100
        assert collect_as_dict(
            store.read().groupBy("changed").count(), "changed", "count"
        ) == {
            False: 900,
            True: 100,
        }

    def test_compaction_preserves_rides_and_tombstones(
        self, spark, store, move_to_january
    ):
        store.merge(
            make_dataframe(
                spark, "ride_changes", [{"change_id": 9, "op": "delete", "ride_id": 2}]
            )
        )
        store.compact()
        store.merge(move_to_january)
        assert len(store.table.parts()) == 1
        assert collect_as_dict(store.read(), "ride_id", "ride_amount") == {1: 1}

    def test_report_can_read_merged_rides(self, store, move_to_january, ridden):
        store.merge(move_to_january)
        run = build_daily_run(
            ridden().replacing(rides=store.read()), datetime.fromisoformat(FIRST)
        )
        assert collect_as_dict(
            build_report_sections(run, sections.RIDES), "city_id", "rides"
        ) == {0: 0, 1: 1}

    def test_failed_merge_leaves_table_unchanged(
        self, spark, path, store, move_to_january
    ):
        with stopping_before_publishing(), pytest.raises(SimulatedCrash):
            store.merge(move_to_january)
        assert collect_as_dict(
            RideStore(spark, path).read(), "ride_id", "ride_amount"
        ) == {1: 1, 2: 2}


def test_heartbeat_upsert_is_order_independent_and_idempotent(spark, path, awkward):
    vehicles_df, heartbeats_df = read_tables(
        spark, awkward, "vehicles", "vehicle_heartbeats"
    )
    for batch_filter in (
        "beat_id BETWEEN 3000 AND 6000",
        "beat_id NOT BETWEEN 3000 AND 6000",
        "true",
    ):
        states = VehicleStates(spark, path)
        states.seed(vehicles_df)
        states.upsert(heartbeats_df.filter(batch_filter))
    assert_matches_sql_definition(states.read(), "vehicle_state_upsert", awkward)


def test_ride_facts_export_partitions_by_day_including_null(tmp_path, ridden):
    exported_df = export_ride_facts(
        ridden((FIRST, 1), (None, 2)), str(tmp_path / "facts")
    )
    assert collect_as_dict(exported_df, "day", "cash_amount") == {
        day(FIRST): 1,
        None: 2,
    }
    assert len(list(tmp_path.glob("facts/day=*"))) == 2


def test_csv_export_has_headers_and_is_sorted_across_files(spark, tmp_path, sample):
    tables = read_tables(spark, sample, "rides", "vehicles")
    exported_df = export_daily_rides(*tables, str(tmp_path / "days"))
    files = sorted(tmp_path.glob("days/*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [int(row["position"]) for row in rows] == list(
        range(1, exported_df.count() + 1)
    )
