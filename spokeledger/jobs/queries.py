"""Batch jobs exposed as named queries over a folder of source tables.

Each job writes to a new path in the cluster's shared folder, and the query returns its output.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from spokeledger.jobs.exports import export_daily_rides, export_ride_facts
from spokeledger.jobs.ride_store import RideStore
from spokeledger.jobs.validation import validate_sources
from spokeledger.jobs.vehicle_states import VehicleStates
from spokeledger.period import EXTRACT_TIME
from spokeledger.plans.report import build_city_report
from spokeledger.plans.runs import build_daily_run
from spokeledger.sources.tables import open_tables, read_tables
from spokeledger.storage.files import new_shared_path


def source_validation(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count the source rows that fail each check, and quarantine them."""
    tables = open_tables(spark, folder).verified()
    return validate_sources(tables, new_shared_path(spark, "quarantine"), run_time)


def ride_changes_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed into a stored copy of rides and return the result."""
    rides, changes = read_tables(spark, folder, "rides", "ride_changes")
    store = RideStore(spark, new_shared_path(spark, "rides"))
    store.seed(rides)
    store.merge(changes)
    return store.read()


def vehicle_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the heartbeat feed into a stored copy of vehicles and return the result."""
    vehicles, heartbeats = read_tables(spark, folder, "vehicles", "vehicle_heartbeats")
    states = VehicleStates(spark, new_shared_path(spark, "vehicles"))
    states.seed(vehicles)
    states.upsert(heartbeats)
    return states.read()


def ride_facts_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return reported rides with their cities and first-day flag, partitioned by day."""
    return export_ride_facts(
        open_tables(spark, folder), new_shared_path(spark, "ride-facts")
    )


def rides_daily_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Export the daily ride rollup to CSV, newest day first, and return the exported rows."""
    rides, vehicles = read_tables(spark, folder, "rides", "vehicles")
    return export_daily_rides(rides, vehicles, new_shared_path(spark, "daily-rides"))
