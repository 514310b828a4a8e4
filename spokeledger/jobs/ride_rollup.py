"""Incremental batch updates to the daily ride rollup, without rescanning historical rides."""

from pyspark.sql import DataFrame, SparkSession

from spokeledger.plans.rides import (
    with_ride_minutes,
    build_ride_rollup,
    with_running_fares,
)
from spokeledger.storage.merges import add_up, fold_into
from spokeledger.storage.versioned import LoadId, VersionedTable


class StoredRideRollup:
    """Materialized ``plans.rides.build_ride_rollup`` with running totals, one row per day and city."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path)

    def read(self) -> DataFrame:
        """Return the rollup of all batches loaded so far."""
        return with_ride_minutes(self.table.read())

    def load(self, load_id: LoadId, rides: DataFrame, vehicles: DataFrame) -> None:
        """Add a batch of rides idempotently, skipping it if it was already loaded.

        Late-arriving rides are added to their event dates, and later running totals are updated.
        """

        def merge_rollups(rollups: DataFrame) -> DataFrame:
            return with_running_fares(add_up(rollups, ["day", "city_id"]))

        fold_into(
            self.table, build_ride_rollup(rides, vehicles), merge_rollups, load_id
        )
