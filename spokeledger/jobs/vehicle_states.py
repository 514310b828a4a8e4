"""Maintain the table of current vehicle states by upserting heartbeats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokeledger.functions.columns import all_not_null
from spokeledger.operators.latest import get_latest_per_key
from spokeledger.sources.schemas import VEHICLE_COLUMNS
from spokeledger.storage.merges import fold_into
from spokeledger.storage.versioned import VersionedTable


def newest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per vehicle. Ties prefer a seed row, then the highest ``beat_id``."""
    order_by = ["heart_time", col("beat_id").isNull(), "beat_id"]
    return get_latest_per_key(states, ["vehicle_id"], order_by)


class VehicleStates:
    """A table with one row per vehicle: its latest state and the source ``beat_id``, if any."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path)

    def read(self) -> DataFrame:
        """Return the current states, which can be used in place of the ``vehicles`` table."""
        return self.table.read()

    def seed(self, vehicles: DataFrame) -> None:
        """Initialize the state table from ``vehicles`` if it does not already exist."""
        if not self.table.exists():
            seed_df = vehicles.select(
                *VEHICLE_COLUMNS, lit(None).cast("bigint").alias("beat_id")
            )
            self.table.overwrite(seed_df)

    def upsert(self, heartbeats: DataFrame) -> None:
        """Upsert heartbeats idempotently, in any order. Rows with a null ``heart_time`` are ignored."""
        valid_df = heartbeats.filter(all_not_null("heart_time")).select(
            *VEHICLE_COLUMNS, "beat_id"
        )
        fold_into(self.table, valid_df, newest_states)
