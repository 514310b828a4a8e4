"""A stored copy of rides, maintained from a CDC feed of inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.operators.joins import prune_by_key_blocks
from spokeledger.plans.versions import (
    get_superseding_versions,
    get_latest_changes,
    get_latest_versions,
    as_initial_versions,
)
from spokeledger.sources.schemas import RIDE_COLUMNS
from spokeledger.storage.files import cached
from spokeledger.storage.versioned import VersionedTable


class RideStore:
    """Merge-on-read table: a base part with one version per ride, plus a delta part per merge.

    Deleted rides are kept as tombstones, so a late-arriving older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path)

    def read(self) -> DataFrame:
        """Return the non-deleted rides. ``changed`` flags rows whose values come from the feed."""
        active_rides = self._in_force().filter(~col("deleted"))
        return active_rides.select(
            *RIDE_COLUMNS, *alias_columns(changed=all_not_null("change_id"))
        )

    def seed(self, rides: DataFrame) -> None:
        """Initialize the store from the ``rides`` table, unless the store already exists."""
        if not self.table.exists():
            self.table.overwrite(as_initial_versions(rides))

    def merge(self, changes: DataFrame) -> None:
        """Apply changes idempotently, regardless of arrival order.

        Only new changes are written. They are identified by reading two columns of the store,
        pruned to the ID blocks that the changes reference.
        """
        versions = self.table.read().select("ride_id", "change_id")
        pruned_versions = prune_by_key_blocks(versions, changes, "ride_id")
        with cached(
            get_superseding_versions(get_latest_changes(changes), pruned_versions).drop(
                "former"
            )
        ) as new_versions:
            if not new_versions.isEmpty():
                self.table.append(new_versions.hint("rebalance"))

    def compact(self) -> None:
        """Rewrite the table as a single part. Run this before the deltas become too large to
        broadcast, after which every read shuffles the whole table."""
        if len(self.table.parts()) > 1:
            self.table.overwrite(self._in_force().orderBy("ride_id"))

    def _in_force(self) -> DataFrame:
        base_part, *delta_parts = self.table.parts() or [None]
        deltas = self.table.read(delta_parts)
        unchanged_rides = self.table.read([base_part]).join(
            deltas, "ride_id", "left_anti"
        )
        return unchanged_rides.unionByName(get_latest_versions(deltas))
