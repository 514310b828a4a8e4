"""Incremental updates to the daily ride rollup from CDC inserts, updates and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from spokeledger import rules
from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.functions.numbers import money_total
from spokeledger.operators.joins import union_by_name, prune_by_key_blocks
from spokeledger.plans.rides import get_city_rides
from spokeledger.plans.versions import (
    get_superseding_versions,
    get_latest_changes,
    as_initial_versions,
)
from spokeledger.storage.files import cached
from spokeledger.storage.merges import add_up, fold_into
from spokeledger.storage.versioned import LoadId
from spokeledger.streaming.base import StoredStream
from spokeledger.streaming.history import AppendOnlyTable

_KEY = ["day", "city_id"]


def _compute_rollup_deltas(
    versions: DataFrame, vehicles: DataFrame, sign: int
) -> DataFrame:
    """Compute the deltas per day and city that add (``sign`` 1) or retract (-1) ride versions."""
    measures = alias_columns(
        rides=sign * count("ride_amount"),
        cost=money_total(sign * col("ride_amount")),
        debt_rides=sign * count_if(rules.is_debt_ride()),
        ride_rows=sign * count("*"),
    )
    valid_versions = versions.filter(~col("deleted") & all_not_null("start_time"))
    return get_city_rides(valid_versions, vehicles).groupBy(*_KEY).agg(*measures)


def _merge_rollup_deltas(rollups: DataFrame) -> DataFrame:
    return add_up(rollups, _KEY).filter(col("ride_rows") > 0)


class RideCorrectionsStream(StoredStream):
    """Aggregates rides, fares and debt rides per day and city.

    Each change retracts the ride's previous version from the rollup and adds the new one. The rides
    table is never copied: the previous version is either an earlier change or the original row.
    """

    STREAMED, FIXED = ("ride_changes",), ("rides", "vehicles")

    def start(
        self, changes: DataFrame, rides: DataFrame, vehicles: DataFrame
    ) -> StreamingQuery:
        """Start the CDC query. ``rides`` and ``vehicles`` must not change across restarts."""
        initial_versions = as_initial_versions(rides)
        totals = self._table("totals")
        if not totals.exists():
            totals.overwrite(_compute_rollup_deltas(initial_versions, vehicles, 1))

        def process_batch(batch: DataFrame, load_id: LoadId) -> None:
            history = AppendOnlyTable(self._table("changes"), "ride_id")
            with cached(get_latest_changes(batch)) as incoming:
                pruned_versions = prune_by_key_blocks(
                    initial_versions, incoming, "ride_id"
                )
                existing = [pruned_versions, history.around(incoming)]
                with cached(
                    get_superseding_versions(incoming, union_by_name(existing))
                ) as updates:
                    self._book(updates, vehicles, load_id)
                history.record(incoming, load_id)

        return self._start(changes, process_batch)

    def result(self) -> DataFrame:
        """Return one row per day and city with at least one remaining ride."""
        return self._table("totals").read().drop("ride_rows")

    def _book(self, updates: DataFrame, vehicles: DataFrame, load_id: LoadId) -> None:
        additions = _compute_rollup_deltas(updates, vehicles, 1)
        retractions = _compute_rollup_deltas(updates.select("former.*"), vehicles, -1)
        fold_into(
            self._table("totals"),
            union_by_name([additions, retractions]),
            _merge_rollup_deltas,
            load_id,
        )
