"""Fleet counts per city from the heartbeat stream, tracking faults, recoveries and relocations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from spokeledger import rules
from spokeledger.functions.columns import alias_columns
from spokeledger.jobs.vehicle_states import VehicleStates, newest_states
from spokeledger.operators.joins import union_by_name
from spokeledger.period import to_epoch_seconds, utc_run_time
from spokeledger.plans.fleet import is_active
from spokeledger.storage.files import cached
from spokeledger.storage.versioned import LoadId
from spokeledger.streaming.base import StoredStream


def _is_heartbeat_due(now: datetime) -> Column:
    return col("heart_time") <= to_epoch_seconds(now)


class FleetStream(StoredStream):
    """Tracks the latest state of each vehicle as of ``run_time`` (default: the current time).

    A future-dated heartbeat caused by clock skew would mask subsequent ones, so it is buffered in a
    separate table until its timestamp is reached. Reprocessing a batch is idempotent.
    """

    STREAMED = ("vehicle_heartbeats",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        run_time: datetime | None = None,
    ) -> None:
        super().__init__(spark, folder, interval)
        self.run_time = run_time

    def start(self, heartbeats: DataFrame) -> StreamingQuery:
        """Start the query on the heartbeat stream."""
        return self._start(heartbeats, self._store)

    def result(self) -> DataFrame:
        """Return the known, usable and reported active vehicle counts per city."""
        now = utc_run_time(self.run_time)
        states = self._states().read()
        all_states = union_by_name(
            [states, *[df.filter(_is_heartbeat_due(now)) for df in self._pending()]]
        )
        return (
            newest_states(all_states)
            .groupBy("city_id")
            .agg(
                *alias_columns(
                    known_vehicles=count("*"), usable_vehicles=count_if(is_active(now))
                )
            )
            .withColumn("active_vehicles", rules.reported_fleet_size("usable_vehicles"))
        )

    def _store(self, batch: DataFrame, _: LoadId) -> None:
        is_due = _is_heartbeat_due(utc_run_time(self.run_time))
        with cached(union_by_name([batch, *self._pending()])) as heartbeats:
            self._states().upsert(heartbeats.filter(is_due))
            self._table("pending").overwrite(heartbeats.filter(~is_due).distinct())

    def _pending(self) -> list[DataFrame]:
        table = self._table("pending")
        return [table.read()] if table.exists() else []

    def _states(self) -> VehicleStates:
        return VehicleStates(self.spark, f"{self.folder}/states")
