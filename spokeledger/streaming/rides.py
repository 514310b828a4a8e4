"""Ride metrics from the stream of new rides.

The metrics are additive, so the output table is the only state: each micro-batch is aggregated
independently and added to the stored totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.functions.numbers import money_sum
from spokeledger.functions.times import SECONDS_PER_HOUR, truncate_to_month
from spokeledger.plans.rides import get_city_rides, with_ride_minutes, build_ride_rollup
from spokeledger.storage.merges import add_into, add_up
from spokeledger.storage.versioned import LoadId
from spokeledger.streaming.base import StoredStream

SLOT_SECONDS = 900

_FARE_COLUMNS = ("vehicle_id", "start_time", "ride_status", "ride_amount")


class DailyRidesStream(StoredStream):
    """Aggregates rides, fares, bonuses and minutes per day and city."""

    STREAMED, FIXED = ("rides",), ("vehicles",)

    def start(self, rides: DataFrame, vehicles: DataFrame) -> StreamingQuery:
        """Start the streaming query on ``rides``. ``vehicles`` is a static table."""

        def write_batch(batch: DataFrame, load_id: LoadId) -> None:
            rollup = build_ride_rollup(batch, vehicles).withColumn(
                "month", truncate_to_month("day")
            )
            add_into(
                self._table("days", "month"),
                rollup,
                ["month", "day", "city_id"],
                load_id,
            )

        return self._start(
            rides.select(*_FARE_COLUMNS, "discount", "duration"), write_batch
        )

    def result(self) -> DataFrame:
        """Return one row per day and city with at least one ride."""
        return with_ride_minutes(self._table("days").read().drop("month"))


class RideRateStream(StoredStream):
    """Aggregates rides and fares per city over sliding event-time windows.

    Each ride is counted once, in its 15-minute slot. Slots are summed into windows at read time,
    so the caller can choose the window duration.
    """

    STREAMED, FIXED = ("rides",), ("vehicles",)

    def start(self, rides: DataFrame, vehicles: DataFrame) -> StreamingQuery:
        """Start the streaming query on ``rides``. ``vehicles`` is a static table."""

        def write_batch(batch: DataFrame, load_id: LoadId) -> None:
            slot_start = col("start_time") - pmod("start_time", lit(SLOT_SECONDS))
            slots = (
                get_city_rides(
                    batch.filter(all_not_null("start_time", "ride_amount")), vehicles
                )
                .groupBy(
                    *alias_columns(
                        month=truncate_to_month("day"), slot_start=slot_start
                    ),
                    "city_id",
                )
                .agg(*alias_columns(rides=count("*"), cost=money_sum("ride_amount")))
            )
            add_into(
                self._table("slots", "month"),
                slots,
                ["month", "slot_start", "city_id"],
                load_id,
            )

        return self._start(rides.select(*_FARE_COLUMNS), write_batch)

    def result(self, window_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
        """Return one row per city and non-empty window. Windows slide by ``SLOT_SECONDS``."""
        if window_seconds <= 0 or window_seconds % SLOT_SECONDS:
            raise ValueError(
                f"a window lasts a whole number of {SLOT_SECONDS}-second slots"
            )
        lookbacks = range(0, window_seconds, SLOT_SECONDS)
        window_starts = array(*[col("slot_start") - seconds for seconds in lookbacks])
        slots = self._table("slots").read()
        windows = slots.select(
            *alias_columns(window_start=explode(window_starts)),
            "city_id",
            "rides",
            "cost",
        )
        return add_up(windows, ["window_start", "city_id"])
