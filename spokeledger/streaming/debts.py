"""Daily debt from the streams of rides and their settlement lines, which arrive days later."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from spokeledger import rules
from spokeledger.functions.columns import all_not_null
from spokeledger.operators.joins import union_by_name
from spokeledger.plans.debts import LINE_KEY, get_debt_rides, aggregate_lines_by_day
from spokeledger.storage.files import cached
from spokeledger.storage.merges import add_into
from spokeledger.storage.versioned import LoadId
from spokeledger.streaming.base import StoredStream
from spokeledger.streaming.history import AppendOnlyTable, ParentChildJoin

_KEY = ["day", "city_id"]


class DebtStream(StoredStream):
    """Aggregates matched settlement lines and their debt per day and city.

    Either side may arrive first, with unbounded delay, so debt rides are kept in state. Lines are
    buffered too, unless they match a known debt ride or a non-debt ride in the same batch. Batches
    are pre-aggregated by ride and day; a stream-stream join would hold all of a ride's lines in one
    task.
    """

    STREAMED, FIXED = ("rides", "payment_details"), ("vehicles",)

    def start(
        self, rides: DataFrame, details: DataFrame, vehicles: DataFrame
    ) -> StreamingQuery:
        """Start the query on the ride and payment detail streams. ``vehicles`` is static."""

        def process_batch(batch: DataFrame, load_id: LoadId) -> None:
            debt_rides = get_debt_rides(batch.filter("is_ride"), vehicles)
            non_debt_rides = batch.filter(
                col("is_ride") & ~rules.is_debt_ride().eqNullSafe(True)
            )
            daily_lines = aggregate_lines_by_day(batch.filter("NOT is_ride")).join(
                non_debt_rides, "ride_id", "left_anti"
            )
            with cached(debt_rides) as new_rides, cached(daily_lines) as lines:
                self._book(
                    new_rides,
                    lines.withColumnRenamed("rider_id", "billed_rider_id"),
                    load_id,
                )

        ride_statuses = rides.select(*LINE_KEY, "vehicle_id", "ride_status")
        sources = {True: ride_statuses, False: details.filter(all_not_null("created"))}
        events = union_by_name(
            df.withColumn("is_ride", lit(is_ride)) for is_ride, df in sources.items()
        )
        return self._start(events, process_batch)

    def result(self) -> DataFrame:
        """Return one row per day and city with a matched line. Undated lines are excluded."""
        return self._table("totals").read()

    def _book(self, rides: DataFrame, lines: DataFrame, load_id: LoadId) -> None:
        known_rides, pending_lines = (
            AppendOnlyTable(self._table(name), "ride_id")
            for name in ("rides", "waiting")
        )
        settlement_join = ParentChildJoin(known_rides, pending_lines, rides, lines)
        matched = settlement_join.matches().filter(
            col("rider_id") == col("billed_rider_id")
        )
        add_into(
            self._table("totals"),
            matched.select(*_KEY, "detail_rows", "debt"),
            _KEY,
            load_id,
        )
        settlement_join.record(load_id)
