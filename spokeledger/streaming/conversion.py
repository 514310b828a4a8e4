"""First-day conversion from the sign-up and ride streams, whose events may arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.operators.joins import union_by_name
from spokeledger.plans.riders import get_signups
from spokeledger.plans.rides import filter_reported_rides
from spokeledger.storage.files import cached
from spokeledger.storage.merges import add_into
from spokeledger.storage.versioned import LoadId
from spokeledger.streaming.base import StoredStream
from spokeledger.streaming.history import AppendOnlyTable, ParentChildJoin

_KEY = ["day", "city_id"]


class ConversionStream(StoredStream):
    """Counts sign-ups, first-day riders and first-day rides per day and home city.

    State grows with the number of riders, not rides: each sign-up and each first-day conversion is
    stored once. Rides are buffered, as daily counts, only while the rider's sign-up has not yet
    arrived.
    """

    STREAMED = ("riders", "rides")

    def start(self, riders: DataFrame, rides: DataFrame) -> StreamingQuery:
        """Start the query on the rider and ride streams."""
        valid_rides = filter_reported_rides(rides).filter(
            all_not_null("rider_id", "day")
        )
        events = union_by_name(
            [get_signups(riders), valid_rides.select("rider_id", "day", "ride_amount")]
        )
        return self._start(events, self._store)

    def result(self) -> DataFrame:
        """Return one row per day and city with at least one sign-up."""
        return self._table("totals").read()

    def _store(self, events: DataFrame, load_id: LoadId) -> None:
        signups = events.filter(~all_not_null("day")).select(
            "rider_id", "city_id", "signup_day"
        )
        grouped_rides = events.filter(all_not_null("day")).groupBy("rider_id", "day")
        with (
            cached(signups) as riders,
            cached(
                grouped_rides.agg(*alias_columns(first_day_rides=count("ride_amount")))
            ) as daily_rides,
        ):
            known_riders = self._history("riders")
            pending_rides = self._history("waiting")
            signup_join = ParentChildJoin(
                known_riders, pending_rides, riders, daily_rides
            )
            with cached(
                signup_join.matches().filter("day = signup_day")
            ) as first_day_rides:
                self._book(riders, first_day_rides, load_id)
            signup_join.record(load_id)

    def _book(
        self, riders: DataFrame, first_day_rides: DataFrame, load_id: LoadId
    ) -> None:
        converted = self._history("converted")
        one = lit(1).cast("bigint")
        conversions = first_day_rides.select("rider_id", *_KEY).distinct()
        new_conversions = conversions.join(
            converted.around(conversions), "rider_id", "left_anti"
        )
        signups = riders.filter(all_not_null("signup_day"))
        metrics = [
            signups.select(
                *alias_columns(day="signup_day"),
                "city_id",
                *alias_columns(new_riders=one),
            ),
            new_conversions.select(*_KEY, *alias_columns(first_day_riders=one)),
            first_day_rides.select(*_KEY, "first_day_rides"),
        ]
        counts = union_by_name(metrics).fillna(
            0, ["new_riders", "first_day_riders", "first_day_rides"]
        )
        add_into(self._table("totals"), counts, _KEY, load_id)
        converted.record(new_conversions.select("rider_id"), load_id)

    def _history(self, name: str) -> AppendOnlyTable:
        return AppendOnlyTable(self._table(name), "rider_id")
