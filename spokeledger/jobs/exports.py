"""Exports for downstream consumers. Each writes to a new folder and returns the exported rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from spokeledger.functions.columns import alias_columns
from spokeledger.functions.numbers import cast_money, or_zero
from spokeledger.functions.times import (
    timestamp_to_date,
    format_epoch,
    seconds_to_minutes,
)
from spokeledger.operators.joins import join_dimension
from spokeledger.operators.ranks import with_descending_row_number
from spokeledger.plans.cities import get_city_names
from spokeledger.plans.rides import build_ride_rollup, get_rides_with_home_city
from spokeledger.sources.tables import Tables
from spokeledger.storage.files import cached


def build_ride_facts(tables: Tables) -> DataFrame:
    """Return each reported ride with its day, ride and rider cities, cash amount and first-day flag."""
    rides = get_rides_with_home_city(
        tables["rides"], tables["vehicles"], tables["riders"]
    )
    detail_cols = alias_columns(
        started=format_epoch("start_time"),
        city_id="city_id",
        city_name="city_name",
        rider_city_id="rider_city_id",
        cash_amount=cast_money(col("ride_amount") - or_zero("discount")),
        minutes=seconds_to_minutes("duration"),
        first_day=coalesce(
            col("day") == timestamp_to_date("register_date"), lit(False)
        ),
    )
    return join_dimension(rides, get_city_names(tables["cities"]), "city_id").select(
        "ride_id", "day", *detail_cols
    )


def export_ride_facts(tables: Tables, folder: str) -> DataFrame:
    """Write the ride-level facts underlying the report as Parquet, partitioned by day."""
    facts = build_ride_facts(tables)
    facts.hint("rebalance", "day").write.partitionBy("day").parquet(folder)
    return tables.spark.read.schema(facts.schema).parquet(folder).select(*facts.columns)


def export_daily_rides(rides: DataFrame, vehicles: DataFrame, folder: str) -> DataFrame:
    """Write the ride rollup with row numbers as CSV, newest day first. File names follow that order."""
    with cached(
        build_ride_rollup(rides, vehicles).select("day", "city_id", "rides", "cost")
    ) as rollup:
        numbered_rollup = with_descending_row_number(rollup, "day", "city_id").select(
            "position",
            *alias_columns(day_text=col("day").cast("string")),
            "city_id",
            "rides",
            "cost"
        )
        numbered_rollup.orderBy("position").write.csv(folder, header=True)
    return rides.sparkSession.read.schema(numbered_rollup.schema).csv(
        folder, header=True
    )
