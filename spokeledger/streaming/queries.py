"""Named streaming queries over a folder of Parquet tables.

Each query reads its tables as file streams, writes to a new path in the cluster's shared folder, and
returns the stored result once all available input has been processed.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokeledger.period import EXTRACT_TIME
from spokeledger.sources.tables import ParquetTables
from spokeledger.storage.files import new_shared_path
from spokeledger.streaming.base import StoredStream
from spokeledger.streaming.conversion import ConversionStream
from spokeledger.streaming.corrections import RideCorrectionsStream
from spokeledger.streaming.debts import DebtStream
from spokeledger.streaming.fleet import FleetStream
from spokeledger.streaming.gateways import GatewayTotalsStream
from spokeledger.streaming.rides import DailyRidesStream, RideRateStream


def _run_stream(stream: StoredStream, folder: str) -> DataFrame:
    stream.follow(ParquetTables(stream.spark, folder)).awaitTermination()
    return stream.result()


def stream_rides_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate ride metrics per day and city."""
    return _run_stream(
        DailyRidesStream(spark, new_shared_path(spark, "daily-rides")), folder
    )


def stream_ride_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rides and fares per city over one-hour windows that slide every 15 minutes."""
    return _run_stream(
        RideRateStream(spark, new_shared_path(spark, "ride-rate")), folder
    )


def stream_gateway_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gateway payment totals and their running net from deduplicated trades."""
    return _run_stream(
        GatewayTotalsStream(spark, new_shared_path(spark, "gateway-totals")), folder
    )


def stream_active_vehicles(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count known, usable and active vehicles per city from heartbeats."""
    return _run_stream(
        FleetStream(spark, new_shared_path(spark, "fleet"), run_time=run_time), folder
    )


def stream_same_day_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute same-day conversion per day and home city from sign-ups and rides in any order."""
    return _run_stream(
        ConversionStream(spark, new_shared_path(spark, "conversion")), folder
    )


def stream_debts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute debt per day and city from rides and settlement lines in any order."""
    return _run_stream(DebtStream(spark, new_shared_path(spark, "debts")), folder)


def stream_ride_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily ride rollup with corrections from the change stream applied."""
    return _run_stream(
        RideCorrectionsStream(spark, new_shared_path(spark, "corrections")), folder
    )
