"""Named queries that run the models on a folder of source tables.

Predictive models are scored on the latest data whose outcome is known at ``run_time``.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spokeledger.models.debt_risk import score_debt_risk
from spokeledger.models.demand import HORIZON_DAYS, forecast_rides
from spokeledger.models.fares import fit_tariffs
from spokeledger.models.returning import RETURN_DAYS, score_retention
from spokeledger.models.segments import segment_riders
from spokeledger.period import EXTRACT_TIME, Period
from spokeledger.sources.tables import read_tables


def fare_fit_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each city's effective base fare and price per minute."""
    return fit_tariffs(*read_tables(spark, folder, "rides", "vehicles"))


def ride_demand_forecast(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Forecast each city's daily rides for the last two weeks from the preceding weeks.

    To forecast future dates, pass a ``run_time`` two weeks ahead.
    """
    horizon = Period.ending(run_time.date(), HORIZON_DAYS)
    return forecast_rides(
        *read_tables(spark, folder, "rides", "vehicles", "cities"), horizon
    )


def debt_risk_model(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Predict the probability that each ride since the start of the month ends in debt."""
    month_start = datetime(run_time.year, run_time.month, 1)
    return score_debt_risk(*read_tables(spark, folder, "rides"), month_start)


def new_rider_return_model(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Predict four-week retention for the latest month of sign-ups with a known outcome."""
    signup_period = Period.ending(
        run_time.date() - timedelta(days=RETURN_DAYS + 1), days=31
    )
    return score_retention(
        *read_tables(spark, folder, "riders", "rides"), signup_period
    )


def rider_segments(
    spark: SparkSession, folder: str, run_time: datetime = EXTRACT_TIME
) -> DataFrame:
    """Assign each rider to one of five segments by ride volume, frequency and recency."""
    return segment_riders(*read_tables(spark, folder, "rides"), run_time.date())
