"""Predict new rider retention using only sign-up day activity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, log1p

from spokeledger import rules
from spokeledger.functions.columns import alias_columns
from spokeledger.functions.times import timestamp_to_date
from spokeledger.models.logistic import fit_logistic_regression
from spokeledger.period import Period
from spokeledger.plans.riders import join_rides_to_signups
from spokeledger.plans.rides import filter_started_by, filter_started_in

RETURN_DAYS = 28


def _build_return_examples(riders: DataFrame, rides: DataFrame) -> DataFrame:
    """Build one row per rider with first-day features and the ``returned`` label."""
    on_first_day = col("lag") == 0
    agg_exprs = alias_columns(
        first_day_rides=count_if(on_first_day),
        began_in_debt=bool_or(on_first_day & rules.is_debt_ride()),
        returned=bool_or(~on_first_day),
    )
    early_rides = join_rides_to_signups(rides, riders).filter(
        col("lag").between(0, RETURN_DAYS)
    )
    rider_activity = early_rides.groupBy("rider_id").agg(*agg_exprs)
    return (
        riders.select("rider_id")
        .join(rider_activity, "rider_id", "left")
        .fillna(0)
        .fillna(False)
    )


def _build_features() -> list[Column]:
    return [log1p("first_day_rides"), col("began_in_debt").cast("double")]


def score_retention(
    riders: DataFrame, rides: DataFrame, signup_period: Period
) -> DataFrame:
    """Train on earlier sign-ups and predict the return ``probability`` for the period's cohort.

    ``returned`` is the cohort's actual outcome, included for evaluation and never used in training.
    """
    return_window = timedelta(days=RETURN_DAYS)
    training_riders = riders.filter(
        timestamp_to_date("register_date") < signup_period.first
    )
    training_df = _build_return_examples(
        training_riders, filter_started_by(rides, signup_period.first + return_window)
    )
    probability = fit_logistic_regression(training_df, "returned", _build_features())

    cohort_riders = riders.filter(signup_period.covers("register_date"))
    cohort_rides = filter_started_in(
        rides, Period(signup_period.first, signup_period.last + return_window)
    )
    return _build_return_examples(cohort_riders, cohort_rides).select(
        "rider_id", "first_day_rides", "returned", probability.alias("probability")
    )
