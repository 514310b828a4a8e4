"""Predict which rides will end in debt from the fare, start hour and rider's payment history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, log1p, when

from spokeledger import rules
from spokeledger.functions.numbers import or_zero
from spokeledger.functions.times import epoch_to_hour, seconds_to_minutes
from spokeledger.models.logistic import fit_logistic_regression
from spokeledger.operators.joins import join_dimension
from spokeledger.operators.sizes import is_broadcastable
from spokeledger.operators.skew import (
    find_hot_keys_from_counts,
    attach_hot_key_metadata,
)
from spokeledger.period import to_epoch_seconds
from spokeledger.plans.rides import filter_reported_rides
from spokeledger.storage.files import materialize

# Pseudocounts that smooth each rider's history so that a single ride cannot dominate it.
PRIOR_DEBTS = 1
PRIOR_SETTLED = 10

DAYTIME_HOURS = (5, 21)


def _build_features() -> list[Column]:
    is_fare_missing = col("ride_amount").isNull()
    return [
        or_zero(log1p(F.abs("ride_amount"))),
        is_fare_missing.cast("double"),
        # Use ride duration as a proxy when the fare is missing.
        or_zero(when(is_fare_missing, log1p(F.abs(seconds_to_minutes("duration"))))),
        (~epoch_to_hour("start_time").between(*DAYTIME_HOURS)).cast("double"),
        log((or_zero("debts") + PRIOR_DEBTS) / (or_zero("settled") + PRIOR_SETTLED)),
    ]


def score_debt_risk(rides: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on rides that started before ``cutoff`` and predict ``risk`` for the remaining rides.

    A scored ride's ``is_debt`` is its true label. It is for evaluation only, never a model input.
    """
    labelled = filter_reported_rides(rides).withColumn("is_debt", rules.is_debt_ride())
    is_train = col("start_time") < to_epoch_seconds(cutoff)
    is_debt = col("is_debt")
    conditions = {"debts": is_debt, "settled": ~is_debt}
    by_rider = labelled.filter(is_train).groupBy("rider_id")
    rider_history = materialize(
        by_rider.agg(*[count_if(cond).alias(name) for name, cond in conditions.items()])
    )
    if not is_broadcastable(rider_history):
        ride_counts = rider_history.withColumn("count", col("debts") + col("settled"))
        labelled = attach_hot_key_metadata(
            labelled, "rider_id", find_hot_keys_from_counts(ride_counts, "rider_id")
        )
    train_rides = labelled.filter(is_train)
    test_rides = labelled.filter(~is_train)

    # Exclude each ride from its own rider's history (leave-one-out) to prevent target leakage.
    examples = join_dimension(train_rides, rider_history, "rider_id").withColumns(
        {name: col(name) - cond.cast("int") for name, cond in conditions.items()}
    )
    risk = fit_logistic_regression(examples, "is_debt", _build_features())
    return join_dimension(test_rides, rider_history, "rider_id").select(
        "ride_id", "is_debt", risk.alias("risk")
    )
