"""Tests for the models: holdout accuracy, target leakage, and edge-case or sparse input."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from spokeledger.definitions import build_standalone_sql
from spokeledger.models import queries
from spokeledger.models.debt_risk import score_debt_risk
from spokeledger.models.demand import forecast_rides
from spokeledger.models.logistic import fit_logistic_regression
from spokeledger.models.returning import score_retention
from spokeledger.period import Period
from spokeledger.plans.riders import join_rides_to_signups
from spokeledger.sources.tables import read_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    epoch,
    collect_as_dict,
    rides,
    run_sql,
    make_cities_and_vehicles,
    session_settings,
)

SCORED_SIGNUPS = Period(date(2024, 2, 1), date(2024, 3, 2))
HORIZON = Period(date(2024, 3, 18), date(2024, 3, 31))

DEBT_OUTCOMES_SQL = """
    SELECT ride_id, ride_status = 2 AS is_debt, CAST(coalesce(ride_amount, 0) AS DOUBLE) AS fare,
           day >= DATE '2024-03-01' AS scored
    FROM city_rides WHERE day IS NOT NULL
"""
RETURN_OUTCOMES_SQL = """
    SELECT rider_id, count(*) FILTER (r.day = s.day) AS first_day_rides,
           count(*) FILTER (r.day - s.day BETWEEN 1 AND 28) > 0 AS returned,
           s.day >= DATE '2024-02-01' AS scored
    FROM signups s LEFT JOIN city_rides r USING (rider_id)
    WHERE s.day <= DATE '2024-03-02' GROUP BY rider_id, s.day
"""

# Per model: reference SQL for its observed columns, and a predicate every prediction must satisfy.
OBSERVED = {
    "debt_risk_model": (
        f"SELECT ride_id, is_debt FROM ({DEBT_OUTCOMES_SQL}) WHERE scored",
        "risk BETWEEN 0 AND 1",
    ),
    "new_rider_return_model": (
        f"SELECT rider_id, first_day_rides, returned FROM ({RETURN_OUTCOMES_SQL}) WHERE scored",
        "probability BETWEEN 0 AND 1",
    ),
    "rider_segments": (
        """SELECT rider_id, count(*) AS rides, count(DISTINCT day) AS ride_days,
                  CAST(DATE '2024-03-31' - max(day) AS INTEGER) AS idle_days
           FROM city_rides WHERE rider_id IS NOT NULL AND day <= DATE '2024-03-31' GROUP BY 1""",
        "segment BETWEEN 1 AND 5",
    ),
    "ride_demand_forecast": (
        """SELECT d.day, d.city_id, count(ride_amount) FILTER (r.day = d.day) AS actual,
                  count(ride_amount) FILTER (r.day < DATE '2024-03-18') / 4 AS baseline
           FROM report_days d LEFT JOIN city_rides r ON r.city_id = d.city_id
            AND r.day >= DATE '2024-02-19' AND isodow(r.day) = isodow(d.day)
           WHERE d.day >= DATE '2024-03-18' GROUP BY 1, 2""",
        "forecast BETWEEN 0 AND 1e9",
    ),
}


def query_outcomes(sql, source_dir):
    return run_sql(build_standalone_sql(sql), source_dir).to_pandas()


def area_under_curve(labels, scores):
    """Return ROC AUC: the probability that a positive outscores a negative; ties count half."""
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def brier_score(labels, probabilities):
    return ((labels - probabilities) ** 2).mean()


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("name", OBSERVED)
def test_every_row_has_valid_prediction_and_exact_observed_values(
    spark, request, name, tables
):
    source_dir, (sql, predicate) = request.getfixturevalue(tables), OBSERVED[name]
    expected = run_sql(build_standalone_sql(sql), source_dir)
    with session_settings(spark, LARGE_DATA_SETTINGS):
        result_df = getattr(queries, name)(spark, source_dir)
        assert_same_rows(result_df.select(*expected.column_names), expected)
        assert result_df.where(predicate).count() == expected.num_rows


class TestLogisticRegression:
    def test_recovers_known_probabilities(self, spark):
        train_df = spark.range(40_000).selectExpr("id % 4 AS x", "rand(1) AS luck")
        train_df = train_df.withColumn("hit", expr("luck < 1 / (1 + exp(2 - x))"))
        prediction = fit_logistic_regression(train_df, "hit", [col("x")])
        actual = collect_as_dict(
            train_df.select("x", prediction.alias("p")).distinct(), "x", "p"
        )
        assert actual == pytest.approx(
            {x: 1 / (1 + np.exp(2 - x)) for x in range(4)}, abs=0.01
        )

    @pytest.mark.parametrize(
        ("size", "label", "rate"),
        [(0, "true", 0.5), (8, "true", 0.9), (8, "false", 0.1), (8, "id < 2", 0.25)],
    )
    def test_falls_back_to_base_rate_on_degenerate_input(
        self, spark, size, label, rate
    ):
        train_df = spark.range(size).withColumn("hit", expr(label))
        prediction = fit_logistic_regression(train_df, "hit", [lit(1.0)])
        assert spark.range(1).select(prediction).first()[0] == pytest.approx(rate)


class TestDebtRisk:
    def test_outperforms_fare_and_base_rate_baselines(self, spark, sample):
        outcomes = query_outcomes(DEBT_OUTCOMES_SQL, sample)
        scored = queries.debt_risk_model(spark, sample).toPandas().merge(outcomes)
        labels = scored.is_debt
        base_rate = outcomes[~outcomes.scored].is_debt.mean()
        assert len(scored) >= 5000
        assert (
            area_under_curve(labels, scored.risk)
            > area_under_curve(labels, scored.fare) + 0.05
        )
        assert brier_score(labels, scored.risk) < brier_score(labels, base_rate)

    def test_no_target_leakage_from_scored_rides(self, spark, sample):
        (rides_df,) = read_tables(spark, sample, "rides")
        is_scored = (col("start_time") >= epoch("2024-03-01")) & (
            col("ride_status") != 5
        )
        relabeled_df = rides_df.withColumn(
            "ride_status", when(is_scored, 2).otherwise(rides_df.ride_status)
        )
        scored_dfs = [
            score_debt_risk(df, datetime(2024, 3, 1)) for df in (rides_df, relabeled_df)
        ]
        assert_same_rows(*[df.drop("is_debt") for df in scored_dfs])


class TestReturningRiders:
    def test_auc_is_comparable_to_first_day_rides_and_brier_beats_base_rate(
        self, spark, sample
    ):
        outcomes = query_outcomes(RETURN_OUTCOMES_SQL, sample)
        scored = queries.new_rider_return_model(spark, sample).toPandas()
        labels = scored.returned
        base_rate = outcomes[~outcomes.scored].returned.mean()
        baseline_auc = area_under_curve(labels, scored.first_day_rides)
        assert len(scored) >= 400
        assert area_under_curve(labels, scored.probability) >= baseline_auc - 0.05
        assert brier_score(labels, scored.probability) < brier_score(labels, base_rate)

    def test_no_target_leakage_from_later_rides_of_scored_riders(self, spark, sample):
        riders_df, rides_df = read_tables(spark, sample, "riders", "rides")
        no_returns_df = join_rides_to_signups(rides_df, riders_df).where(
            "lag = 0 OR signup_day < '2024-02-01'"
        )
        scored_dfs = [
            score_retention(riders_df, df.select(*rides_df.columns), SCORED_SIGNUPS)
            for df in (rides_df, no_returns_df)
        ]
        assert_same_rows(*[df.drop("returned") for df in scored_dfs])


class TestSegments:
    def test_clusters_converge_with_lower_inertia_than_ride_count_quintiles(
        self, spark, sample
    ):
        riders = (
            queries.rider_segments(spark, sample)
            .orderBy("rides", "rider_id")
            .toPandas()
        )
        log_features = np.log1p(
            riders[["rides", "ride_days", "idle_days"]].astype(float)
        )
        points = (log_features - log_features.mean()) / log_features.std(ddof=0)

        def compute_inertia(labels):
            return (
                ((points - points.groupby(labels).transform("mean")) ** 2)
                .to_numpy()
                .sum()
            )

        centroids = points.groupby(riders.segment).mean()
        distances = pd.DataFrame(
            {n: ((points - c) ** 2).sum(axis=1) for n, c in centroids.iterrows()}
        )
        assert list(centroids.index) == [1, 2, 3, 4, 5]
        assert centroids.rides.is_monotonic_increasing
        assert (distances.idxmin(axis=1) == riders.segment).mean() >= 0.98
        assert compute_inertia(riders.segment) < compute_inertia(
            riders.index * 5 // len(riders)
        )

    @pytest.mark.parametrize("habits", [1, 3, 5])
    def test_up_to_five_distinct_feature_vectors_get_separate_segments(
        self, spark, source, habits
    ):
        ride_counts = dict.fromkeys(range(100, 300), 1) | {
            n: n for n in range(1, habits + 1)
        }
        ride_rows = [
            (rider, "2024-03-01") for rider, n in ride_counts.items() for _ in range(n)
        ]
        source_dir = source(rides=rides("rider_id start_time", *ride_rows))
        segments_df = queries.rider_segments(spark, source_dir)
        assert collect_as_dict(segments_df, "rider_id", "segment") == ride_counts


class TestDemandForecast:
    def test_has_lower_absolute_error_than_recent_weeks_baseline(self, spark, sample):
        daily = queries.ride_demand_forecast(spark, sample).toPandas()
        assert (daily.forecast - daily.actual).abs().sum() < (
            daily.baseline - daily.actual
        ).abs().sum()

    def test_no_target_leakage_from_forecast_horizon(self, spark, sample):
        rides_df, *dimension_dfs = read_tables(
            spark, sample, "rides", "vehicles", "cities"
        )
        history_df = rides_df.where(rides_df.start_time < HORIZON.start_epoch)
        forecast_dfs = [
            forecast_rides(df, *dimension_dfs, HORIZON) for df in (rides_df, history_df)
        ]
        assert_same_rows(*[df.drop("actual") for df in forecast_dfs])

    def test_trains_on_full_ride_history(self, spark, source):
        recent_starts = [[str(day)] for day in HORIZON.reaching_back(56).days()]
        older_starts = [
            [str(day)] for day in HORIZON.reaching_back(84).days()[:28]
        ] * 100

        def forecast_first_day(*extra_starts):
            source_dir = source(
                **make_cities_and_vehicles(1),
                rides=rides("start_time", *recent_starts * 10, *extra_starts),
            )
            forecast_df = queries.ride_demand_forecast(spark, source_dir)
            return collect_as_dict(forecast_df, "day city_id", "forecast")[
                HORIZON.first, 1
            ]

        assert (
            forecast_first_day()
            == forecast_first_day([0], [-(2**63)])
            == 10
            != forecast_first_day(*older_starts)
        )

    def test_reproduces_weekly_seasonality_despite_outage(self, spark, source):
        days = set(HORIZON.reaching_back(70).days()) - {
            HORIZON.first - timedelta(days=3)
        }
        ride_rows = [[str(day)] for day in days for _ in range(10 * day.isoweekday())]
        source_dir = source(
            **make_cities_and_vehicles(1, 2), rides=rides("start_time", *ride_rows)
        )
        forecasts = queries.ride_demand_forecast(spark, source_dir).collect()
        assert [row.forecast for row in forecasts] == [row.actual for row in forecasts]


def test_fare_regression_requires_distinct_durations(spark, source):
    metered = [(1, 600, 3), (1, 1200, 5), (1, 1800, 7), (1, 7201, 99), (1, 60, 0)]
    same_duration = [(2, 61, 1), (2, 61, 2)]
    flat_fare = [(3, 60, 4.1), (3, 70, 4.1)]
    ride_rows = rides(
        "vehicle_id duration ride_amount", *metered, *same_duration, *flat_fare
    )
    fit_df = queries.fare_fit_by_city(
        spark, source(**make_cities_and_vehicles(1, 2, 3), rides=ride_rows)
    )
    assert collect_as_dict(fit_df, "city_id", "base_fare per_minute r_squared") == {
        1: pytest.approx((1, 0.2, 1)),
        2: (None, None, None),
        3: pytest.approx((4.1, 0, None)),
    }
