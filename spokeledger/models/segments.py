"""Rider segmentation by ride volume, frequency and recency."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
)

from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.models.points import weighted_points
from spokeledger.operators.activity import aggregate_activity
from spokeledger.plans.rides import filter_reported_rides, filter_started_by
from spokeledger.storage.files import materialize

RIDER_FEATURES = ("rides", "ride_days", "idle_days")

# K-means can produce an empty cluster, in which case it is retried with the next seed.
_SEEDS = range(1, 11)
_MAX_ITERATIONS = 200
# In standard deviations: the fit has converged when no centroid moves further than this.
_CONVERGENCE_TOLERANCE = 1e-3

Point = Sequence[float]


def compute_rider_features(rides: DataFrame, as_of_date: date) -> DataFrame:
    """Compute ``RIDER_FEATURES`` as of a date: ride count, active days, days since last ride."""
    valid_rides = filter_reported_rides(filter_started_by(rides, as_of_date)).filter(
        all_not_null("rider_id")
    )
    day_features = alias_columns(
        ride_days="active_days", idle_days=datediff(lit(as_of_date), "last_day")
    )
    totals = aggregate_activity(valid_rides, "rider_id", rides=count("*"))
    return totals.select("rider_id", "rides", *day_features)


def segment_riders(
    rides: DataFrame, as_of_date: date, num_segments: int = 5
) -> DataFrame:
    """Return rider features with a k-means ``segment``, numbered from 1 by ascending ride volume.

    Riders with identical features are collapsed into one weighted point before fitting.
    """
    features_df = materialize(compute_rider_features(rides, as_of_date))
    scaled_features = _standardize_features(features_df)
    with weighted_points(features_df.select(*RIDER_FEATURES)) as points:
        centroids = _fit_centroids(
            points, scaled_features, min(num_segments, points.count())
        )
    return features_df.withColumn(
        "segment", _nearest_centroid(scaled_features, centroids)
    )


def _standardize_features(features_df: DataFrame) -> list[Column]:
    """Log-transform each feature and scale it to zero mean and unit variance over all riders."""
    log_features = [log1p(name) for name in RIDER_FEATURES]
    stats = features_df.select(
        *[array(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats, strict=True)
    ]


def _fit_centroids(
    points: DataFrame, features: Sequence[Column], num_clusters: int
) -> list[Point]:
    """Fit k-means and return the sorted centroids of ``num_clusters`` non-empty clusters."""
    if num_clusters < 2:
        return [[0.0] * len(features)]
    vectors = points.select(
        "copies", array_to_vector(array(*features)).alias("features")
    )
    # Each initialization step samples at least the farthest point, so there are enough candidates.
    estimator = KMeans(
        k=num_clusters,
        initSteps=num_clusters - 1,
        weightCol="copies",
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    for seed in _SEEDS:
        model = estimator.setSeed(seed).fit(vectors)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        if (
            points.select(_nearest_centroid(features, centroids)).distinct().count()
            == num_clusters
        ):
            return centroids
    raise RuntimeError(
        f"k-means found no {num_clusters} segments in {len(_SEEDS)} attempts"
    )


def _nearest_centroid(features: Sequence[Column], centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of the centroid nearest to the feature vector."""
    squared_diffs = [
        [(x - c) ** 2 for x, c in zip(features, centroid, strict=True)]
        for centroid in centroids
    ]
    distances = array(*map(sum, squared_diffs))
    return array_position(distances, array_min(distances)).cast("int")
