"""Logistic regression that scans the training data once, regardless of the iteration count."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, rint

from spokeledger.functions.columns import alias_columns
from spokeledger.functions.numbers import or_zero
from spokeledger.models.points import weighted_points

# Features are binary or log-scaled, so a step of this size is a change of about 10%.
GRID_STEP = 0.1

# L2 regularization strength, as an equivalent sample size. Keeps coefficients finite on small data.
PRIOR_EXAMPLES = 5


def fit_logistic_regression(
    training_df: DataFrame, label: str, features: Sequence[Column]
) -> Column:
    """Fit a model and return a column expression for the probability of the boolean ``label``.

    ``features`` must be non-null. Examples are binned on a feature grid and counted in one pass.
    The optimizer then iterates over the weighted bins, whose number plateaus as the data grows.
    """
    binned_features = {
        f"x{i}": rint(feature / GRID_STEP) * GRID_STEP
        for i, feature in enumerate(features)
    }
    with weighted_points(
        training_df.select(
            *alias_columns(label=col(label).cast("int"), **binned_features)
        )
    ) as bins:
        count_exprs = F.sum("copies"), F.sum(col("copies") * col("label"))
        total, positives = bins.agg(*map(or_zero, count_exprs)).first()
        if positives in (0, total):
            # Fewer than two classes: fall back to the Laplace-smoothed base rate.
            return lit((positives + 1) / (total + 2))
        estimator = LogisticRegression(
            weightCol="copies", regParam=PRIOR_EXAMPLES / total, tol=1e-4
        )
        model = estimator.fit(
            bins.withColumn("features", array_to_vector(array(*binned_features)))
        )

    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    log_odds = sum(
        (weight * feature for weight, feature in terms), lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds))
