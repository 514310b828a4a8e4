"""The exact lower tail of the binomial distribution, as a Spark SQL expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

# The largest integer whose factorial fits in a bigint.
_MAX_FACTORIAL_INPUT = 20


def binomial_cdf(successes: Column, trials: Column, success_prob: float) -> Column:
    """Return ``P(X <= successes)`` for ``X ~ Binomial(trials, success_prob)``.

    The PMF is summed term by term. Terms more than ten standard deviations from the largest are
    negligible in double precision, so the cost grows only with the square root of ``trials``.
    """
    half_width = ceil(10 * sqrt(trials * success_prob)) + 40
    peak = least(successes, floor(trials * success_prob))
    k_values = sequence(
        greatest(peak - half_width, lit(0)), least(successes, peak + half_width)
    )

    def pmf(k: Column) -> Column:
        log_coefficient = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return exp(
            log_coefficient
            + k * math.log(success_prob)
            + (trials - k) * math.log1p(-success_prob)
        )

    return aggregate(k_values, lit(0.0), lambda acc, k: acc + pmf(k))


def _log_factorial(count: Column) -> Column:
    """Compute ``log(count!)`` directly, or for large counts with the equally precise Stirling series."""
    n = count.cast("double")
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5) - 1 / (1680 * n**7)
    return when(count <= _MAX_FACTORIAL_INPUT, log(factorial(count))).otherwise(
        n * log(n) - n + log(2 * math.pi * n) / 2 + series
    )
