"""Deduplicate training data into weighted points for iterative estimators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from spokeledger.operators.copies import collapse_duplicates
from spokeledger.storage.files import cached

# Every iteration is a Spark job, so startup overhead would dominate smaller tasks.
POINTS_PER_TASK = 50_000


@contextmanager
def weighted_points(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the distinct rows with their count in ``copies``, cached until the context exits.

    Partitioning and sort order depend only on the values, so a seeded estimator fits the same
    model on any cluster, even after task retries.
    """
    with cached(collapse_duplicates(rows)) as points:
        num_partitions = points.count() // POINTS_PER_TASK + 1
        yield points.repartition(num_partitions, *rows.columns).sortWithinPartitions(
            *rows.columns
        )
