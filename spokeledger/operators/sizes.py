"""DataFrame size estimates and shuffle settings, available before execution."""

from pyspark.sql import DataFrame

from spokeledger.session import SHUFFLE_PARTITIONS


def is_broadcastable(df: DataFrame, pieces: int = 1) -> bool:
    """Return whether ``df``, or each of ``pieces`` equal partitions, fits the broadcast threshold.

    Uses the optimizer's size estimate, which PySpark exposes only through the JVM object.
    """
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold() * pieces
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
