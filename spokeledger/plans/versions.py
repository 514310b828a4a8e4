"""Ride version history: the initial row in ``rides``, then one version per change feed record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from spokeledger.functions.columns import alias_columns
from spokeledger.operators.latest import get_latest_per_key
from spokeledger.sources.schemas import RIDE_COLUMNS


def as_initial_versions(rides: DataFrame) -> DataFrame:
    """Convert rides to initial versions, whose null ``change_id`` sorts before every change."""
    cdc_columns = alias_columns(change_id=lit(None).cast("bigint"), deleted=lit(False))
    return rides.select(*RIDE_COLUMNS, *cdc_columns)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the version with the highest ``change_id`` for each ride."""
    return get_latest_per_key(versions, ["ride_id"], ["change_id"])


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each changed ride's latest version. All operations but deletes carry the full row."""
    deleted = alias_columns(deleted=col("op") == "delete")
    return get_latest_versions(changes.select(*RIDE_COLUMNS, "change_id", *deleted))


def get_superseding_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming versions (one per ride) that are newer than any existing version.

    Each row includes the version it replaces in the ``former`` struct, which is null for a new
    ride. Existing versions are filtered to the incoming rides first, so they are scanned but not
    shuffled as long as the batch is small.
    """
    current = get_latest_versions(
        existing.join(incoming.select("ride_id"), "ride_id", "left_semi")
    )
    joined = incoming.join(
        current.select("ride_id", struct("*").alias("former")), "ride_id", "left"
    )
    return joined.filter(
        coalesce(col("change_id") > col("former.change_id"), lit(True))
    )
