"""Helpers for running NumPy code in Spark tasks and checkpointing iterative jobs to shared storage."""

import io
import itertools
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spokeledger.storage.files import (
    Location,
    materialize,
    new_shared_path,
    scratch_folder,
)

Batches = Iterator[pa.RecordBatch]
Step = Callable[[DataFrame], DataFrame]

# Keep batches small: a task's working arrays take tens of times the size of its input text.
BATCH_BYTES = "4m"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_DIR = Path(__file__).parents[1]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and cap the Arrow batch size if it is not configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    zip_name = f"{_PACKAGE_DIR.name}.zip"
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(zip_name) for path in spark.sparkContext.listFiles
    ):
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    zip_location = Location(spark, new_shared_path(spark, "library")) / zip_name
    zip_location.publish_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.path)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of size-limited Arrow batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(df: DataFrame, func: Callable[..., dict], schema: str) -> DataFrame:
    """Apply ``func`` to each Arrow batch's columns. It must return a dict of output columns."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(func(*batch.columns))

    return map_partitions(df, process_partition, schema)


@contextmanager
def steps(spark: SparkSession) -> Iterator[Step]:
    """Yield a function that checkpoints intermediate results until the context exits.

    Checkpoints go to shared storage, so losing an executor recomputes at most one step. A finished
    step's shuffle files are no longer needed, so eager shuffle cleanup is enabled in the context.
    """
    step_ids = itertools.count()
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_folder(spark) as checkpoint_dir:
            yield lambda df: materialize(df, f"{checkpoint_dir}/{next(step_ids)}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_cleanup)
