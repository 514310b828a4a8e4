"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Default Spark configuration for the jobs. None of these settings affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streams never drop late rows, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The report alone generates about as many classes as the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, every stream would recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Master, memory and parallelism come from ``settings`` or spark-submit."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("spokeledger").config(map=options).getOrCreate()
    )
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Run one Spark action per name concurrently, so that small tables do not leave cores idle."""
    with ThreadPoolExecutor(len(names)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        ]
        return {
            name: future.result() for name, future in zip(names, futures, strict=True)
        }
