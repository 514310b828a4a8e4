"""File utilities for any file system that Spark can write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from spokeledger.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Stack of folders for the active ``temporary_steps`` contexts, innermost last.
_step_folders: list[str] = []


class Location:
    """A path on HDFS, an object store or local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file rather than a folder."""
        return self._files.isFile(self._hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """List the names in this folder that match a glob pattern, in ascending order."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of ``names(pattern)``, if any, without fetching the other names."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._files.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file. See ``publish_bytes``."""
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Atomically create a small file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists() or not self._files.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._hadoop_path.suffix(f"/{pattern}")) or []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, which all executors can access.

    If none is configured, only local sessions fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokeledger-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder and delete it when the context exits."""
    scratch = Location(spark, new_shared_path(spark, "scratch"))
    scratch._files.mkdirs(scratch._hadoop_path)
    try:
        yield scratch.path
    finally:
        scratch._files.delete(scratch._hadoop_path, True)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the output of ``materialize`` calls made without a path in this context."""
    with scratch_folder(spark) as folder:
        _step_folders.append(folder)
        try:
            yield
        finally:
            _step_folders.remove(folder)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Truncate lineage by writing the DataFrame to a new path and reading it back.

    Unlike cached blocks, the files survive executor loss.
    """
    spark = rows.sparkSession
    if path is None:
        parent = _step_folders[-1] if _step_folders else get_shared_folder(spark)
        path = f"{parent}/step-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, *, eager: bool = True) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Lost blocks are recomputed.

    With ``eager=False`` the first action fills the cache, saving a job if actions run sequentially.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()
