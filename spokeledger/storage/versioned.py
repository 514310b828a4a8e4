"""Versioned Parquet tables with atomic commits, for jobs that rewrite their own output.

Overwriting a folder in place corrupts the table if the job fails midway. Instead, each commit
writes a new folder and then publishes a small manifest that lists the active folders::

    <table>/data/write=<id>/[<partition column>=<value>/]*.parquet
    <table>/versions/<number>.json

Files from uncommitted writes are never read. This module deletes nothing;
``superseded_paths`` lists the paths that a retention job can remove.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from spokeledger.storage.files import Location

_log = logging.getLogger(__name__)

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LoadId(NamedTuple):
    """Idempotency key for a load. Load numbers must increase within each source."""

    source: str
    number: int = 0


def partition_value(split_by: str) -> Column:
    """Return a row's partition value as a string, given the date partition column."""
    return coalesce(col(split_by).cast("string"), lit(_NULL_PARTITION))


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class VersionedTable:
    """A snapshot of a table as of when it was opened, plus the commits made through this instance.

    Partitions can be read and replaced individually. They are the string values of the date column
    ``split_by``, or the individual writes if it is unset. A commit raises ``FileExistsError`` if
    another writer committed first. Writes do not shuffle the data.
    """

    def __init__(
        self, spark: SparkSession, path: str, split_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.split_by = split_by
        self._data = Location(spark, f"{path}/data")
        self._versions = Location(spark, f"{path}/versions")
        self._manifest = {"version": 0, "schema": None, "folders": [], "loads": {}}
        if latest_manifest := self._versions.last_name("*.json"):
            self._manifest = json.loads((self._versions / latest_manifest).read_text())

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def schema(self) -> StructType:
        """The table schema. Raises ``FileNotFoundError`` if nothing has been committed."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been published in {self.path}")
        return StructType.fromJson(self._manifest["schema"])

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return self.version > 0

    def has_taken(self, load_id: LoadId) -> bool:
        """Return whether a load has already been committed."""
        return self.last_taken(load_id.source) >= load_id.number

    def last_taken(self, source: str) -> int:
        """Return a source's latest committed load number, or -1 if there is none."""
        return self._manifest["loads"].get(source, -1)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the active folders relative to ``data``, optionally filtered by partition."""
        active = self._manifest["folders"]
        return [
            folder
            for folder in active
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def superseded_paths(self) -> list[str]:
        """List obsolete folders and manifests. Delete them only while the table is not in use."""
        writes = self._data.names("write=*")
        stored = {
            folder
            for write_folder in writes
            for folder in self._folders_of(write_folder)
        }
        folders = [
            f"{self._data.path}/{folder}"
            for folder in sorted(stored - set(self.folders()))
        ]
        manifests = [
            f"{self._versions.path}/{name}" for name in self._versions.names("*.json")
        ]
        return folders + manifests[:-1]

    def parts(self) -> list[str]:
        """List the table's partitions in write order."""
        return list(
            dict.fromkeys(_parse_partition_value(folder) for folder in self.folders())
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``, collecting only one row per date."""
        return {
            value
            for (value,) in df.select(partition_value(self.split_by))
            .distinct()
            .collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        paths = [f"{self._data.path}/{folder}" for folder in self.folders(partitions)]
        reader = self.spark.read.schema(self.schema).option("basePath", self._data.path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def overwrite(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._publish(df, self._write(df), load_id)

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``df`` to the table."""
        self._publish(df, self.folders() + self._write(df), load_id)

    def replace(
        self, partitions: Collection[str], df: DataFrame, load_id: LoadId | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, leaving the files of other partitions untouched."""
        new_folders = self._write(df)
        unexpected = {_parse_partition_value(folder) for folder in new_folders} - set(
            partitions
        )
        if self.split_by and unexpected:
            raise ValueError(
                f"rows fall outside the parts to replace: {sorted(unexpected)}"
            )
        self._publish(
            df, self.folders(set(self.parts()) - set(partitions)) + new_folders, load_id
        )

    def _write(self, df: DataFrame) -> list[str]:
        write_folder = f"write={uuid.uuid4().hex}"
        partition_cols = [self.split_by] if self.split_by else []
        df.write.partitionBy(*partition_cols).parquet(
            f"{self._data.path}/{write_folder}"
        )
        return self._folders_of(write_folder)

    def _folders_of(self, write_folder: str) -> list[str]:
        partitions = (self._data / write_folder).names("*=*")
        return (
            [f"{write_folder}/{name}" for name in partitions]
            if partitions or self.split_by
            else [write_folder]
        )

    def _publish(
        self, df: DataFrame, folders: list[str], load_id: LoadId | None
    ) -> None:
        manifest = {
            "version": self.version + 1,
            "schema": df.schema.jsonValue(),
            "folders": folders,
            "loads": self._manifest["loads"]
            | ({load_id.source: load_id.number} if load_id else {}),
        }
        (self._versions / f"{manifest['version']:012}.json").publish_text(
            json.dumps(manifest)
        )
        self._manifest = manifest
        _log.info("published version %d of %s", self.version, self.path)
