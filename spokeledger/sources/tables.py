"""A common interface for reading source tables from different storage backends."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokeledger.period import Period
from spokeledger.session import run_concurrently
from spokeledger.sources.names import Names
from spokeledger.sources.schemas import (
    EVENT_TABLES,
    REPORT_SOURCES,
    SCHEMAS,
    TIME_COLUMNS,
    SchemaMismatch,
    has_epochs,
    find_schema_mismatches,
)
from spokeledger.storage.files import Location
from spokeledger.storage.versioned import VersionedTable

# Maximum input size per micro-batch. A backlog is processed in batches of this size.
STREAM_BATCH_BYTES = 64 * 2**30


class Tables(ABC):
    """The source tables by name: ``tables["rides"]`` is a DataFrame with the declared schema."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        # Open each table only once, so that every step of a run sees the same files.
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def during(self, name: str, period: Period) -> DataFrame:
        """Return the rows of a table whose event time falls within the period."""
        in_period = period.covers_epoch if has_epochs(name) else period.covers
        return self[name].filter(in_period(TIME_COLUMNS[name]))

    def narrowed(self, period: Period | None) -> Tables:
        """Return these tables with the event tables filtered to ``period``, if given."""
        if period is None:
            return self
        return self.replacing(
            **{name: self.during(name, period) for name in EVENT_TABLES}
        )

    def verified(self, names: Collection[str] = REPORT_SOURCES) -> Self:
        """Validate the schemas and return self, or raise ``SchemaMismatch`` listing all errors."""
        schemas = run_concurrently(self.spark, self._schema, names)
        errors_by_table = (
            find_schema_mismatches(name, schemas[name], self._columns(name))
            for name in names
        )
        if errors := [
            error for table_errors in errors_by_table for error in table_errors
        ]:
            raise SchemaMismatch("; ".join(errors))
        return self

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return these tables with the named ones overridden by the given DataFrames."""
        return FrameTables(self.spark, overrides, fallback=self)

    @abstractmethod
    def _stored(self, name: str) -> DataFrame:
        """Read the table with its stored schema."""

    def _columns(self, name: str) -> Sequence[str]:
        return SCHEMAS[name].names

    def _schema(self, name: str) -> StructType:
        return self._stored(name).schema

    def _open(self, name: str) -> DataFrame:
        return self._stored(name).to(SCHEMAS[name])


class ParquetTables(Tables):
    """A folder with one ``<table>.parquet`` per table, each a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder

    def stream(self, name: str, batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
        """Read the table as a file stream with the declared schema."""
        path = self._path(name)
        if Location(self.spark, path).is_file():
            # The file stream source rejects a single file, but accepts a glob that matches only it.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # By default, Spark skips files that are more than a week older than the newest file.
        return reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        ).parquet(path)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def _open(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(SCHEMAS[name])
            .parquet(self._path(name))
            .to(SCHEMAS[name])
        )


class ExtractedTables(Tables):
    """The tables that ``jobs.extract`` copies to a folder, with their control totals."""

    CONTROL_TOTALS = "control_totals"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.control_totals = VersionedTable(spark, f"{folder}/{self.CONTROL_TOTALS}")
        self.copies = {
            name: VersionedTable(
                spark, f"{folder}/{name}", "day" if name in EVENT_TABLES else None
            )
            for name in REPORT_SOURCES
        }

    def during(self, name: str, period: Period) -> DataFrame:
        """Return the rows in the period, pruning other partitions without listing their files."""
        if name not in EVENT_TABLES:
            return super().during(name, period)
        return (
            self.copies[name]
            .read({str(day) for day in period.days()})
            .to(SCHEMAS[name])
        )

    def _stored(self, name: str) -> DataFrame:
        return self._copy(name).read()

    def _schema(self, name: str) -> StructType:
        return self._copy(name).schema

    def _copy(self, name: str) -> VersionedTable:
        if name not in self.copies:
            raise FileNotFoundError(
                f"an extract holds the report's sources, and not {name}"
            )
        return self.copies[name]


class NamedTables(Tables):
    """Tables opened by physical name with ``read_table``. Unselected columns are null."""

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        names: Names,
        get_columns: Callable[[str], Sequence[str]],
    ) -> None:
        super().__init__(spark)
        self._read = cache(read_table)
        self._names = names
        self._wanted = get_columns

    def _columns(self, name: str) -> Sequence[str]:
        return self._wanted(name)

    def _stored(self, name: str) -> DataFrame:
        return self._names.declared(
            name, self._columns(name), self._read(self._names.table(name))
        )


class FrameTables(Tables):
    """Tables backed by DataFrames, with missing columns filled with nulls.

    Tables that are not provided are read from ``fallback``.
    """

    def __init__(
        self,
        spark: SparkSession,
        frames: dict[str, DataFrame],
        fallback: Tables | None = None,
    ) -> None:
        super().__init__(spark)
        self._frames = frames
        self._fallback = fallback

    def during(self, name: str, period: Period) -> DataFrame:
        """Return the rows in the period, letting the fallback optimize reads of its own tables."""
        return (self._fallback if self._falls_back(name) else super()).during(
            name, period
        )

    def _stored(self, name: str) -> DataFrame:
        return self._fallback[name] if self._falls_back(name) else self._frames[name]

    def _falls_back(self, name: str) -> bool:
        return self._fallback is not None and name not in self._frames


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the tables in a folder that contains either plain Parquet tables or an extract."""
    is_extract = Location(spark, f"{folder}/{ExtractedTables.CONTROL_TOTALS}").exists()
    return (ExtractedTables if is_extract else ParquetTables)(spark, folder)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a folder, in the order given."""
    tables = open_tables(spark, folder)
    return [tables[name] for name in names]
