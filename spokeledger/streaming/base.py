"""Base class for streams, handling checkpoint and table locations and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokeledger.sources.tables import ParquetTables
from spokeledger.storage.versioned import LoadId, VersionedTable


class StoredStream(ABC):
    """A stream that persists its result under ``folder`` and resumes from its checkpoint there.

    With a trigger ``interval`` such as ``"1 minute"`` it runs until stopped; without one it
    processes the available data and exits. Spark replays an interrupted micro-batch on restart.
    Replays are idempotent because each table commits a batch's rows together with its batch ID.
    """

    # The source tables passed to ``start``, in order: streaming sources first, then static tables.
    STREAMED: ClassVar[tuple[str, ...]]
    FIXED: ClassVar[tuple[str, ...]] = ()

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.interval = interval

    @abstractmethod
    def start(self, *sources: DataFrame) -> StreamingQuery:
        """Start the query on replayable sources (e.g. files or Kafka) with the declared schemas."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def follow(self, tables: ParquetTables) -> StreamingQuery:
        """Start the query on the files that arrive in a folder of Parquet tables."""
        streams = [tables.stream(name) for name in self.STREAMED]
        return self.start(*streams, *[tables[name] for name in self.FIXED])

    def _table(self, name: str, partition_col: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", partition_col)

    def _start(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, LoadId], None]
    ) -> StreamingQuery:
        # Spark does not prune columns across foreachBatch, so each stream selects its own first.
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch, batch_id: process_batch(batch, LoadId("stream", batch_id))
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
