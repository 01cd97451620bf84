"""Base class for incremental jobs that process all available files and then stop."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession

from weekfeat.sources.batch_table import BatchTable, AppendOnlyTable
from weekfeat.sources.folders import Folder
from weekfeat.sources.tables import SCHEMAS, table_path

# By default Spark skips files over a week older than the newest file, such as those restored from a backup.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class StreamJob(ABC):
    """Streams files from ``<inbox>/<table>.parquet`` and stores its checkpoint and tables in ``location``.

    On restart, Spark retries the unfinished micro-batch with the same ID. Table writes are idempotent per
    batch ID, so no rows are lost or duplicated, regardless of where the job was interrupted.

    Subclasses list their source tables in ``follows`` and set ``arrival_order`` to the column that orders rows
    by arrival, which must be a non-null timestamp or integer.
    """

    follows: ClassVar[Sequence[str]]
    arrival_order: ClassVar[str] = "landed_at"

    def __init__(self, spark: SparkSession, inbox: str, location: str) -> None:
        self.spark = spark
        self.inbox = inbox.rstrip("/")
        self.location = location.rstrip("/")

    @abstractmethod
    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        """Transform the source streams, keyed by table name, into the stream whose micro-batches go to ``process``."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def refresh(self, files_per_batch: int | None = None) -> None:
        """Process all files added since the last refresh, in one batch or ``files_per_batch`` at a time, oldest first."""
        options = _MAX_FILE_AGE_OPTIONS | (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        streams = {
            name: self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(self._source_of(name))
            for name in self.follows
        }
        writer = (
            self.prepare(streams)
            .writeStream.foreachBatch(self.process)
            .trigger(availableNow=True)
        )
        query = writer.start(checkpointLocation=f"{self.location}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def inbox_of(self, name: str) -> str:
        """Return a source table's input directory, creating it if it does not exist yet."""
        return Folder(self.spark, table_path(self.inbox, name)).ensure()

    def table(self, name: str, partition: str | None = None) -> BatchTable:
        """Return a table stored under the job's ``location``."""
        return BatchTable(self.spark, f"{self.location}/{name}", partition)

    def growing_table(self, name: str, **options: Any) -> AppendOnlyTable:
        """Return an append-only table stored under the job's ``location``."""
        return AppendOnlyTable(self.spark, f"{self.location}/{name}", **options)

    def _source_of(self, name: str) -> str:
        """Return the stream source path for a table. Spark can only stream a single file through a glob pattern."""
        if Folder(self.spark, table_path(self.inbox, name)).is_file():
            return table_path(self.inbox, f"{{{name}}}")
        return self.inbox_of(name)
