"""Parquet tables updated through named batches, each committed atomically and idempotently."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekfeat.sources.commits import CommitLog
from weekfeat.sources.folders import Folder

_PART = "part"
_COMPACTION_BASE = 8


class BatchTable:
    """A table of plain Parquet directories, whose latest commit lists the active ones.

    ``partition`` is a SQL expression that computes a row's partition value, such as its week. Values must be
    safe to use in directory names. If it is omitted, each batch forms one partition named after the batch.
    A batch may also store ``notes``: small metadata values that are committed atomically with the rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition: str | None = None
    ) -> None:
        self._spark = spark
        self._log = CommitLog(spark, path)
        self._partition = partition

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._log.latest() is not None

    def has(self, batch_id: str | int) -> bool:
        """Return whether the given batch has been committed."""
        return self._log.find(batch_id) is not None

    def notes(self) -> dict[str, Any]:
        """Return the latest committed value for each metadata key."""
        return self._current()["notes"]

    def partitions(self) -> set[str]:
        """Return the names of the current partitions."""
        return set(self._current()["folders"].values())

    def partitions_for(self, df: DataFrame) -> set[str]:
        """Return the partitions that ``df`` maps to, or all partitions if there is no partition expression."""
        if self._partition is None:
            return self.partitions()
        partition_values = df.select(F.expr(self._partition).alias(_PART)).distinct()
        return {
            row[0] for row in partition_values.select(_label(F.col(_PART))).collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later batches don't affect the result."""
        snapshot = self._log.latest()
        if snapshot is None:
            raise FileNotFoundError(f"no complete batch in {self._log.path}")
        folders = [
            folder
            for folder, name in snapshot["folders"].items()
            if partitions is None or name in partitions
        ]
        return self._scan(folders, StructType.fromJson(snapshot["schema"]))

    def unused_folders(self) -> list[str]:
        """List directories outside the current snapshot. They are safe to delete while no job uses the table."""
        active_folders = {folder.split("/")[0] for folder in self._current()["folders"]}
        all_folders = Folder(self._spark, self._log.path).names("[A-Za-z0-9]*")
        return [
            f"{self._log.path}/{name}"
            for name in all_folders
            if name not in active_folders
        ]

    def append(
        self,
        batch_id: str | int,
        df: DataFrame,
        notes: dict[str, Any] | None = None,
        forget: Collection[str] = (),
    ) -> None:
        """Drop the partitions in ``forget`` and append ``df`` in a single commit."""
        if self.has(batch_id):
            return
        snapshot = self._current()
        retained = {
            folder: partition
            for folder, partition in snapshot["folders"].items()
            if partition not in forget
        }
        details = {
            "folders": self._add(batch_id, df, retained, snapshot["batches"] + 1),
            "batches": snapshot["batches"] + 1,
            "schema": df.schema.jsonValue(),
            "notes": snapshot["notes"] | (notes or {}),
        }
        self._log.commit(batch_id, details)

    def replace(self, batch_id: str | int, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table's current rows."""
        self.append(batch_id, df, forget=self.partitions())

    def merge(
        self,
        batch_id: str | int,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Rewrite only the partitions ``df`` affects, applying ``combine`` to the union of existing and new rows."""
        if self.has(batch_id):
            return
        affected_partitions: set[str] = set()
        if self.exists():
            affected_partitions = self.partitions_for(df)
            existing_df = self.read(affected_partitions)
            df = existing_df.unionByName(df.select(*existing_df.columns))
        self.append(batch_id, combine(df), notes, forget=affected_partitions)

    def _current(self) -> dict[str, Any]:
        return self._log.latest() or {"folders": {}, "notes": {}, "batches": 0}

    def _scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._log.path}/{folder}" for folder in folders)
        )

    def _add(
        self, batch_id: str | int, df: DataFrame, retained: dict[str, str], version: int
    ) -> dict[str, str]:
        """Write the batch for table version ``version`` and return the updated directory-to-partition mapping."""
        folder = self._log.new_folder(batch_id)
        path = f"{self._log.path}/{folder}"
        if self._partition is None:
            df.write.parquet(path)
            return retained | {folder: str(batch_id)}
        output_df = df.withColumn(_PART, _label(F.expr(self._partition)))
        output_df.hint("rebalance", _PART).write.partitionBy(_PART).parquet(path)
        partition_dirs = Folder(self._spark, path).names(f"{_PART}=*")
        return retained | {
            f"{folder}/{name}": name.removeprefix(f"{_PART}=")
            for name in partition_dirs
        }


class AppendOnlyTable(BatchTable):
    """An append-only, merge-on-read table whose write cost is proportional to the batch size.

    On read, ``combine`` resolves rows that add to or supersede earlier ones; it must return the same result on
    partially combined input. Every 8th batch compacts the previous 7 into its own directory, every 64th the
    previous 63, and so on. After n batches there are O(log n) directories and each row was rewritten O(log n) times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        super().__init__(spark, path, partition)
        self._combine = combine

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._combine(super().read(partitions))

    def append(
        self,
        batch_id: str | int,
        df: DataFrame,
        notes: dict[str, Any] | None = None,
        forget: Collection[str] = (),
    ) -> None:
        super().append(batch_id, self._combine(df), notes, forget)

    def _add(
        self, batch_id: str | int, df: DataFrame, retained: dict[str, str], version: int
    ) -> dict[str, str]:
        span = 1
        while version % (span * _COMPACTION_BASE) == 0:
            span *= _COMPACTION_BASE
        unchanged = {
            folder: name
            for folder, name in retained.items()
            if int(folder.split("-")[0]) <= version - span
        }
        if len(unchanged) < len(retained):
            df = self._combine(
                self._scan(retained.keys() - unchanged.keys(), df.schema).union(df)
            )
        return super()._add(f"{version}-{batch_id}", df, unchanged, version)


def _label(partition: Column) -> Column:
    return F.coalesce(partition.cast("string"), F.lit("none"))
