"""Write Parquet and portable CSV exports, and tables partitioned by week or other columns.

Only the export or week being rewritten is overwritten; everything else in ``location`` is left unchanged.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weekfeat.functions.columns import quoted
from weekfeat.session import run_concurrently, unique_name
from weekfeat.sources.commits import CommitLog
from weekfeat.sources.folders import Folder

log = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, and backslashes and whitespace are literal. Nulls are written
# as empty fields, and empty strings as "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Limit the file size, because multiline CSV files can't be split across tasks.
_CSV_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class Export:
    """Metadata for a table exported as CSV and Parquet. Each path is a directory of part files."""

    csv_path: str
    parquet_path: str
    schema: StructType
    row_count: int

    def read_parquet(self, spark: SparkSession) -> DataFrame:
        """Read the Parquet export."""
        return spark.read.schema(self.schema).parquet(self.parquet_path)

    def read_csv(self, spark: SparkSession) -> DataFrame:
        """Read the CSV export with its original schema."""
        # Set nullValue to a sentinel that matches no value; otherwise Spark also reads "" as null.
        reader = spark.read.options(
            **_CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
        )
        return reader.schema(self.schema).csv(self.csv_path)


def export_table(rows: DataFrame, location: str, name: str = "final") -> Export:
    """Overwrite ``<name>.parquet`` and ``<name>.csv`` in ``location``.

    Both are staged under ``_attempts`` and then moved into place, so a failed write leaves the previous export
    intact. That export is backed up in the staging directory. Use ``publish_export`` where renames are not atomic.
    """
    folder = Folder(rows.sparkSession, location)
    staging_dir = f"_attempts/{unique_name(name)}"
    staged = _write_both_formats(rows, f"{folder.path}/{staging_dir}", name)
    outputs = [f"{name}.csv", f"{name}.parquet"]
    backup_moves = [
        (output, f"{staging_dir}/previous-{output}")
        for output in outputs
        if folder.has(output)
    ]
    with ExitStack() as rollback:
        for source, target in [
            *backup_moves,
            *((f"{staging_dir}/{output}", output) for output in outputs),
        ]:
            folder.move(source, target)
            rollback.callback(folder.move, target, source)
        rollback.pop_all()
    csv_path, parquet_path = (f"{folder.path}/{output}" for output in outputs)
    return _log_export(replace(staged, csv_path=csv_path, parquet_path=parquet_path))


def export_dated(rows: DataFrame, location: str, run_date: date) -> Export:
    """Write an export named after ``run_date``. A rerun overwrites only that date's export."""
    return export_table(rows, location, run_date.isoformat())


def publish_export(rows: DataFrame, location: str, run_id: str | int) -> Export:
    """Atomically replace the published export in ``location`` once both formats are fully written."""
    commit_log = CommitLog(rows.sparkSession, location)
    folder = commit_log.new_folder(run_id)
    export = _write_both_formats(rows, f"{commit_log.path}/{folder}", "final")
    commit_log.commit(run_id, {**vars(export), "schema": export.schema.jsonValue()})
    return _log_export(export)


def get_published_export(
    spark: SparkSession, location: str, run_id: str | int | None = None
) -> Export | None:
    """Return the export published by ``run_id`` (the latest by default), or ``None`` if there is none."""
    commit_log = CommitLog(spark, location)
    details = commit_log.latest() if run_id is None else commit_log.find(run_id)
    if details is None:
        return None
    return Export(**{**details, "schema": StructType.fromJson(details["schema"])})


def overwrite_week_partitions(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite only the ``week_start`` partitions present in ``rows`` and return the full table.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    writer = rows.hint("rebalance", "week_start").write.partitionBy("week_start")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        location
    )
    return _read_back(rows, location)


def write_table(
    rows: DataFrame, location: str, name: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table ``name`` in ``location`` and return the stored table.

    The output is partitioned by the ``split_by`` columns, if any, in a single pass and without a shuffle.
    Filters on those columns then benefit from partition pruning.
    """
    path = f"{location.rstrip('/')}/{name}"
    rows.write.partitionBy(*split_by).parquet(path)
    return _read_back(rows, path)


def write_tables(
    tables: Mapping[str, DataFrame], location: str, split_by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Write multiple tables concurrently with ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, lambda name: write_table(tables[name], location, name, split_by), tables
    )
    return dict(zip(tables, written_dfs, strict=True))


def _write_both_formats(rows: DataFrame, location: str, name: str) -> Export:
    """Write Parquet, then convert it to CSV, so the table is computed once and both formats have the same rows."""
    csv_path, parquet_path = (
        f"{location}/{name}.{suffix}" for suffix in ("csv", "parquet")
    )
    rows.write.parquet(parquet_path)
    parquet_df = _read_back(rows, parquet_path)
    parquet_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(
        csv_path
    )
    return Export(csv_path, parquet_path, parquet_df.schema, parquet_df.count())


def _log_export(export: Export) -> Export:
    log.info(
        "exported %d rows to %s and %s",
        export.row_count,
        export.csv_path,
        export.parquet_path,
    )
    return export


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read a written table and restore its column order, since Spark puts partition columns last."""
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(quoted, rows.columns))
    )
