"""Storage for data quality reports, and the exception raised when a check fails."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from weekfeat.session import unique_name

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class DataQualityError(Exception):
    """Raised when input fails a data quality check, preventing the dependent job from running."""


def new_run_folder(report_dir: str) -> str:
    """Return a unique timestamped path for this run's reports, so earlier reports aren't overwritten."""
    return f"{report_dir.rstrip('/')}/{unique_name(datetime.now(UTC).strftime('%Y%m%dT%H%M%SZ'))}"


def write_reports(reports: DataFrame, report_dir: str, name: str) -> DataFrame:
    """Write reports as UTF-8 NDJSON to a new ``name`` directory under ``report_dir``.

    Returns the reports read back from storage, each with its ``report_file`` path, so downstream steps don't
    recompute the check.
    """
    path = f"{report_dir.rstrip('/')}/{name}"
    reports.write.options(**_JSON_OPTIONS).json(path)
    stored = (
        reports.sparkSession.read.schema(reports.schema)
        .options(**_JSON_OPTIONS, mode="FAILFAST")
        .json(path)
    )
    return stored.selectExpr("*", "_metadata.file_path AS report_file")
