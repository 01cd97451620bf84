"""Report history jobs that run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.history import trends
from weekfeat.history.policy import evaluate_runs
from weekfeat.history.store import (
    CHECK_KEYS,
    LatestReports,
    ReportHistory,
    invalid_values,
)
from weekfeat.quality.raw import raw_reports
from weekfeat.session import work_folder
from weekfeat.sources.tables import read_listed_deliveries, read_table


def report_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the existing reports, append reports for all deliveries, and return the full history."""
    history = ReportHistory(spark, work_folder(spark, "report-history"))
    history.import_reports("earlier-reports", _read_reports(spark, data_dir))
    history.record("deliveries", raw_reports(read_listed_deliveries(spark, data_dir)))
    return history.read().select(
        "feed_id",
        "run_ts",
        "delivery_id",
        "dataset",
        "stage",
        "row_count",
        "missing_columns",
        "new_columns",
        invalid_values().alias("invalid_values"),
        "ok",
    )


def latest_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest reports table by upserting the stored reports in two batches, split at the midpoint ID."""
    reports = _read_reports(spark, data_dir).select(
        *CHECK_KEYS, "report_id", "run_ts", "row_count", "read_error", "ok"
    )
    midpoint_id = reports.selectExpr(
        "zeroifnull(min(report_id) DIV 2 + max(report_id) DIV 2)"
    ).collect()[0][0]
    latest_reports = LatestReports(spark, work_folder(spark, "latest-reports"))
    latest_reports.upsert(
        "earlier-half", reports.filter(F.col("report_id") <= midpoint_id)
    )
    latest_reports.upsert(
        "later-half", reports.filter(F.col("report_id") > midpoint_id)
    )
    return latest_reports.read()


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added to or removed from a source between runs."""
    return trends.detect_column_changes(_read_reports(spark, data_dir))


def column_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each source column existed."""
    return trends.compute_column_validity_periods(_read_reports(spark, data_dir))


def invalid_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dataset's weekly rate of invalid values with the previous three weeks."""
    return trends.compute_invalid_rates(_read_reports(spark, data_dir))


def row_count_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs in which a source's row count spiked or dropped sharply."""
    return trends.detect_row_count_anomalies(_read_reports(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of consecutive check failures for each source."""
    return trends.find_failure_periods(_read_reports(spark, data_dir))


def history_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each run's downstream jobs may start, and the last passing run to fall back on."""
    return evaluate_runs(_read_reports(spark, data_dir))


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_history")
