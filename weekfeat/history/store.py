"""Storage for quality reports: the full history by run date, and the latest report for each check."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.functions.dates import date_literal
from weekfeat.operators.upsert import get_latest_records
from weekfeat.sources.batch_table import AppendOnlyTable

CHECK_KEYS = ("feed_id", "dataset", "stage")

_RESULT_COLUMNS = (
    "row_count",
    "present_columns",
    "missing_columns",
    "new_columns",
    "wrong_types",
    "read_error",
    "ok",
)
_COLUMNS = ("report_id", "delivery_id", "run_ts", *CHECK_KEYS, *_RESULT_COLUMNS)
_REPORT_KEYS = ("delivery_id", "dataset", "stage")


def invalid_values() -> Column:
    """Return a report's total count of invalid values across all checked columns."""
    return F.expr(
        "coalesce(aggregate(wrong_types.invalid, 0L, (sum, count) -> sum + coalesce(count, 0)), 0)"
    )


def to_history_rows(reports: DataFrame) -> DataFrame:
    """Convert raw and flat delivery reports to the history schema. Requires ``feed_id`` and ``landed_at``."""
    column_list_fields = [
        name
        for name in ("present_columns", "source_columns")
        if name in reports.columns
    ]
    derived_columns = {
        "report_id": F.xxhash64(*_REPORT_KEYS),
        "run_ts": F.col("landed_at"),
        "present_columns": F.coalesce(*column_list_fields),
    }
    return reports.withColumns(derived_columns).select(*_COLUMNS)


class ReportHistory:
    """An append-only table of reports, partitioned by month. Stored reports are immutable."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendOnlyTable(spark, path, partition="trunc(run_ts, 'MONTH')")

    def import_reports(self, batch_id: str | int, reports: DataFrame) -> None:
        """Import legacy reports that predate delivery tracking as is, with a null ``delivery_id``."""
        self._append(
            batch_id, reports.withColumn("delivery_id", F.expr("CAST(NULL AS BIGINT)"))
        )

    def record(self, batch_id: str | int, delivery_reports: DataFrame) -> None:
        """Append delivery reports (see ``to_history_rows``), skipping any whose file and stage are already recorded."""
        reports = to_history_rows(delivery_reports)
        if self._table.exists():
            existing = self._table.read(self._table.partitions_for(reports)).filter(
                "delivery_id IS NOT NULL"
            )
            reports = reports.join(existing, list(_REPORT_KEYS), "left_anti")
        self._append(batch_id, reports)

    def read(self, run_date: date | None = None) -> DataFrame:
        """Read all reports, or only those for ``run_date``, which scans just that month's partition."""
        if run_date is None:
            return self._table.read()
        month_reports = self._table.read([run_date.replace(day=1).isoformat()])
        return month_reports.filter(F.col("run_date") == date_literal(run_date))

    def _append(self, batch_id: str | int, reports: DataFrame) -> None:
        self._table.append(
            batch_id, reports.select(*_COLUMNS, F.to_date("run_ts").alias("run_date"))
        )


class LatestReports:
    """The latest report per feed, dataset and stage, by ``run_ts`` with ``report_id`` as the tiebreaker."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendOnlyTable(spark, path, combine=self._latest)

    def upsert(self, batch_id: str | int, reports: DataFrame) -> None:
        """Upsert reports. The result is independent of batch boundaries and arrival order."""
        self._table.append(batch_id, reports)

    def read(self) -> DataFrame:
        """Return the latest report for each check."""
        return self._table.read()

    @staticmethod
    def _latest(reports: DataFrame) -> DataFrame:
        return get_latest_records(reports, CHECK_KEYS, ["run_ts", "report_id"])
