"""Schema drift and data quality trends across each feed's runs.

A feed's reports are sorted in four-week blocks (see ``Series``) to avoid skew: a feed that runs far more often
than the others would otherwise end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.functions.dates import time_bucket_index, week_start
from weekfeat.history.store import CHECK_KEYS, invalid_values
from weekfeat.operators.series import Series
from weekfeat.operators.trailing import with_trailing_totals
from weekfeat.operators.upsert import get_latest_records
from weekfeat.operators.weeks import HISTORY_WEEKS

SOURCE_KEYS = ("feed_id", "dataset")


def build_run_series(*keys: str) -> Series:
    """Build a ``Series`` of reports grouped by ``keys`` and ordered by ``run_ts``."""
    return Series(keys, ["run_ts"], time_bucket_index("run_ts", timedelta(weeks=4)))


def deduplicate_reports(
    history: DataFrame, series_keys: Sequence[str] = SOURCE_KEYS
) -> DataFrame:
    """Keep one report per check and run. A re-stored report (higher ``report_id``) supersedes the earlier copy.

    The result keeps the block partitioning of ``build_run_series(*series_keys)``, so ordering it needs no shuffle.
    """
    return get_latest_records(
        build_run_series(*series_keys).in_blocks(history),
        [*CHECK_KEYS, "_block", "run_ts"],
        ["report_id"],
    )


def get_current_raw_reports(history: DataFrame) -> DataFrame:
    """Return the deduplicated raw-stage reports (see ``deduplicate_reports``)."""
    return deduplicate_reports(history.filter("stage = 'raw'"))


def detect_column_changes(history: DataFrame) -> DataFrame:
    """Return the runs in which a source added or removed columns since its previous readable run."""
    changes = _diff_column_sets(_get_column_sets(history)).filter(
        "previous_ts IS NOT NULL"
    )
    return changes.select(*SOURCE_KEYS, "run_ts", "previous_ts", "added", "removed")


def compute_column_validity_periods(history: DataFrame) -> DataFrame:
    """Return the periods in which each source column was present; ``valid_to`` is null for an open period."""
    periods = build_run_series(*SOURCE_KEYS).periods(
        _get_column_sets(history), F.col("columns"), {"report_count": F.lit(1)}
    )
    return periods.selectExpr(
        *SOURCE_KEYS,
        "label AS column_name",
        "first AS valid_from",
        "after AS valid_to",
        "report_count",
    )


def compute_invalid_rates(
    history: DataFrame, lookback_weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Compute each dataset's invalid-value rate across all feeds, per week and over the preceding weeks."""
    weekly_totals = (
        get_current_raw_reports(history)
        .groupBy("dataset", week_start("run_ts").alias("week_start"))
        .agg(
            F.expr("count(*) AS report_count"),
            F.expr("count_if(NOT ok) AS failed"),
            F.expr("zeroifnull(sum(row_count)) AS row_count"),
            F.sum(invalid_values()).alias("invalid_values"),
        )
    )
    with_baseline = with_trailing_totals(
        weekly_totals,
        ["dataset"],
        "week_start",
        ["row_count", "invalid_values"],
        7 * lookback_weeks,
    )
    return with_baseline.selectExpr(
        *weekly_totals.columns,
        "IF(row_count > 0, invalid_values / row_count, NULL) AS invalid_rate",
        "IF(earlier_row_count > 0, earlier_invalid_values / earlier_row_count, NULL) AS earlier_rate",
    )


def detect_row_count_anomalies(
    history: DataFrame, lookback_runs: int = 8, min_runs: int = 4, factor: float = 2.0
) -> DataFrame:
    """Return the runs whose row count is more than ``factor`` times above or below the median of recent runs."""
    reports_with_counts = get_current_raw_reports(history).filter(
        "read_error IS NULL AND row_count IS NOT NULL"
    )
    with_recent_counts = build_run_series(*SOURCE_KEYS).look_back(
        reports_with_counts.select(*SOURCE_KEYS, "_block", "run_ts", "row_count"),
        lambda window: {
            "recent": F.sort_array(
                F.collect_list("row_count").over(window.rowsBetween(-lookback_runs, -1))
            )
        },
        reach=lookback_runs,
    )
    median_sql = "(CAST(recent[(size(recent) - 1) DIV 2] AS DOUBLE) + recent[size(recent) DIV 2]) / 2"
    row_count = F.col("row_count")
    median_rows = F.col("usual_rows")
    alert = F.when(row_count > median_rows * factor, "surge").when(
        row_count < median_rows / factor, "drop"
    )
    return (
        with_recent_counts.selectExpr(
            "* EXCEPT (recent)",
            f"IF(size(recent) >= {min_runs:d}, {median_sql}, NULL) AS usual_rows",
        )
        .withColumn("alert", alert)
        .filter("alert IS NOT NULL")
    )


def find_failure_periods(history: DataFrame) -> DataFrame:
    """Return each check's periods of consecutive failures, with their recovery times."""
    failure_labels = F.expr("IF(ok, array(), array('failed'))")
    metrics = {
        "failures": F.lit(1),
        "read_errors": F.expr("int(read_error IS NOT NULL)"),
    }
    periods = build_run_series(*CHECK_KEYS).periods(
        deduplicate_reports(history, CHECK_KEYS), failure_labels, metrics
    )
    return periods.selectExpr(
        *CHECK_KEYS,
        "first AS first_failed",
        "last AS last_failed",
        "after AS recovered_at",
        *metrics,
    )


def _get_column_sets(history: DataFrame) -> DataFrame:
    readable_reports = get_current_raw_reports(history).filter("read_error IS NULL")
    columns_sql = "sort_array(array_distinct(array_compact(coalesce(present_columns, array())))) AS columns"
    return readable_reports.selectExpr(*SOURCE_KEYS, "_block", "run_ts", columns_sql)


def _diff_column_sets(column_sets: DataFrame) -> DataFrame:
    """Return the runs whose columns differ from the previous run's; all columns of a first run count as ``added``."""
    with_previous = build_run_series(*SOURCE_KEYS).look_back(
        column_sets,
        lambda window: {
            "previous_ts": F.lag("run_ts").over(window),
            "previous": F.coalesce(F.lag("columns").over(window), F.array()),
        },
    )
    return with_previous.filter("columns != previous").selectExpr(
        "*",
        "array_except(columns, previous) AS added",
        "array_except(previous, columns) AS removed",
    )
