"""Summarize and log a run's raw file validation reports."""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekfeat.quality.raw import SCHEMA_OK

log = logging.getLogger(__name__)

CAUSE_COLUMNS = ("dataset", "verdict", "missing_columns", "wrong_types")


def count_files_by_cause(reports: DataFrame) -> DataFrame:
    """Count files, feeds, data lines and ``sole_cause`` files by dataset, verdict and failure cause.

    A file is the sole cause if it is the only failing file in its delivery, so fixing it unblocks the delivery.
    """
    failure_count = F.count_if(~F.col("ok")).over(Window.partitionBy("delivery_id"))
    return (
        _with_causes(reports)
        .withColumn("failures", failure_count)
        .groupBy(*CAUSE_COLUMNS)
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("count(DISTINCT feed_id) AS feed_count"),
            F.expr("sum(row_count) AS data_lines"),
            F.expr("count_if(NOT ok AND failures = 1) AS sole_cause"),
        )
    )


def log_findings(reports: DataFrame) -> None:
    """Log file counts by dataset and verdict, and log each failure cause as an error.

    Causes reference only declared columns, so the collected result stays small regardless of the file count.
    """
    verdict_counts: Counter[tuple[str, str]] = Counter()
    for dataset, verdict, missing, mistyped, count in sorted(
        _with_causes(reports).groupBy(*CAUSE_COLUMNS).count().collect()
    ):
        verdict_counts[dataset, verdict] += count
        if verdict != SCHEMA_OK:
            log.error(
                "%s: %s in %d files; missing [%s], wrong types [%s]",
                dataset,
                verdict,
                count,
                missing,
                mistyped,
            )
    for (dataset, verdict), count in verdict_counts.items():
        log.info("%s: %d files with %s", dataset, count, verdict)


def _with_causes(reports: DataFrame) -> DataFrame:
    array_columns = {
        "missing_columns": "missing_columns",
        "wrong_types": "wrong_types.column_name",
    }
    return reports.withColumns(
        {name: F.array_join(source, ",") for name, source in array_columns.items()}
    )
