"""Quality gate that uses stored reports to decide whether a run's downstream jobs may start."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.functions.columns import matching_labels
from weekfeat.functions.dates import timestamp_literal
from weekfeat.history.trends import deduplicate_reports, build_run_series
from weekfeat.quality.reports import DataQualityError

Result = TypeVar("Result")

# The (dataset, stage) checks that every run must pass.
REQUIRED_CHECKS = (
    ("pays", "raw"),
    ("taps", "raw"),
    ("taps", "flat"),
    ("prints", "raw"),
    ("prints", "flat"),
)


def evaluate_runs(
    history: DataFrame, required_checks: Sequence[tuple[str, str]] = REQUIRED_CHECKS
) -> DataFrame:
    """Return the ``proceed`` flag, ``failed`` and ``absent`` checks, and last passing run for each feed and run."""
    check_results = {
        f"{dataset}/{stage}": F.max(
            F.when(
                (F.col("dataset") == dataset) & (F.col("stage") == stage), F.col("ok")
            )
        )
        for dataset, stage in required_checks
    }
    runs = (
        deduplicate_reports(history, ["feed_id"])
        .groupBy("feed_id", "_block", "run_ts")
        .agg(
            matching_labels({label: ~ok for label, ok in check_results.items()}).alias(
                "failed"
            ),
            matching_labels(
                {label: ok.isNull() for label, ok in check_results.items()}
            ).alias("absent"),
        )
        .selectExpr(
            "feed_id",
            "_block",
            "run_ts",
            "size(failed) + size(absent) = 0 AS proceed",
            "failed",
            "absent",
        )
    )
    return build_run_series("feed_id").running(
        runs, "max", {"last_good_ts": F.expr("IF(proceed, run_ts, NULL)")}
    )


def require_passed_run(
    history: DataFrame,
    feed_id: int,
    run_ts: datetime,
    required_checks: Sequence[tuple[str, str]] = REQUIRED_CHECKS,
) -> None:
    """Raise ``DataQualityError`` unless the feed's run passed all required checks.

    If the run has reports, the error names the last passing run as a fallback.
    """
    run_ts_literal = timestamp_literal(run_ts)
    reports_to_date = history.filter(
        (F.col("feed_id") == feed_id) & (F.col("run_ts") <= run_ts_literal)
    )
    decision = (
        evaluate_runs(reports_to_date, required_checks)
        .filter(F.col("run_ts") == run_ts_literal)
        .first()
    )
    if decision is None:
        raise DataQualityError(f"feed {feed_id} has no reports for its run of {run_ts}")
    if not decision.proceed:
        raise DataQualityError(
            f"feed {feed_id}, run of {run_ts}: failed {decision.failed}, absent {decision.absent}; "
            f"last good run: {decision.last_good_ts}"
        )


def run_if_checks_passed(
    history: DataFrame, feed_id: int, run_ts: datetime, job: Callable[[], Result]
) -> Result:
    """Run a downstream ``job`` if the feed's run passed all required checks; otherwise raise."""
    require_passed_run(history, feed_id, run_ts)
    return job()
