"""Predict whether a source's next raw check will fail, based on its previous reports."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.history.trends import (
    SOURCE_KEYS,
    get_current_raw_reports,
    build_run_series,
)
from weekfeat.models.regression import LinearModel
from weekfeat.operators.weeks import in_week, in_weeks_before, last_monday
from weekfeat.session import materialize

_RECENT_RUNS = 24
_failure_count_sql = (
    "aggregate(slice(recent, 1, {}), 0, (sum, failed) -> sum + failed)".format
)
_FEATURE_EXPRS = (
    _failure_count_sql(1),
    _failure_count_sql(3),
    f"({_failure_count_sql(_RECENT_RUNS)} + 0.5) / (size(recent) + 5)",
    "is_retry",
    f"IF(is_retry, {_failure_count_sql(1)}, 0)",
)


def failure_examples(history: DataFrame) -> DataFrame:
    """Return each raw report with a ``failed`` label and its source's recent run outcomes, latest first."""
    reports = get_current_raw_reports(history).selectExpr(
        *SOURCE_KEYS, "_block", "run_ts", "NOT ok AS failed"
    )
    return build_run_series(*SOURCE_KEYS).look_back(
        reports,
        lambda window: {
            "recent": F.reverse(
                F.expr("collect_list(int(failed))").over(
                    window.rowsBetween(-_RECENT_RUNS, -1)
                )
            ),
            "is_retry": (
                F.lag("run_ts").over(window) > F.expr("run_ts - INTERVAL 1 HOUR")
            ).eqNullSafe(True),
        },
        reach=_RECENT_RUNS,
    )


def forecast_failures(history: DataFrame, test_weeks: int = 8) -> DataFrame:
    """Predict the failure ``risk`` of each report in the last ``test_weeks`` weeks, training on earlier reports."""
    examples = materialize(failure_examples(history), "failure-examples")
    monday = last_monday(examples, "run_ts")
    in_test_set = in_week(monday, "run_ts") | in_weeks_before(
        monday, test_weeks - 1, "run_ts"
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.02, maxIter=30, tol=1e-4
    )
    model = LinearModel.fit(
        estimator,
        examples.filter(~in_test_set),
        "failed",
        _FEATURE_EXPRS,
        ["dataset"],
        default=0.5,
    )
    return model.predict(examples.filter(in_test_set), "risk").select(
        *SOURCE_KEYS, "run_ts", "failed", "risk"
    )
