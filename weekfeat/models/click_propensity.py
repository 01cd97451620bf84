"""The click propensity model that the feature table is designed for."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.models.regression import (
    HISTORY_FEATURES,
    LinearModel,
    with_weekly_history,
)
from weekfeat.operators.activity import MEASURES, PAIR_KEYS, last_print_week
from weekfeat.operators.joins import drop_null_rows
from weekfeat.operators.spread import aggregate_colocated
from weekfeat.operators.trailing import sum_measures
from weekfeat.operators.weeks import before_week, in_week, in_weeks_before
from weekfeat.session import materialize

_IMPRESSION_KEYS = ("day", *PAIR_KEYS)


def click_examples(activity: DataFrame) -> DataFrame:
    """Build one example per impression, with a ``clicked`` label and features as of the start of its week."""
    events = drop_null_rows(activity, *_IMPRESSION_KEYS).withColumn(
        "lowest_position", F.expr("IF(views > 0, position, NULL)")
    )
    aggregates = [
        *sum_measures(MEASURES),
        F.expr("min(lowest_position) AS lowest_position"),
    ]
    daily = aggregate_colocated(
        events, ["user_id"], [*_IMPRESSION_KEYS, "week_start"], aggregates
    )
    return (
        with_weekly_history(daily)
        .filter("views > 0")
        .withColumn("clicked", F.expr("taps > 0"))
    )


def score_showings(
    model: LinearModel, activity: DataFrame, monday: date | None
) -> DataFrame:
    """Predict the click probability (``score``) of each impression in the week starting on ``monday``."""
    examples = click_examples(
        activity.filter(in_week(monday) | in_weeks_before(monday))
    ).filter(in_week(monday))
    return model.predict(examples, "score").select(
        *_IMPRESSION_KEYS, "clicked", "score"
    )


def train_click_model(activity: DataFrame, location: str) -> DataFrame:
    """Train on the weeks before the latest print week, score that week, and save the model and its metrics."""
    monday = last_print_week(activity)
    model = LinearModel.fit(
        LogisticRegression(family="binomial", regParam=1e-3, maxIter=30, tol=1e-4),
        click_examples(activity.filter(before_week(monday))),
        label="clicked",
        numbers=HISTORY_FEATURES,
        categories=["value_prop", "lowest_position"],
        default=0.5,
    )
    scored = materialize(score_showings(model, activity, monday), "click-scores")
    model.save(
        activity.sparkSession,
        location,
        {"held_out_week": monday, **_evaluate_predictions(scored, model.label_mean)},
    )
    return scored


def _evaluate_predictions(
    scored: DataFrame, click_rate: float
) -> dict[str, float | None]:
    labelled = scored.withColumns(
        {"label": F.expr("double(clicked)"), "baseline": F.lit(click_rate)}
    )
    metrics = labelled.selectExpr(
        "count(*) AS showings",
        "count_if(clicked) AS clicks",
        "-avg(ln(greatest(IF(clicked, score, 1 - score), 1e-15))) AS log_loss",
        "-avg(ln(greatest(IF(clicked, baseline, 1 - baseline), 1e-15))) AS baseline_log_loss",
    ).collect()[0]
    has_both_classes = 0 < metrics.clicks < metrics.showings
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
        if has_both_classes
        else None
    )
    return {**metrics.asDict(), "area_under_roc": auc}
