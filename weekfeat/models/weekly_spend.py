"""Predict a user's weekly spend on each category shown to them."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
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

_EXAMPLE_KEYS = ("week_start", *PAIR_KEYS)


def spend_examples(activity: DataFrame) -> DataFrame:
    """Return ``log_spend`` (excluding refunds) and features from earlier weeks per user, category and week with prints."""
    events = drop_null_rows(activity, *_EXAMPLE_KEYS).withColumn(
        "paid", F.expr("IF(total > 0 AND total < double('inf'), total, 0)")
    )
    weekly = aggregate_colocated(
        events, ["user_id"], _EXAMPLE_KEYS, sum_measures([*MEASURES, "paid"])
    )
    return with_weekly_history(
        weekly.withColumn("log_spend", F.log1p("paid")).drop("paid")
    ).filter("views > 0")


def predict_spend(
    model: LinearModel, activity: DataFrame, monday: date | None
) -> DataFrame:
    """Return the ``predicted`` log spend, floored at 0, per user and category with prints in the week of ``monday``."""
    examples = spend_examples(
        activity.filter(in_week(monday) | in_weeks_before(monday))
    )
    scored = model.predict(examples.filter(in_week(monday, "week_start")), "estimate")
    return scored.selectExpr(
        *PAIR_KEYS, "log_spend", "greatest(estimate, 0D) AS predicted"
    )


def train_spend_model(activity: DataFrame, location: str) -> DataFrame:
    """Train on the weeks before the latest print week, score that week, and save the model and its metrics."""
    monday = last_print_week(activity)
    model = LinearModel.fit(
        LinearRegression(solver="l-bfgs", regParam=1e-3, maxIter=30, tol=1e-4),
        spend_examples(activity.filter(before_week(monday))).filter(
            "log_spend < double('inf')"
        ),
        label="log_spend",
        numbers=HISTORY_FEATURES,
        categories=["value_prop"],
        default=0.0,
    )
    predictions = materialize(
        predict_spend(model, activity, monday), "spend-predictions"
    )
    metrics = predictions.withColumn("baseline", F.lit(model.label_mean)).selectExpr(
        "count(*) AS cases",
        "avg(pow(log_spend - predicted, 2)) AS mean_squared_error",
        "avg(pow(log_spend - baseline, 2)) AS baseline_mean_squared_error",
    )
    model.save(
        activity.sparkSession,
        location,
        {"held_out_week": monday, **metrics.collect()[0].asDict()},
    )
    return predictions
