"""Model tests: compare with Python reference implementations where results are exact, else evaluate on holdout data."""

import json
import math
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_schema,
    assert_same_rows,
    run_duckdb_query,
    read_table_rows,
    to_tuples,
)
from tests.rows import make_activity, event, monday, make_payment
from weekfeat.models import queries as models
from weekfeat.models.click_propensity import score_showings, train_click_model
from weekfeat.models.feed_failures import forecast_failures
from weekfeat.models.regression import LinearModel
from weekfeat.models.segments import segment_users
from weekfeat.models.spend_range import fit_spend_ranges
from weekfeat.models.weekly_spend import predict_spend, train_spend_model
from weekfeat.operators.activity import last_print_week
from weekfeat.operators.weeks import before_week
from weekfeat.sources.sql import FLAT_SOURCES_CTE, LAST_PRINT_WEEK, MEASURE_AGGREGATES
from weekfeat.sources.tables import read_activity, read_table

IMPRESSIONS_SQL = """
    SELECT day, user_id, value_prop, bool_or(dataset = 'taps') AS clicked FROM keyed WHERE week_start {} {}
    GROUP BY ALL HAVING bool_or(dataset = 'prints')""".format
SPEND_EXAMPLES_SQL = """
    SELECT user_id, value_prop, ln(1 + coalesce(sum(total) FILTER (isfinite(total) AND total > 0), 0)) AS log_spend
    FROM keyed WHERE week_start {} {} GROUP BY week_start, 1, 2 HAVING bool_or(dataset = 'prints')""".format
INTERACTIONS_SQL = "SELECT DISTINCT user_id, value_prop FROM keyed WHERE dataset <> 'prints' AND week_start {} {}".format
HELD_OUT_REPORTS_SQL = """
    SELECT feed_id, dataset, run_ts, NOT arg_max(ok, report_id) FROM report_history WHERE stage = 'raw'
    GROUP BY 1, 2, 3 QUALIFY run_ts >= date_trunc('week', max(run_ts) OVER ()) - INTERVAL 7 WEEKS"""


@pytest.fixture(scope="module")
def learning_dir(request, sample_root):
    """Return the sample data directory at a scale factor large enough for training."""
    scale = request.config.getoption("--scale")
    return str(sample_root / ("sf0.01" if scale == "sf0.001" else scale))


def query_facts(data_dir, statement):
    return to_tuples(run_duckdb_query(data_dir, f"WITH {FLAT_SOURCES_CTE} {statement}"))


def area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank()[list(labels)]
    positives = len(ranks)
    negatives = len(scores) - len(ranks)
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def log_loss(labels, scores):
    return -np.log(np.where(labels, scores, 1 - np.array(scores))).mean()


def compute_sigma_clipped_ranges(pays):
    log_totals = defaultdict(list)
    for category, total in pays:
        if category is not None and total is not None and 0 < total < math.inf:
            log_totals[category].append(math.log(total))
    for category, values in log_totals.items():
        inliers = values
        for _ in range(10):
            mean, margin, previous = fmean(inliers), 3 * pstdev(inliers), inliers
            inliers = [
                value for value in previous if abs(value - mean) <= margin + 1e-9
            ]
            if inliers == previous:
                break
        yield category, len(inliers), len(values) - len(inliers), math.exp(
            mean - margin
        ), math.exp(mean + margin)


def test_click_weights_match_reference_implementation(spark, data_dir):
    impressions = query_facts(
        data_dir,
        """SELECT value_prop, position, user_id, bool_or(dataset = 'taps') FROM keyed WHERE position IS NOT NULL
           GROUP BY day, 1, 2, 3 HAVING bool_or(dataset = 'prints')""",
    )
    weights = [defaultdict(lambda: 1.0) for _ in range(3)]
    clicks = [
        Counter(impression[factor] for impression in impressions if impression[3])
        for factor in range(3)
    ]
    for factor in [0, 1, 2] * 10:
        predicted = defaultdict(float)
        for impression in impressions:
            predicted[impression[factor]] += math.prod(
                weights[f][impression[f]] for f in range(3) if f != factor
            )
        weights[factor] = {
            level: clicks[factor][level] / total if total else 0.0
            for level, total in predicted.items()
        }
    expected = [
        (name, str(level), count, clicks[factor][level], weights[factor][level])
        for factor, name in enumerate(["value_prop", "position", "user_id"])
        for level, count in Counter(
            impression[factor] for impression in impressions
        ).items()
    ]
    result_df = models.position_bias_fit(spark, data_dir)
    assert_schema(
        result_df,
        "factor string, level string, showings bigint, clicked bigint, weight double",
    )
    assert_same_rows(result_df, expected)


def test_spend_ranges_match_reference_implementation(spark, data_dir):
    result_df = models.spend_range_fit(spark, data_dir)
    assert_schema(
        result_df,
        "value_prop string, kept bigint, dropped bigint, low double, high double",
    )
    pays = [
        (row["value_prop"], row["total"]) for row in read_table_rows(data_dir, "pays")
    ]
    assert_same_rows(result_df, list(compute_sigma_clipped_ranges(pays)))


def test_sigma_clipping_stops_after_ten_iterations_and_handles_zero_variance(spark):
    totals_by_category = {
        "peeled": [1.0] * 60 + [math.exp(4.0**-power) for power in range(-3, 9)],
        "equal": [19.99] * 7,
        "one outlier": [5.0] * 30 + [5000.0],
    }
    pays = [
        (category, total)
        for category, totals in totals_by_category.items()
        for total in totals
    ]
    expected = list(compute_sigma_clipped_ranges(pays))
    assert [dropped for _, _, dropped, _, _ in expected] == [10, 0, 1]
    activity_df = make_activity(
        spark,
        pays=[make_payment(None, total, category=category) for category, total in pays],
    )
    assert_same_rows(fit_spend_ranges(activity_df), expected)


def test_click_model_scores_every_impression_in_last_week(spark, data_dir):
    result_df = models.click_propensity_model(spark, data_dir)
    assert_schema(
        result_df,
        "day date, user_id bigint, value_prop string, clicked boolean, score double",
    )
    assert_same_rows(
        result_df.drop("score"),
        query_facts(data_dir, IMPRESSIONS_SQL("=", LAST_PRINT_WEEK)),
    )
    assert all(0 <= row.score <= 1 for row in result_df.collect())


def test_spend_model_scores_every_pair_with_prints_in_last_week(spark, data_dir):
    result_df = models.weekly_spend_model(spark, data_dir)
    assert_schema(
        result_df,
        "user_id bigint, value_prop string, log_spend double, predicted double",
    )
    assert_same_rows(
        result_df.drop("predicted"),
        query_facts(data_dir, SPEND_EXAMPLES_SQL("=", LAST_PRINT_WEEK)),
    )
    assert all(0 <= row.predicted < math.inf for row in result_df.collect())


def drop_held_out_outcomes(activity_df):
    """Drop taps and payments from the holdout week onward."""
    return activity_df.where(
        (F.col("dataset") == "prints") | before_week(last_print_week(activity_df))
    )


def test_click_model_beats_click_rate_baseline_without_leakage(
    spark, learning_dir, tmp_path
):
    activity_df = read_activity(spark, learning_dir)
    scored_df = train_click_model(activity_df, str(tmp_path))
    *_, clicked, scores = zip(*to_tuples(scored_df), strict=True)
    click_rate = fmean(
        row[-1]
        for row in query_facts(learning_dir, IMPRESSIONS_SQL("<", LAST_PRINT_WEEK))
    )
    assert area_under_roc(clicked, scores) >= 0.7
    assert log_loss(clicked, scores) < log_loss(clicked, click_rate)

    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["label_mean"] == pytest.approx(click_rate)
    assert metrics["log_loss"] == pytest.approx(log_loss(clicked, scores))
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(clicked, scores), abs=0.005
    )
    rescored_df = score_showings(
        LinearModel.load(spark, str(tmp_path)),
        drop_held_out_outcomes(activity_df),
        last_print_week(activity_df),
    )
    assert_same_rows(rescored_df.drop("clicked"), scored_df.drop("clicked"))


def test_spend_model_beats_mean_baseline_without_leakage(spark, learning_dir, tmp_path):
    activity_df = read_activity(spark, learning_dir)
    scored_df = train_spend_model(activity_df, str(tmp_path))
    actual, predicted = np.array(
        to_tuples(scored_df.select("log_spend", "predicted"))
    ).T
    train_mean = fmean(
        row[-1]
        for row in query_facts(learning_dir, SPEND_EXAMPLES_SQL("<", LAST_PRINT_WEEK))
    )
    mse = np.mean((actual - predicted) ** 2)
    assert mse <= 0.95 * np.mean((actual - train_mean) ** 2)

    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert (metrics["label_mean"], metrics["mean_squared_error"]) == pytest.approx(
        (train_mean, mse)
    )
    rescored_df = predict_spend(
        LinearModel.load(spark, str(tmp_path)),
        drop_held_out_outcomes(activity_df),
        last_print_week(activity_df),
    )
    assert_same_rows(rescored_df.drop("log_spend"), scored_df.drop("log_spend"))


@pytest.mark.parametrize(
    "weeks", [[0], [0, 1]], ids=["no earlier week", "no click or payment"]
)
def test_models_handle_degenerate_training_data(spark, tmp_path, weeks):
    activity_df = make_activity(
        spark, prints=[event(monday(week), position=None) for week in weeks]
    )
    assert 0 <= train_click_model(activity_df, f"{tmp_path}/click").first().score <= 1
    assert train_spend_model(activity_df, f"{tmp_path}/spend").first().predicted == 0
    assert [row.segment for row in segment_users(activity_df).collect()] == [0] * (
        len(weeks) - 1
    )


def test_recommendations_rank_top_four_known_categories_per_user(spark, data_dir):
    train_pairs = query_facts(data_dir, INTERACTIONS_SQL("<", LAST_PRINT_WEEK))
    categories = {category for _, category in train_pairs}
    result_df = models.value_prop_recommendations(spark, data_dir)
    assert_schema(
        result_df, "user_id bigint, place int, value_prop string, score double"
    )
    recommendations_by_user = defaultdict(list)
    for user, *recommendation in sorted(to_tuples(result_df)):
        recommendations_by_user[user].append(recommendation)
    assert set(recommendations_by_user) == {user for user, _ in train_pairs}
    for recommendations in recommendations_by_user.values():
        ranks, recommended, scores = zip(*recommendations, strict=True)
        assert ranks == (1, 2, 3, 4)[: len(categories)]
        assert len(categories.intersection(recommended)) == len(ranks)
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)


def test_recommendations_beat_popularity_baseline(spark, learning_dir):
    train_pairs = query_facts(learning_dir, INTERACTIONS_SQL("<", LAST_PRINT_WEEK))
    users = {user for user, _ in train_pairs}
    popular = dict(Counter(category for _, category in train_pairs).most_common(4))
    holdout = [
        pair
        for pair in query_facts(learning_dir, INTERACTIONS_SQL("=", LAST_PRINT_WEEK))
        if pair[0] in users
    ]
    recommended = set(
        to_tuples(
            models.value_prop_recommendations(spark, learning_dir).select(
                "user_id", "value_prop"
            )
        )
    )
    assert sum(pair in recommended for pair in holdout) > sum(
        category in popular for _, category in holdout
    )


def test_every_recently_active_user_gets_a_segment(spark, data_dir):
    result_df = models.user_segments(spark, data_dir)
    assert_schema(
        result_df,
        "user_id bigint, views bigint, taps bigint, payments bigint, spend decimal(28,2), segment int",
    )
    is_recent = f"day BETWEEN {LAST_PRINT_WEEK} - 21 AND {LAST_PRINT_WEEK} - 1 AND user_id IS NOT NULL"
    users = query_facts(
        data_dir,
        f"SELECT user_id, {MEASURE_AGGREGATES} FROM facts f WHERE {is_recent} GROUP BY user_id",
    )
    assert_same_rows(result_df.drop("segment"), users)
    assert {row.segment for row in result_df.collect()} <= set(range(5))


def test_segments_are_compact_and_ordered_by_engagement(spark, learning_dir):
    users = np.array(to_tuples(models.user_segments(spark, learning_dir)), dtype=float)
    points = np.log1p(users[:, 1:5].clip(min=0))
    segments = users[:, 5].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def test_failure_forecast_scores_every_report_in_last_eight_weeks(spark, data_dir):
    result_df = models.feed_failure_forecast(spark, data_dir)
    assert_schema(
        result_df,
        "feed_id bigint, dataset string, run_ts timestamp_ntz, failed boolean, risk double",
    )
    assert_same_rows(
        result_df.drop("risk"), query_facts(data_dir, HELD_OUT_REPORTS_SQL)
    )
    assert all(0 <= row.risk <= 1 for row in result_df.collect())


def test_failure_forecast_meets_auc_threshold_without_leakage(spark, learning_dir):
    history_df = read_table(spark, learning_dir, "report_history")
    forecast_df = forecast_failures(history_df)
    *_, timestamps, failed, risks = zip(*to_tuples(forecast_df), strict=True)
    assert area_under_roc(failed, risks) >= 0.65

    median_ts = f"TIMESTAMP_NTZ '{sorted(timestamps)[len(timestamps) // 2]}'"
    perturbed_df = forecast_failures(
        history_df.withColumn("ok", F.expr(f"IF(run_ts >= {median_ts}, NOT ok, ok)"))
    )
    assert_same_rows(
        *[
            df.where(f"run_ts <= {median_ts}").drop("failed")
            for df in (perturbed_df, forecast_df)
        ]
    )
