"""Per-user jobs run with bounded partition sizes and return correct results for skewed keys."""

import random
import re
from datetime import datetime, time, timedelta

import pytest

from tests.helpers import assert_matches_sql, get_executed_plan
from tests.odd_tables import write_tables
from tests.rows import event, monday, make_payment
from weekfeat.analytics.queries import payment_attribution, weekly_funnel
from weekfeat.analytics.sql import ATTRIBUTED_PAYMENTS, WEEKLY_FUNNEL
from weekfeat.features import queries, sql
from weekfeat.features.backfill import compute_weekly_features
from weekfeat.features.feature_sets import FeatureSet
from weekfeat.features.stores import build_snapshot_for_week, build_weekly_snapshots
from weekfeat.models.click_propensity import click_examples
from weekfeat.models.weekly_spend import spend_examples
from weekfeat.operators import spread
from weekfeat.operators.trailing import sum_measures
from weekfeat.quality.queries import taps_without_print
from weekfeat.quality.sql import UNMATCHED_TAPS
from weekfeat.sources.tables import read_activity


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Skewed synthetic activity: one user has half the rows, every source has missing weeks, and some amounts are huge."""
    rng = random.Random(7)

    def generate_rows(count, missing_weeks):
        for _ in range(count):
            day = monday(
                rng.choice([week for week in range(12) if week not in missing_weeks]),
                rng.randrange(7),
            )
            landed_at = datetime.combine(day, time()) + timedelta(
                days=rng.choice([0, 0, 0, 6, 15, 40])
            )
            yield day, {
                "user": rng.choice([0, rng.randrange(150)]),
                "category": rng.choice("ab"),
                "landed": landed_at,
            }

    amounts = [0.25, 19.75, -3.5, 12_345_678.5, -20_000_000.25, 2.0**52]
    tables = {
        "prints": [
            event(day, position=rng.randrange(3), **kwargs)
            for day, kwargs in generate_rows(3000, {0, 6})
        ],
        "taps": [
            event(day, position=rng.randrange(4), **kwargs)
            for day, kwargs in generate_rows(600, {3, 10, 11})
        ],
        "pays": [
            make_payment(day, rng.choice(amounts), **kwargs)
            for day, kwargs in generate_rows(2400, {8})
        ],
    }
    return write_tables(tmp_path_factory.mktemp("busy"), tables)


def assert_partitions_sized_by_rows(monkeypatch, job):
    """Assert that the job's last shuffle by user is sized by row count and cannot be coalesced by Spark."""
    monkeypatch.setattr(spread, "task_count", lambda rows, cores: 13)
    shuffles = re.findall(
        r"Exchange hashpartitioning\([^\n]*user_id[^\n]*", get_executed_plan(job())
    )
    assert ", 13), REPARTITION_BY_NUM" in shuffles[0]


@pytest.mark.parametrize("rows", [0, 10**6, 10**9, 10**12])
def test_rows_per_task_are_bounded(rows):
    assert rows / spread.task_count(rows, cores=12) <= spread.MAX_ROWS_PER_TASK


def test_hot_key_is_preaggregated_before_shuffle(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS key", "id % 3 AS day", "1L AS views"
    )
    repartitioned_df = spread.repartition_for_aggregation(
        skewed_df, ["key"], ["key", "day"], sum_measures(["views"])
    )
    assert [row.views for row in repartitioned_df.filter("key IS NULL").collect()] == [
        10_000
    ] * 3
    assert repartitioned_df.count() == 30_003


def test_restatement_partitions_are_sized_by_row_count(spark, busy_dir, monkeypatch):
    assert_partitions_sized_by_rows(
        monkeypatch, lambda: queries.late_row_restatement(spark, busy_dir)
    )
    assert_matches_sql(
        queries.late_row_restatement(spark, busy_dir), busy_dir, sql.RESTATED_FEATURES
    )


def test_print_history_partitions_are_sized_by_row_count(spark, busy_dir, monkeypatch):
    assert_partitions_sized_by_rows(
        monkeypatch, lambda: queries.print_trailing_features(spark, busy_dir)
    )
    assert_matches_sql(
        queries.print_trailing_features(spark, busy_dir),
        busy_dir,
        sql.PRINT_HISTORY_BY_WEEK,
    )


def test_backfill_partitions_are_sized_by_row_count(spark, busy_dir, monkeypatch):
    assert_partitions_sized_by_rows(
        monkeypatch, lambda: compute_weekly_features(read_activity(spark, busy_dir))
    )
    assert_matches_sql(
        queries.feature_backfill_by_week(spark, busy_dir),
        busy_dir,
        sql.BACKFILLED_FEATURES,
    )


def test_feature_set_partitions_are_sized_by_row_count(spark, busy_dir, monkeypatch):
    assert_partitions_sized_by_rows(
        monkeypatch,
        lambda: FeatureSet().compute(read_activity(spark, busy_dir), monday(11)),
    )
    assert_matches_sql(
        queries.multi_window_feature_set(spark, busy_dir),
        busy_dir,
        sql.WINDOWED_FEATURE_SET,
    )


def test_active_days_are_counted_in_windows_of_any_length(spark, busy_dir):
    feature_set = FeatureSet(grains={"user": ["user_id"]}, window_weeks=[9, 10, 30])
    hot_user_df = feature_set.compute(
        read_activity(spark, busy_dir), monday(12)
    ).filter("user_id = 0")
    assert {row.window_weeks: row.active_days for row in hot_user_df.collect()} == {
        9: 63,
        10: 70,
        30: 84,
    }


def test_snapshot_partitions_are_sized_by_row_count_and_single_week_avoids_window(
    spark, busy_dir, monkeypatch
):
    activity = read_activity(spark, busy_dir)
    assert_partitions_sized_by_rows(
        monkeypatch, lambda: build_weekly_snapshots(activity)
    )
    assert "Window" not in get_executed_plan(
        build_snapshot_for_week(activity, monday(11))
    )
    assert_matches_sql(
        queries.feature_store_upsert(spark, busy_dir), busy_dir, sql.UPSERTED_FEATURES
    )


def test_funnel_partitions_are_sized_by_row_count(spark, busy_dir, monkeypatch):
    assert_partitions_sized_by_rows(monkeypatch, lambda: weekly_funnel(spark, busy_dir))
    assert_matches_sql(weekly_funnel(spark, busy_dir), busy_dir, WEEKLY_FUNNEL)


def test_attribution_partitions_are_sized_by_row_count(spark, busy_dir, monkeypatch):
    assert_partitions_sized_by_rows(
        monkeypatch, lambda: payment_attribution(spark, busy_dir)
    )
    assert_matches_sql(
        payment_attribution(spark, busy_dir), busy_dir, ATTRIBUTED_PAYMENTS
    )


def test_attribution_skips_per_user_aggregation_without_skew(spark, tmp_path):
    prints = [event(monday(0, user % 7), user) for user in range(20_000)]
    pays = [make_payment(monday(1), user=user) for user in range(0, 20_000, 5)]
    plan = get_executed_plan(
        payment_attribution(
            spark, write_tables(tmp_path, {"prints": prints, "pays": pays})
        )
    )
    assert not re.search(r"Aggregate\(keys?=\[[^\]]*user_id", plan)
    assert plan.count("Exchange hashpartitioning(user_id") == plan.count("Window ") == 1


def test_unmatched_tap_partitions_are_sized_by_row_count(spark, busy_dir, monkeypatch):
    assert_partitions_sized_by_rows(
        monkeypatch, lambda: taps_without_print(spark, busy_dir)
    )
    assert_matches_sql(taps_without_print(spark, busy_dir), busy_dir, UNMATCHED_TAPS)


@pytest.mark.parametrize("examples", [click_examples, spend_examples])
def test_model_example_partitions_are_sized_by_row_count(
    spark, busy_dir, monkeypatch, examples
):
    activity = read_activity(spark, busy_dir)
    assert_partitions_sized_by_rows(monkeypatch, lambda: examples(activity))
    expected_views = activity.filter(
        f"user_id = 0 AND views > 0 AND day >= '{monday(2)}' AND day < '{monday(5)}'"
    ).count()
    hot_user_df = examples(activity).filter(
        f"user_id = 0 AND week_start = '{monday(5)}'"
    )
    assert {row.user_views for row in hot_user_df.collect()} == {expected_views}
