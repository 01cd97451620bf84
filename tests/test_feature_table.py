"""Tests for the feature table, using small inputs with hand-computed results."""

import math

import pytest

from tests.helpers import assert_schema, assert_same_rows
from tests.rows import make_activity, event, monday, make_payment
from weekfeat.features.event_log import build_event_log_features
from weekfeat.features.feature_sets import FeatureSet, Measure
from weekfeat.features.table import FEATURE_SCHEMA, aligned_feature_table, feature_table


def test_single_week_is_used_as_its_own_lookback_window(spark):
    sunday = monday(0, 6)
    activity_df = make_activity(
        spark,
        prints=[
            event(sunday),
            event(sunday, category="cards", position=1),
            event(sunday, user=2),
        ],
        taps=[event(sunday)],
        pays=[make_payment(sunday, user=3)],
    )
    features_df = feature_table(activity_df)
    assert_schema(features_df, FEATURE_SCHEMA)
    assert_same_rows(
        features_df,
        [
            (sunday, 0, "loans", 1, 1, 1, True, 0, 0),
            (sunday, 1, "cards", 1, 1, 0, False, 0, 0),
            (sunday, 0, "loans", 2, 1, 0, False, 0, 0),
        ],
    )


def test_spend_is_truncated_toward_zero_after_summing(spark):
    cases = {
        1: ([0.1] * 10, 1),
        2: ([1.99, 1.99], 3),
        3: ([-2.7], -2),
        4: ([5.5, None, math.nan, math.inf, 1e16], 5),
        5: ([None], 0),
        6: ([9e15] * 20, 18 * 10**16),
    }
    activity_df = make_activity(
        spark,
        prints=[event(monday(0), user) for user in cases],
        pays=[
            make_payment(monday(0), total, user)
            for user, (totals, _) in cases.items()
            for total in totals
        ],
    )
    assert_same_rows(
        feature_table(activity_df).select("user_id", "cantidad_pagos", "total_pagos"),
        [(user, len(totals), spend) for user, (totals, spend) in cases.items()],
    )


def test_duplicates_are_preserved_and_null_keys_do_not_match(spark):
    day = monday(0)
    events = [
        event(day),
        event(day),
        event(day, user=None),
        event(day, category=None),
        event(day, category="Loans"),
    ]
    features_df = feature_table(make_activity(spark, prints=events, taps=events))
    assert_same_rows(
        features_df.select("user_id", "value_prop", "cantidad_vistas", "cantidad_taps"),
        [
            (1, "loans", 2, 2),
            (1, "loans", 2, 2),
            (None, "loans", 0, 0),
            (1, None, 0, 0),
            (1, "Loans", 1, 1),
        ],
    )


def test_rows_after_cutoff_are_ignored(spark):
    cutoff = monday(3, 2)
    included = [event(monday(week)) for week in range(4)] + [event(cutoff)]
    excluded = [event(monday(3, 3)), event(monday(7)), event(None)]
    expected = [(day, 0, "loans", 1, 3, 3, True, 0, 0) for day in (monday(3), cutoff)]
    assert_same_rows(
        feature_table(
            make_activity(spark, included + excluded, included + excluded), cutoff
        ),
        expected,
    )


def test_aligned_features_use_calendar_weeks_and_per_print_click_flag(spark):
    activity_df = make_activity(
        spark,
        prints=[
            event(monday(1, 6)),
            event(monday(2)),
            event(monday(5)),
            event(monday(5, 1)),
        ],
        taps=[event(monday(0)), event(monday(5), position=3)],
        pays=[make_payment(monday(4, 6), 7.9), make_payment(monday(5), 100.0)],
    )
    assert_same_rows(
        aligned_feature_table(activity_df),
        [
            (monday(5), 0, "loans", 1, True, 1, 0, 1, 7),
            (monday(5, 1), 0, "loans", 1, False, 1, 0, 1, 7),
        ],
    )


def test_event_log_supports_custom_event_type_names(spark):
    event_log_df = spark.sql(
        """SELECT *, TIMESTAMP_NTZ '2024-12-08 23:30:00' AS ts, 2L AS position, 'loans' AS value_prop, 1L AS user_id
           FROM VALUES ('shown', 9.0D), ('paid', 4.5D), ('paid', 1.5D), ('login', 3.0D) AS log(event_type, value)"""
    )
    features_df = build_event_log_features(
        event_log_df, {"prints": "shown", "taps": "tapped", "pays": "paid"}
    )
    assert_same_rows(features_df, [(monday(0, 6), 2, "loans", 1, 1, 0, False, 2, 6)])


def test_feature_set_supports_custom_keys_windows_and_measures(spark, tmp_path):
    feature_set = FeatureSet(
        name="slots",
        grains={"slot": ["position"]},
        window_weeks=[1, 2],
        measures=[
            Measure("events", "sum", "views + taps"),
            Measure("first_user", "min", "user_id"),
        ],
    )
    activity_df = make_activity(
        spark,
        prints=[event(monday(0), 4), event(monday(1), 5), event(monday(2), 1)],
        taps=[event(monday(1), 6)],
    )
    feature_set.store(activity_df, monday(2), str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/slots-2024-12-16")
    assert_same_rows(stored_df, [("slot", 1, 0, 2, 5, 1), ("slot", 2, 0, 3, 4, 2)])


def test_measure_rejects_non_mergeable_aggregate():
    with pytest.raises(ValueError, match="avg"):
        Measure("mean_spend", "avg", "spend")
