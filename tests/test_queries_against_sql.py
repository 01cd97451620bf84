"""Test that each query expressible in SQL returns the same columns, types and rows as its reference SQL."""

import pytest

from tests.helpers import assert_matches_sql, by_name
from weekfeat.analytics import queries as analytics
from weekfeat.analytics import sql as analytics_sql
from weekfeat.features import queries as features
from weekfeat.features import sql as features_sql
from weekfeat.history import queries as history
from weekfeat.history import sql as history_sql
from weekfeat.plans import queries as plans
from weekfeat.plans import sql as plans_sql
from weekfeat.quality import queries as quality
from weekfeat.quality import sql as quality_sql
from weekfeat.sources import queries as sources
from weekfeat.sources import sql as sources_sql
from weekfeat.streaming import queries as streaming
from weekfeat.streaming import sql as streaming_sql

QUERY_SQL_PAIRS = [
    (plans.build_and_export_features, plans_sql.FEATURE_TABLE),
    (plans.features_from_staged_weeks, plans_sql.FEATURE_TABLE),
    (plans.scheduled_run_with_restart, plans_sql.FEATURES_OF_TWO_RUNS),
    (sources.flatten_events, sources_sql.FLAT_EVENTS),
    (sources.export_read_back, sources_sql.PAYS_IN_BOTH_FORMATS),
    (sources.stage_by_week, sources_sql.STAGED_WEEKS),
    (quality.flat_column_report, quality_sql.FLAT_COLUMN_VERDICTS),
    (quality.value_rule_counts, quality_sql.RULE_VIOLATION_COUNTS),
    (quality.value_rule_quarantine, quality_sql.RULE_VIOLATION_ROWS),
    (quality.repeated_print_keys, quality_sql.DUPLICATE_PRINTS),
    (quality.taps_without_print, quality_sql.UNMATCHED_TAPS),
    (quality.value_prop_spellings, quality_sql.CATEGORY_VARIANTS),
    (quality.column_profile, quality_sql.COLUMN_PROFILES),
    (quality.week_coverage, quality_sql.WEEK_COVERAGE),
    (quality.late_arrival_profile, quality_sql.ARRIVAL_DELAYS),
    (quality.resent_files, quality_sql.RESENT_FILES),
    (quality.category_mix_drift, quality_sql.CATEGORY_DRIFT),
    (quality.user_lookup, quality_sql.TOP_PAYERS_FIRST_ROWS),
    (history.latest_report_upsert, history_sql.LATEST_REPORTS),
    (history.schema_drift, history_sql.COLUMN_CHANGES),
    (history.column_lifetimes, history_sql.COLUMN_PERIODS),
    (history.invalid_rate_trend, history_sql.INVALID_RATES),
    (history.row_count_alerts, history_sql.SIZE_ALERTS),
    (history.failure_streaks, history_sql.FAILING_PERIODS),
    (history.history_quality_gate, history_sql.RUN_DECISIONS),
    (features.last_week_prints, features_sql.LAST_WEEK_PRINTS),
    (features.trailing_weeks_rows, features_sql.HISTORY_ROWS),
    (features.recent_weeks_per_group, features_sql.RECENT_ORDERS),
    (features.trailing_pair_totals, features_sql.HISTORY_TOTALS),
    (features.features_at_cutoff, features_sql.FEATURES_AT_CUTOFF),
    (features.features_shared_weeks, features_sql.ALIGNED_FEATURES),
    (features.feature_definition_gap, features_sql.DEFINITION_GAP),
    (features.print_click_flag, features_sql.CLICKED_PRINTS),
    (features.print_trailing_features, features_sql.PRINT_HISTORY_BY_WEEK),
    (features.print_rolling_21_days, features_sql.PRINT_HISTORY_BY_DAY),
    (features.feature_backfill_by_week, features_sql.BACKFILLED_FEATURES),
    (features.multi_window_feature_set, features_sql.WINDOWED_FEATURE_SET),
    (features.user_feature_vectors, features_sql.USER_VECTORS),
    (features.payment_point_in_time_features, features_sql.KNOWN_BEFORE_PAYMENT),
    (features.feature_store_upsert, features_sql.UPSERTED_FEATURES),
    (features.incremental_weekly_merge, features_sql.MERGED_WEEKLY_TOTALS),
    (features.late_row_restatement, features_sql.RESTATED_FEATURES),
    (features.features_from_event_log, features_sql.EVENT_LOG_FEATURES),
    (features.order_trailing_features, features_sql.ORDER_HISTORY),
    (streaming.stream_daily_totals, streaming_sql.DAILY_TOTALS),
    (streaming.stream_feature_refresh, streaming_sql.REFRESHED_FEATURES),
    (streaming.stream_distinct_prints, streaming_sql.DISTINCT_TIMELY_PRINTS),
    (streaming.stream_print_tap_match, streaming_sql.LABELLED_PRINTS),
    (analytics.weekly_funnel, analytics_sql.WEEKLY_FUNNEL),
    (analytics.click_rate_by_position, analytics_sql.POSITION_CLICK_RATES),
    (analytics.click_rate_by_prior_views, analytics_sql.HISTORY_CLICK_RATES),
    (analytics.payment_attribution, analytics_sql.ATTRIBUTED_PAYMENTS),
    (analytics.top_value_props_per_user, analytics_sql.TOP_CATEGORIES),
]


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_PAIRS, ids=by_name)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)
