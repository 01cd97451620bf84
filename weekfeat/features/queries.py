"""Entry points that run the feature jobs on the tables in a data directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.features.backfill import backfill, find_restatements
from weekfeat.features.definitions import compare_definitions
from weekfeat.features.event_log import build_event_log_features, with_slot_and_category
from weekfeat.features.feature_sets import (
    FeatureSet,
    build_user_vectors,
    with_trailing_week_totals,
)
from weekfeat.features.per_print import compute_print_history
from weekfeat.features.point_in_time import compute_features_as_of_payment
from weekfeat.features.stores import (
    FeatureStore,
    WeeklyTotalsStore,
    build_snapshot_for_week,
    build_weekly_snapshots,
)
from weekfeat.features.table import (
    aligned_feature_table,
    feature_table,
    format_published_measures,
    with_clicked_flag,
)
from weekfeat.functions.dates import timestamp_literal
from weekfeat.operators.activity import (
    EVENT_COLUMNS,
    MEASURES,
    PAIR_KEYS,
    last_print_week,
)
from weekfeat.operators.flatten import flatten
from weekfeat.operators.trailing import totals_by
from weekfeat.operators.weeks import (
    before_week,
    last_week,
    filter_dataset_history,
    recent_weeks,
)
from weekfeat.session import work_folder
from weekfeat.sources.exports import export_table
from weekfeat.sources.tables import read_activity, read_table
from weekfeat.specs import PRINTS, TAPS


def last_week_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened prints from the latest calendar week."""
    return last_week(flatten(read_table(spark, data_dir, "prints"), PRINTS))


def trailing_weeks_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in each source's own history window."""
    return filter_dataset_history(read_activity(spark, data_dir)).select(
        "dataset", "week_start", *EVENT_COLUMNS, "total"
    )


def recent_weeks_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``orders`` rows in each customer's latest week or history window."""
    orders = recent_weeks(
        read_table(spark, data_dir, "orders"), "o_orderdate", by=["o_custkey"]
    )
    return orders.select(
        "o_orderkey", "o_custkey", "week_start", "is_last", "in_history"
    )


def trailing_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history totals per user and category, with or without recent prints. Null keys form their own groups."""
    history = filter_dataset_history(read_activity(spark, data_dir))
    return totals_by(history, PAIR_KEYS, MEASURES).select(
        *PAIR_KEYS, *format_published_measures()
    )


def features_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 11)
) -> DataFrame:
    """Build the feature table using only data up to and including ``cutoff``."""
    return feature_table(read_activity(spark, data_dir), cutoff)


def features_shared_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest week's prints with their click flags and totals for the previous three calendar weeks."""
    features = aligned_feature_table(read_activity(spark, data_dir))
    return export_table(features, work_folder(spark, "aligned-features")).read_parquet(
        spark
    )


def feature_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feature, count the latest week's prints that differ between the published and aligned tables."""
    return compare_definitions(read_activity(spark, data_dir))


def print_click_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every print with a flag indicating whether it was clicked."""
    prints, taps = (
        flatten(read_table(spark, data_dir, spec.name), spec) for spec in (PRINTS, TAPS)
    )
    return with_clicked_flag(prints, taps)


def print_trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every print with totals for the three calendar weeks before its week."""
    return compute_print_history(read_activity(spark, data_dir), period="week_start")


def print_rolling_21_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every print with totals for the 21 days before its date."""
    return compute_print_history(read_activity(spark, data_dir), period="day", days=21)


def feature_backfill_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the features the weekly job would have produced at the end of each past week."""
    return backfill(read_activity(spark, data_dir), work_folder(spark, "backfill"))


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly features affected by late-arriving rows, with their original and corrected values."""
    return find_restatements(read_activity(spark, data_dir))


def multi_window_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write measures per pair, user and category over the 1, 3 and 8 weeks before the latest print week."""
    activity = read_activity(spark, data_dir)
    return FeatureSet().store(
        activity, last_print_week(activity), work_folder(spark, "feature-set")
    )


def user_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with prints in the latest week, with arrays of measures by category."""
    return build_user_vectors(read_activity(spark, data_dir))


def payment_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment with features from the prints and taps that arrived before it."""
    return compute_features_as_of_payment(read_activity(spark, data_dir))


def feature_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load past weeks into a feature store, then upsert the snapshot for the latest print week."""
    activity = read_activity(spark, data_dir)
    latest_week = last_print_week(activity)
    store = FeatureStore(spark, work_folder(spark, "feature-store"))
    store.upsert(
        "past-weeks", build_weekly_snapshots(activity.filter(before_week(latest_week)))
    )
    store.upsert("latest-week", build_snapshot_for_week(activity, latest_week))
    return store.read()


def incremental_weekly_merge(
    spark: SparkSession, data_dir: str, first_load: datetime = datetime(2025, 1, 8)
) -> DataFrame:
    """Store weekly totals for rows that arrived before ``first_load``, then merge in the rows that arrived since."""
    activity = read_activity(spark, data_dir)
    in_first_load = F.col("landed_at") < timestamp_literal(first_load)
    store = WeeklyTotalsStore(spark, work_folder(spark, "weekly-totals"))
    store.merge("first-load", activity.filter(in_first_load))
    store.merge("landed-since", activity.filter(~in_first_load))
    return store.read()


def features_from_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the ``events`` log, including each print's ``event_id``."""
    return build_event_log_features(
        with_slot_and_category(read_table(spark, data_dir, "events")),
        carry=["event_id"],
    )


def order_trailing_features(
    spark: SparkSession, data_dir: str, weeks: int = 52
) -> DataFrame:
    """Return every order with its customer's order totals over the ``weeks`` weeks before the order's week."""
    orders = read_table(spark, data_dir, "orders")
    return with_trailing_week_totals(
        orders, ["o_custkey"], "o_orderdate", "o_totalprice", weeks
    ).selectExpr(
        "o_orderkey",
        "o_custkey",
        "week_start",
        "earlier_rows AS earlier_orders",
        "earlier_weeks AS active_weeks",
        "earlier_amount AS earlier_total",
    )
