"""Queries that run the engagement reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekfeat.analytics import engagement, sketches
from weekfeat.session import work_folder
from weekfeat.sources.tables import read_activity
from weekfeat.specs import EVENT_SPECS, PAYS


def weekly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly funnel from view to tap to payment, per category and overall."""
    return engagement.compute_weekly_funnel(read_activity(spark, data_dir))


def click_rate_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate per category and carousel position, with subtotals."""
    return engagement.compute_position_click_rates(
        read_activity(spark, data_dir, EVENT_SPECS)
    )


def click_rate_by_prior_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate by activity in the prior three weeks, showing fatigue from repeated views."""
    return engagement.compute_history_click_rates(read_activity(spark, data_dir))


def payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute payments to the latest tap, falling back to the latest view, within a three-week lookback."""
    return engagement.attribute_payments(read_activity(spark, data_dir))


def top_value_props_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top four categories, ranked by recent activity."""
    return engagement.rank_top_categories(read_activity(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weekly HyperLogLog sketches of users, and use them to estimate weekly and trailing reach."""
    sketches_df = sketches.write_reach_sketches(
        read_activity(spark, data_dir), work_folder(spark, "reach-summaries")
    )
    return sketches.estimate_weekly_reach(sketches_df)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles per week and category."""
    return sketches.estimate_amount_quantiles(read_activity(spark, data_dir, [PAYS]))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely shared accounts and bots: users with roughly 0.5% or more of a source's rows."""
    return sketches.find_heavy_hitters(read_activity(spark, data_dir))
