"""Entry points that fit each model on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekfeat.models.click_propensity import train_click_model
from weekfeat.models.feed_failures import forecast_failures
from weekfeat.models.position_bias import fit_click_weights
from weekfeat.models.recommendations import recommend
from weekfeat.models.segments import segment_users
from weekfeat.models.spend_range import fit_spend_ranges
from weekfeat.models.weekly_spend import train_spend_model
from weekfeat.operators.activity import last_print_week
from weekfeat.session import work_folder
from weekfeat.sources.tables import read_activity, read_table
from weekfeat.specs import EVENT_SPECS, PAYS


def position_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate category, position and user effects on clicks, so that tap counts can be compared fairly."""
    return fit_click_weights(read_activity(spark, data_dir, EVENT_SPECS))


def spend_range_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's expected payment range for out-of-range checks."""
    return fit_spend_ranges(read_activity(spark, data_dir, [PAYS]))


def click_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the click model, and score the impressions in the latest print week."""
    return train_click_model(
        read_activity(spark, data_dir), work_folder(spark, "click-model")
    )


def weekly_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the spend model, and predict spend per user and category in the latest print week."""
    return train_spend_model(
        read_activity(spark, data_dir), work_folder(spark, "spend-model")
    )


def value_prop_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend four categories for each user's carousel in the latest print week."""
    activity = read_activity(spark, data_dir)
    return recommend(activity, last_print_week(activity))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five engagement segments by their three-week measures."""
    return segment_users(read_activity(spark, data_dir))


def feed_failure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure risk of each raw check in the last eight weeks."""
    return forecast_failures(read_table(spark, data_dir, "report_history"))
