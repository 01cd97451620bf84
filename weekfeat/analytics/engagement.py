"""Engagement metrics: conversion funnel, click-through rates, payment attribution and top categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekfeat.functions import money
from weekfeat.operators.activity import (
    COUNTS,
    MEASURES,
    PAIR_KEYS,
    activity_totals,
    last_print_week,
    showings,
)
from weekfeat.operators.joins import drop_null_rows
from weekfeat.operators.spread import aggregate_colocated, repartition_for_aggregation
from weekfeat.operators.trailing import (
    day_range_window,
    sum_measures,
    totals_by,
    with_trailing_totals,
)
from weekfeat.operators.weeks import HISTORY_WEEKS, in_weeks_before

CAROUSEL_SLOTS = 4


def compute_weekly_funnel(activity: DataFrame) -> DataFrame:
    """Count users reaching each funnel stage (view, tap, pay) per week and category; a null category means any."""
    weekly_keys = ("week_start", *PAIR_KEYS)
    return (
        aggregate_colocated(
            drop_null_rows(activity, *weekly_keys),
            ["week_start", "user_id"],
            weekly_keys,
            sum_measures(COUNTS),
        )
        .filter("views > 0")
        .selectExpr(
            "week_start",
            "CASE WHEN taps = 0 THEN 1 WHEN payments = 0 THEN 2 ELSE 3 END AS stage",
            "user_id",
            "explode(array(value_prop, NULL)) AS value_prop",
        )
        .groupBy(*weekly_keys)
        .agg(F.expr("max(stage) AS stage"))
        .groupBy("week_start", "value_prop")
        .agg(
            F.expr("count(*) AS viewers"),
            F.expr("count_if(stage >= 2) AS tappers"),
            F.expr("count_if(stage = 3) AS payers"),
        )
    )


def compute_position_click_rates(activity: DataFrame) -> DataFrame:
    """Compute the click-through rate per category and position, per category, per position and overall."""
    counts_df = (
        showings(activity)
        .groupBy("value_prop", "position")
        .agg(F.expr("count(*) AS showings"), F.expr("count_if(clicked) AS clicked"))
    )
    grain = F.expr("array('cell', 'category', 'slot', 'all')[grouping_id()] AS grain")
    return (
        counts_df.cube("value_prop", "position")
        .agg(grain, *_click_rate_aggregates())
        .select("grain", "value_prop", "position", "showings", "clicked", "click_rate")
    )


def compute_history_click_rates(activity: DataFrame, max_views: int = 10) -> DataFrame:
    """Compute click-through rates by prior user-category views (capped at ``max_views``), taps and payments."""
    weekly_keys = (*PAIR_KEYS, "week_start")
    daily_df = totals_by(
        drop_null_rows(activity, *weekly_keys), [*weekly_keys, "day"], COUNTS
    ).selectExpr(
        "*",
        "CAST(views > 0 AS BIGINT) AS showings",
        "CAST(views > 0 AND taps > 0 AS BIGINT) AS clicked",
    )
    # Repartition by user and category so the weekly aggregation and the window share one shuffle.
    weekly_df = totals_by(
        daily_df.repartition(*PAIR_KEYS), weekly_keys, [*COUNTS, "showings", "clicked"]
    )
    return (
        with_trailing_totals(
            weekly_df, PAIR_KEYS, "week_start", COUNTS, 7 * HISTORY_WEEKS
        )
        .filter("showings > 0")
        .groupBy(
            F.expr(f"CAST(least(earlier_views, {max_views:d}) AS INT) AS prior_views"),
            F.expr("earlier_taps > 0 AS tapped_before"),
            F.expr("earlier_payments > 0 AS paid_before"),
        )
        .agg(*_click_rate_aggregates())
    )


def attribute_payments(
    activity: DataFrame, lookback_days: int = 7 * HISTORY_WEEKS
) -> DataFrame:
    """Aggregate payments and spend by last touch: the user-category pair's latest tap, else latest view, else none."""
    # Drop events with null keys so that payments with null keys stay unattributed.
    eligible_df = activity.filter(
        "payments > 0 OR (day IS NOT NULL AND user_id IS NOT NULL AND value_prop IS NOT NULL)"
    )
    # Most pairs have about one row per day, so only hot keys are worth pre-aggregating before the window.
    repartitioned_df = repartition_for_aggregation(
        eligible_df, PAIR_KEYS, [*PAIR_KEYS, "day"], sum_measures(MEASURES)
    )
    # If the latest event is outside the lookback, all are, so a running max suffices without buffering a sliding frame.
    running_window = day_range_window(PAIR_KEYS, "day", Window.unboundedPreceding, 0)
    recency_cols = {
        "tap_age": F.datediff(
            "day", F.expr("max(IF(taps > 0, day, NULL))").over(running_window)
        ),
        "view_age": F.datediff(
            "day", F.expr("max(IF(views > 0, day, NULL))").over(running_window)
        ),
    }
    has_recent_tap = F.col("tap_age") <= lookback_days
    has_recent_view = F.col("view_age") <= lookback_days
    attribution_cols = {
        "touch": F.when(has_recent_tap, "tap")
        .when(has_recent_view, "view")
        .otherwise("none"),
        "days_since": F.when(has_recent_tap, F.col("tap_age")).when(
            has_recent_view, F.col("view_age")
        ),
    }
    attributed_df = (
        repartitioned_df.withColumns(recency_cols)
        .filter("payments > 0")
        .withColumns(attribution_cols)
    )
    totals_df = totals_by(
        attributed_df, ["value_prop", *attribution_cols], ["payments", "spend"]
    )
    return totals_df.withColumn("spend", money.to_sum_type("spend"))


def rank_top_categories(activity: DataFrame, top_n: int = CAROUSEL_SLOTS) -> DataFrame:
    """Return each user's top categories by spend, payments, taps and views in the weeks before the latest print week."""
    history_df = drop_null_rows(
        activity.filter(in_weeks_before(last_print_week(activity))), *PAIR_KEYS
    )
    rank_window = Window.partitionBy("user_id").orderBy(
        *map(F.desc, reversed(MEASURES)), "value_prop"
    )
    return (
        activity_totals(history_df, PAIR_KEYS)
        .select(
            "user_id",
            F.row_number().over(rank_window).alias("place"),
            "value_prop",
            *MEASURES,
        )
        .filter(f"place <= {top_n:d}")
    )


def _click_rate_aggregates() -> list[Column]:
    return [
        F.expr("sum(showings) AS showings"),
        F.expr("sum(clicked) AS clicked"),
        F.expr("sum(clicked) / sum(showings) AS click_rate"),
    ]
