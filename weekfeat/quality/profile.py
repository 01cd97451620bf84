"""Profile the typed sources: weekly coverage, arrival delays, category drift, and per-user samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekfeat.functions.columns import explode_settings
from weekfeat.functions.dates import week_start
from weekfeat.operators.activity import EVENT_COLUMNS, filter_datasets
from weekfeat.operators.joins import drop_null_rows
from weekfeat.operators.weeks import HISTORY_WEEKS, in_dataset_history, weeks_by_dataset
from weekfeat.session import materialize
from weekfeat.specs import DATASETS


def coverage_by_week(
    activity: DataFrame, history_weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Count rows per source and calendar week, including gaps, and flag whether the history windows align."""
    daily_counts = activity.groupBy("dataset", "day").count()
    weekly_counts = materialize(
        daily_counts.groupBy("dataset", week_start("day").alias("week_start")).agg(
            F.expr("sum(count) AS row_count"), F.expr("count(*) AS day_count")
        ),
        "week-counts",
    )
    calendar = (
        weekly_counts.agg(
            F.expr(
                "sequence(min(week_start), max(week_start), INTERVAL 7 DAYS) AS mondays"
            )
        )
        .selectExpr("explode(mondays) AS week_start")
        .select(
            "*",
            explode_settings(
                [{"dataset": name} for name in DATASETS], "dataset string"
            ),
        )
    )
    in_history = in_dataset_history(
        weeks_by_dataset(weekly_counts, "week_start", history_weeks),
        history_weeks,
        "week_start",
    )
    return (
        calendar.join(weekly_counts, ["dataset", "week_start"], "left")
        .withColumn("in_history", in_history & F.isnotnull("row_count"))
        .selectExpr(
            "dataset",
            "week_start",
            "zeroifnull(row_count) AS row_count",
            "zeroifnull(day_count) AS day_count",
            "week_start <=> max(IF(day_count > 0, week_start, NULL)) OVER (PARTITION BY dataset) AS is_last",
            "in_history",
            f"count_if(in_history) OVER (PARTITION BY week_start) IN (0, {len(DATASETS)}) AS aligned",
        )
    )


def arrival_delays(activity: DataFrame) -> DataFrame:
    """Count rows by dataset and arrival delay in days, with the cumulative share landed."""
    delays = (
        drop_null_rows(activity, "day")
        .groupBy("dataset", F.expr("datediff(landed_at, day) AS delay_days"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(datediff(landed_at, week_start) >= 7) AS after_week"),
        )
    )
    window = Window.partitionBy("dataset")
    total_rows = F.sum("row_count")
    return delays.withColumn(
        "share_landed",
        total_rows.over(window.orderBy("delay_days")) / total_rows.over(window),
    )


def category_drift(activity: DataFrame) -> DataFrame:
    """Compute the total variation distance between the category shares of consecutive non-empty weeks."""
    week_keys = ("dataset", "week_start")
    counts = materialize(
        drop_null_rows(activity, "day").groupBy(*week_keys, "value_prop").count(),
        "category-counts",
    )
    window = Window.partitionBy("dataset").orderBy("week_start")
    weekly_totals = (
        counts.groupBy(*week_keys)
        .agg(F.expr("sum(count) AS week_rows"))
        .withColumns(
            {
                "before": F.lag("week_start").over(window),
                "after": F.lead("week_start").over(window),
            }
        )
    )
    # Each share is used in two comparisons: as `new` for its own week and as `old` for the next.
    shares = (
        counts.join(weekly_totals, list(week_keys))
        .selectExpr(
            "dataset",
            "value_prop",
            """stack(2, week_start, before, count / week_rows, 0D, after, week_start, 0D, count / week_rows)
               AS (week_start, previous_week, new, old)""",
        )
        .filter("week_start IS NOT NULL AND previous_week IS NOT NULL")
        .groupBy(*week_keys, "previous_week", "value_prop")
        .agg(F.expr("sum(new) AS new"), F.expr("sum(old) AS old"))
    )
    return shares.groupBy(*week_keys, "previous_week").agg(
        F.expr("sum(abs(new - old)) / 2 AS distance"),
        F.expr("count_if(old = 0) AS appeared"),
        F.expr("count_if(new = 0) AS vanished"),
    )


def top_payer(activity: DataFrame) -> int | None:
    """Return the ID of the user with the most payments, breaking ties by lowest ID."""
    payment_counts = (
        drop_null_rows(filter_datasets(activity, "pays"), "user_id")
        .groupBy("user_id")
        .count()
    )
    top_row = payment_counts.orderBy(F.desc("count"), "user_id").first()
    return None if top_row is None else top_row.user_id


def first_rows_of_user(
    activity: DataFrame, user_id: int | None, limit: int = 10
) -> DataFrame:
    """Return a user's first ``limit`` rows in each source, for spot checks."""
    window = Window.partitionBy("dataset").orderBy(
        *map(F.asc_nulls_last, ("day", "position", "value_prop", "total"))
    )
    return (
        activity.filter(F.col("user_id") == F.lit(user_id))
        .select(
            "dataset",
            F.row_number().over(window).alias("row_no"),
            *EVENT_COLUMNS,
            "total",
        )
        .filter(f"row_no <= {limit:d}")
    )
