"""Backfill weekly features and detect restatements caused by late-arriving rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekfeat.features.table import format_published_measures
from weekfeat.functions import money
from weekfeat.functions.dates import week_start
from weekfeat.operators.activity import MEASURE_PARTS, MEASURES, PAIR_KEYS
from weekfeat.operators.joins import drop_null_rows, lookup_join
from weekfeat.operators.spread import aggregate_colocated, repartition_for_aggregation
from weekfeat.operators.trailing import sum_measures, totals_by, with_trailing_totals
from weekfeat.operators.weeks import (
    HISTORY_WEEKS,
    in_dataset_weeks,
    in_week,
    filter_up_to,
    weeks_by_dataset,
)
from weekfeat.session import materialize
from weekfeat.sources.exports import overwrite_week_partitions

_DELTA_MEASURES = tuple(name for name in MEASURE_PARTS if name != "views")


def compute_weekly_features(
    activity: DataFrame, length: int = HISTORY_WEEKS
) -> DataFrame:
    """Compute features for each week and pair with prints, as if the job had run on that week's Sunday.

    All weeks are computed in one pass. Each source week belongs to that source's history for a contiguous
    interval of runs, so its totals are added at the start of the interval and subtracted at the end. A running
    sum per pair then gives every week's history. Runs are numbered by the weeks with prints, so prints,
    which make up most of the rows, need no deltas: their history is a fixed range of run numbers.
    """
    dated_activity = drop_null_rows(activity, "week_start")
    deltas = materialize(
        _compute_history_deltas(_compute_history_intervals(dated_activity, length)),
        "history-steps",
    )
    rows = drop_null_rows(dated_activity, *PAIR_KEYS).withColumns(
        money.split_amount("spend")
    )
    totals = aggregate_colocated(
        rows,
        PAIR_KEYS,
        ["dataset", "week_start", *PAIR_KEYS],
        sum_measures(MEASURE_PARTS),
    )
    pair_deltas = lookup_join(
        totals, deltas, ["dataset", "week_start"], "inner"
    ).selectExpr(
        *PAIR_KEYS,
        "week_start",
        "views AS print_count",
        *_DELTA_MEASURES,
        "inline(steps)",
    )
    run_window = Window.partitionBy(*PAIR_KEYS).orderBy("run")
    history = {
        name: F.expr(f"sum({name} * sign)").over(run_window) for name in _DELTA_MEASURES
    }
    history["views"] = F.sum("print_count").over(run_window.rangeBetween(-length, 0))
    return (
        pair_deltas.withColumns(history)
        .filter("print_count > 0")
        .withColumn("views", F.expr(f"views - IF(run > {length:d}, print_count, 0)"))
        .withColumn("spend", money.combine_amount_parts("spend"))
        .select(
            "week_start",
            *PAIR_KEYS,
            "print_count",
            *format_published_measures(with_flag=True),
        )
    )


def backfill(
    activity: DataFrame, location: str, target_week: date | None = None
) -> DataFrame:
    """Write features for all weeks, or only the week starting on Monday ``target_week``; return the stored table."""
    if target_week is None:
        return overwrite_week_partitions(compute_weekly_features(activity), location)
    activity_to_date = filter_up_to(activity, target_week + timedelta(days=6))
    recent_activity = activity_to_date.filter(
        in_dataset_weeks(weeks_by_dataset(activity_to_date))
    )
    return overwrite_week_partitions(
        compute_weekly_features(recent_activity).filter(
            in_week(target_week, "week_start")
        ),
        location,
    )


def find_restatements(activity: DataFrame, length: int = HISTORY_WEEKS) -> DataFrame:
    """Return each pair and week with prints whose history received late rows after the week started.

    The ``known_*`` columns hold the measures as of Monday at 00:00; the others hold their current values.
    """
    weeks_late = F.datediff(week_start("landed_at"), "week_start") / 7
    rows = drop_null_rows(activity, "week_start", *PAIR_KEYS).withColumns(
        {
            "weeks_late": F.least(
                F.greatest(weeks_late.cast("int"), F.lit(0)), F.lit(length)
            ),
            **money.split_amount("spend"),
        }
    )
    # Each row counts in its own week. Only late rows are replicated, once per week that started before they arrived.
    weekly_totals = (
        repartition_for_aggregation(
            rows,
            PAIR_KEYS,
            [*PAIR_KEYS, "week_start", "weeks_late"],
            sum_measures(MEASURE_PARTS),
        )
        .withColumn("ahead", F.expr("explode(sequence(0, weeks_late))"))
        .withColumn("week_start", F.expr("date_add(week_start, 7 * ahead)"))
        .groupBy(*PAIR_KEYS, "week_start")
        .agg(
            *[
                F.expr(f"sum(IF(ahead = 0, {name}, 0)) AS {name}")
                for name in MEASURE_PARTS
            ],
            *[
                F.expr(f"zeroifnull(sum(IF(ahead > 0, {name}, 0))) AS missed_{name}")
                for name in MEASURE_PARTS
            ],
        )
    )
    return (
        with_trailing_totals(
            weekly_totals, PAIR_KEYS, "week_start", MEASURE_PARTS, 7 * length
        )
        .filter("views > 0 AND missed_views + missed_taps + missed_payments > 0")
        .withColumns(
            {
                f"known_{name}": F.expr(f"earlier_{name} - missed_{name}")
                for name in MEASURE_PARTS
            }
        )
        .withColumns(
            {
                name: money.combine_amount_parts(name)
                for name in ("known_spend", "earlier_spend")
            }
        )
        .selectExpr(
            "week_start",
            *PAIR_KEYS,
            *[f"known_{name}" for name in MEASURES],
            *[f"earlier_{name} AS {name}" for name in MEASURES],
        )
    )


def _compute_history_intervals(dated_activity: DataFrame, length: int) -> DataFrame:
    """For each source week, compute the weeks in which it ``enters`` and ``leaves`` the history window."""
    week_window = Window.partitionBy("dataset").orderBy("week_start")
    is_initial_week = F.row_number().over(week_window) <= length
    entry_week = F.when(is_initial_week, F.col("week_start")).otherwise(
        F.lead("week_start").over(week_window)
    )
    exit_week = F.lead("week_start", length + 1).over(week_window)
    return (
        dated_activity.select("dataset", "week_start")
        .distinct()
        .withColumns({"enters": entry_week, "leaves": exit_week})
    )


def _compute_history_deltas(intervals: DataFrame) -> DataFrame:
    """Build a ``steps`` array per source week, pairing each ``run`` number with the ``sign`` to apply to its totals.

    A week of prints has a single entry, at its own run. Entries after the last run are dropped.
    """
    is_run = F.col("sign") == 0
    # These unpartitioned windows hold only a few rows per calendar week, regardless of source size.
    preceding_window = Window.orderBy(F.unix_date("week")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = Window.orderBy(F.desc("week"))
    return (
        intervals.selectExpr(
            "dataset",
            "week_start",
            "stack(3, week_start, 0, enters, 1, leaves, -1) AS (week, sign)",
        )
        .filter("week IS NOT NULL AND (dataset = 'prints') = (sign = 0)")
        .withColumns(
            {
                "run": F.count_if(is_run).over(preceding_window) + 1,
                "runs_left": F.count_if(is_run).over(remaining_window),
            }
        )
        .filter("runs_left > 0")
        .groupBy("dataset", "week_start")
        .agg(F.expr("collect_list(struct(run, sign)) AS steps"))
    )
